"""Column helpers shared by the corpus operators."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, struct, xxhash64

from tillscope.operators.joins import lookup_join

_ROWS_PER_STRATUM = 4


def text_or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def sample_per_group(df: DataFrame, group_column: str, limit: int) -> DataFrame:
    """Sample at most `limit` distinct rows per group, selected deterministically by row hash.

    Takes a few rows from each of many strata, so that no task has to rank a whole group.
    """
    row_hash = xxhash64(*df.columns)
    n_strata = max(limit // _ROWS_PER_STRATUM, 1)
    row_number = F.row_number().over(
        Window.partitionBy(group_column, pmod(row_hash, n_strata)).orderBy(row_hash)
    )
    return (
        df.distinct()
        .withColumn("_turn", row_number)
        .filter(col("_turn") <= limit // n_strata)
        .drop("_turn")
    )


def enrich_from_lookup(
    df: DataFrame,
    join_keys: Mapping[str, Column],
    lookup_df: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Join `df` to `lookup_df` and add or replace the columns returned by `build_columns`.

    `join_keys` maps the key columns of `lookup_df` to expressions over `df`. `build_columns` receives a struct
    of the non-key lookup columns, or null if there is no match. Lookup columns cannot collide with those of `df`.
    """
    prefix = "_" * (1 + max(len(name) - len(name.lstrip("_")) for name in df.columns))
    prefixed_keys = {prefix + name: expr for name, expr in join_keys.items()}
    prefixed_lookup = lookup_df.select(
        *(col(name).alias(prefix + name) for name in join_keys),
        struct(*lookup_df.drop(*join_keys).columns).alias(prefix),
    )
    joined = lookup_join(
        df.withColumns(prefixed_keys), prefixed_lookup, list(prefixed_keys)
    )
    return joined.withColumns(build_columns(col(prefix))).drop(prefix, *prefixed_keys)
