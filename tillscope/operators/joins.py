"""Skew-resistant joins for data with hot keys."""

import re
from collections.abc import Mapping, Sequence
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, pmod, xxhash64

from tillscope.operators.frames import Expression, aggregate, with_columns, named_struct
from tillscope.workspace import checkpoint

# Fraction of the heap that a join's hash table may use, for a broadcast or for one partition.
_HEAP_FRACTION = 1 / 64
_MAX_HASH_TABLE_BYTES = 512 << 20
_BYTES_PER_VALUE = 24

# Keys above this row count are hot. Outside the top _MAX_HOT_KEYS, no key exceeds 0.01% of all rows.
_ROWS_PER_SHARD = 100_000
_MAX_HOT_KEYS = 10_000

_BUCKETS_PER_GROUP = 256
_MAX_KEYS_IN_FILTER = 1000

# Approximate rows per key that one task receives from each side of a many-to-many join.
_TILE_SIDE = 256


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large DataFrame to a lookup `table` with few rows per key, using null-safe equality.

    Adaptive query execution (AQE) splits a hot key across tasks only if each side has its own shuffle,
    not shared with an upstream or downstream aggregation. Null-safe keys guarantee this because they
    hash differently from grouping keys. They also prevent inferred filters on both sides.
    """
    key_aliases = {key: f"_key_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return rows.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def with_group_totals(
    rows: DataFrame, within: Sequence[str], /, **totals: Expression
) -> DataFrame:
    """Add aggregates per `within` group to each row, or global aggregates if `within` is empty.

    Aggregates and joins back, because a window would move each group into a single task. `rows` is
    read twice, so checkpoint it first unless it is cheap to recompute.
    """
    if within:
        return lookup_join(rows, aggregate(rows, within, **totals), within)
    global_totals = rows.agg(named_struct(**totals)).scalar()
    return (
        rows.withColumn("_totals", global_totals)
        .select("*", "_totals.*")
        .drop("_totals")
    )


def with_leave_one_out_sums(
    rows: DataFrame, within: Sequence[str], member: str, parts: Mapping[str, str]
) -> DataFrame:
    """For each `member`, sum the SQL expressions in `parts` over the rest of its group (null if empty).

    The `within` columns must not be null.

    Subtracting a row from its group total loses precision when one value dominates, so the preceding
    and following members are summed instead. Members are hashed into buckets, and the sums are
    computed within and across buckets, so no window partition holds an entire group.
    """

    def preceding_and_following_sums(
        expr: str, partition_cols: Sequence[str], order_col: str
    ) -> list[str]:
        window = f"PARTITION BY {', '.join(partition_cols)} ORDER BY {order_col}"
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return [
            f"sum({expr}) OVER ({window} {direction} {frame})"
            for direction in ("ASC", "DESC")
        ]

    def sum_non_null(terms: Sequence[str]) -> str:
        total = " + ".join(f"coalesce({term}, 0)" for term in terms)
        return f"CASE WHEN coalesce({', '.join(terms)}) IS NOT NULL THEN {total} END"

    bucket_keys = [*within, "_bucket"]
    bucketed_df = checkpoint(
        with_columns(rows, _bucket=f"pmod(xxhash64({member}), {_BUCKETS_PER_GROUP})")
    )
    bucket_sums = aggregate(
        bucketed_df,
        bucket_keys,
        **{name: f"sum({expr})" for name, expr in parts.items()},
    )
    other_bucket_sums = with_columns(
        bucket_sums,
        **{
            name: sum_non_null(preceding_and_following_sums(name, within, "_bucket"))
            for name in parts
        },
    )
    leave_one_out_exprs = {
        name: sum_non_null(
            [name, *preceding_and_following_sums(expr, bucket_keys, member)]
        )
        for name, expr in parts.items()
    }
    return with_columns(
        bucketed_df.join(other_bucket_sums, bucket_keys), **leave_one_out_exprs
    ).drop("_bucket")


def choose_join_strategy(table: DataFrame) -> str:
    """Estimate the size of a table with unique keys and return the cheapest safe join hint."""
    variable_width_cols = [
        name
        for name, dtype in table.dtypes
        if dtype.startswith(("string", "binary", "array", "struct", "map"))
    ]
    length_exprs = [
        f"coalesce(octet_length(string(`{name}`)), 0)" for name in variable_width_cols
    ]
    row_size_expr = " + ".join(
        [f"{_BYTES_PER_VALUE * len(table.columns)}L", *length_exprs]
    )
    [[size_bytes]] = table.selectExpr(f"coalesce(sum({row_size_expr}), 0)").collect()
    max_bytes = get_max_hash_table_bytes(table.sparkSession)
    if size_bytes <= max_bytes:
        return "broadcast"
    return (
        "shuffle_hash"
        if size_bytes <= max_bytes * get_shuffle_partitions(table.sparkSession)
        else "merge"
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_hash_table_bytes(spark: SparkSession) -> int:
    """Return the size limit of a join's hash table, based on the smallest heap that must hold it."""
    config_keys = ["spark.driver.memory"]
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        config_keys.append("spark.executor.memory")
    size_matches = (
        re.match(r"(\d+)([kmgt]?)", spark.conf.get(name, "1g").lower())
        for name in config_keys
    )
    heap_bytes = min(
        int(match[1]) * 1024 ** (1 + "kmgt".index(match[2] or "m"))
        for match in size_matches
    )
    return min(int(heap_bytes * _HEAP_FRACTION), _MAX_HASH_TABLE_BYTES)


def materialize_with_join_hint(table: DataFrame) -> DataFrame:
    """Checkpoint a table with unique keys and apply a join hint based on its size.

    Without the hint, Spark starts shuffling the large side before it detects that this side is small.
    """
    checkpointed_df = checkpoint(table)
    return checkpointed_df.hint(choose_join_strategy(checkpointed_df))


class KeySet:
    """Distinct keys for filtering large tables with semi or anti joins. The join strategy is chosen once."""

    def __init__(self, keys: DataFrame) -> None:
        self.keys = keys
        self._measured = keys.hint(choose_join_strategy(keys))

    @classmethod
    def of(cls, rows: DataFrame, key_cols: Sequence[str]) -> "KeySet":
        """Build a key set from the distinct values of `key_cols`."""
        return cls(checkpoint(rows.select(*key_cols).distinct()))

    @cached_property
    def scan_filter(self) -> Column:
        """A predicate that all rows with these keys satisfy. For small key sets, pushdown skips most pages."""
        key_rows = self.keys.limit(_MAX_KEYS_IN_FILTER + 1).collect()
        if not 0 < len(key_rows) <= _MAX_KEYS_IN_FILTER:
            return lit(bool(key_rows))
        values_by_col = {
            name: set(column) for name, column in zip(self.keys.columns, zip(*key_rows))
        }
        predicates = (
            col(name).isin(*values)
            for name, values in values_by_col.items()
            if None not in values
        )
        return reduce(and_, predicates, lit(True))

    def pick_from(self, table: DataFrame) -> DataFrame:
        return lookup_join(table, self._measured, self.keys.columns, "left_semi")

    def drop_from(self, table: DataFrame) -> DataFrame:
        return lookup_join(table, self._measured, self.keys.columns, "left_anti")


def is_hot_key(n_rows: str) -> Column:
    """Return whether a key's row count is high enough to split it across tasks."""
    return col(n_rows) > _ROWS_PER_SHARD


def salted_lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], n_rows: str
) -> DataFrame:
    """Run a left `lookup_join` on a table with unique keys, whose `n_rows` column counts each key in `rows`.

    AQE detects skew from compressed sizes, so it misses large numbers of identical rows. Unless the
    table can be broadcast, hot keys are therefore salted and their lookup rows replicated for each
    shard. The salt comes from the partition ID: it is all that distinguishes duplicate rows, and
    unlike a random number it is stable across task retries.
    """
    table = checkpoint(table)
    strategy = choose_join_strategy(table)
    if strategy == "broadcast":
        return lookup_join(rows, table.hint(strategy), keys)
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    hot_keys = (
        table.filter(is_hot_key(n_rows))
        .orderBy(desc(n_rows), *keys)
        .limit(_MAX_HOT_KEYS)
    )
    shard_counts = hot_keys.selectExpr(
        *keys, f"least(ceil({n_rows} / {_ROWS_PER_SHARD}), {num_partitions}) AS _shards"
    )

    def with_shard(df: DataFrame, shard_expr: str) -> DataFrame:
        joined_df = lookup_join(df, broadcast(shard_counts), keys).fillna(
            1, subset=["_shards"]
        )
        return with_columns(joined_df, _shard=shard_expr).drop("_shards")

    salted_df = with_shard(rows, "spark_partition_id() % _shards")
    replicated_df = with_shard(table, "explode(sequence(0L, _shards - 1))")
    return lookup_join(salted_df, replicated_df.hint(strategy), [*keys, "_shard"]).drop(
        "_shard"
    )


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, key_counts: DataFrame
) -> DataFrame:
    """Run a many-to-many inner join. `key_counts` holds the row counts `n_left` and `n_right` per `key`.

    AQE only considers input size, so a key with a small input and a huge output stays in one task. Such
    keys are split into a grid of tiles, and each input row is replicated along one grid row or column.
    """
    left_shards, right_shards = (
        f"ceil({n_rows} / {_TILE_SIDE})" for n_rows in ("n_left", "n_right")
    )
    shard_counts = key_counts.selectExpr(
        key, f"{left_shards} AS _left_shards", f"{right_shards} AS _right_shards"
    )
    n_tiles = col("_left_shards") * col("_right_shards")
    hot_keys = broadcast(
        shard_counts.filter(n_tiles > 1)
        .orderBy(n_tiles.desc(), key)
        .limit(_MAX_HOT_KEYS)
    )
    tile_keys = [key, "_left", "_right"]

    def assign_tiles(df: DataFrame, shard_col: str, other_shard_col: str) -> DataFrame:
        joined_df = df.join(hot_keys, key, "left").fillna(
            1, subset=["_left_shards", "_right_shards"]
        )
        # Exclude doubles: their sums can vary across task retries, and shard assignment must be deterministic.
        hash_cols = [name for name, dtype in df.dtypes if dtype != "double"]
        salted_df = joined_df.withColumn(
            shard_col, pmod(xxhash64(*hash_cols), col(f"{shard_col}_shards"))
        )
        replicated_df = with_columns(
            salted_df,
            **{other_shard_col: f"explode(sequence(0L, {other_shard_col}_shards - 1))"},
        )
        # An explicit partition count stops AQE from coalescing the tiles because of their small input size.
        return replicated_df.select(*df.columns, *tile_keys[1:]).repartition(
            get_shuffle_partitions(df.sparkSession), *tile_keys
        )

    return (
        assign_tiles(left, "_left", "_right")
        .join(assign_tiles(right, "_right", "_left").hint("merge"), tile_keys)
        .drop(*tile_keys[1:])
    )
