"""Distributed ranking and exact quantiles that avoid sorting a whole table or group in one task."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    row_number,
    spark_partition_id,
)

from tillscope.functions.numbers import double_literal
from tillscope.operators.frames import aggregate, with_columns, filter_not_null
from tillscope.operators.joins import lookup_join
from tillscope.workspace import checkpoint


def asc_nulls_last(*names: str) -> list[Column]:
    """Return ascending sort keys with nulls last."""
    return [F.asc_nulls_last(name) for name in names]


def rank_rows(
    df: DataFrame, sort_keys: Sequence[Column], limit: int | None = None
) -> DataFrame:
    """Sort by `sort_keys` and add a 1-based `position`, optionally keeping only the first `limit` rows.

    With a limit, each task emits only its local top rows. Without one, rows are range-partitioned,
    numbered within each partition, and offset by the sizes of the preceding partitions. Partition
    boundaries come from sampling, so the checkpoint is required to keep them stable.
    """
    ordered = df.orderBy(*sort_keys)
    if limit is not None:
        return ordered.limit(limit).withColumn(
            "position", row_number().over(Window.orderBy(*sort_keys)).cast("long")
        )
    partitioned = checkpoint(
        with_columns(
            ordered, _slice="spark_partition_id()", _id="monotonically_increasing_id()"
        )
    )
    partition_stats = sorted(
        aggregate(partitioned, ["_slice"], first="min(_id)", size="count(*)").collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    position = 1
    for partition_id, first_id, size in partition_stats:
        offsets[partition_id] = position - first_id
        position += size
    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), "_slice")
    return partitioned.withColumn("position", col("_id") + offset).drop("_slice", "_id")


def compute_exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    frequency_col: str | None = None,
) -> DataFrame:
    """Compute linearly interpolated quantiles of `value_col` per group, one column per named probability.

    Nulls are ignored, and groups without values are omitted. If given, `frequency_col` holds the
    number of occurrences each row represents.

    Spark's `percentile` collects a group's values in one task. This instead range-partitions the
    distinct values, uses the partition sizes to locate the target ranks, and sorts only the
    partitions that contain them.
    """
    counts = aggregate(
        filter_not_null(df, [value_col]),
        [*group_cols, value_col],
        _copies=f"sum({frequency_col or 1})",
    )
    partitioned = checkpoint(
        counts.repartitionByRange(*group_cols, value_col).withColumn(
            "_slice", spark_partition_id()
        )
    )
    partition_key = [*group_cols, "_slice"]

    # Ranks are 0-based. Each partition, and later each value, covers the ranks from its `_start` up to the next.
    ranks = {
        name: f"(_total - 1) * {double_literal(probability)}"
        for name, probability in probabilities.items()
    }
    group_window = Window.partitionBy(*group_cols)
    partition_stats = with_columns(
        aggregate(partitioned, partition_key, _size="sum(_copies)"),
        _start=F.sum("_size").over(group_window.orderBy("_slice")) - col("_size"),
        _total=F.sum("_size").over(group_window),
    )
    has_target_rank = " OR ".join(
        f"(ceil({rank}) >= _start AND floor({rank}) < _start + _size)"
        for rank in ranks.values()
    )
    cumulative_count = F.sum("_copies").over(
        Window.partitionBy(*partition_key).orderBy(value_col)
    )
    ranked = with_columns(
        lookup_join(
            partitioned, partition_stats.filter(has_target_rank), partition_key, "inner"
        ),
        _start=col("_start") + cumulative_count - col("_copies"),
    )

    def build_quantile_expr(rank: str) -> str:
        lower = f"max({value_col}) FILTER (WHERE _start <= floor({rank}))"
        upper = f"max({value_col}) FILTER (WHERE _start <= ceil({rank}))"
        return f"{lower} + ({upper} - {lower}) * (max({rank}) % 1)"

    return aggregate(
        ranked,
        group_cols,
        **{name: build_quantile_expr(rank) for name, rank in ranks.items()},
    )
