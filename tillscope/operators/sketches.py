"""Approximate column statistics. Each takes one scan, and only fixed-size sketches are shuffled."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillscope.functions.numbers import double_literal
from tillscope.functions.text import quoted_name
from tillscope.operators.frames import (
    aggregate,
    with_columns,
    stack_rows,
    append_null_row,
)
from tillscope.operators.profiling import (
    QUANTILE_PCTS,
    get_columns_by_kind,
    aggregate_columns,
)

_MERGE_GROUPS = 1024
# 2^15 registers give a standard error of 0.6%, so a 5% error exceeds eight standard deviations.
_HLL_LOG_REGISTERS = 15
# A KLL sketch of size k has a rank error of about 1.2 / k, so 10 / k is eight standard deviations.
_KLL_ERROR = 10
# A frequent-items sketch of size M has a count error of at most this factor times N / M.
_FREQUENT_ITEMS_ERROR = 3.5


def _build_column_sketches(
    df: DataFrame, columns: Sequence[str], build: str, merge: str
) -> DataFrame:
    """Return one row per given column with its `sketch`, its `n_values` and the table's `n_rows`.

    A large scan can have a million tasks, producing too many sketches to merge in one task, so they are
    merged in groups first. An appended null row ensures that even empty input produces a sketch.
    """
    grouped = with_columns(
        append_null_row(df.select(*columns)),
        _group=f"spark_partition_id() % {_MERGE_GROUPS}",
    )
    partial_sketches = aggregate_columns(
        grouped,
        columns,
        ["_group"],
        sketch=build,
        n_values="count({value})",
        n="count(*)",
    )
    return aggregate(
        partial_sketches,
        ["column_name"],
        sketch=merge,
        n_values="sum(n_values)",
        n_rows="sum(n) - 1",
    )


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Return the exact non-null count and a HyperLogLog distinct count estimate per column."""
    # Hash the values first, as the sketch does not support doubles or dates and skips empty strings.
    names = map(quoted_name, df.columns)
    hashes = df.selectExpr(
        *(f"if({name} IS NULL, NULL, xxhash64({name})) AS {name}" for name in names)
    )
    build = f"hll_sketch_agg({{value}}, {_HLL_LOG_REGISTERS})"
    sketches = _build_column_sketches(
        hashes, df.columns, build, "hll_union_agg(sketch)"
    )
    return sketches.selectExpr(
        "column_name", "n_values", "hll_sketch_estimate(sketch) AS approx_distinct"
    )


def estimate_quantiles(
    df: DataFrame, pcts: Sequence[int] = QUANTILE_PCTS, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the given percentiles of each numeric column to within `rank_error` of the target rank."""
    sketch_size = math.ceil(_KLL_ERROR / rank_error)
    sketches = _build_column_sketches(
        df,
        get_columns_by_kind(df, "number"),
        build=f"kll_sketch_agg_double(double({{value}}), {sketch_size})",
        merge=f"kll_merge_agg_double(sketch, {sketch_size})",
    )
    estimate = (
        "CASE WHEN n_values > 0 THEN kll_sketch_get_quantile_double(sketch, {}) END"
    )
    quantile_rows = stack_rows(
        {
            "pct": f"{pct}L",
            "n_values": "n_values",
            "approx_value": estimate.format(double_literal(pct / 100)),
        }
        for pct in pcts
    )
    return sketches.select("column_name", quantile_rows)


def estimate_frequent_values(df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find string values occurring in at least `min_share` of rows, never returning any below half that share.

    The sketch is sized for an error under a quarter of `min_share`, and the cutoff is midway between the bounds.
    """
    sketch_size = math.ceil(_FREQUENT_ITEMS_ERROR / (0.2 * min_share))
    sketches = _build_column_sketches(
        df,
        get_columns_by_kind(df, "text"),
        build=f"approx_top_k_accumulate(string({{value}}), {sketch_size})",
        merge=f"approx_top_k_combine(sketch, {sketch_size})",
    )
    top_k_expr = f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share) + 1})"
    candidates = sketches.selectExpr(
        "column_name", "n_rows", f"inline({top_k_expr}) AS (text_value, approx_rows)"
    )
    frequent = candidates.filter(
        f"text_value IS NOT NULL AND approx_rows >= n_rows * {double_literal(0.75 * min_share)}"
    )
    return frequent.drop("n_rows")
