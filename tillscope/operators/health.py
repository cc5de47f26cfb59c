"""Data health: flag data quality issues on sales lines and score each store or supplier.

A score ranges from 0 to 100 and is a weighted sum of four dimensions: completeness (no missing values),
uniqueness (no duplicate keys), validity (no invalid quantities or prices) and consistency (stable
recommended retail prices, or RRPs, relative to the other groups).
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    grouping,
    lit,
    struct,
    when,
)

from tillscope.concurrency import run_concurrently
from tillscope.functions.dates import month_start
from tillscope.functions.lines import any_null, null_safe_hash, build_issue_flags
from tillscope.functions.numbers import double_literal, round_half_even
from tillscope.operators.bitsets import flag_duplicate_candidates
from tillscope.operators.frames import (
    aggregate,
    with_columns,
    filter_not_null,
    alias_columns,
    sum_exprs,
)
from tillscope.operators.joins import lookup_join, salted_lookup_join, with_group_totals
from tillscope.schema import STORE_ITEM_KEY, STANDARD_COLUMNS, STORE_DAY_KEY
from tillscope.settings import EXTREME_PRICE_FACTOR
from tillscope.workspace import checkpoint

# Maps each line-level flag to its group-level rate column.
FLAG_TO_RATE = {
    "missing_any": "missing_rate",
    "dup_key": "dup_rate",
    "neg_qty": "neg_qty_rate",
    "bad_rrp": "bad_rrp_rate",
    "extreme_price": "extreme_price_rate",
}
FLAG_COLUMNS = tuple(FLAG_TO_RATE)
LINE_FLAG_COLUMNS = tuple(flag for flag in FLAG_COLUMNS if flag != "dup_key")
RATE_COLUMNS = tuple(FLAG_TO_RATE.values())

# The weight of each quality dimension in the health score.
SCORE_WEIGHTS = {
    "score_completeness": 0.30,
    "score_uniqueness": 0.30,
    "score_validity": 0.25,
    "score_consistency": 0.15,
}
SCORE_COLUMN = "data_health_score"
HEALTH_MEASURES = (
    *RATE_COLUMNS,
    "score_completeness",
    "score_uniqueness",
    "score_validity",
    "avg_rrp_std",
    "score_consistency",
    SCORE_COLUMN,
)

NATURAL_KEY = (*STORE_DAY_KEY, "item_code")

_DUPLICATE_KEY = (*STORE_DAY_KEY, "_item", "_item_name")
_EXACT_RATE_EXPRS = {rate: f"{flag} / rows" for flag, rate in FLAG_TO_RATE.items()}
_LINE_COUNT_EXPRS = {
    "rows": "count(*)",
    **{flag: f"count_if({flag})" for flag in (*LINE_FLAG_COLUMNS, "_suspect")},
}
# Merging partial variances can leave a small floating-point error above 0 even when all values are equal.
_RRP_STD_EXPR = (
    "CASE WHEN min(rrp) < max(rrp) THEN stddev_samp(rrp) WHEN count(rrp) > 1 THEN 0 END"
)


def has_null_natural_key(sales: DataFrame) -> bool:
    """Return whether any line has a null store, date or item code.

    A single such line makes the natural key unusable, so all lines are then keyed by barcode and
    description instead of item code. The scan stops at the first match, and Parquet statistics
    let it skip files with no null keys.
    """
    return not sales.filter(any_null(NATURAL_KEY)).isEmpty()


def _with_duplicate_candidates(
    sales: DataFrame, by_barcode: Column | None = None
) -> DataFrame:
    """Add the duplicate key columns and the candidate flag `_suspect`, which is false only for unique keys."""
    if by_barcode is None:
        by_barcode = lit(has_null_natural_key(sales))
    keyed_lines = with_columns(
        sales.withColumn("_by_barcode", by_barcode),
        _item="if(_by_barcode, item_barcode, item_code)",
        _item_name="if(_by_barcode, description, '')",
    )
    return flag_duplicate_candidates(keyed_lines, _DUPLICATE_KEY, "_suspect")


def flag_lines(
    sales: DataFrame, extreme_price_factor: float = EXTREME_PRICE_FACTOR
) -> DataFrame:
    """Add the five issue flags to every line. All lines that share a key are duplicates, including the first."""
    keyed_lines = _with_duplicate_candidates(sales)
    candidates = keyed_lines.filter("_suspect")
    unique_lines = keyed_lines.filter("NOT _suspect")
    duplicate_keys = aggregate(candidates, _DUPLICATE_KEY, _lines="count(*)").filter(
        "_lines > 1"
    )
    flagged = with_columns(
        salted_lookup_join(
            candidates, duplicate_keys, _DUPLICATE_KEY, "_lines"
        ).unionByName(unique_lines, allowMissingColumns=True),
        dup_key="_lines IS NOT NULL",
        **build_issue_flags(extreme_price_factor),
    )
    return flagged.select(*sales.columns, *FLAG_COLUMNS)


def count_flags(
    lines: DataFrame, by: Sequence[str], by_barcode: Column | None = None
) -> DataFrame:
    """Count total `rows` and lines with each flag per group, including groups with null keys.

    `lines` must have the columns from `build_issue_flags`, and `by_barcode` selects the duplicate key. The
    counts are additive, so they can be rolled up to coarser groups.
    """
    keyed_lines = _with_duplicate_candidates(lines, by_barcode)
    counts = _with_duplicate_counts(
        aggregate(keyed_lines, by, **_LINE_COUNT_EXPRS),
        _count_false_positives(keyed_lines, by),
        by,
    )
    return counts.select(*by, "rows", *FLAG_COLUMNS)


def _count_false_positives(keyed_lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the duplicate candidates per group whose key is actually unique across the table."""
    group_hashes = _hash_group_columns(by)
    key_counts = aggregate(
        keyed_lines.filter("_suspect"),
        _DUPLICATE_KEY,
        _lines="count(*)",
        **{name: F.max(hash_column) for name, hash_column in group_hashes.items()},
    )
    return aggregate(
        key_counts.filter("_lines = 1"),
        [*(name for name in by if name in STORE_DAY_KEY), *group_hashes],
        _alone="count(*)",
    )


def _with_duplicate_counts(
    groups: DataFrame, false_positives: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add each group's duplicate count as candidates minus false positives, avoiding a join back to the lines."""
    group_hashes = _hash_group_columns(by)
    join_keys = [*(name for name in by if name in STORE_DAY_KEY), *group_hashes]
    joined = lookup_join(
        groups.select("*", *alias_columns(group_hashes)),
        aggregate(false_positives, join_keys, _alone="sum(_alone)"),
        join_keys,
    )
    return with_columns(joined, dup_key="_suspect - coalesce(_alone, 0)")


def _hash_group_columns(by: Sequence[str]) -> dict[str, Column]:
    """Return a 128-bit surrogate key (two 64-bit hashes) for each grouping column outside the duplicate key.

    Aggregating the original strings would make Spark use sort aggregation instead of hash aggregation.
    """
    return {
        f"_{name}{seed}": null_safe_hash([name], seed)
        for name in by
        if name not in STORE_DAY_KEY
        for seed in (0, 1)
    }


def roll_up_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Roll up `count_flags` output to coarser groups, excluding groups with a null key."""
    return aggregate(
        filter_not_null(counts, by), by, **sum_exprs(["rows", *FLAG_COLUMNS])
    )


def issue_rates(
    sales: DataFrame,
    by: Sequence[str],
    extreme_price_factor: float = EXTREME_PRICE_FACTOR,
) -> DataFrame:
    """Compute the line count (`rows`) and the unrounded rate of each flag per group."""
    counts = filter_not_null(
        count_flags(sales.withColumns(build_issue_flags(extreme_price_factor)), by), by
    )
    return counts.select(*by, "rows", *alias_columns(_EXACT_RATE_EXPRS))


def _aggregate_rrp_by_item(sales: DataFrame, by: Sequence[str]) -> DataFrame:
    group_keys = list(dict.fromkeys([*by, "item_code"]))
    return aggregate(
        filter_not_null(sales, group_keys),
        group_keys,
        n_rrp="count(rrp)",
        avg_rrp="avg(rrp)",
        rrp_std=_RRP_STD_EXPR,
    )


def rrp_stability(sales: DataFrame) -> DataFrame:
    """Compute the RRP standard deviation per store and item, along with its store-level average."""
    return with_group_totals(
        checkpoint(_aggregate_rrp_by_item(sales, STORE_ITEM_KEY)),
        ["store_name"],
        avg_rrp_std="avg(rrp_std)",
    )


def score_groups(
    counts: DataFrame, by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Score groups from `count_flags` output and `avg_rrp_std`, the mean per-item RRP standard deviation.

    Consistency is min-max scaled from the most stable (1) to the least stable (0) of the groups that
    share the same `within` values. It is null, as is the overall score, when the group's `avg_rrp_std` is
    null or all values are equal. With fewer than two non-null values there is nothing to compare, so every
    group gets 1. Rates and the overall score are rounded to four decimal places as the last step.
    """
    groups = with_group_totals(
        checkpoint(with_columns(filter_not_null(counts, by), **_EXACT_RATE_EXPRS)),
        within,
        _steadiest="min(avg_rrp_std)",
        _span="max(avg_rrp_std) - min(avg_rrp_std)",
        _comparable="count(avg_rrp_std) > 1",
    )
    dimension_scores = with_columns(
        groups,
        score_completeness="1 - missing_rate",
        score_uniqueness="1 - dup_rate",
        score_validity="1 - greatest(neg_qty_rate, bad_rrp_rate, extreme_price_rate)",
        score_consistency="if(_comparable, 1 - try_divide(avg_rrp_std - _steadiest, _span), 1)",
    )
    weighted_sum = " + ".join(
        f"{dimension} * {double_literal(weight)}"
        for dimension, weight in SCORE_WEIGHTS.items()
    )
    output_exprs = {rate: rate for rate in RATE_COLUMNS} | {
        SCORE_COLUMN: f"({weighted_sum}) * 100"
    }
    scores = dimension_scores.withColumns(
        {name: round_half_even(value, 4) for name, value in output_exprs.items()}
    )
    return scores.select(*by, "rows", *HEALTH_MEASURES)


def compute_health_for_groupings(
    sales: DataFrame,
    groupings: Sequence[Sequence[str]],
    extreme_price_factor: float = EXTREME_PRICE_FACTOR,
) -> list[DataFrame]:
    """Compute health scores for several groupings at once. Lines are flagged across the whole table before grouping.

    After `has_null_natural_key` determines the duplicate key, one scan finds duplicate candidates by hash. A second
    counts the flags, computes RRP statistics and counts the lines for each candidate's exact key.
    """
    group_columns = list(dict.fromkeys(name for by in groupings for name in by))
    group_hashes = _hash_group_columns(group_columns)
    lines = with_columns(
        _with_duplicate_candidates(sales),
        **build_issue_flags(extreme_price_factor),
        **{
            name: when(col("_suspect"), hash_column)
            for name, hash_column in group_hashes.items()
        },
        _code="item_code",
        _key=when(col("_suspect"), struct(*_DUPLICATE_KEY)),
    )
    grouping_mask = array(*(grouping(name) == 0 for name in group_columns))
    grouping_sets = [*([*by, "_code"] for by in groupings), ["_key"]]
    item_and_key_stats = lines.groupingSets(
        grouping_sets, *group_columns, "_code", "_key"
    ).agg(
        *alias_columns(
            {
                **_LINE_COUNT_EXPRS,
                **{name: F.max(name) for name in group_hashes},
                "rrp_std": _RRP_STD_EXPR,
                "_grouping": grouping_mask,
            }
        )
    )
    # A key with one line is a false positive. Attribute it to that line's groups to subtract from their candidates.
    attributed_stats = with_columns(
        item_and_key_stats.filter("_key IS NULL OR rows = 1"),
        **{name: f"if(_key IS NULL, NULL, {name})" for name in group_hashes},
        **{
            name: f"coalesce({name}, _key.{name})"
            for name in group_columns
            if name in STORE_DAY_KEY
        },
    )
    avg_rrp_std_expr = "avg(rrp_std) FILTER (WHERE _code IS NOT NULL)"
    groups = checkpoint(
        aggregate(
            attributed_stats,
            ["_grouping", *group_columns, *group_hashes],
            **sum_exprs(_LINE_COUNT_EXPRS),
            avg_rrp_std=avg_rrp_std_expr,
            _alone="count(_key)",
        )
    )
    false_positives = groups.filter("_alone > 0")

    def score_grouping(by: Sequence[str]) -> DataFrame:
        counts = groups.filter(
            col("_grouping") == lit([name in by for name in group_columns])
        ).drop("_alone", *group_hashes)
        return score_groups(_with_duplicate_counts(counts, false_positives, by), by)

    return run_concurrently(
        sales.sparkSession, [partial(score_grouping, by) for by in groupings]
    )


def compute_health(
    sales: DataFrame,
    by: Sequence[str],
    extreme_price_factor: float = EXTREME_PRICE_FACTOR,
) -> DataFrame:
    """Compute health scores for a single grouping."""
    return compute_health_for_groupings(sales, [by], extreme_price_factor)[0]


def compute_store_and_supplier_health(
    sales: DataFrame, extreme_price_factor: float = EXTREME_PRICE_FACTOR
) -> list[DataFrame]:
    """Compute health scores by store and by supplier."""
    return compute_health_for_groupings(
        sales, [["store_name"], ["supplier"]], extreme_price_factor
    )


def compute_monthly_store_health(
    sales: DataFrame, extreme_price_factor: float = EXTREME_PRICE_FACTOR
) -> DataFrame:
    """Compute store health scores for each calendar month independently."""
    month = month_start("date_of_sale")
    dated_sales = filter_not_null(sales, ["date_of_sale"])
    null_key_months = (
        dated_sales.filter(any_null(NATURAL_KEY)).agg(collect_set(month)).scalar()
    )
    lines = dated_sales.withColumns(build_issue_flags(extreme_price_factor))
    daily_counts = count_flags(
        lines, STORE_DAY_KEY, by_barcode=array_contains(null_key_months, month)
    )
    by = ["month_start", "store_name"]
    monthly_counts = roll_up_counts(daily_counts.withColumn("month_start", month), by)
    rrp_stats = aggregate(
        _aggregate_rrp_by_item(dated_sales.withColumn("month_start", month), by),
        by,
        avg_rrp_std="avg(rrp_std)",
    )
    return score_groups(
        monthly_counts.join(rrp_stats, by, "left"), by, within=["month_start"]
    )


def duplicate_keys(sales: DataFrame) -> DataFrame:
    """Return natural keys shared by multiple lines. An `n_distinct_lines` of 1 means they are exact duplicates."""
    candidates = flag_duplicate_candidates(sales, NATURAL_KEY, "_suspect").filter(
        "_suspect"
    )
    distinct_lines = aggregate(candidates, STANDARD_COLUMNS, _copies="count(*)")
    key_counts = aggregate(
        distinct_lines, NATURAL_KEY, n_lines="sum(_copies)", n_distinct_lines="count(*)"
    )
    return key_counts.filter("n_lines > 1")
