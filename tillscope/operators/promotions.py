"""Detect promotions from transaction prices and compute their uplift, coverage and discount depth.

Promotions are defined at three levels. A *line* is promotional if it sold far enough below the
recommended retail price (RRP). A store-item *day* is promotional if any of its lines is. A store-item
pair is *on promo* if it has enough promo days, consecutive or not.

All measures come from one aggregation chain: lines, days, store-item pairs, items. Each level carries
sums and counts instead of means, so no join back to the lines is needed, and Spark prunes the
aggregates that a given result does not use.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, count_if, when

from tillscope.functions.lines import any_null, discount_depth, is_promo_line
from tillscope.functions.numbers import ratio_of_sums
from tillscope.operators.bitsets import combine_repeats, flag_matching_pairs
from tillscope.operators.frames import (
    aggregate,
    with_columns,
    filter_not_null,
    alias_columns,
    stack_rows,
    sum_exprs,
)
from tillscope.operators.joins import (
    is_hot_key,
    lookup_join,
    salted_lookup_join,
    tiled_join,
    with_group_totals,
)
from tillscope.schema import ITEM_ATTRIBUTES, NUMBER_COLUMNS, STORE_ITEM_KEY, PRICE
from tillscope.settings import DISCOUNT_THRESHOLD, PROMO_MIN_DAYS
from tillscope.workspace import checkpoint, checkpoint_all

PAIR_DAY_KEY = (*STORE_ITEM_KEY, "date_of_sale")
# The standard columns required to compute the daily series and the uplift derived from it.
DAILY_INPUT_COLUMNS = (*PAIR_DAY_KEY, *NUMBER_COLUMNS)
UPLIFT_MEASURES = (
    "baseline_units",
    "promo_units",
    "promo_days_count",
    "baseline_days_count",
    "promo_uplift_pct",
)
ITEM_PRICE_STATS = (
    "avg_price_all",
    "avg_rrp_all",
    "avg_discount_depth_all",
    "units_all",
)
ITEM_DAY_PRICES = ("baseline_avg_price", "promo_avg_price")
ITEM_MEASURES = ("promo_coverage_sku", *ITEM_PRICE_STATS, *ITEM_DAY_PRICES)
EPISODE_MEASURES = {
    "start_date": "min(date_of_sale)",
    "end_date": "max(date_of_sale)",
    "promo_days": "count(*)",
    "units": "sum(units)",
}

# Minimum number of both promo and baseline days for a meaningful comparison.
MIN_DAYS_FOR_UPLIFT = 2
UPLIFT_EXPR = f"""
    CASE WHEN least(promo_days_count, baseline_days_count) >= {MIN_DAYS_FOR_UPLIFT}
              AND baseline_units > 0 AND promo_units != 0
         THEN try_divide(promo_units - baseline_units, baseline_units) END"""

_LINE_TOTALS = (
    "units",
    "price_sum",
    "price_n",
    "rrp_sum",
    "rrp_n",
    "depth_sum",
    "depth_n",
)
_DAY_PRICE_TOTALS = (
    "baseline_price_sum",
    "baseline_price_n",
    "promo_price_sum",
    "promo_price_n",
)


def aggregate_daily_totals(
    sales: DataFrame,
    discount_threshold: float = DISCOUNT_THRESHOLD,
    in_place: bool = False,
) -> DataFrame:
    """Aggregate totals per store, item and date. Lines with a null store or date form their own groups.

    With `in_place`, single-line days skip the shuffle at the cost of two extra scans. This helps when a
    long history is then aggregated per pair, as each task can partially aggregate its own days first.
    """
    line_totals = {
        "units": "coalesce(quantity, 0)",
        "revenue": "coalesce(total_sales, 0)",
        "promo": is_promo_line(discount_threshold),
        "price_sum": PRICE,
        "price_n": f"bigint({PRICE} IS NOT NULL)",
        "rrp_sum": "rrp",
        "rrp_n": "bigint(rrp IS NOT NULL)",
        "depth_sum": "depth",
        "depth_n": "bigint(depth IS NOT NULL)",
    }
    lines = with_columns(
        filter_not_null(sales, ["item_code"]), depth=discount_depth()
    ).select(*PAIR_DAY_KEY, *alias_columns(line_totals))
    aggregate_fn = combine_repeats if in_place else aggregate
    days = aggregate_fn(
        lines, PAIR_DAY_KEY, **(sum_exprs(line_totals) | {"promo": "bool_or(promo)"})
    )
    return with_columns(
        days, price="try_divide(price_sum, price_n)", rrp="try_divide(rrp_sum, rrp_n)"
    )


def aggregate_pair_totals(
    sales: DataFrame,
    discount_threshold: float = DISCOUNT_THRESHOLD,
    min_days: int = PROMO_MIN_DAYS,
    in_place: bool = True,
) -> DataFrame:
    """Aggregate uplift, promo status and line totals per store and item, including null stores."""
    # Lines with a null store or date count toward line totals, but not as promo or baseline days.
    days = with_columns(
        aggregate_daily_totals(sales, discount_threshold, in_place),
        promo="CASE WHEN store_name IS NOT NULL AND date_of_sale IS NOT NULL THEN promo END",
    )
    pairs = aggregate(
        days,
        STORE_ITEM_KEY,
        baseline_units="coalesce(avg(units) FILTER (WHERE NOT promo), 0)",
        baseline_days_count="count_if(NOT promo)",
        baseline_price_sum="sum(price) FILTER (WHERE NOT promo)",
        baseline_price_n="count(price) FILTER (WHERE NOT promo)",
        promo_units="coalesce(avg(units) FILTER (WHERE promo), 0)",
        promo_days_count="count_if(promo)",
        promo_price_sum="sum(price) FILTER (WHERE promo)",
        promo_price_n="count(price) FILTER (WHERE promo)",
        **sum_exprs(_LINE_TOTALS),
    )
    return with_columns(
        pairs,
        on_promo=col("promo_days_count") >= min_days,
        promo_uplift_pct=UPLIFT_EXPR,
    )


def _compute_pair_status(
    sales: DataFrame, discount_threshold: float, min_days: int
) -> DataFrame:
    """Run `aggregate_pair_totals` for callers that do not need baseline days.

    Dates on non-promo lines are set to null, so they collapse to one row per pair before the shuffle.
    """
    promo_date = when(is_promo_line(discount_threshold), col("date_of_sale"))
    return aggregate_pair_totals(
        sales.withColumn("date_of_sale", promo_date),
        discount_threshold,
        min_days,
        in_place=False,
    )


def _aggregate_by_promo_status(pairs: DataFrame) -> DataFrame:
    return aggregate(
        pairs,
        ["item_code", "on_promo"],
        avg_price=ratio_of_sums("price_sum", "price_n"),
        avg_rrp=ratio_of_sums("rrp_sum", "rrp_n"),
        avg_discount_depth=ratio_of_sums("depth_sum", "depth_n"),
        stores="count(store_name)",
        **sum_exprs(["units", *_DAY_PRICE_TOTALS]),
    )


def aggregate_item_totals(pairs: DataFrame) -> DataFrame:
    """Roll up the output of `aggregate_pair_totals` to item-level measures."""
    items = aggregate(
        _aggregate_by_promo_status(pairs),
        ["item_code"],
        stores="sum(stores)",
        stores_on_promo="sum(if(on_promo, stores, 0))",
        avg_price_all="avg(avg_price)",
        avg_rrp_all="avg(avg_rrp)",
        avg_discount_depth_all="avg(avg_discount_depth)",
        units_all="sum(units)",
        baseline_avg_price=ratio_of_sums("baseline_price_sum", "baseline_price_n"),
        promo_avg_price=ratio_of_sums("promo_price_sum", "promo_price_n"),
    )
    return with_columns(items, promo_coverage_sku="try_divide(stores_on_promo, stores)")


def filter_dated_pairs(pairs: DataFrame) -> DataFrame:
    """Select uplift measures from `aggregate_pair_totals` for pairs with a store and at least one dated line."""
    return pairs.filter("promo_days_count + baseline_days_count > 0").select(
        *STORE_ITEM_KEY, *UPLIFT_MEASURES
    )


def tag_lines(
    sales: DataFrame,
    discount_threshold: float = DISCOUNT_THRESHOLD,
    min_days: int = PROMO_MIN_DAYS,
) -> DataFrame:
    """Add the discount depth and the line-level and pair-level promo flags to each line.

    Promoted pairs are broadcast as bitsets. The lines are shuffled only if the bitsets do not fit in a task.
    """
    lines = with_columns(
        sales,
        discount_depth=discount_depth(),
        is_promo_day=is_promo_line(discount_threshold),
    )
    with_promo_date = with_columns(
        lines, promo_date="if(is_promo_day, date_of_sale, NULL)"
    )
    days = aggregate(
        with_promo_date, [*STORE_ITEM_KEY, "promo_date"], _lines="count(*)"
    )
    is_on_promo = (count("promo_date") >= min_days) & ~any_null(STORE_ITEM_KEY)
    pairs = aggregate(days, STORE_ITEM_KEY, on_promo=is_on_promo, _lines="sum(_lines)")
    pairs = checkpoint(pairs.filter(col("on_promo") | is_hot_key("_lines")))
    if (
        tagged := flag_matching_pairs(
            lines, pairs.filter("on_promo"), STORE_ITEM_KEY, "on_promo"
        )
    ) is not None:
        return tagged
    return (
        salted_lookup_join(lines, pairs, STORE_ITEM_KEY, "_lines")
        .drop("_lines")
        .fillna(False, subset=["on_promo"])
    )


def daily_sales(
    sales: DataFrame,
    discount_threshold: float = DISCOUNT_THRESHOLD,
    in_place: bool = False,
) -> DataFrame:
    """Return net units, unweighted mean prices and promo status per store, item and date with sales."""
    days = aggregate_daily_totals(
        filter_not_null(sales, PAIR_DAY_KEY), discount_threshold, in_place
    )
    return days.select(*PAIR_DAY_KEY, "units", "price", "rrp", "promo")


def promo_days(
    sales: DataFrame,
    discount_threshold: float = DISCOUNT_THRESHOLD,
    min_days: int = PROMO_MIN_DAYS,
) -> DataFrame:
    """Return the promo day count and the resulting `on_promo` flag per store and item."""
    pairs = _compute_pair_status(
        filter_not_null(sales, STORE_ITEM_KEY), discount_threshold, min_days
    )
    return pairs.selectExpr(
        *STORE_ITEM_KEY, "promo_days_count AS promo_days", "on_promo"
    )


def count_on_promo_pairs(
    sales: DataFrame,
    discount_threshold: float = DISCOUNT_THRESHOLD,
    min_days: int = PROMO_MIN_DAYS,
) -> DataFrame:
    """Return one row with the total and on-promo counts of store-item pairs."""
    pairs = promo_days(sales, discount_threshold, min_days)
    return aggregate(pairs, [], pairs="count(*)", pairs_on_promo="count_if(on_promo)")


def compute_promo_uplift(
    sales: DataFrame, discount_threshold: float = DISCOUNT_THRESHOLD
) -> DataFrame:
    """Compute mean daily promo and baseline units, and the relative uplift, per store and item.

    The uplift is a fraction. It is null unless there are enough promo and baseline days, the
    baseline is positive and promo units do not net to zero.
    """
    return filter_dated_pairs(
        aggregate_pair_totals(filter_not_null(sales, PAIR_DAY_KEY), discount_threshold)
    )


def compute_baseline_and_promo_prices(
    sales: DataFrame, discount_threshold: float = DISCOUNT_THRESHOLD
) -> DataFrame:
    """Compute each item's mean daily price on baseline and promo days, weighting store-days equally."""
    return aggregate(
        daily_sales(sales, discount_threshold),
        ["item_code"],
        baseline_avg_price="avg(price) FILTER (WHERE NOT promo)",
        promo_avg_price="avg(price) FILTER (WHERE promo)",
    )


def compute_promo_coverage(
    sales: DataFrame,
    discount_threshold: float = DISCOUNT_THRESHOLD,
    min_days: int = PROMO_MIN_DAYS,
) -> DataFrame:
    """Compute the share of stores selling each item that had it on promo."""
    items = aggregate_item_totals(
        _compute_pair_status(
            filter_not_null(sales, STORE_ITEM_KEY), discount_threshold, min_days
        )
    )
    return items.select("item_code", "stores", "stores_on_promo", "promo_coverage_sku")


def compute_price_stats_by_status(
    sales: DataFrame,
    discount_threshold: float = DISCOUNT_THRESHOLD,
    min_days: int = PROMO_MIN_DAYS,
) -> DataFrame:
    """Compute line-level means and net units per item, split into on-promo stores and all other lines."""
    stats_by_status = _aggregate_by_promo_status(
        _compute_pair_status(sales, discount_threshold, min_days)
    )
    return stats_by_status.select(
        "item_code", "on_promo", "avg_price", "avg_rrp", "avg_discount_depth", "units"
    )


def compute_item_price_stats(
    sales: DataFrame,
    discount_threshold: float = DISCOUNT_THRESHOLD,
    min_days: int = PROMO_MIN_DAYS,
) -> DataFrame:
    """Roll up `compute_price_stats_by_status` per item; means weight both statuses equally regardless of size."""
    items = aggregate_item_totals(
        _compute_pair_status(sales, discount_threshold, min_days)
    )
    return items.select("item_code", *ITEM_PRICE_STATS)


def get_item_variants(sales: DataFrame) -> DataFrame:
    """Return each item's distinct attribute combinations with their line counts."""
    return aggregate(
        filter_not_null(sales, ["item_code"]),
        ["item_code", *ITEM_ATTRIBUTES],
        n_lines="count(*)",
    )


def item_attributes(sales: DataFrame) -> DataFrame:
    """Return `get_item_variants` with a variant count per item; more than one indicates a conflict."""
    return with_group_totals(
        checkpoint(get_item_variants(sales)), ["item_code"], n_variants="count(*)"
    )


def promo_summary(
    sales: DataFrame,
    discount_threshold: float = DISCOUNT_THRESHOLD,
    min_days: int = PROMO_MIN_DAYS,
) -> DataFrame:
    """Join each pair's uplift to its item's attributes, coverage, discount depth and prices.

    A pair appears once for each attribute variant of its item, so the rows must not be summed.
    """
    pairs, variants = checkpoint_all(
        aggregate_pair_totals(sales, discount_threshold, min_days),
        get_item_variants(sales),
    )
    items = aggregate_item_totals(pairs)
    variant_counts = aggregate(variants, ["item_code"], n_right="count(*)")
    key_counts = aggregate(pairs, ["item_code"], n_left="count(*)").join(
        variant_counts, "item_code"
    )
    summary = tiled_join(
        filter_dated_pairs(pairs),
        lookup_join(variants, items, ["item_code"], "inner"),
        "item_code",
        key_counts,
    )
    return summary.select(
        *STORE_ITEM_KEY, *UPLIFT_MEASURES, *ITEM_ATTRIBUTES, *ITEM_MEASURES
    )


def build_pair_summary(
    sales: DataFrame,
    discount_threshold: float = DISCOUNT_THRESHOLD,
    min_days: int = PROMO_MIN_DAYS,
) -> DataFrame:
    """Build `promo_summary` without item attributes, giving one row per pair."""
    pairs = checkpoint(aggregate_pair_totals(sales, discount_threshold, min_days))
    return lookup_join(
        filter_dated_pairs(pairs),
        aggregate_item_totals(pairs).select("item_code", *ITEM_MEASURES),
        ["item_code"],
    )


def sweep_thresholds(
    sales: DataFrame,
    threshold_pcts: Sequence[int] = (5, 10, 15, 20, 25, 30),
    min_days: Sequence[int] = (1, 2, 3, 7),
) -> DataFrame:
    """Count on-promo pairs and items for each combination of discount threshold and minimum days."""
    promo_flags = {f"at_{pct}": is_promo_line(pct / 100) for pct in threshold_pcts}
    discounted = (
        filter_not_null(sales, PAIR_DAY_KEY)
        .withColumns(promo_flags)
        .filter(" OR ".join(promo_flags))
    )
    days = aggregate(
        discounted, PAIR_DAY_KEY, **{flag: f"bool_or({flag})" for flag in promo_flags}
    )
    pairs = aggregate(
        days, STORE_ITEM_KEY, **{flag: f"count_if({flag})" for flag in promo_flags}
    )

    grid = {
        f"pairs_{pct}_{n_days}": (pct, n_days)
        for pct, n_days in product(threshold_pcts, min_days)
    }
    count_exprs = {
        name: f"count_if(at_{pct} >= {n_days})" for name, (pct, n_days) in grid.items()
    }
    results = stack_rows(
        {
            "threshold_pct": f"{pct}L",
            "min_days": f"{n_days}L",
            "pairs_on_promo": f"coalesce(sum({name}), 0)",
            "items_on_promo": f"count_if({name} > 0)",
        }
        for name, (pct, n_days) in grid.items()
    )
    return aggregate(pairs, ["item_code"], **count_exprs).agg(results)


def assign_promo_episodes(days: DataFrame) -> DataFrame:
    """Return the promo days of a daily series, each with its `episode` ID within the pair.

    Only a baseline day ends an episode; a day without sales does not. Each window partition
    holds one row per date, so its size is bounded by the date range.
    """
    running_window = (
        Window.partitionBy(*STORE_ITEM_KEY)
        .orderBy("date_of_sale")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return days.withColumn(
        "episode", count_if(~col("promo")).over(running_window)
    ).filter("promo")


def promo_episodes(
    sales: DataFrame, discount_threshold: float = DISCOUNT_THRESHOLD
) -> DataFrame:
    """Return the date range, units sold and mean price of each promo episode per store and item."""
    return aggregate(
        assign_promo_episodes(daily_sales(sales, discount_threshold)),
        [*STORE_ITEM_KEY, "episode"],
        **EPISODE_MEASURES,
        avg_price="avg(price)",
    ).drop("episode")
