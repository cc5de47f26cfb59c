"""Scorecards that combine data health, promotion and pricing metrics."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from tillscope.concurrency import run_concurrently
from tillscope.functions.lines import is_focal, is_promo_line
from tillscope.functions.numbers import sum_or_zero
from tillscope.operators import health, pricing, promotions, reports
from tillscope.operators.frames import aggregate, filter_not_null, create_literal_df
from tillscope.operators.joins import lookup_join
from tillscope.operators.ranking import compute_exact_quantiles
from tillscope.schema import STORE_ITEM_KEY, TEXT, build_schema
from tillscope.settings import Settings
from tillscope.workspace import checkpoint

_MEDIAN_UPLIFT = {"median_uplift": 0.5}


def _left_join_all(join_key: list[str], *dfs: DataFrame) -> DataFrame:
    """Left-join DataFrames that have one row per key; the first determines the output keys."""
    return reduce(lambda joined, df: joined.join(df, join_key, "left"), dfs)


def _compute_pair_metrics(sales: DataFrame, settings: Settings) -> DataFrame:
    return promotions.aggregate_pair_totals(
        sales, settings.discount_threshold, settings.promo_min_days
    )


def _compute_store_reliability(sales: DataFrame, settings: Settings) -> DataFrame:
    stores = health.compute_health(sales, ["store_name"], settings.extreme_price_factor)
    return stores.select(
        "store_name", health.SCORE_COLUMN, reports.is_unreliable().alias("unreliable")
    )


def store_scorecard(sales: DataFrame, settings: Settings) -> DataFrame:
    """Return data health, item and promo counts, median uplift and the focal price index per store."""
    key = ["store_name"]
    pair_metrics = _compute_pair_metrics(
        filter_not_null(sales, STORE_ITEM_KEY), settings
    ).select(*key, "on_promo", reports.UPLIFT_COLUMN)
    stores, pairs = run_concurrently(
        sales.sparkSession,
        [
            lambda: _compute_store_reliability(sales, settings),
            lambda: checkpoint(pair_metrics),
        ],
    )
    item_counts = aggregate(
        pairs, key, items_sold="count(*)", items_on_promo="count_if(on_promo)"
    )
    uplift = compute_exact_quantiles(pairs, key, reports.UPLIFT_COLUMN, _MEDIAN_UPLIFT)
    prices = reports.compute_store_mean_index(
        pricing.price_index(sales, settings.required_focal_pattern())
    )
    scorecard = _left_join_all(key, stores, item_counts, uplift, prices)
    return scorecard.fillna(0, subset=["items_sold", "items_on_promo"])


def supplier_scorecard(sales: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Return data health, store and item counts, sales, promo line share and mean price index per supplier."""
    key = ["supplier"]
    # Pre-aggregate by store and item so the two distinct counts do not expand every line into three rows.
    pair_totals = aggregate(
        filter_not_null(sales, key),
        [*key, *STORE_ITEM_KEY],
        lines="count(*)",
        promo_lines=count_if(is_promo_line(settings.discount_threshold)),
        sales_value="sum(total_sales)",
    )
    sales_metrics = aggregate(
        pair_totals,
        key,
        stores="count(DISTINCT store_name)",
        items_sold="count(DISTINCT item_code)",
        sales_value=sum_or_zero("sales_value"),
        promo_line_share="sum(promo_lines) / sum(lines)",
    )
    scores, indices = run_concurrently(
        sales.sparkSession,
        [
            lambda: health.compute_health(sales, key, settings.extreme_price_factor),
            lambda: pricing.compute_price_index_by_supplier(sales),
        ],
    )
    prices = aggregate(indices, key, mean_price_index="avg(price_index)")
    return _left_join_all(
        key, scores.select(*key, health.SCORE_COLUMN), sales_metrics, prices
    )


def focal_promos_vs_peers(sales: DataFrame, settings: Settings) -> DataFrame:
    """Per section and side (focal supplier or peers): how widely and how well items are promoted.

    A store and item pair counts once in every group that a variant of its item belongs to.
    """
    key = ["sub_department", "section", "is_focal"]
    pairs = checkpoint(_compute_pair_metrics(sales, settings))
    valid_lines = filter_not_null(
        sales, ["item_code", "supplier", "sub_department", "section"]
    )
    item_groups = (
        valid_lines.select("item_code", "supplier", "sub_department", "section")
        .distinct()
        .withColumn("is_focal", is_focal(settings.required_focal_pattern()))
        .select("item_code", *key)
        .distinct()
    )
    depths = promotions.aggregate_item_totals(pairs).select(
        "item_code", reports.DISCOUNT_DEPTH_COLUMN
    )
    items = lookup_join(item_groups, depths, ["item_code"], "inner")
    group_pairs = checkpoint(
        lookup_join(
            promotions.filter_dated_pairs(pairs), items, ["item_code"], "inner"
        ).select(
            *key,
            "promo_days_count",
            reports.UPLIFT_COLUMN,
            reports.DISCOUNT_DEPTH_COLUMN,
        )
    )
    totals = aggregate(
        group_pairs,
        key,
        pairs="count(*)",
        pairs_on_promo=count_if(col("promo_days_count") >= settings.promo_min_days),
        mean_discount_depth=f"avg({reports.DISCOUNT_DEPTH_COLUMN})",
    )
    uplift = compute_exact_quantiles(
        group_pairs, key, reports.UPLIFT_COLUMN, _MEDIAN_UPLIFT
    )
    return _left_join_all(key, totals, uplift).select(
        *key, "pairs", "pairs_on_promo", "median_uplift", "mean_discount_depth"
    )


def compute_price_index_by_reliability(
    sales: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the chain-wide price index for all stores, reliable stores and unreliable stores."""
    key = ["store_group"]
    memberships = _compute_store_reliability(sales, settings).selectExpr(
        "store_name",
        "explode(array('all', if(unreliable, 'unreliable', 'reliable'))) AS store_group",
    )
    cells = pricing.price_index(sales, settings.required_focal_pattern())
    groups = create_literal_df(
        sales.sparkSession,
        build_schema(store_group=TEXT),
        [["all"], ["reliable"], ["unreliable"]],
    )
    store_counts = aggregate(memberships, key, stores="count(*)")
    indices = pricing.rollup(
        lookup_join(cells, memberships, ["store_name"], "inner"), key
    )
    return _left_join_all(key, groups, store_counts, indices).fillna(
        0, subset=["stores"]
    )
