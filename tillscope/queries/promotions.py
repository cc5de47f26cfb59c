"""Queries that detect and measure promotions."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import cannibalisation, promotions, reports
from tillscope.queries import dataset
from tillscope.schema import ITEM_ATTRIBUTES, STORE_ITEM_KEY


def line_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each sales line with its discount depth and with line-level and store-item promotion flags."""
    return promotions.tag_lines(dataset.sales(spark, data_dir))


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily units, prices and promotion status per store and item."""
    return promotions.daily_sales(dataset.sales(spark, data_dir))


def promo_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count promotion days per store-item pair and flag the pairs that qualify as promoted."""
    return promotions.promo_days(dataset.sales(spark, data_dir))


def on_promo_pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the promoted store-item pairs across the chain."""
    return promotions.count_on_promo_pairs(dataset.sales(spark, data_dir))


def promo_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sales uplift of promotion days over non-promotion days per store and item."""
    return promotions.compute_promo_uplift(dataset.sales(spark, data_dir))


def baseline_promo_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's baseline and promotion prices."""
    return promotions.compute_baseline_and_promo_prices(dataset.sales(spark, data_dir))


def promo_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of stores selling each item that promoted it."""
    return promotions.compute_promo_coverage(dataset.sales(spark, data_dir))


def price_stats_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's prices, discount depth and units for promoting and non-promoting stores."""
    return promotions.compute_price_stats_by_status(dataset.sales(spark, data_dir))


def item_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall price, RRP, discount depth and total units per item."""
    return promotions.compute_item_price_stats(dataset.sales(spark, data_dir))


def item_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive item attributes from the sales lines, exposing items with conflicting values."""
    return promotions.item_attributes(dataset.sales(spark, data_dir))


def promo_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise uplift, coverage, discount depth and prices per store, item and attribute variant."""
    return promotions.promo_summary(dataset.sales(spark, data_dir))


def promo_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the promotions detected for each combination of discount threshold and minimum days."""
    return promotions.sweep_thresholds(dataset.sales(spark, data_dir))


def promo_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each promotion began and ended in each store, and what it sold."""
    return promotions.promo_episodes(dataset.sales(spark, data_dir))


def promo_cannibalisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the focal supplier's promotions take sales from its peers' items, or from its own."""
    return cannibalisation.promo_cannibalisation(
        dataset.sales(spark, data_dir), dataset.FOCAL_PATTERN
    )


def promo_zero_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analyst view of the promotion summary, with null measures filled with zero."""
    measure_columns = (
        reports.UPLIFT_COLUMN,
        reports.COVERAGE_COLUMN,
        reports.DISCOUNT_DEPTH_COLUMN,
        *promotions.ITEM_DAY_PRICES,
    )
    return reports.fill_null_measures(promo_summary(spark, data_dir)).select(
        *STORE_ITEM_KEY, *ITEM_ATTRIBUTES, *measure_columns
    )


def _load_pairs_and_variants(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    sales_df = dataset.sales(spark, data_dir)
    return promotions.build_pair_summary(sales_df), promotions.get_item_variants(
        sales_df
    )


def promo_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 promotions, ranked by uplift and then by coverage."""
    pairs_df, variants_df = _load_pairs_and_variants(spark, data_dir)
    return reports.promo_leaderboard(pairs_df, variants=variants_df)


def top_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 promotions by uplift with baseline and promotion prices, treating nulls as zero."""
    pairs_df, variants_df = _load_pairs_and_variants(spark, data_dir)
    return reports.top_uplift(
        reports.fill_null_measures(pairs_df), variants=variants_df
    )


def top_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 summary rows by promotion coverage, treating nulls as zero."""
    pairs_df, variants_df = _load_pairs_and_variants(spark, data_dir)
    return reports.top_coverage(
        reports.fill_null_measures(pairs_df), variants=variants_df
    )


def depth_vs_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for plotting discount depth against uplift."""
    return reports.depth_vs_uplift(promo_summary(spark, data_dir))


def high_roi_promos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 promotions with high uplift from a small discount."""
    pairs_df, variants_df = _load_pairs_and_variants(spark, data_dir)
    return reports.get_high_roi_promos(pairs_df, variants=variants_df)


def over_discounted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most heavily discounted promotions with little or no uplift."""
    pairs_df, variants_df = _load_pairs_and_variants(spark, data_dir)
    return reports.get_over_discounted_promos(pairs_df, variants=variants_df)
