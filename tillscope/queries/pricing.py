"""Queries on the focal supplier's prices against its peers'."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.functions.lines import is_focal
from tillscope.operators import pricing, reports
from tillscope.queries import dataset
from tillscope.schema import STORE_SECTION_KEY


def _flag_focal_supplier(suppliers_df: DataFrame) -> DataFrame:
    key_columns = [*STORE_SECTION_KEY, "supplier"]
    measure_columns = suppliers_df.drop(*key_columns).columns
    return suppliers_df.select(
        *key_columns,
        is_focal(dataset.FOCAL_PATTERN).alias("is_focal"),
        *measure_columns
    )


def supplier_cell_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's mean price and net units per store and section, with an `is_focal` flag."""
    return _flag_focal_supplier(
        pricing.aggregate_supplier_prices(dataset.sales(spark, data_dir))
    )


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The focal supplier's price against its peers' in every store and section."""
    return pricing.price_index(dataset.sales(spark, data_dir), dataset.FOCAL_PATTERN)


def price_index_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The focal supplier's price position as one chain-wide index."""
    return pricing.rollup(price_index(spark, data_dir))


def indexed_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stores available in the price index view."""
    return reports.indexed_stores(price_index(spark, data_dir))


def store_price_index(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Rank sections by ascending price index, chain-wide and per store, optionally filtered to one store."""
    return reports.store_price_index(price_index(spark, data_dir), store)


def store_mean_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores by their mean price index."""
    return reports.rank_stores_by_mean_index(price_index(spark, data_dir))


def price_index_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five stores where the focal supplier is cheapest against peers, and the five dearest."""
    return reports.get_price_index_extremes(price_index(spark, data_dir))


def every_supplier_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price index of every supplier relative to all of its peers."""
    return _flag_focal_supplier(
        pricing.compute_price_index_by_supplier(dataset.sales(spark, data_dir))
    )


def weekly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the chain-wide price index per week."""
    return pricing.weekly_price_index(
        dataset.sales(spark, data_dir), dataset.FOCAL_PATTERN
    )


def section_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the like-for-like price index per section, over stores with both focal and peer sales."""
    return pricing.section_price_index(price_index(spark, data_dir))
