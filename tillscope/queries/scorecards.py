"""Queries that combine data health, promotions and pricing."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import scorecards
from tillscope.queries import dataset


def store_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data health, promotion metrics and the focal supplier's price index for each store."""
    return scorecards.store_scorecard(dataset.sales(spark, data_dir), dataset.SETTINGS)


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store coverage, data health, promotion share and price index for each supplier."""
    return scorecards.supplier_scorecard(
        dataset.sales(spark, data_dir), dataset.SETTINGS
    )


def focal_promos_vs_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How widely and how successfully the focal supplier and its peers promote, per section."""
    return scorecards.focal_promos_vs_peers(
        dataset.sales(spark, data_dir), dataset.SETTINGS
    )


def reliable_store_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the chain-wide price index with and without stores that have unreliable data."""
    return scorecards.compute_price_index_by_reliability(
        dataset.sales(spark, data_dir), dataset.SETTINGS
    )
