"""Queries that fit a model to the sales table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillscope.models import demand, elasticity, price_levels, sections, segments
from tillscope.queries import dataset
from tillscope.queries.health import health_by_store

FORECAST_START_DATE = date(2024, 6, 1)


def store_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's overall price level, controlling for its product mix."""
    return price_levels.estimate_store_price_levels(dataset.sales(spark, data_dir))


def store_health_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into four segments by type of data quality issue, so fixes can target a segment."""
    return segments.cluster_stores_by_health(health_by_store(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's price elasticity of demand, using price relative to RRP."""
    return elasticity.estimate_price_elasticity(dataset.sales(spark, data_dir))


def daily_units_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted daily units from June 2024 onwards, training on earlier months."""
    return demand.forecast_daily_units(
        dataset.sales(spark, data_dir), FORECAST_START_DATE
    )


def section_from_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a section for items without one, and for a holdout set of item codes ending in 0 or 1."""
    is_holdout = col("item_code").rlike(r"[01]\z")
    return sections.propose_sections(dataset.sales(spark, data_dir), is_holdout)


def modelled_promo_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each promotion's incremental units and revenue against a modelled baseline."""
    return demand.estimate_promo_uplift(dataset.sales(spark, data_dir))
