"""Data health queries."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import health, list_prices, reports, sampling
from tillscope.operators.deliveries import get_latest_lines
from tillscope.operators.normalize import normalize_sales
from tillscope.plans import quarantine
from tillscope.queries import dataset
from tillscope.schema import STANDARD_COLUMNS, STORE_DAY_KEY
from tillscope.workspace import checkpoint, make_unique_path


def line_issue_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sales line with its five issue flags."""
    return health.flag_lines(dataset.sales(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (store, date, item) keys, distinguishing exact duplicates from separate sales."""
    return health.duplicate_keys(dataset.sales(spark, data_dir))


def daily_issue_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute issue rates per store and trading day to show when data quality degraded."""
    return health.issue_rates(dataset.sales(spark, data_dir), STORE_DAY_KEY)


def rrp_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure recommended retail price (RRP) variation to find items that lower a store's consistency score."""
    return health.rrp_stability(dataset.sales(spark, data_dir))


def rrp_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each item's effective-dated RRP history, with counts of lines that have a stale RRP."""
    return list_prices.build_rrp_history(dataset.sales(spark, data_dir))


def health_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data health scores per store."""
    return health.compute_health(dataset.sales(spark, data_dir), ["store_name"])


def health_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data health scores per supplier."""
    return health.compute_health(dataset.sales(spark, data_dir), ["supplier"])


def health_by_store_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data health scores per store-supplier pair to show which of the two causes an issue."""
    return health.compute_health(
        dataset.sales(spark, data_dir), ["store_name", "supplier"]
    )


def monthly_store_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data health scores per store and month."""
    return health.compute_monthly_store_health(dataset.sales(spark, data_dir))


def delivered_store_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute store health from the latest delivered lines, before they are merged into the history."""
    lines = get_latest_lines(dataset.table(spark, data_dir, "pos_deliveries"))
    return health.compute_health(
        normalize_sales(checkpoint(lines.select(*STANDARD_COLUMNS))), ["store_name"]
    )


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save valid and flagged lines separately, and return a reconciliation of their units and sales value."""
    output_dir = make_unique_path(spark, "quarantine")
    return quarantine.quarantine_bad_lines(dataset.sales(spark, data_dir), output_dir)[
        quarantine.RECONCILIATION_TABLE
    ]


def issue_line_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample five random lines per store and issue type."""
    return sampling.sample_issue_lines(line_issue_flags(spark, data_dir))


def worst_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty stores with the lowest data health scores."""
    return reports.get_worst_stores(health_by_store(spark, data_dir))


def supplier_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all suppliers by data health score, lowest first."""
    return reports.rank_suppliers(health_by_supplier(spark, data_dir))


def unreliable_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stores by data health score, lowest first, and flag those with unreliable data."""
    return reports.unreliable_stores(health_by_store(spark, data_dir))


def critical_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten lowest-scoring stores with critical data quality issues."""
    return reports.get_critical_stores(health_by_store(spark, data_dir))


def median_health_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median data health score across stores."""
    return reports.median_health_score(health_by_store(spark, data_dir))


def unreliable_store_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stores with unreliable data."""
    return reports.count_unreliable_stores(health_by_store(spark, data_dir))


def health_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the issue rates and the health score across stores."""
    return reports.compute_health_correlation(health_by_store(spark, data_dir))
