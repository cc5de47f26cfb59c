"""Queries that build tables incrementally from batch deliveries or streams and return the final state."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.plans import history
from tillscope.queries import dataset
from tillscope.schema import STANDARD_COLUMNS
from tillscope.sources.exports import scan_archive_table
from tillscope.streaming.daily_sales import DailySales
from tillscope.streaming.export_ingest import ExportIngest
from tillscope.streaming.issue_rates import IssueRates
from tillscope.streaming.price_index import PriceIndex
from tillscope.streaming.promo_status import PromoStatus
from tillscope.streaming.store_health import StoreHealth
from tillscope.workspace import make_unique_path


def merge_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all deliveries into the sales history table in three batches and return the table."""
    history_table, _ = history.merge_deliveries(
        dataset.table(spark, data_dir, "pos_deliveries"),
        make_unique_path(spark, "history"),
        first_lines=dataset.table(spark, data_dir, "pos_lines"),
        batches=3,
    )
    return history_table.read().select(*STANDARD_COLUMNS, "delivery_id")


def refresh_promo_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uplift table after refreshing the store-item pairs affected by three delivery batches."""
    _, uplift_table = history.merge_deliveries(
        dataset.table(spark, data_dir, "pos_deliveries"),
        make_unique_path(spark, "history"),
        first_lines=dataset.table(spark, data_dir, "pos_lines"),
        batches=3,
        keep_uplift=True,
    )
    return uplift_table.read()


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all CSV exports, appending each exactly once, and return the sales table."""
    files_df = scan_archive_table(
        dataset.read_stream(spark, data_dir, "csv_exports"), "csv_exports"
    )
    return ExportIngest(spark, make_unique_path(spark, "export-ingest")).catch_up(
        files_df
    )


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all deliveries, including replays and corrections, and return the daily sales."""
    job = DailySales(spark, make_unique_path(spark, "daily-sales"))
    return job.catch_up(dataset.read_stream(spark, data_dir, "pos_deliveries"))


def stream_issue_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all deliveries and return issue rates per store and sent date, flagging high rates."""
    job = IssueRates(spark, make_unique_path(spark, "issue-rates"))
    return job.catch_up(dataset.read_stream(spark, data_dir, "pos_deliveries"))


def stream_store_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all sales lines and return the health score of each store."""
    job = StoreHealth(spark, make_unique_path(spark, "store-health"))
    return job.catch_up(dataset.read_stream(spark, data_dir, "pos_lines"))


def stream_promo_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all sales lines and return the promoted store-item pairs with their confirmation dates."""
    job = PromoStatus(spark, make_unique_path(spark, "promo-status"))
    return job.catch_up(dataset.read_stream(spark, data_dir, "pos_lines"))


def stream_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all sales lines and return the price index."""
    job = PriceIndex(
        spark, make_unique_path(spark, "price-index"), dataset.FOCAL_PATTERN
    )
    return job.catch_up(dataset.read_stream(spark, data_dir, "pos_lines"))
