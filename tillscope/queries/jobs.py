"""Queries that run a job end to end in a new output directory and return its main result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillscope.plans import analytics, audit, ingest, profile, repair, reporting
from tillscope.plans.saving import Tables
from tillscope.queries import dataset
from tillscope.sources import results
from tillscope.workspace import make_unique_path


def _run_stages(spark: SparkSession, data_dir: str, *stages: str) -> tuple[Tables, str]:
    results_dir = make_unique_path(spark, "results")
    sales_path = dataset.path(data_dir, "pos_lines")
    return (
        analytics.run(spark, sales_path, results_dir, dataset.SETTINGS, stages),
        results_dir,
    )


def data_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the store and supplier health tables and return their union, labelled by `level`."""
    tables, _ = _run_stages(spark, data_dir, "data-quality")

    def label_health_table(level: str, table_name: str, key_column: str) -> DataFrame:
        return (
            tables[table_name]
            .withColumnRenamed(key_column, "name")
            .select(lit(level).alias("level"), "*")
        )

    store_health_df = label_health_table("store", results.STORE_HEALTH, "store_name")
    return store_health_df.unionByName(
        label_health_table("supplier", results.SUPPLIER_HEALTH, "supplier")
    )


def promos_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and measure promotions, save the summary, and return it."""
    tables, _ = _run_stages(spark, data_dir, "promos")
    return tables[results.PROMO_SUMMARY]


def pricing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the price index and its rollup, and return the index."""
    tables, _ = _run_stages(spark, data_dir, "pricing")
    return tables[results.PRICE_INDEX]


def run_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save all five result tables and return their control totals."""
    _, results_dir = _run_stages(spark, data_dir, *analytics.ALL_STAGES)
    return results.compute_control_totals(spark, results_dir)


def run_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save all five result tables and report the line count and sales value excluded from each."""
    return audit.run(
        spark,
        dataset.path(data_dir, "pos_lines"),
        make_unique_path(spark, "results"),
        dataset.SETTINGS,
    )


def repair_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing item codes, attributes and RRPs from other lines, then save and return the result."""
    return repair.run(
        spark, dataset.path(data_dir, "pos_lines"), make_unique_path(spark, "repair")
    )[repair.REPAIRED_SALES_TABLE]


def run_all_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five result tables from all raw exports and return their control totals."""
    results_dir = make_unique_path(spark, "results")
    ingest.analyse_exports(
        spark, dataset.load_export_files(spark, data_dir), results_dir, dataset.SETTINGS
    )
    return results.compute_control_totals(spark, results_dir)


def read_saved_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the pricing stage and list which result tables are present or missing."""
    _, results_dir = _run_stages(spark, data_dir, "pricing")
    return results.list_result_tables(spark, results_dir)


def profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the full profile of the sales table and return its column summary."""
    sales_path = dataset.path(data_dir, "pos_lines")
    return profile.run(spark, sales_path, make_unique_path(spark, "profile"))[
        "profile_columns"
    ]


def dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the result tables and dashboard views, and return the headline metrics."""
    _, results_dir = _run_stages(spark, data_dir, *analytics.ALL_STAGES)
    return reporting.build_dashboard(
        spark, results_dir, make_unique_path(spark, "dashboard")
    )["headline_figures"]


def analyst_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the result tables and analyst report, and return the high-ROI and over-discounted promotions."""
    _, results_dir = _run_stages(spark, data_dir, *analytics.ALL_STAGES)
    return reporting.build_analyst_report(
        spark, results_dir, make_unique_path(spark, "report")
    )["findings"]
