"""Queries that load, cast and save sales lines."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import normalize
from tillscope.plans import ingest
from tillscope.queries import dataset
from tillscope.schema import SALES_SCHEMA
from tillscope.sources import exports, sales, tables
from tillscope.workspace import make_unique_path

DATE_FORMATS = ("y-m-d", "m/d/y", "d/m/y", "y/m/d", "d mon y")


def load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales file into the standard schema, with the realised unit price of each line."""
    return sales.load_sales(spark, dataset.path(data_dir, "pos_lines"))


def _load_exports(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return ingest.load_exports(
        dataset.load_export_files(spark, data_dir, name), make_unique_path(spark, name)
    )


def load_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all CSV exports, parsing each with its own header. Rejected files are reported."""
    return _load_exports(spark, data_dir, "csv_exports")


def load_xlsx_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first sheet of every XLSX export. Rejected files are reported."""
    return _load_exports(spark, data_dir, "xlsx_exports")


def load_parquet_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all Parquet exports, normalising column names and types. Rejected files are reported."""
    return _load_exports(spark, data_dir, "parquet_exports")


def export_header_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's mapping from source headers to standard columns, including missing columns."""
    return exports.get_header_mapping(
        exports.decode(dataset.load_export_files(spark, data_dir), with_lines=False)
    )


def resolve_export_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each export's dates parse as day-first or month-first, and which remain ambiguous."""
    return exports.build_date_parsing_report(
        exports.decode(dataset.load_export_files(spark, data_dir)), DATE_FORMATS
    )


def ingest_export_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all exports into one sales table and return the ingestion status of each file."""
    files_df = dataset.load_export_files(spark, data_dir)
    return ingest.ingest_exports(spark, files_df, make_unique_path(spark, "ingest"))[
        ingest.FILE_REPORT_TABLE
    ]


def coerce_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the numeric and date columns of the staged text lines; invalid values become null."""
    return normalize.normalize_sales(dataset.table(spark, data_dir, "pos_text_lines"))


def coercion_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw values that fail type coercion, so the source POS systems can be fixed."""
    return normalize.coercion_rejects(dataset.table(spark, data_dir, "pos_text_lines"))


def save_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the sales table as CSV and Parquet, then read the CSV back and return it."""
    output_dir = make_unique_path(spark, "saved-sales")
    tables.save_table(dataset.sales(spark, data_dir), output_dir, "sales", parquet=True)
    return tables.read_table(spark, output_dir, "sales", SALES_SCHEMA)
