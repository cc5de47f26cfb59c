"""Schemas and readers for the tables in a data directory, each stored as `<name>.parquet`.

* `pos_lines`: the sales history, with the 13 standard columns.
* `pos_deliveries`: the subsequent incremental feed, with `delivery_id`, `line_no` and `sent_at`.
* `pos_text_lines`: staged lines whose standard columns are all strings, with a `line_id`.
* `csv_exports`, `xlsx_exports`, `parquet_exports`: archived store exports, one file per row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType

from tillscope import filesystem
from tillscope.operators.normalize import normalize_sales
from tillscope.schema import (
    COUNT,
    DELIVERY_SCHEMA,
    STANDARD_COLUMNS,
    STANDARD_SCHEMA,
    TEXT,
    build_schema,
)
from tillscope.settings import Settings
from tillscope.sources.exports import scan_archive_table
from tillscope.streaming.base import read_file_stream

# The focal supplier trades under several names that all contain this substring.
FOCAL_PATTERN = "zomvaro"
SETTINGS = Settings(focal_pattern=FOCAL_PATTERN)

EXPORT_TABLES = ("csv_exports", "xlsx_exports", "parquet_exports")
TABLE_SCHEMAS = {
    "pos_lines": STANDARD_SCHEMA,
    "pos_deliveries": DELIVERY_SCHEMA,
    "pos_text_lines": build_schema(
        line_id=COUNT, **dict.fromkeys(STANDARD_COLUMNS, TEXT)
    ),
    "csv_exports": build_schema(file_id=COUNT, file_name=TEXT, content=TEXT),
    "xlsx_exports": build_schema(file_id=COUNT, file_name=TEXT, content=BinaryType()),
    "parquet_exports": build_schema(
        file_id=COUNT, file_name=TEXT, content=BinaryType()
    ),
}


def path(data_dir: str, name: str) -> str:
    return filesystem.join(data_dir, f"{name}.parquet")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path(data_dir, name))


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a streaming file source."""
    return read_file_stream(spark, path(data_dir, name), TABLE_SCHEMAS[name])


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales history and normalize it to the 14-column sales schema."""
    return normalize_sales(table(spark, data_dir, "pos_lines"))


def load_export_files(
    spark: SparkSession, data_dir: str, *names: str
) -> list[DataFrame]:
    """Load the archived files from the named export tables, or from all three by default."""
    return [
        scan_archive_table(table(spark, data_dir, name), name)
        for name in names or EXPORT_TABLES
    ]
