"""Load one sales table, in any supported format, as the 14 standard columns."""

import re
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    input_file_name,
    isnull,
    lit,
    raise_error,
    when,
)

from tillscope import filesystem
from tillscope.operators.dates import resolve_dates
from tillscope.operators.frames import with_columns
from tillscope.operators.normalize import (
    match_headers,
    match_table_headers,
    select_standard_columns,
    normalize_sales,
)
from tillscope.schema import SALES_COLUMNS, STANDARD_COLUMNS, TEXT
from tillscope.sources import exports
from tillscope.sources.formats import FORMAT_BY_EXTENSION, infer_format_from_path

# Spark treats these paths as internal metadata (e.g. `_SUCCESS`, `_temporary/`), unless they name a partition.
_HIDDEN_FILE = re.compile(r"/(?:\.[^/]*|_[^/=]*)\Z")
_HIDDEN_FOLDER = re.compile(r"/(?:\.[^/]*|_[^/=]*)/")
_PARTITION = re.compile(r"/([^/=]+)=[^/]*(?=/)")
_SCHEMA_MERGE_ERROR = re.compile("COLUMN_ALREADY_EXISTS|CANNOT_MERGE_SCHEMAS")


def load_sales(
    spark: SparkSession, path: str, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Read a file, a glob or a folder of part files, inferring the format from the path's extension.

    No rows are skipped: the read fails with the file name on an unclosed quote, a record with more fields than
    its header, corrupt content, or a header with no recognized columns. Files may be of any size, and headers
    may differ between part files. To report and skip corrupt files instead, see `exports`.

    Args:
        date_formats: Candidate formats for date strings in priority order, such as 'd/m/y' and 'd mon y'. The
            format is inferred per file from its values. By default year-month-day, month/day/year and
            day/month/year are tried on each value.

    Raises:
        ValueError: If the extension is not supported, or all files are empty.
        FileNotFoundError: If the path matches nothing.
    """
    path, file_format = str(path), infer_format_from_path(path)
    part_files = _parts(spark, path, file_format)
    native_df = (
        _try_read_native_parquet(spark, path, part_files)
        if file_format == "parquet"
        else None
    )
    if native_df is None:
        sales_df = exports.cast_records(
            _decode_files_strict(spark, path, part_files, file_format), date_formats
        )
    else:
        sales_df = normalize_sales(
            _resolve_sale_dates(select_standard_columns(native_df), date_formats)
        )
    return sales_df.select(*SALES_COLUMNS)


def _parts(spark: SparkSession, path: str, file_format: str) -> filesystem.FileListing:
    """List the table's non-empty data files. Hidden files are included only if their extension matches the format."""
    part_files = {
        file_path: (relative_path, length)
        for file_path, (relative_path, length) in filesystem.list_files_recursive(
            spark, path
        ).items()
        if length and not _HIDDEN_FOLDER.search(relative_path)
        if not _HIDDEN_FILE.search(file_path)
        or FORMAT_BY_EXTENSION.get(file_path.rpartition(".")[2].lower()) == file_format
    }
    if not part_files:
        raise ValueError(f"Cannot load {path}: it has no header")
    return part_files


def _try_read_native_parquet(
    spark: SparkSession, path: str, part_files: filesystem.FileListing
) -> DataFrame | None:
    """Read with Spark's native Parquet reader, or return None if it cannot cover all files with one column mapping."""
    if any(map(_HIDDEN_FILE.search, part_files)):
        return None
    try:
        df = spark.read.parquet(path)
        if len(part_files) == 1:
            return df
        merged_df = spark.read.parquet(path, mergeSchema=True)
    except (PySparkException, Py4JJavaError) as error:
        if _SCHEMA_MERGE_ERROR.search(str(error)):
            return None
        raise
    matched_indices = match_table_headers(merged_df.columns)
    duplicate_matches = match_headers(
        [
            header
            for i, header in enumerate(merged_df.columns)
            if i not in matched_indices
        ]
    )
    has_uniform_schema = set(merged_df.dtypes) == set(df.dtypes) and set(
        duplicate_matches
    ) == {None}
    return (
        df if has_uniform_schema and len(df.inputFiles()) >= len(part_files) else None
    )


def _resolve_sale_dates(sales_df: DataFrame, date_formats: Sequence[str]) -> DataFrame:
    if not date_formats or sales_df.schema["date_of_sale"].dataType != TEXT:
        return sales_df
    resolved_df = resolve_dates(
        sales_df.withColumn("file", input_file_name()),
        "date_of_sale",
        date_formats,
        ["file"],
    )
    return with_columns(resolved_df, date_of_sale="reading")


def _decode_files_strict(
    spark: SparkSession, path: str, part_files: filesystem.FileListing, file_format: str
) -> DataFrame:
    """Decode the files and fail on a corrupt one, since it was requested explicitly and nothing else reports it."""
    partition_columns = sorted(
        {
            name
            for relative_path, _ in part_files.values()
            for name in _PARTITION.findall(relative_path)
        }
    )
    if set(partition_columns) & set(STANDARD_COLUMNS) or set(
        match_headers(partition_columns)
    ) != {None}:
        raise ValueError(
            f"Cannot load {path}: only Parquet parts with equal headers may be partitioned by a column"
        )
    manifest_df = exports.build_file_manifest(
        spark, [path], part_files, lit(file_format), check_pieces=False
    )
    error_expr = raise_error(format_string("Cannot load %s: %s", "file_name", "reason"))
    records_df = exports.decode([manifest_df], match_table_headers)
    return records_df.filter(
        when(isnull("reason"), ~col("is_header")).otherwise(error_expr)
    )
