"""Ingest store export files, which vary in format, headers and types and may be corrupt.

Each file is represented as a row (`source`, `file_id`, `file_name`, `format`, `content`), whether it comes from
a landing folder or an archive table, so Spark distributes files across the cluster like any other data. A file
that Spark's scan cannot load because of its size or name is represented instead as one or more splits that
tasks open by path. Both representations use the same decoder.
"""

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillscope import filesystem
from tillscope.functions.lines import any_null
from tillscope.functions.parsing import null_if_token
from tillscope.operators.dates import resolve_dates
from tillscope.operators.frames import aggregate, with_columns, filter_not_null
from tillscope.operators.normalize import match_headers, normalize_sales
from tillscope.schema import SALES_COLUMNS, STANDARD_COLUMNS
from tillscope.sources import pieces
from tillscope.sources.decoding import HeaderMatcher, decode_files
from tillscope.sources.formats import infer_format_from_name
from tillscope.workspace import checkpoint

FILE_KEY = ("source", "file_id")
FILE_METADATA_COLUMNS = (*FILE_KEY, "file_name", "format")

# Decoding is far more expensive than scanning, so give each task fewer input bytes than a scan would.
_BYTES_PER_TASK = 8 << 20

_STATUS_EXPR = (
    "if(format IS NULL, 'unsupported', if(reason IS NULL, 'loaded', 'unreadable'))"
)


def scan_folders(spark: SparkSession, *folders: str) -> DataFrame:
    """Recursively scan the given paths or globs for all files, regardless of name or size.

    Files with multiple splits are fully validated first, so that their loads are also all-or-nothing.
    """
    folders = list(map(str, folders))
    listing = dict(
        entry
        for folder in folders
        for entry in filesystem.list_files_recursive(spark, folder).items()
    )
    return build_file_manifest(
        spark, folders, listing, infer_format_from_name("file_name"), check_pieces=True
    )


def build_file_manifest(
    spark: SparkSession,
    folders: Sequence[str],
    listing: filesystem.FileListing,
    file_format: Column,
    check_pieces: bool,
) -> DataFrame:
    """Build a manifest of files and splits from a `listing` of `folders`. `file_id` is a hash of the path."""

    def add_file_metadata(df: DataFrame) -> DataFrame:
        source_expr = "regexp_replace(path, '/[^/]*$', '')"
        name_expr = "substring_index(path, '/', -1)"
        return with_columns(
            df, source=source_expr, file_id="xxhash64(path)", file_name=name_expr
        ).withColumn("format", file_format)

    lengths = [length for _, length in listing.values()]
    listing_df = spark.createDataFrame(
        pa.table({"path": list(listing), "length": lengths}), "path string, length long"
    )
    scan_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(folders))
    )
    small_files_df = scan_df.filter(col("length") <= pieces.PIECE_BYTES).select(
        "path", "content"
    )

    n_tasks = _estimate_num_tasks(
        spark, sum(length for length in lengths if length > pieces.PIECE_BYTES)
    )
    splits_df = checkpoint(
        pieces.cut(
            add_file_metadata(listing_df.join(small_files_df, "path", "left_anti")),
            n_tasks,
        )
    )
    if check_pieces:
        splits_df = _reject_files_with_corrupt_splits(splits_df, n_tasks)
    return add_file_metadata(small_files_df).unionByName(
        splits_df.repartition(n_tasks, "path", "start"), allowMissingColumns=True
    )


def _reject_files_with_corrupt_splits(splits_df: DataFrame, n_tasks: int) -> DataFrame:
    """For each file with a corrupt split, keep only the first split and set its rejection reason."""
    multi_split_df = splits_df.filter("stop - start < length").repartition(
        n_tasks, "path", "start"
    )
    failures_df = filter_not_null(
        decode_files(
            multi_split_df, ["path", "start"], match_headers, with_lines=False
        ),
        ["reason"],
    )
    flagged_df = splits_df.join(
        aggregate(failures_df, ["path"], damage="min_by(reason, start)"), "path", "left"
    )
    filtered_df = with_columns(
        flagged_df.filter("damage IS NULL OR start = 0"),
        reason="coalesce(reason, damage)",
    )
    return checkpoint(filtered_df.drop("damage"))


def scan_archive_table(archive_df: DataFrame, source: str) -> DataFrame:
    """Build a file manifest from an archive table with `file_id`, `file_name` and string or binary `content`."""
    files_df = archive_df.select(
        lit(source).alias("source"), "file_id", "file_name", "content"
    )
    return with_columns(
        files_df,
        format=infer_format_from_name("file_name"),
        content="coalesce(binary(content), X'')",
    )


def decode(
    manifests: Iterable[DataFrame],
    header_matcher: HeaderMatcher = match_headers,
    with_lines: bool = True,
) -> DataFrame:
    """Decode the files in one or more manifests into records with the 13 standard columns as strings.

    Each record also has the file metadata, `is_header` and `reason`. Every file has one header record, which
    holds either the source header mapped to each column or the reason the file was rejected. The remaining
    records are sales lines, where `date_was_typed` flags dates that the file did not store as strings.
    """
    files_df = _repartition_and_union(list(manifests))
    records_df = decode_files(
        files_df, [*FILE_METADATA_COLUMNS, "start"], header_matcher, with_lines
    )
    single_header_df = records_df.filter(
        "NOT is_header OR reason IS NOT NULL OR coalesce(start, 0) = 0"
    ).drop("start")
    uses_null_tokens = "format != 'parquet'"
    return single_header_df.withColumns(
        {name: null_if_token(name, uses_null_tokens) for name in STANDARD_COLUMNS}
    )


def _repartition_and_union(manifests: list[DataFrame]) -> DataFrame:
    """Union the manifests, repartitioning archive tables with few input files. Folder scans are already distributed."""
    spark = manifests[0].sparkSession
    distributed_dfs = []
    underpartitioned_dfs = []
    underpartitioned_bytes = 0
    for files_df in manifests:
        if "start" in files_df.columns:
            distributed_dfs.append(files_df)
        elif (
            len(input_paths := files_df.inputFiles())
            >= spark.sparkContext.defaultParallelism
        ):
            distributed_dfs.append(with_columns(files_df, start="0L"))
        else:
            underpartitioned_dfs.append(with_columns(files_df, start="0L"))
            underpartitioned_bytes += sum(
                filesystem.get_size_bytes(spark, unquote(path)) for path in input_paths
            )
    if underpartitioned_dfs:
        distributed_dfs.append(
            reduce(DataFrame.unionByName, underpartitioned_dfs).repartition(
                _estimate_num_tasks(spark, underpartitioned_bytes), *FILE_KEY
            )
        )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        distributed_dfs,
    )


def _estimate_num_tasks(spark: SparkSession, n_bytes: int) -> int:
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(n_bytes / _BYTES_PER_TASK)
    )


def cast_records(records_df: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Cast decoded records and add the unit price. If given, `date_formats` are used to parse each file's dates."""
    if date_formats:
        raw_dates_df = with_columns(
            checkpoint(records_df),
            written="if(is_header OR date_was_typed, NULL, date_of_sale)",
        )
        resolved_df = resolve_dates(raw_dates_df, "written", date_formats, FILE_KEY)
        date_expr = "if(date_was_typed, date_of_sale, string(reading))"
        records_df = with_columns(resolved_df, date_of_sale=date_expr).select(
            *records_df.columns
        )
    return normalize_sales(records_df)


def build_date_parsing_report(
    records_df: DataFrame, date_formats: Sequence[str]
) -> DataFrame:
    """Report the line count, parsed date and ambiguity of each distinct date string in each file."""
    raw_dates_df = filter_not_null(
        records_df.filter("NOT is_header AND NOT date_was_typed"), ["date_of_sale"]
    )
    counts_df = aggregate(
        raw_dates_df,
        [*FILE_KEY, col("date_of_sale").alias("raw_value")],
        n_lines="count(*)",
    )
    resolved_df = resolve_dates(
        checkpoint(counts_df), "raw_value", date_formats, FILE_KEY, "n_lines"
    )
    return resolved_df.withColumnRenamed("reading", "date_of_sale")


def get_header_mapping(records_df: DataFrame) -> DataFrame:
    """Return the source header for each loaded file and standard column, or null if the column is missing."""
    headers_df = records_df.filter("is_header AND reason IS NULL")
    return headers_df.unpivot(
        ["source", "file_id"], list(STANDARD_COLUMNS), "column_name", "header"
    )


def select_sales_lines(typed_df: DataFrame) -> DataFrame:
    """Select the sales lines, each with its `file_id`, from the output of `cast_records`."""
    return typed_df.filter("NOT is_header").select("file_id", *SALES_COLUMNS)


def refused_files(records_df: DataFrame) -> DataFrame:
    """Return the rejected files with their status and rejection reason."""
    return filter_not_null(records_df.filter("is_header"), ["reason"]).selectExpr(
        *FILE_METADATA_COLUMNS, f"{_STATUS_EXPR} AS status", "reason"
    )


def build_file_report(typed_df: DataFrame) -> DataFrame:
    """Return one row per file with its load status, line count and number of lines with missing values."""
    return aggregate(
        with_columns(typed_df, status=_STATUS_EXPR, incomplete=any_null(SALES_COLUMNS)),
        [*FILE_METADATA_COLUMNS, "status"],
        n_lines="count_if(NOT is_header)",
        n_incomplete="count_if(NOT is_header AND incomplete)",
    )
