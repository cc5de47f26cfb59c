"""Ingestion jobs for raw store exports. Each file is decoded and written once, or reported as rejected."""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillscope import filesystem
from tillscope.concurrency import run_concurrently
from tillscope.operators.frames import with_columns
from tillscope.plans import analytics
from tillscope.plans.saving import Tables
from tillscope.settings import Settings
from tillscope.sources import exports
from tillscope.sources.tables import observe_counts, csv_path, save_table
from tillscope.workspace import checkpoint, scratch_folder

logger = logging.getLogger(__name__)

SALES_TABLE = "sales"
FILE_REPORT_TABLE = "file_report"
REJECTED_FILES_TABLE = "refused_files"

_LINES = "sales.parquet"
_HEADERS = "headers.parquet"


def sales_path(output_dir: str) -> str:
    """Return the path of the ingested sales table, whose lines also include source file metadata."""
    return filesystem.join(output_dir, "records", f"table={_LINES}")


def _write_records(
    file_sets: Iterable[DataFrame], output_dir: str, date_formats: Sequence[str]
) -> DataFrame:
    """Write lines and headers in one pass, as two partitions, and return both."""
    records, counts = observe_counts(
        exports.cast_records(exports.decode(file_sets), date_formats),
        lines="NOT is_header",
    )
    spark = records.sparkSession
    path = filesystem.join(output_dir, "records")
    routed = with_columns(
        records, table=f"if(is_header, '{_HEADERS}', '{_LINES}')"
    ).drop("is_header", "date_was_typed")
    routed.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", "table"
    )
    if not counts()["lines"]:
        routed.drop("table").limit(0).write.parquet(sales_path(output_dir))
    logger.info("Loaded %s lines", f"{counts()['lines']:,}")
    return with_columns(
        spark.read.schema(routed.schema).parquet(path),
        is_header=f"table = '{_HEADERS}'",
    )


def _save_file_list(files: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Save a file list, rebalanced into few partitions, and return a checkpoint independent of the source records."""
    return save_table(checkpoint(files.hint("rebalance")), output_dir, name)


def _report_rejected_files(records: DataFrame, output_dir: str) -> DataFrame:
    rejected_files = _save_file_list(
        exports.refused_files(records), output_dir, REJECTED_FILES_TABLE
    )
    if not rejected_files.isEmpty():
        logger.warning(
            "Some files were not loaded; see %s",
            csv_path(output_dir, REJECTED_FILES_TABLE),
        )
    return rejected_files


def load_exports(
    file_sets: Iterable[DataFrame], work_dir: str, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Load sales lines from the export files, each with its `file_id`.

    The lines are staged in `work_dir` and read from there. The list of rejected files is also saved there.
    """
    records = _write_records(file_sets, work_dir, date_formats)
    _report_rejected_files(records, work_dir)
    return exports.select_sales_lines(records)


def ingest_exports(
    spark: SparkSession,
    file_sets: Iterable[DataFrame],
    output_dir: str,
    date_formats: Sequence[str] = (),
) -> Tables:
    """Save all lines as one Parquet table at `sales_path`, plus a per-file report and a list of rejected files."""
    records = _write_records(file_sets, output_dir, date_formats)
    report_tasks = {
        FILE_REPORT_TABLE: lambda: _save_file_list(
            exports.build_file_report(records), output_dir, FILE_REPORT_TABLE
        ),
        REJECTED_FILES_TABLE: lambda: _report_rejected_files(records, output_dir),
    }
    reports = dict(zip(report_tasks, run_concurrently(spark, report_tasks.values())))
    return {SALES_TABLE: exports.select_sales_lines(records).drop("file_id"), **reports}


def analyse_exports(
    spark: SparkSession,
    file_sets: Iterable[DataFrame],
    output_dir: str,
    settings: Settings,
    stages: Sequence[str] = analytics.ALL_STAGES,
) -> Tables:
    """Analyse all export files as one sales table, and save the results and the list of rejected files."""
    analytics.validate_run_config(settings, stages)
    with scratch_folder(spark, "records") as staging_dir:
        records = _write_records(file_sets, staging_dir, settings.date_spellings)
        sales = exports.select_sales_lines(records).drop("file_id")
        tables, rejected_files = run_concurrently(
            spark,
            [
                lambda: analytics.analyse(sales, output_dir, settings, stages),
                lambda: _report_rejected_files(records, output_dir),
            ],
        )
        return {**tables, REJECTED_FILES_TABLE: rejected_files}
