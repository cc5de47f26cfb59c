"""Repair job: impute missing values in a sales table and report the number filled per column."""

import logging

from pyspark.sql import SparkSession
from pyspark.sql.functions import array_contains

from tillscope import filesystem
from tillscope.operators.frames import with_columns, create_literal_df
from tillscope.operators.repair import REPAIRABLE_COLUMNS, repair_lines
from tillscope.plans.saving import Tables, opened_sales
from tillscope.schema import COUNT, TEXT, build_schema
from tillscope.settings import Settings
from tillscope.sources.tables import observe_counts, parquet_path, save_table
from tillscope.workspace import stage_as_parquet

logger = logging.getLogger(__name__)

REPAIRED_SALES_TABLE = "repaired_sales"
REPAIR_REPORT_TABLE = "repair_report"


def run(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    settings: Settings = Settings(),
) -> Tables:
    """Save `repaired_sales.parquet`, which the other jobs can load, and the repairs made in each column.

    Raises:
        ValueError: If the output would replace the input.
    """
    target_path = parquet_path(output_dir, REPAIRED_SALES_TABLE)
    if filesystem.is_within(spark, str(input_path), target_path):
        raise ValueError(
            f"Repairing {input_path} into {output_dir} would replace it; choose another folder"
        )
    is_repaired = {
        name: array_contains("repaired", name) for name in REPAIRABLE_COLUMNS
    }
    with opened_sales(spark, input_path, settings.date_spellings) as sales:
        lines, counts = observe_counts(repair_lines(sales), **is_repaired)
        repaired_sales = stage_as_parquet(
            with_columns(lines, n_repaired="bigint(size(repaired))").drop("repaired"),
            target_path,
        )
    logger.info(
        "Repaired %s", ", ".join(f"{n:,} in {name}" for name, n in counts().items())
    )
    report = create_literal_df(
        spark, build_schema(column_name=TEXT, n_repaired=COUNT), counts().items()
    )
    return {
        REPAIRED_SALES_TABLE: repaired_sales,
        REPAIR_REPORT_TABLE: save_table(report, output_dir, REPAIR_REPORT_TABLE),
    }
