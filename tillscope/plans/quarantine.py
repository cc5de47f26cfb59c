"""Validation job: split sales lines into accepted and quarantined tables, with reconciliation totals."""

from pyspark.sql import DataFrame

from tillscope import filesystem
from tillscope.functions.numbers import sum_or_zero
from tillscope.operators.frames import aggregate, with_columns
from tillscope.operators.health import FLAG_COLUMNS, flag_lines
from tillscope.plans.saving import Tables
from tillscope.settings import EXTREME_PRICE_FACTOR
from tillscope.sources.tables import parquet_path, save_table
from tillscope.workspace import checkpoint

ACCEPTED = "accepted"
QUARANTINE = "quarantine"
RECONCILIATION_TABLE = "quarantine_account"


def quarantine_bad_lines(
    sales: DataFrame,
    output_dir: str,
    extreme_price_factor: float = EXTREME_PRICE_FACTOR,
) -> Tables:
    """Save valid and flagged lines separately, along with a reconciliation of their totals.

    The two tables are the `destination=accepted` and `destination=quarantine` partitions of
    `lines.parquet`, so one pass writes both and a rerun overwrites both together. The reconciliation
    table has one row per combination of flags and is computed from the written output.
    """
    spark = sales.sparkSession
    path = parquet_path(output_dir, "lines")
    flagged = flag_lines(sales, extreme_price_factor)
    routed = with_columns(
        flagged,
        destination=f"if({' OR '.join(FLAG_COLUMNS)}, '{QUARANTINE}', '{ACCEPTED}')",
    )
    routed.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", "destination"
    )
    for name in (ACCEPTED, QUARANTINE):
        partition_dir = filesystem.join(path, f"destination={name}")
        if not filesystem.exists(spark, partition_dir):
            flagged.limit(0).write.parquet(partition_dir)

    written = spark.read.schema(routed.schema).parquet(path)
    reconciliation = aggregate(
        written,
        [*FLAG_COLUMNS, "destination"],
        n_lines="count(*)",
        units=sum_or_zero("quantity"),
        sales_value=sum_or_zero("total_sales"),
    )
    return {
        ACCEPTED: written.filter(written["destination"] == ACCEPTED).select(
            *sales.columns
        ),
        QUARANTINE: written.filter(written["destination"] == QUARANTINE).drop(
            "destination"
        ),
        RECONCILIATION_TABLE: save_table(
            checkpoint(reconciliation), output_dir, RECONCILIATION_TABLE
        ),
    }
