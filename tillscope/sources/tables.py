"""Save named tables in a folder, and read them back.

A table `name` is stored as the folder `name.csv`, and optionally also `name.parquet`, each containing part files.
"""

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if
from pyspark.sql.types import StructType

from tillscope import filesystem
from tillscope.operators.frames import Expression, create_literal_df, alias_columns
from tillscope.workspace import stage_as_parquet

logger = logging.getLogger(__name__)

# Follow RFC 4180 for compatibility: quotes are doubled, backslashes are literal, whitespace is preserved.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    "emptyValue": "",
    # Fields may contain line breaks, so each part file is read back by a single task.
    "maxRecordsPerFile": 1_000_000,
    # Readers rely on the `_SUCCESS` marker to distinguish a complete table from a partial write.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
}


def csv_path(folder: str, name: str) -> str:
    return filesystem.join(folder, f"{name}.csv")


def parquet_path(folder: str, name: str) -> str:
    return filesystem.join(folder, f"{name}.parquet")


def observe_counts(
    rows: DataFrame, /, **conditions: Expression
) -> tuple[DataFrame, Callable[[], dict[str, int]]]:
    """Return the observed DataFrame and a function that gets the row count per condition after it is written."""
    observation = Observation()
    count_exprs = (
        count_if(condition).alias(name)
        for name, condition in zip(conditions, alias_columns(conditions))
    )
    return rows.observe(observation, *count_exprs), lambda: observation.get


def save_table(
    rows: DataFrame, folder: str, name: str, parquet: bool = False
) -> DataFrame:
    """Write a table, overwriting any existing one of that name, log its row count, and return its rows.

    With `parquet`, the rows are materialized once as a Parquet copy, which feeds both the CSV and the
    returned DataFrame. A copy left by an earlier run is refreshed too, so the two stay in sync. Unlike
    Parquet, CSV cannot distinguish empty strings from nulls.
    """
    start_time = time.monotonic()
    if parquet or filesystem.exists(rows.sparkSession, parquet_path(folder, name)):
        rows = stage_as_parquet(rows, parquet_path(folder, name))
    observed_df, get_counts = observe_counts(rows, rows="true")
    observed_df.write.mode("overwrite").options(**_CSV_DIALECT, **_WRITE_OPTIONS).csv(
        csv_path(folder, name)
    )
    elapsed_seconds = time.monotonic() - start_time
    logger.info(
        "Saved %s rows as %s in %.1f s",
        f"{get_counts()['rows']:,}",
        csv_path(folder, name),
        elapsed_seconds,
    )
    return rows


def is_saved(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the folder contains a fully written CSV table of that name."""
    return filesystem.is_complete(spark, csv_path(folder, name))


def read_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: StructType,
    required: bool = True,
) -> DataFrame:
    """Read a CSV table with the given schema. Return an empty DataFrame if it is missing and not `required`.

    Raises:
        FileNotFoundError: If a required table is missing or only partially written.
    """
    if is_saved(spark, folder, name):
        reader = spark.read.schema(schema).options(
            multiLine=True, mode="FAILFAST", **_CSV_DIALECT
        )
        return reader.csv(csv_path(folder, name))
    if required:
        raise FileNotFoundError(f"{csv_path(folder, name)} has not been saved")
    return create_literal_df(spark, schema)
