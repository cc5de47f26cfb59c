"""Shared I/O helpers for batch jobs: load the input and save output tables concurrently."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillscope.concurrency import run_concurrently
from tillscope.sources.formats import infer_format_from_path
from tillscope.sources.sales import load_sales
from tillscope.sources.tables import save_table
from tillscope.workspace import scratch_folder, stage_as_parquet

logger = logging.getLogger(__name__)

Tables = dict[str, DataFrame]


@contextmanager
def opened_sales(
    spark: SparkSession, input_path: str, date_spellings: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Load the sales table, log its row count, and yield it for repeated scans within the context.

    Parquet is read in place with column pruning. CSV, workbooks and inputs with custom date formats
    are parsed once and staged as a temporary Parquet copy that is valid until the context exits.
    """
    sales = load_sales(spark, input_path, date_spellings)
    with scratch_folder(spark, "sales") as staging_dir:
        if infer_format_from_path(input_path) != "parquet" or date_spellings:
            sales = stage_as_parquet(sales, staging_dir)
        logger.info("Loaded %s lines from %s", f"{sales.count():,}", input_path)
        yield sales


def save_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame | Callable[[], DataFrame]],
    output_dir: str,
    save_parquet: bool = False,
) -> Tables:
    """Save the tables concurrently and return them by name.

    If building a table triggers Spark jobs, pass it as a callable so that those jobs also run concurrently.
    """

    def save(name: str, table: DataFrame | Callable[[], DataFrame]) -> DataFrame:
        return save_table(
            table() if callable(table) else table, output_dir, name, save_parquet
        )

    return dict(
        zip(
            tables,
            run_concurrently(
                spark, [partial(save, *entry) for entry in tables.items()]
            ),
        )
    )
