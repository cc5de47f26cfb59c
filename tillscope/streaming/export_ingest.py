"""Append each incoming export to the sales table exactly once."""

import time
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillscope import filesystem
from tillscope.schema import COUNT, SALES_SCHEMA, TEXT, build_schema
from tillscope.sources import exports
from tillscope.sources.stored import Partitioning
from tillscope.streaming.base import StreamJob, read_file_stream
from tillscope.workspace import checkpoint

_LINES_SCHEMA = build_schema(build_schema(file_id=COUNT), SALES_SCHEMA)
_REJECTED_FILES_SCHEMA = build_schema(
    source=TEXT, file_id=COUNT, file_name=TEXT, format=TEXT, status=TEXT, reason=TEXT
)
_NEW_FILES_SCHEMA = build_schema(path=TEXT)
_BATCH_PARTITIONING = Partitioning("batch", "batch_id", "batch_id")


class ExportIngest(StreamJob):
    """Maintains the `sales` and `refused_files` tables from a stream of export files.

    Both tables are partitioned by batch ID, so a replayed batch overwrites its own partition.
    """

    def __init__(
        self, spark: SparkSession, folder: str, date_spellings: Sequence[str] = ()
    ) -> None:
        super().__init__(spark, folder, date_spellings=date_spellings)
        self._date_spellings = date_spellings
        self._sales = self._table("sales", _LINES_SCHEMA, _BATCH_PARTITIONING)
        self._refused = self._table(
            "refused_files", _REJECTED_FILES_SCHEMA, _BATCH_PARTITIONING
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch_id_column = lit(batch_id)
        records_df = checkpoint(
            exports.cast_records(exports.decode([batch]), self._date_spellings)
        )
        self._sales.overwrite_partitions(
            exports.select_sales_lines(records_df).withColumn(
                "batch_id", batch_id_column
            ),
            shuffle=False,
        )
        self._refused.overwrite_partitions(
            exports.refused_files(records_df).withColumn("batch_id", batch_id_column)
        )

    def result(self) -> DataFrame:
        return self._sales.read()

    def refused_files(self) -> DataFrame:
        """Return the files that were rejected as corrupt or in an unsupported format."""
        return self._refused.read()


class DropFolderIngest(ExportIngest):
    """Watches a drop folder. Each file must be fully written before it is moved there, and must have a new name.

    Spark's file source ignores empty files and names that start with a dot or an underscore, so the
    job lists the folder itself, appends new paths to the `arrivals` table, and streams that table.
    """

    def arrivals(
        self, drop_folder: str, max_files_per_batch: int = 10_000
    ) -> DataFrame:
        """Register new files in the drop folder and return a stream of all registered paths."""
        table_path = self._path("arrivals")
        paths = pa.array(
            filesystem.list_files_recursive(self.spark, str(drop_folder)).keys(),
            pa.string(),
        )
        new_files_df = self.spark.createDataFrame(pa.table({"path": paths}))
        if table_exists := filesystem.exists(self.spark, table_path):
            new_files_df = new_files_df.join(
                self.spark.read.schema(_NEW_FILES_SCHEMA).parquet(table_path),
                "path",
                "left_anti",
            )
        if not (table_exists and new_files_df.isEmpty()):
            new_files_df.hint("rebalance").write.option(
                "maxRecordsPerFile", max_files_per_batch
            ).parquet(table_path, "append")
        return read_file_stream(
            self.spark, table_path, _NEW_FILES_SCHEMA, max_files_per_batch=1
        )

    def watch(self, drop_folder: str, interval: str | None = None) -> DataFrame:
        """Ingest new files, polling at an interval such as '5 minutes'. Without one, run once and return the result."""
        poll_seconds = (
            interval
            and self.spark.sql(f"SELECT INTERVAL '{interval}'")
            .first()[0]
            .total_seconds()
        )
        while True:
            sales_df = self.catch_up(self.arrivals(drop_folder))
            if not interval:
                return sales_df
            time.sleep(poll_seconds)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Safe to collect: a batch is one part file of `arrivals`, so it has at most `max_files_per_batch` paths.
        if paths := [filesystem.escape_glob(path) for [path] in batch.collect()]:
            super().apply(exports.scan_folders(self.spark, *paths), batch_id)
