"""File stream reader and base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillscope import filesystem
from tillscope.sources.stored import Partitioning, StoredTable, pin_settings
from tillscope.workspace import temporary_checkpoints


def read_file_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_batch: int = 1000
) -> DataFrame:
    """Stream rows from existing and new Parquet files in a folder. `path` may also be a single file."""
    path = str(path)
    if filesystem.is_file(spark, path):
        # The file source accepts only folders and globs, so turn the file path into a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_batch)
        .parquet(path)
    )


class StreamJob(ABC):
    """A streaming job that maintains its tables and streaming checkpoint in one folder.

    After a restart Spark replays the unfinished micro-batch with the same batch ID, so every `apply`
    must be idempotent, even if the previous attempt only partially completed.
    """

    def __init__(self, spark: SparkSession, folder: str, **settings: object) -> None:
        self.spark = spark
        self.folder = str(folder)
        pin_settings(
            spark,
            filesystem.join(folder, "stream.json"),
            job=type(self).__name__,
            **settings,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. New and updated output rows are passed to `apply`."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch. Its temporary checkpoints are removed afterwards."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '5 minutes'. Without one, process available input and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self._path("progress"))
            .trigger(**trigger)
            .foreachBatch(self._apply_and_tidy)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all input that has not been processed yet, and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def _apply_and_tidy(self, batch: DataFrame, batch_id: int) -> None:
        with temporary_checkpoints(self.spark, "batch"):
            self.apply(batch, batch_id)

    def _path(self, name: str) -> str:
        return filesystem.join(self.folder, name)

    def _table(
        self, name: str, schema: StructType, partitioning: Partitioning
    ) -> StoredTable:
        return StoredTable(self.spark, self._path(name), schema, partitioning)
