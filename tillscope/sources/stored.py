"""Partitioned Parquet tables that are updated in place, a few partitions at a time.

Tables are plain folders that any tool can read. Each table supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tillscope import filesystem
from tillscope.operators.frames import create_literal_df
from tillscope.operators.joins import KeySet
from tillscope.workspace import scratch_folder

# The folder name that Spark gives to a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Maximum concurrent partition writers per task. Beyond this, Spark falls back to sorting the remaining rows.
_MAX_OPEN_FILES = 64
_MAX_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"

# Target rows per task when reading a clustered copy. Tables up to this size are not worth clustering.
_ROWS_PER_TASK = 4_000_000
# Stay below the writer limit, because Spark falls back to sorting as soon as it is reached.
_MAX_BUCKETS = _MAX_OPEN_FILES - 1


@dataclass(frozen=True)
class Partitioning:
    """A partition spec: the partition column's name, the SQL expression for its value, and its source column."""

    name: str
    value: str
    source: str


def partition_by_period(period: str, date: str = "date_of_sale") -> Partitioning:
    """Partition by the first day of each 'week' or 'month'. Rows with a null date get their own partition."""
    return Partitioning(period, f"trunc({date}, '{period}')", date)


def pin_settings(spark: SparkSession, path: str, **settings: object) -> None:
    """Persist the settings that stored tables are built with, and raise if a later run uses different ones."""
    requested_json = json.dumps(settings, sort_keys=True)
    pinned_json = filesystem.read_text_file(spark, path)
    if not pinned_json:
        filesystem.write_text_file(spark, path, requested_json)
    elif json.loads(pinned_json) != json.loads(requested_json):
        raise ValueError(
            f"{path} holds {pinned_json}; use a new folder for {requested_json}"
        )


@contextmanager
def _concurrent_output_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent writers so partitioned writes skip the sort, unless a limit is already set."""
    if spark.conf.get(_MAX_OPEN_FILES_KEY, None) is not None:
        yield
        return
    spark.conf.set(_MAX_OPEN_FILES_KEY, _MAX_OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.unset(_MAX_OPEN_FILES_KEY)


@contextmanager
def clustered(rows: DataFrame, key: str) -> Iterator[DataFrame]:
    """Yield the rows clustered so that each `key` is read by one or a few tasks. Valid only inside the context.

    An aggregate that groups by the key then shuffles about one row per group, instead of one per group and task.
    The rows are hash-bucketed into a temporary Parquet copy, which takes a fraction of the bytes of a shuffle.
    Each bucket gets tasks in proportion to its size, so a skewed key is still spread across tasks.
    """
    spark, n_rows = rows.sparkSession, rows.count()
    if n_rows <= _ROWS_PER_TASK:
        yield rows
        return
    n_tasks = max(spark.sparkContext.defaultParallelism, ceil(n_rows / _ROWS_PER_TASK))
    bucketed_df = rows.withColumn(
        "bucket", pmod(xxhash64(key), lit(min(n_tasks, _MAX_BUCKETS)))
    )
    with scratch_folder(spark, "clustered") as folder:
        with _concurrent_output_writers(spark):
            bucketed_df.write.partitionBy("bucket").parquet(folder, compression="zstd")
        staged_df = spark.read.schema(bucketed_df.schema).parquet(folder)
        bucket_sizes = dict(staged_df.groupBy("bucket").count().collect())
        task_counts = {
            bucket: max(1, round(n_tasks * size / n_rows))
            for bucket, size in sorted(bucket_sizes.items())
        }
        # Spark would run the union as one task if every input had a single partition.
        largest_bucket = max(task_counts, key=bucket_sizes.get)
        task_counts[largest_bucket] = max(2, task_counts[largest_bucket])
        bucket_dfs = (
            staged_df.filter(col("bucket") == bucket).coalesce(n)
            for bucket, n in task_counts.items()
        )
        yield reduce(DataFrame.union, bucket_dfs).drop("bucket")


class StoredTable:
    """A partitioned table with crash-safe updates.

    Spark overwrites a partition by deleting it and then moving the new one in, so a crash in between
    would lose rows. An update is therefore staged next to the table first, and marked as pending
    until it has been committed. Opening a table completes any pending update.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partitioning: Partitioning,
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = schema
        self._partitioning = partitioning
        self._pending_note = f"{self.path}.pending"
        if pending_json := filesystem.read_text_file(spark, self._pending_note):
            self._copy_in(**json.loads(pending_json))

    def partitions(self) -> list[str]:
        """List the table's existing partition values."""
        prefix = f"{self._partitioning.name}="
        names = filesystem.list_dir(self.spark, self.path)
        return sorted(
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partition values of `rows`. The result is bounded by the number of calendar periods."""
        partition_expr = (
            f"coalesce(string({self._partitioning.value}), '{_NULL_PARTITION}')"
        )
        [[partitions]] = rows.selectExpr(f"collect_set({partition_expr})").collect()
        return sorted(partitions)

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the others."""
        existing = self.partitions()
        selected = (
            existing if partitions is None else sorted(set(existing) & set(partitions))
        )
        if not selected:
            return create_literal_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*map(self._folder, selected))

    def matching(self, key_set: KeySet) -> DataFrame:
        """Return the rows matching the given keys, pruning partitions and Parquet pages by date."""
        source_column = col(self._partitioning.source)
        [[dates]] = key_set.keys.agg(collect_set(source_column)).collect()
        stored_df = self.read(self.partitions_of(key_set.keys))
        return key_set.pick_from(
            stored_df.filter(source_column.isin(dates) | source_column.isNull())
        )

    def is_created(self) -> bool:
        """Return whether `create` has completed."""
        return filesystem.exists(self.spark, filesystem.join(self.path, "_CREATED"))

    def create(self, rows: DataFrame, shuffle: bool = True) -> None:
        """Write the table's initial data. Rows already grouped by partition need no `shuffle`."""
        self._write(rows, "static", shuffle)
        filesystem.write_text_file(
            self.spark, filesystem.join(self.path, "_CREATED"), ""
        )

    def overwrite_partitions(self, rows: DataFrame, shuffle: bool = True) -> None:
        """Overwrite the partitions present in `rows`. Not crash-safe, so use it only for data that can be recomputed."""
        self._write(rows, "dynamic", shuffle)

    def append_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Append rows in a per-batch subfolder of each partition. Retrying the batch overwrites that subfolder."""
        self._write(rows, "dynamic", shuffle=False, batch=str(batch_id))

    def update(
        self,
        partitions: Sequence[str],
        change: Callable[[DataFrame], DataFrame],
        note: str | None = None,
    ) -> None:
        """Overwrite the given partitions with `change(existing_rows)`, whose output must stay within them.

        A failed job is simply rerun, so `change` must be idempotent. If `note` is given, an empty marker file is
        written at that path if and only if the update commits, which keeps another table in sync with this one.
        """
        if not partitions:
            return
        updated_df = change(self.read(partitions)).select(*self.schema.names)
        existing_partitions = sorted(set(self.partitions()) & set(partitions))
        if not existing_partitions and not note:
            self.overwrite_partitions(updated_df)
            return
        staging_path = f"{self.path}.staged-{uuid.uuid4().hex}"
        updated_df.write.parquet(staging_path)
        pending_update = {
            "staged": staging_path,
            "partitions": existing_partitions,
            "note": note,
        }
        filesystem.write_text_file(
            self.spark, self._pending_note, json.dumps(pending_update)
        )
        self._copy_in(**pending_update)
        fs, hadoop_path = filesystem.resolve(self.spark, staging_path)
        fs.delete(hadoop_path, True)

    def replace_keys(self, key_set: KeySet, rows: DataFrame) -> None:
        """Upsert by deleting the rows that match the given keys and inserting `rows`."""
        self.update(
            self.partitions_of(key_set.keys),
            lambda stored_df: key_set.drop_from(stored_df).unionByName(rows),
        )

    def _copy_in(
        self, staged: str, partitions: Sequence[str], note: str | None
    ) -> None:
        staged_df = self.spark.read.schema(self.schema).parquet(staged)
        self.overwrite_partitions(staged_df)
        for empty_partition in set(partitions) - set(self.partitions_of(staged_df)):
            staged_df.limit(0).write.mode("overwrite").parquet(
                self._folder(empty_partition)
            )
        if note:
            filesystem.write_text_file(self.spark, note, "")
        filesystem.write_text_file(self.spark, self._pending_note, "")

    def _folder(self, partition: str) -> str:
        return filesystem.join(self.path, f"{self._partitioning.name}={partition}")

    def _write(
        self, rows: DataFrame, mode: str, shuffle: bool, **subpartitions: str
    ) -> None:
        partition_column = self._partitioning.name
        partition_exprs = {partition_column: self._partitioning.value, **subpartitions}
        dtypes = {field.name: field.dataType.simpleString() for field in self.schema}
        cast_exprs = {
            column: f"CAST({column} AS {dtype})" for column, dtype in dtypes.items()
        }
        output_df = rows.selectExpr(
            *(
                f"{sql} AS {column}"
                for column, sql in (cast_exprs | partition_exprs).items()
            )
        )
        if shuffle:
            # Rebalancing coalesces small partitions into one file and splits large ones across tasks.
            output_df = output_df.hint("rebalance", partition_column)
            if self._partitioning.source in cast_exprs:
                output_df = output_df.sortWithinPartitions(
                    *partition_exprs, self._partitioning.source
                )
        writer = output_df.write.mode("overwrite").option(
            "partitionOverwriteMode", mode
        )
        # An input split decompresses to many times its size, so sorting it would spill every row to disk.
        with (
            nullcontext()
            if shuffle
            else _concurrent_output_writers(output_df.sparkSession)
        ):
            writer.partitionBy(*partition_exprs).parquet(self.path)
