"""Durable intermediate results, kept in the shared folder named by `spark.checkpoint.dir`.

A result that is used twice, or that must not change when a task is retried, is written there, so
that losing an executor never loses it.
"""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from itertools import count
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from tillscope import filesystem
from tillscope.concurrency import run_concurrently

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_setup_lock = threading.Lock()
_save_temporarily: ContextVar[Callable[[DataFrame], DataFrame] | None] = ContextVar(
    "save", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
    with _setup_lock:
        current_dir = sc.getCheckpointDir()
        if current_dir is None or (
            configured_dir
            and urlparse(configured_dir).path.strip("./") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir or _create_local_folder(sc.master))
    return configured_dir or sc.getCheckpointDir()


def _create_local_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="tillscope-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return filesystem.join(get_shared_folder(spark), f"{label}-{uuid.uuid4().hex}")


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a unique scratch directory for a job's intermediate tables and delete it on exit."""
    scratch_dir = make_unique_path(spark, label)
    try:
        yield scratch_dir
    finally:
        fs, path = filesystem.resolve(spark, scratch_dir)
        fs.delete(path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly materialize `rows` and return a DataFrame backed by durable storage."""
    if stage_fn := _save_temporarily.get():
        return stage_fn(rows)
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_all(*dfs: DataFrame) -> list[DataFrame]:
    """Checkpoint independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(checkpoint, df) for df in dfs]
    )


def stage_as_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Materialize `rows` as Parquet at `path` and read it back, so later scans benefit from column pruning."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def pass_tables(
    spark: SparkSession, label: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that stages each iteration's DataFrame as Parquet, and delete the files on exit.

    Spark checkpoints are unsuitable here: they inherit the plan's size estimate, which every self-join squares.
    """
    iteration_ids = count()
    with scratch_folder(spark, label) as scratch_dir:
        yield lambda rows: stage_as_parquet(
            rows, filesystem.join(scratch_dir, f"pass-{next(iteration_ids)}")
        )


@contextmanager
def temporary_checkpoints(spark: SparkSession, label: str) -> Iterator[None]:
    """Delete this context's checkpoints on exit so that they do not accumulate in a long-running job."""
    with pass_tables(spark, label) as stage_fn:
        token = _save_temporarily.set(stage_fn)
        try:
            yield
        finally:
            _save_temporarily.reset(token)
