"""Inject failures mid-write to test how a rerun recovers from partial state."""

import shutil
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from tillscope.sources.change_log import ChangeLog
from tillscope.sources.stored import StoredTable


@contextmanager
def stop_while_replacing(table_name: str) -> Iterator[None]:
    """Inject a failure into writes to the given table and assert that the block raises it.

    A partition overwrite fails after deleting the old partitions but before writing the new ones.
    A change log write fails after preparing the change but before committing it.
    """
    original_overwrite = StoredTable.overwrite_partitions
    original_prepare = ChangeLog.prepare

    def delete_then_fail(table, df, shuffle=True):
        table_dir = Path(table.path)
        if table_dir.name != table_name:
            return original_overwrite(table, df, shuffle)
        for partition in table.partitions_of(df):
            for partition_dir in table_dir.glob(f"*={partition}"):
                shutil.rmtree(partition_dir)
        raise InterruptedError("stopped by the test")

    def prepare_then_fail(table, df, version):
        commit_metadata = original_prepare(table, df, version)
        if Path(table.path).name != table_name:
            return commit_metadata
        raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(StoredTable, "overwrite_partitions", delete_then_fail)
        patch.setattr(ChangeLog, "prepare", prepare_then_fail)
        yield
