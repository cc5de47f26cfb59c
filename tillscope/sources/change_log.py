"""Keyed merge-on-read tables where each batch writes only its own rows, regardless of key distribution.

A table consists of a base snapshot and versioned deltas, which are merged on read. When the deltas grow as
large as the base, or too numerous, they are compacted into a new base. Bases alternate between two directories,
so the active one is never overwritten and a crash at any point leaves the table consistent.
"""

import math
import re
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from tillscope import filesystem
from tillscope.operators.frames import aggregate, create_literal_df, sum_exprs
from tillscope.operators.joins import KeySet
from tillscope.schema import COUNT, build_schema

_FEWEST_TO_COMPACT = 8
_MOST_CHANGES = 100


class ChangeLog(ABC):
    """A table with one row per `key`. Requires a single writer and increasing version numbers."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str]
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self.key = list(key)
        self.values = [name for name in schema.names if name not in key]
        self._stored_schema = build_schema(schema, version=COUNT)

    @abstractmethod
    def _fold(self, rows: DataFrame) -> DataFrame:
        """Merge rows from multiple versions into the current state of each key."""

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order, starting from the base."""
        return self._marked(self._slots()[0], "base|change")

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the current table, or its state `before` the latest version so that a batch can be retried."""
        return self._read(before, None)

    def matching(self, key_set: KeySet, before: float = math.inf) -> DataFrame:
        """Like `read`, but filtered to the given keys or key prefixes. Sorted files keep small lookups cheap."""
        return self._read(before, key_set)

    def write(self, rows: DataFrame, version: int) -> None:
        """Write and commit a delta, overwriting any earlier attempt at the same version."""
        filesystem.write_text_file(self.spark, self.prepare(rows, version), "")

    def prepare(self, rows: DataFrame, version: int) -> str:
        """Stage a delta without committing it, and return the path of the empty marker file that commits it."""
        self._compact_if_due(version)
        active_dir = self._slots()[0]
        self._sorted(rows.hint("rebalance"), version).write.mode("overwrite").parquet(
            self._part(active_dir, version)
        )
        return filesystem.join(active_dir, f"_change-{version}")

    def _compact_if_due(self, before: int) -> None:
        versions = [version for version in self.versions() if version < before]
        if len(versions) <= _FEWEST_TO_COMPACT:
            return
        base_bytes, *delta_bytes = (
            filesystem.get_size_bytes(self.spark, path) for path in self._parts(before)
        )
        if sum(delta_bytes) >= base_bytes or len(delta_bytes) >= _MOST_CHANGES:
            standby_dir = self._slots()[1]
            rows = self.read(before)
            base_df = self._sorted(
                rows.repartitionByRange(*self.key) if self.key else rows, versions[-1]
            )
            writer = base_df.withColumn("part", col("version")).write.option(
                "partitionOverwriteMode", "static"
            )
            writer.parquet(standby_dir, "overwrite", "part")
            filesystem.write_text_file(
                self.spark, filesystem.join(standby_dir, f"_base-{versions[-1]}"), ""
            )

    def _sorted(self, rows: DataFrame, version: int) -> DataFrame:
        versioned_df = rows.withColumn("version", lit(version)).to(self._stored_schema)
        return (
            versioned_df.sortWithinPartitions(*self.key) if self.key else versioned_df
        )

    def _read(self, before: float, key_set: KeySet | None) -> DataFrame:
        paths = self._parts(before)
        if not paths:
            return create_literal_df(self.spark, self.schema)
        rows = (
            self.spark.read.schema(self._stored_schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )
        if key_set is not None:
            rows = key_set.pick_from(rows.filter(key_set.scan_filter))
        return (self._fold(rows) if len(paths) > 1 else rows).select(*self.schema.names)

    def _parts(self, before: float) -> list[str]:
        """Return the partition directories of the committed versions. An empty base has none."""
        active_dir = self._slots()[0]
        paths = (
            self._part(active_dir, version)
            for version in self.versions()
            if version < before
        )
        return [path for path in paths if filesystem.exists(self.spark, path)]

    def _slots(self) -> list[str]:
        """Return the active directory (the one with the latest base), followed by the standby directory."""
        slot_dirs = (filesystem.join(self.path, name) for name in ("a", "b"))
        return sorted(
            slot_dirs, key=lambda slot_dir: self._marked(slot_dir, "base"), reverse=True
        )

    def _marked(self, slot_dir: str, type_pattern: str) -> list[int]:
        matches = (
            re.fullmatch(rf"_(?:{type_pattern})-(\d+)", name)
            for name in filesystem.list_dir(self.spark, slot_dir)
        )
        return sorted(int(match[1]) for match in matches if match)

    @staticmethod
    def _part(slot_dir: str, version: int) -> str:
        return filesystem.join(slot_dir, f"part={version}")


class UpsertChangeLog(ChangeLog):
    """A change log whose deltas hold rows to upsert. Reads return the latest row for each key."""

    def _fold(self, rows: DataFrame) -> DataFrame:
        return aggregate(
            rows, self.key, last=max_by(struct(*self.values), "version")
        ).select(*self.key, "last.*")


class RunningTotalsChangeLog(ChangeLog):
    """A change log whose deltas hold increments to each key's totals. Keys with all-zero totals are deleted."""

    def difference(self, added_df: DataFrame, removed_df: DataFrame) -> DataFrame:
        """Compute the net delta of replacing `removed_df` with `added_df`."""
        negated_df = removed_df.withColumns(
            {name: -col(name) for name in self.values if name in removed_df.columns}
        )
        return self._fold(added_df.unionByName(negated_df, allowMissingColumns=True))

    def _fold(self, rows: DataFrame) -> DataFrame:
        totals_df = aggregate(rows, self.key, **sum_exprs(self.values))
        return totals_df.filter(" OR ".join(f"{name} != 0" for name in self.values))
