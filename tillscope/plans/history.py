"""Incrementally merge deliveries into the stored sales history and its derived uplift table."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from tillscope import filesystem
from tillscope.functions.numbers import (
    split_exact_parts,
    exact_schema,
    combine_exact_parts,
)
from tillscope.operators.deliveries import get_latest_lines
from tillscope.operators.frames import with_columns, filter_not_null, alias_columns
from tillscope.operators.joins import KeySet
from tillscope.operators.normalize import coerce_types, with_unit_price
from tillscope.operators.promotions import UPLIFT_EXPR, daily_sales, filter_dated_pairs
from tillscope.schema import (
    COUNT,
    STORE_ITEM_KEY,
    STANDARD_COLUMNS,
    STORE_DAY_KEY,
    TEXT,
    delivery_schema,
    build_schema,
)
from tillscope.settings import DISCOUNT_THRESHOLD
from tillscope.sources.change_log import RunningTotalsChangeLog
from tillscope.sources.stored import StoredTable, partition_by_period, pin_settings
from tillscope.workspace import checkpoint, temporary_checkpoints

_PAIR_TOTALS_SCHEMA = build_schema(
    build_schema(
        **dict.fromkeys(STORE_ITEM_KEY, TEXT),
        baseline_days_count=COUNT,
        promo_days_count=COUNT,
    ),
    exact_schema("baseline", "promo"),
)


class SalesHistory:
    """Merge-on-read sales history, stored as two Parquet tables in one directory.

    `settled` is the base table, partitioned by month. `recent` is partitioned by week and holds the
    store-days delivered since the last `compact`, each overriding the same store-day in `settled`.
    Restated days are few but spread over many months, so this layout avoids rewriting those months
    and keeps the cost of a batch roughly proportional to its size.
    """

    def __init__(
        self,
        spark: SparkSession,
        history_dir: str,
        columns: Sequence[str] = STANDARD_COLUMNS,
    ) -> None:
        pin_settings(
            spark, filesystem.join(history_dir, "history.json"), columns=columns
        )
        self._schema = delivery_schema(columns)
        settled_path = filesystem.join(history_dir, "settled")
        recent_path = filesystem.join(history_dir, "recent")
        self._settled = StoredTable(
            spark, settled_path, self._schema, partition_by_period("month")
        )
        self._recent = StoredTable(
            spark, recent_path, self._schema, partition_by_period("week")
        )

    def start_from(self, lines: DataFrame) -> None:
        """Initialise the history with the lines that predate all deliveries, unless it already exists."""
        if not self._settled.is_created():
            initial_lines = coerce_types(lines.select(*STANDARD_COLUMNS)).to(
                self._schema
            )
            self._settled.create(initial_lines, shuffle=False)

    def read(self) -> DataFrame:
        """Return all current lines. The delivery columns are null for lines that predate the feed."""
        recent = self._recent.read()
        if not self._recent.partitions():
            return self._settled.read()
        recent_keys = KeySet.of(recent, STORE_DAY_KEY)
        affected_partitions = self._settled.partitions_of(recent_keys.keys)
        unaffected_lines = self._settled.read(
            set(self._settled.partitions()) - set(affected_partitions)
        )
        retained_lines = recent_keys.drop_from(self._settled.read(affected_partitions))
        return unaffected_lines.unionByName(retained_lines).unionByName(recent)

    def apply(self, deliveries: DataFrame, uplift: "UpliftTable | None" = None) -> None:
        """Upsert a batch by store-day, skipping store-days that already have a newer version.

        The uplift delta is staged first, while the replaced lines are still readable, and is committed
        together with the history update.
        """
        with temporary_checkpoints(deliveries.sparkSession, "batch"):
            batch = coerce_types(deliveries).select(*self._schema.names)
            batch_keys = KeySet.of(batch, STORE_DAY_KEY)
            if not (partitions := self._recent.partitions_of(batch_keys.keys)):
                return
            existing = self._lines_of(batch_keys)
            latest = checkpoint(
                get_latest_lines(
                    filter_not_null(existing, ["delivery_id"]).unionByName(batch)
                )
            )
            commit_marker = uplift and uplift.prepare(latest, existing)
            self._recent.update(
                partitions,
                lambda df: batch_keys.drop_from(df).unionByName(latest),
                commit_marker,
            )

    def _lines_of(self, store_days: KeySet) -> DataFrame:
        """Return the current lines for the given store-days."""
        recent = self._recent.matching(store_days)
        unmatched_keys = KeySet.of(
            store_days.keys.subtract(recent.select(*STORE_DAY_KEY)), STORE_DAY_KEY
        )
        return self._settled.matching(unmatched_keys).union(recent)

    def compact(self) -> None:
        """Merge `recent` into `settled`, then truncate `recent`."""
        recent = self._recent.read()
        with temporary_checkpoints(recent.sparkSession, "compaction"):
            self._settled.replace_keys(KeySet.of(recent, STORE_DAY_KEY), recent)
        self._recent.update(self._recent.partitions(), lambda df: df.limit(0))


class UpliftTable:
    """Incremental `compute_promo_uplift`, stored as baseline and promo day counts and units per store-item pair.

    These totals are additive, so an update needs only the incoming lines and the lines they replace.
    """

    def __init__(
        self,
        spark: SparkSession,
        history_dir: str,
        discount_threshold: float = DISCOUNT_THRESHOLD,
    ) -> None:
        pin_settings(
            spark,
            filesystem.join(history_dir, "uplift.json"),
            discount_threshold=discount_threshold,
        )
        self._table = RunningTotalsChangeLog(
            spark,
            filesystem.join(history_dir, "uplift"),
            _PAIR_TOTALS_SCHEMA,
            STORE_ITEM_KEY,
        )
        self._discount_threshold = discount_threshold

    def start_from(self, history: SalesHistory) -> None:
        """Backfill the table from the full history, unless it is already initialised."""
        if not self._table.versions():
            with temporary_checkpoints(self._table.spark, "first-uplift"):
                daily_totals = self._days(history.read(), in_place=True)
                self._table.write(
                    self._table.difference(daily_totals, daily_totals.limit(0)), 0
                )

    @staticmethod
    def is_kept(spark: SparkSession, history_dir: str) -> bool:
        """Return whether an earlier run enabled the uplift table."""
        return filesystem.exists(spark, filesystem.join(history_dir, "uplift.json"))

    def read(self) -> DataFrame:
        """Return one uplift row per store-item pair that has dated lines."""
        means = {
            f"{period}_units": f"coalesce(try_divide({combine_exact_parts(period)}, {period}_days_count), 0)"
            for period in ("baseline", "promo")
        }
        return filter_dated_pairs(
            with_columns(
                with_columns(self._table.read(), **means), promo_uplift_pct=UPLIFT_EXPR
            )
        )

    def prepare(self, new_lines: DataFrame, old_lines: DataFrame) -> str:
        """Stage the delta between the old and new lines of the updated store-days, and return its commit marker."""
        delta = self._table.difference(self._days(new_lines), self._days(old_lines))
        return self._table.prepare(delta, self._table.versions()[-1] + 1)

    def _days(self, lines: DataFrame, in_place: bool = False) -> DataFrame:
        counts = {
            "baseline_days_count": "int(NOT promo)",
            "promo_days_count": "int(promo)",
        }
        units = split_exact_parts(
            baseline="if(promo, 0, units)", promo="if(promo, units, 0)"
        )
        daily_totals = daily_sales(
            with_unit_price(lines), self._discount_threshold, in_place
        )
        return daily_totals.select(*STORE_ITEM_KEY, *alias_columns(counts | units))


def split_into_batches(deliveries: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a feed into at most `num_batches` batches of similar size, in arrival order."""
    if num_batches <= 1:
        return [deliveries]
    delivery_id = col("delivery_id")
    fractions = [i / num_batches for i in range(1, num_batches)]
    bounds = (
        deliveries.agg(percentile_approx(delivery_id, fractions, 100)).first()[0] or []
    )
    predicates = [
        lit(False),
        *(delivery_id <= bound for bound in sorted(set(bounds))),
        lit(True),
    ]
    return [
        deliveries.filter(~up_to_lower & up_to_upper)
        for up_to_lower, up_to_upper in pairwise(predicates)
    ]


def merge_deliveries(
    deliveries: DataFrame,
    history_dir: str,
    first_lines: DataFrame | None = None,
    batches: int = 1,
    keep_uplift: bool = False,
    discount_threshold: float = DISCOUNT_THRESHOLD,
    columns: Sequence[str] = STANDARD_COLUMNS,
) -> tuple[SalesHistory, UpliftTable | None]:
    """Merge a delivery feed into the history in `history_dir`. Safe to rerun after an interruption.

    Args:
        first_lines: Lines used to initialise the history; ignored after the first run.
        batches: Number of batches to split the feed into. Each is committed separately.
        keep_uplift: Whether to create an uplift table. An existing one is always updated.
        columns: Standard columns to store in the history. Must be the same in every run.
    """
    spark = deliveries.sparkSession
    history = SalesHistory(spark, history_dir, columns)
    uplift = None
    history.start_from(deliveries.limit(0) if first_lines is None else first_lines)
    if keep_uplift or UpliftTable.is_kept(spark, history_dir):
        uplift = UpliftTable(spark, history_dir, discount_threshold)
        uplift.start_from(history)
    for batch in split_into_batches(deliveries, batches):
        history.apply(batch, uplift)
    return history, uplift
