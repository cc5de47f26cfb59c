"""Incrementally update each store's health score from a stream of sales lines.

A new line can invalidate earlier results: an existing line with the same key becomes a duplicate, and
a null in its natural key changes the deduplication key for all lines. The job therefore stores

* `lines`: the keys and flags of every line, partitioned by week and batch, for recounting a store-day;
* `day_counts`: the issue counts per store-day, recomputed only for the days affected by a batch;
* `rrp_moments`: the running variance of each store-item pair's recommended retail price (RRP);
* `store_totals`: per-store sums of the previous two tables, updated with each batch's delta;

and derives `store_health` from those totals alone.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillscope import filesystem
from tillscope.concurrency import run_concurrently
from tillscope.functions.lines import any_null, build_issue_flags
from tillscope.functions.numbers import (
    split_exact_parts,
    exact_schema,
    combine_exact_parts,
)
from tillscope.operators import health
from tillscope.operators.frames import (
    aggregate,
    with_columns,
    filter_not_null,
    create_literal_df,
    alias_columns,
)
from tillscope.operators.joins import KeySet
from tillscope.operators.normalize import normalize_sales
from tillscope.schema import (
    COUNT,
    DATE,
    FLAG,
    NUMBER,
    STORE_ITEM_KEY,
    STORE_DAY_KEY,
    TEXT,
    build_schema,
)
from tillscope.settings import EXTREME_PRICE_FACTOR
from tillscope.sources.change_log import UpsertChangeLog, RunningTotalsChangeLog
from tillscope.sources.results import RESULT_SCHEMAS, STORE_HEALTH
from tillscope.sources.stored import partition_by_period
from tillscope.streaming.base import StreamJob
from tillscope.workspace import checkpoint

_STORE_KEY = ["store_name"]
_STORE_DAY_SCHEMA = build_schema(store_name=TEXT, date_of_sale=DATE)
_LINES_SCHEMA = build_schema(
    _STORE_DAY_SCHEMA,
    item_code=TEXT,
    item_barcode=TEXT,
    description=TEXT,
    **dict.fromkeys(health.LINE_FLAG_COLUMNS, FLAG),
)
_COUNTS_SCHEMA = build_schema(
    rows=COUNT, **dict.fromkeys(health.FLAG_COLUMNS, COUNT), days_by_barcode=COUNT
)
_RRP_MOMENTS_SCHEMA = build_schema(
    store_name=TEXT, item_code=TEXT, n=COUNT, mean=NUMBER, squares=NUMBER
)
_STORE_TOTALS_SCHEMA = build_schema(
    build_schema(store_name=TEXT), _COUNTS_SCHEMA, exact_schema("rrp_std"), n_stds=COUNT
)


class StoreHealth(StreamJob):
    """Streaming job that maintains the `store_health` table from sales lines."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        extreme_price_factor: float = EXTREME_PRICE_FACTOR,
    ) -> None:
        super().__init__(spark, folder, extreme_price_factor=extreme_price_factor)
        self._extreme_price_factor = extreme_price_factor
        self._lines = self._table("lines", _LINES_SCHEMA, partition_by_period("week"))
        self._counts = UpsertChangeLog(
            spark,
            self._path("day_counts"),
            build_schema(_STORE_DAY_SCHEMA, _COUNTS_SCHEMA),
            STORE_DAY_KEY,
        )
        self._moments = UpsertChangeLog(
            spark, self._path("rrp_moments"), _RRP_MOMENTS_SCHEMA, STORE_ITEM_KEY
        )
        self._totals = RunningTotalsChangeLog(
            spark, self._path("store_totals"), _STORE_TOTALS_SCHEMA, _STORE_KEY
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        flagged_df = normalize_sales(stream_df).withColumns(
            build_issue_flags(self._extreme_price_factor)
        )
        return flagged_df.select(*_LINES_SCHEMA.names, "rrp")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        count_dfs, stddev_dfs = run_concurrently(
            self.spark,
            [
                lambda: self._recount(batch_df, batch_id),
                lambda: self._add_prices(batch_df, batch_id),
            ],
        )
        updated_df, previous_df = (
            counts_df.unionByName(stddev_df, allowMissingColumns=True)
            for counts_df, stddev_df in zip(count_dfs, stddev_dfs)
        )
        self._totals.write(self._totals.difference(updated_df, previous_df), batch_id)
        store_totals_df = with_columns(
            self._totals.read(),
            avg_rrp_std=f"try_divide({combine_exact_parts('rrp_std')}, n_stds)",
        )
        health.score_groups(store_totals_df, _STORE_KEY).write.mode(
            "overwrite"
        ).parquet(self._path("store_health"))

    def result(self) -> DataFrame:
        schema = RESULT_SCHEMAS[STORE_HEALTH]
        path = self._path("store_health")
        if not filesystem.exists(self.spark, path):
            return create_literal_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(path)

    def _recount(
        self, batch_df: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Recount the batch's store-days and return their updated and previous issue counts.

        A change of deduplication key triggers a one-time recount of all store-days.
        """
        self._lines.append_batch(batch_df, batch_id)
        used_barcode_key = (
            not self._totals.read(before=batch_id)
            .filter("days_by_barcode > 0")
            .isEmpty()
        )
        needs_barcode_key = (
            used_barcode_key
            or not batch_df.filter(any_null(health.NATURAL_KEY)).isEmpty()
        )
        affected_keys = KeySet.of(
            batch_df if needs_barcode_key == used_barcode_key else self._lines.read(),
            STORE_DAY_KEY,
        )
        flag_counts_df = health.count_flags(
            self._lines.matching(affected_keys), STORE_DAY_KEY, lit(needs_barcode_key)
        )
        day_counts_df = checkpoint(
            flag_counts_df.withColumn("days_by_barcode", lit(int(needs_barcode_key)))
        )
        self._counts.write(day_counts_df, batch_id)
        return day_counts_df, self._counts.matching(affected_keys, before=batch_id)

    def _add_prices(
        self, batch_df: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Upsert RRP moments for the batch's store-item pairs and return their updated and previous standard deviations."""
        moments_df = aggregate(
            filter_not_null(batch_df, [*STORE_ITEM_KEY, "rrp"]),
            STORE_ITEM_KEY,
            n="count(*)",
            mean="if(min(rrp) = max(rrp), min(rrp), avg(rrp))",
            squares="if(min(rrp) = max(rrp), 0, var_pop(rrp) * count(*))",
        )
        incoming_df = checkpoint(moments_df)
        previous_df = checkpoint(
            self._moments.matching(
                KeySet(incoming_df.select(*STORE_ITEM_KEY)), before=batch_id
            )
        )
        merged_df = checkpoint(_merge_moments(previous_df, incoming_df))
        self._moments.write(merged_df, batch_id)
        stddev_cols = alias_columns(
            {
                **split_exact_parts(rrp_std="sqrt(try_divide(squares, n - 1))"),
                "n_stds": "int(n > 1)",
            }
        )
        return merged_df.select(*_STORE_KEY, *stddev_cols), previous_df.select(
            *_STORE_KEY, *stddev_cols
        )


def _merge_moments(previous_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Merge the count, mean and sum of squared deviations for each incoming store-item pair (Chan et al., 1979)."""
    moments_expr = "struct(n, mean, squares)"
    joined_df = incoming_df.selectExpr(*STORE_ITEM_KEY, f"{moments_expr} AS new").join(
        previous_df.selectExpr(*STORE_ITEM_KEY, f"{moments_expr} AS old"),
        list(STORE_ITEM_KEY),
        "left",
    )
    merge_expr = """
        struct(old.n + new.n AS n,
               old.mean + (new.mean - old.mean) * new.n / (old.n + new.n) AS mean,
               old.squares + new.squares
                   + pow(new.mean - old.mean, 2) * old.n * new.n / (old.n + new.n) AS squares)"""
    return joined_df.selectExpr(
        *STORE_ITEM_KEY, f"if(old IS NULL, new, {merge_expr}) AS pooled"
    ).select(*STORE_ITEM_KEY, "pooled.*")
