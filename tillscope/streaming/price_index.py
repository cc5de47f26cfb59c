"""Keep the focal supplier's price index current as sales lines arrive."""

from pyspark.sql import DataFrame, SparkSession

from tillscope import filesystem
from tillscope.functions.numbers import (
    split_exact_parts,
    exact_schema,
    combine_exact_parts,
)
from tillscope.operators import pricing
from tillscope.operators.frames import aggregate, with_columns, alias_columns
from tillscope.operators.joins import KeySet
from tillscope.operators.normalize import normalize_sales
from tillscope.schema import STORE_SECTION_KEY, NUMBER, TEXT, build_schema
from tillscope.sources.change_log import UpsertChangeLog, RunningTotalsChangeLog
from tillscope.sources.results import PRICE_INDEX, PRICE_ROLLUP, RESULT_SCHEMAS
from tillscope.streaming.base import StreamJob
from tillscope.workspace import checkpoint

_SUPPLIER_PRICES_SCHEMA = build_schema(
    **dict.fromkeys(STORE_SECTION_KEY, TEXT),
    supplier=TEXT,
    avg_price=NUMBER,
    units=NUMBER,
)
# Each store-section's contribution to the chain-wide weighted average focal and peer prices.
_ROLLUP_COMPONENT_EXPRS = {
    "focal_value": "focal_avg_price * focal_units",
    "focal_weight": "if(focal_avg_price IS NULL, 0, focal_units)",
    "peer_value": "peer_avg_price * peer_units",
    "peer_weight": "if(peer_avg_price IS NULL, 0, peer_units)",
}


class PriceIndex(StreamJob):
    """Streaming job that maintains the `price_index` and `price_index_rollup` tables from sales lines.

    A streaming aggregation tracks each supplier's running average price and units. Each micro-batch
    upserts the changed suppliers, recomputes the index for their store-sections, and applies the delta
    to the chain-wide totals.
    """

    def __init__(self, spark: SparkSession, folder: str, focal_pattern: str) -> None:
        super().__init__(spark, folder, focal_pattern=focal_pattern)
        self._focal_pattern = focal_pattern
        self._suppliers = UpsertChangeLog(
            spark,
            self._path("supplier_prices"),
            _SUPPLIER_PRICES_SCHEMA,
            [*STORE_SECTION_KEY, "supplier"],
        )
        self._cells = UpsertChangeLog(
            spark,
            self._path(PRICE_INDEX),
            RESULT_SCHEMAS[PRICE_INDEX],
            STORE_SECTION_KEY,
        )
        self._chain = RunningTotalsChangeLog(
            spark,
            self._path("chain_totals"),
            exact_schema(*_ROLLUP_COMPONENT_EXPRS),
            [],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return pricing.aggregate_supplier_prices(normalize_sales(stream_df))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = checkpoint(batch_df)
        affected_keys = KeySet.of(updates_df, STORE_SECTION_KEY)
        self._suppliers.write(updates_df, batch_id)
        index_df = checkpoint(
            pricing.compare_focal_to_peers(
                self._suppliers.matching(affected_keys), self._focal_pattern
            )
        )
        self._cells.write(index_df, batch_id)

        rollup_cols = alias_columns(split_exact_parts(**_ROLLUP_COMPONENT_EXPRS))
        previous_index_df = self._cells.matching(affected_keys, before=batch_id)
        self._chain.write(
            self._chain.difference(
                index_df.select(*rollup_cols), previous_index_df.select(*rollup_cols)
            ),
            batch_id,
        )
        self._rollup_now().write.mode("overwrite").parquet(self._path(PRICE_ROLLUP))

    def result(self) -> DataFrame:
        return self._cells.read()

    def rollup(self) -> DataFrame:
        """Return the stored chain-wide index. All values are null before the first batch."""
        if not filesystem.exists(self.spark, self._path(PRICE_ROLLUP)):
            return self._rollup_now()
        return self.spark.read.schema(RESULT_SCHEMAS[PRICE_ROLLUP]).parquet(
            self._path(PRICE_ROLLUP)
        )

    def _rollup_now(self) -> DataFrame:
        def build_weighted_avg_expr(prefix: str) -> str:
            return f"max(try_divide({combine_exact_parts(f'{prefix}_value')}, {combine_exact_parts(f'{prefix}_weight')}))"

        totals_df = self._chain.read()
        avg_prices_df = aggregate(
            totals_df,
            [],
            focal_avg_price_rollup=build_weighted_avg_expr("focal"),
            peer_avg_price_rollup=build_weighted_avg_expr("peer"),
        )
        return with_columns(avg_prices_df, price_index_rollup=pricing.ROLLUP_INDEX_EXPR)
