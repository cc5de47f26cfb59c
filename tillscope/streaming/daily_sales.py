"""Incrementally update daily sales from a stream of deliveries that includes replays and corrections."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators.deliveries import get_latest_lines
from tillscope.operators.joins import KeySet
from tillscope.operators.normalize import coerce_types, with_unit_price
from tillscope.operators.promotions import DAILY_INPUT_COLUMNS, daily_sales
from tillscope.schema import (
    DATE,
    FLAG,
    NUMBER,
    STORE_DAY_KEY,
    TEXT,
    delivery_schema,
    build_schema,
)
from tillscope.settings import DISCOUNT_THRESHOLD
from tillscope.sources.stored import partition_by_period
from tillscope.streaming.base import StreamJob
from tillscope.workspace import checkpoint

_LINES_SCHEMA = delivery_schema(DAILY_INPUT_COLUMNS)
_DAILY_SALES_SCHEMA = build_schema(
    store_name=TEXT,
    item_code=TEXT,
    date_of_sale=DATE,
    units=NUMBER,
    price=NUMBER,
    rrp=NUMBER,
    promo=FLAG,
)


class DailySales(StreamJob):
    """Maintains the `daily_sales` table from a stream of deliveries.

    A delivery may be split across batches or replayed in a later one, so the latest lines are stored
    too, and each store-day affected by a batch is recomputed from them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        discount_threshold: float = DISCOUNT_THRESHOLD,
    ) -> None:
        super().__init__(spark, folder, discount_threshold=discount_threshold)
        self._discount_threshold = discount_threshold
        self._lines = self._table(
            "current_lines", _LINES_SCHEMA, partition_by_period("week")
        )
        self._days = self._table(
            "daily_sales", _DAILY_SALES_SCHEMA, partition_by_period("week")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return coerce_types(stream).select(*_LINES_SCHEMA.names)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        affected_keys = KeySet.of(batch, STORE_DAY_KEY)
        latest_df = checkpoint(
            get_latest_lines(self._lines.matching(affected_keys).unionByName(batch))
        )
        self._lines.replace_keys(affected_keys, latest_df)
        self._days.replace_keys(
            affected_keys,
            daily_sales(with_unit_price(latest_df), self._discount_threshold),
        )

    def result(self) -> DataFrame:
        return self._days.read()
