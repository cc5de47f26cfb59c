"""Detect promotions in a stream of sales lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_min,
    collect_set,
    get,
    size,
    sort_array,
)

from tillscope.functions.lines import is_promo_line
from tillscope.operators.frames import aggregate, filter_not_null
from tillscope.operators.normalize import normalize_sales
from tillscope.operators.promotions import PAIR_DAY_KEY
from tillscope.schema import COUNT, DATE, STORE_ITEM_KEY, TEXT, build_schema
from tillscope.settings import DISCOUNT_THRESHOLD, PROMO_MIN_DAYS
from tillscope.sources.change_log import UpsertChangeLog
from tillscope.streaming.base import StreamJob

_PROMO_STATUS_SCHEMA = build_schema(
    store_name=TEXT,
    item_code=TEXT,
    promo_days=COUNT,
    first_promo_date=DATE,
    confirmed_date=DATE,
    last_promo_date=DATE,
)


class PromoStatus(StreamJob):
    """Streaming job that maintains `promo_status` from sales lines, with one row per promoted store-item pair.

    `confirmed_date` is the sale date on which the pair reached `min_days`; late-arriving data can change it.
    The state for each pair is its set of promotion dates, so it grows by at most one entry per calendar day.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        discount_threshold: float = DISCOUNT_THRESHOLD,
        min_days: int = PROMO_MIN_DAYS,
    ) -> None:
        super().__init__(
            spark, folder, discount_threshold=discount_threshold, min_days=min_days
        )
        self._discount_threshold = discount_threshold
        self._min_days = min_days
        self._promoted = UpsertChangeLog(
            spark, self._path("promo_status"), _PROMO_STATUS_SCHEMA, STORE_ITEM_KEY
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        promo_lines_df = filter_not_null(
            normalize_sales(stream_df), PAIR_DAY_KEY
        ).filter(is_promo_line(self._discount_threshold))
        promo_dates_df = aggregate(
            promo_lines_df,
            STORE_ITEM_KEY,
            dates=sort_array(collect_set("date_of_sale")),
        )
        return promo_dates_df.filter(size("dates") >= self._min_days).select(
            *STORE_ITEM_KEY,
            size("dates").cast("long").alias("promo_days"),
            array_min("dates").alias("first_promo_date"),
            get("dates", self._min_days - 1).alias("confirmed_date"),
            array_max("dates").alias("last_promo_date"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._promoted.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._promoted.read()
