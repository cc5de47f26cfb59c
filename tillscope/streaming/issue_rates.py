"""Monitor the data quality of incoming deliveries per store and sent date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, greatest, lit, shiftright, when

from tillscope.functions.dates import utc_date
from tillscope.functions.lines import build_issue_flags
from tillscope.operators.frames import aggregate, alias_columns
from tillscope.operators.health import LINE_FLAG_COLUMNS, FLAG_TO_RATE
from tillscope.operators.normalize import normalize_sales
from tillscope.operators.reports import RELIABLE_MAX_RATE
from tillscope.schema import COUNT, DATE, FLAG, NUMBER, TEXT, build_schema
from tillscope.settings import EXTREME_PRICE_FACTOR
from tillscope.sources.stored import partition_by_period
from tillscope.streaming.base import StreamJob
from tillscope.workspace import checkpoint

_RATE_OF_FLAG = {flag: FLAG_TO_RATE[flag] for flag in LINE_FLAG_COLUMNS}
_STORE_SENT_DATE_SCHEMA = build_schema(store_name=TEXT, sent_date=DATE)
_BLOCK_KEY_SCHEMA = build_schema(
    _STORE_SENT_DATE_SCHEMA, delivery_id=COUNT, block=COUNT
)
_BITMASK_COLUMNS = ("seen", *_RATE_OF_FLAG)
_ISSUE_RATES_SCHEMA = build_schema(
    _STORE_SENT_DATE_SCHEMA,
    rows=COUNT,
    **dict.fromkeys(_RATE_OF_FLAG.values(), NUMBER),
    alert=FLAG,
)


def _merge_bitmasks(bitmasks_df: DataFrame) -> DataFrame:
    return aggregate(
        bitmasks_df,
        _BLOCK_KEY_SCHEMA.names,
        **{mask: f"bit_or({mask})" for mask in _BITMASK_COLUMNS},
    )


class IssueRates(StreamJob):
    """Maintains the `issue_rates` table, with an `alert` flag per row, from a stream of deliveries.

    Replayed lines must be counted only once. Instead of storing lines to deduplicate them, the job keeps
    one bit per line number and flag, in 64-bit blocks. Setting a bit is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        extreme_price_factor: float = EXTREME_PRICE_FACTOR,
        max_rate: float = RELIABLE_MAX_RATE,
    ) -> None:
        super().__init__(
            spark, folder, extreme_price_factor=extreme_price_factor, max_rate=max_rate
        )
        self._max_rate = max_rate
        self._extreme_price_factor = extreme_price_factor
        by_week = partition_by_period("week", "sent_date")
        self._blocks = self._table(
            "line_bits",
            build_schema(_BLOCK_KEY_SCHEMA, **dict.fromkeys(_BITMASK_COLUMNS, COUNT)),
            by_week,
        )
        self._rates = self._table("issue_rates", _ISSUE_RATES_SCHEMA, by_week)

    def prepare(self, stream: DataFrame) -> DataFrame:
        line_bit = expr("shiftleft(1L, int(pmod(line_no, 64)))")
        flags = {"seen": lit(True), **build_issue_flags(self._extreme_price_factor)}
        return normalize_sales(stream).select(
            "store_name",
            utc_date("sent_at").alias("sent_date"),
            "delivery_id",
            shiftright("line_no", 6).alias("block"),
            *alias_columns(
                {
                    mask: when(flag, line_bit).otherwise(0)
                    for mask, flag in flags.items()
                }
            ),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        incoming_df = checkpoint(_merge_bitmasks(batch))
        affected_weeks = self._blocks.partitions_of(incoming_df)
        self._blocks.update(
            affected_weeks,
            lambda stored_df: _merge_bitmasks(stored_df.unionByName(incoming_df)),
        )

        line_count_expr = "sum(bit_count(seen))"
        rate_exprs = {
            rate: f"sum(bit_count({flag})) / {line_count_expr}"
            for flag, rate in _RATE_OF_FLAG.items()
        }
        rates_df = aggregate(
            self._blocks.read(affected_weeks),
            _STORE_SENT_DATE_SCHEMA.names,
            rows=line_count_expr,
            **rate_exprs,
        )
        self._rates.overwrite_partitions(
            rates_df.withColumn("alert", greatest(*rate_exprs) > self._max_rate)
        )

    def result(self) -> DataFrame:
        return self._rates.read()
