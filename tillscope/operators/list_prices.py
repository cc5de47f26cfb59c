"""Recommended retail price (RRP) history, distinguishing real price changes from stale till prices.

An item's daily price is its most frequent RRP on that date. It is confirmed if it matches the item's
previous or next trading date, so a single-day outlier does not start a new period.
"""

from pyspark.sql import DataFrame

from tillscope.operators.frames import aggregate, with_columns, filter_not_null

_ITEM_DATE_WINDOW = "OVER (PARTITION BY item_code ORDER BY date_of_sale)"
_CUMULATIVE_WINDOW = (
    "OVER (PARTITION BY item_code ORDER BY date_of_sale ROWS UNBOUNDED PRECEDING)"
)


def build_rrp_history(sales: DataFrame) -> DataFrame:
    """Return the validity periods of each item's confirmed prices, with total and deviating line counts.

    A period ends the day before the next one starts; the latest has a null `valid_to`. Window partitions
    hold at most one row per date, so their size is bounded by the date range.
    """
    item_date_keys = ["item_code", "date_of_sale"]
    price_counts = aggregate(
        filter_not_null(sales, item_date_keys).filter("rrp > 0"),
        [*item_date_keys, "rrp"],
        n_lines="count(*)",
    )
    daily_prices = aggregate(
        price_counts, item_date_keys, price="max_by(rrp, struct(n_lines, rrp))"
    )
    is_confirmed = (
        f"price IN (lag(price) {_ITEM_DATE_WINDOW}, lead(price) {_ITEM_DATE_WINDOW})"
    )
    list_prices = with_columns(
        with_columns(daily_prices, confirmed=f"if({is_confirmed}, price, NULL)"),
        listed=f"last(confirmed, true) {_CUMULATIVE_WINDOW}",
    )
    price_changes = with_columns(
        list_prices,
        change=f"if(listed <=> lag(listed) {_ITEM_DATE_WINDOW}, NULL, date_of_sale)",
    )
    effective_prices = with_columns(
        price_changes, valid_from=f"max(change) {_CUMULATIVE_WINDOW}"
    ).select(*item_date_keys, "valid_from", "listed")
    periods = aggregate(
        price_counts.join(
            filter_not_null(effective_prices, ["listed"]), item_date_keys
        ),
        ["item_code", "valid_from", "listed"],
        n_lines="sum(n_lines)",
        n_deviating="sum(if(rrp = listed, 0, n_lines))",
    )
    valid_to = "lead(valid_from) OVER (PARTITION BY item_code ORDER BY valid_from) - 1 AS valid_to"
    return periods.selectExpr(
        "item_code", "valid_from", valid_to, "listed AS rrp", "n_lines", "n_deviating"
    )
