"""Whether the focal supplier's promotions take their extra sales from the items beside them."""

from pyspark.sql import DataFrame

from tillscope.functions.lines import is_focal, is_promo_line
from tillscope.functions.numbers import sum_or_zero
from tillscope.operators.frames import (
    aggregate,
    with_columns,
    filter_not_null,
    sum_exprs,
)
from tillscope.operators.joins import lookup_join
from tillscope.operators.promotions import MIN_DAYS_FOR_UPLIFT
from tillscope.schema import STORE_SECTION_KEY
from tillscope.settings import DISCOUNT_THRESHOLD

_CELL_DAY_KEY = (*STORE_SECTION_KEY, "date_of_sale")
_SERIES_KEY = (*STORE_SECTION_KEY, "item_code", "is_focal")


def promo_cannibalisation(
    sales: DataFrame, focal_pattern: str, discount_threshold: float = DISCOUNT_THRESHOLD
) -> DataFrame:
    """Compare non-promoted items' units on exposed days against baseline days, per section and `is_focal`.

    A day is exposed if the focal supplier promotes any item in that store and section; other days are the
    baseline. A store-item series is included if it has enough days of both kinds and positive baseline
    sales. A `units_ratio` below 1 suggests lost sales.
    """
    valid_sales = filter_not_null(sales, [*_CELL_DAY_KEY, "supplier", "item_code"])
    lines = with_columns(
        valid_sales,
        is_focal=is_focal(focal_pattern),
        promo=is_promo_line(discount_threshold),
    )
    daily_sales = aggregate(
        lines,
        [*_SERIES_KEY, "date_of_sale"],
        units=sum_or_zero("quantity"),
        promo="bool_or(promo)",
    )
    focal_promo_days = aggregate(
        lines.filter("promo AND is_focal"), _CELL_DAY_KEY, exposed="true"
    )
    series_stats = aggregate(
        lookup_join(daily_sales.filter("NOT promo"), focal_promo_days, _CELL_DAY_KEY),
        _SERIES_KEY,
        exposed_days="count(exposed)",
        exposed_units="sum(units) FILTER (WHERE exposed)",
        quiet_days="count_if(exposed IS NULL)",
        quiet_units="avg(units) FILTER (WHERE exposed IS NULL)",
    )
    section_totals = aggregate(
        series_stats.filter(
            f"least(exposed_days, quiet_days) >= {MIN_DAYS_FOR_UPLIFT} AND quiet_units > 0"
        ),
        ["sub_department", "section", "is_focal"],
        n_series="count(*)",
        **sum_exprs(["exposed_days", "exposed_units"]),
        expected_units="sum(quiet_units * exposed_days)",
    )
    return with_columns(
        section_totals, units_ratio="try_divide(exposed_units, expected_units)"
    )
