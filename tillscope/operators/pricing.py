"""Price index: how a supplier is priced against its peers in the same section of the same store.

An index of 1 is parity. Each supplier has an unweighted mean price per cell (by default, a store section).
These means are weighted by net units within each side: the suppliers matching the focal pattern, or their peers.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillscope.functions.dates import week_start
from tillscope.functions.lines import is_focal
from tillscope.functions.numbers import round_for_comparison, sum_or_zero, weighted_mean
from tillscope.operators.frames import aggregate, with_columns, filter_not_null
from tillscope.operators.joins import with_leave_one_out_sums
from tillscope.schema import STORE_SECTION_KEY, PRICE
from tillscope.workspace import checkpoint

CELL_MEASURES = (
    "focal_avg_price",
    "focal_units",
    "peer_avg_price",
    "peer_units",
    "price_index",
)
ROLLUP_MEASURES = (
    "focal_avg_price_rollup",
    "peer_avg_price_rollup",
    "price_index_rollup",
)
ROLLUP_INDEX_EXPR = "try_divide(focal_avg_price_rollup, peer_avg_price_rollup)"

# Each supplier's contribution to the focal or peer totals.
_WEIGHTED_PRICE_TERMS = {
    "value": "avg_price * units",
    "units": "units",
    "unpriced": "int(avg_price IS NULL)",
}


def aggregate_supplier_prices(
    sales: DataFrame, group_cols: Sequence[str] = STORE_SECTION_KEY
) -> DataFrame:
    """Compute each supplier's unweighted mean price and net units per cell. Supports streaming input."""
    keys = [*group_cols, "supplier"]
    return aggregate(
        filter_not_null(sales, keys),
        keys,
        avg_price=f"avg({PRICE})",
        units=sum_or_zero("quantity"),
    )


def _weighted_price_expr(side: str) -> str:
    """Build SQL for a side's weighted price: null if net units are not positive or any supplier has no price."""
    return f"if({side}_units > 0 AND {side}_unpriced = 0, try_divide({side}_value, {side}_units), NULL)"


def compare_focal_to_peers(
    supplier_prices: DataFrame,
    focal_pattern: str,
    group_cols: Sequence[str] = STORE_SECTION_KEY,
) -> DataFrame:
    """Compute the price index per cell from `aggregate_supplier_prices`. A side without suppliers is all null."""
    agg_exprs = {
        f"{side}_{name}": f"sum({expr}) FILTER (WHERE {predicate})"
        for side, predicate in {"focal": "is_focal", "peer": "NOT is_focal"}.items()
        for name, expr in _WEIGHTED_PRICE_TERMS.items()
    }
    cell_totals = aggregate(
        supplier_prices.withColumn("is_focal", is_focal(focal_pattern)),
        group_cols,
        **agg_exprs,
    )
    avg_prices = with_columns(
        cell_totals,
        focal_avg_price=_weighted_price_expr("focal"),
        peer_avg_price=_weighted_price_expr("peer"),
    )
    price_indices = with_columns(
        avg_prices, price_index="try_divide(focal_avg_price, peer_avg_price)"
    )
    return price_indices.select(*group_cols, *CELL_MEASURES)


def price_index(
    sales: DataFrame, focal_pattern: str, group_cols: Sequence[str] = STORE_SECTION_KEY
) -> DataFrame:
    """The focal supplier's price against its peers' in every cell, one-sided cells included."""
    return compare_focal_to_peers(
        aggregate_supplier_prices(sales, group_cols), focal_pattern, group_cols
    )


def rollup(cells: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate cells into one chain-wide index, or one index per `group_cols` group.

    Each side's price is weighted by its units over its own cells, so this is a ratio of means and
    not a mean of the cells' ratios.
    """
    avg_prices = aggregate(
        cells,
        group_cols,
        focal_avg_price_rollup=weighted_mean("focal_avg_price", "focal_units"),
        peer_avg_price_rollup=weighted_mean("peer_avg_price", "peer_units"),
    )
    return with_columns(avg_prices, price_index_rollup=ROLLUP_INDEX_EXPR)


def weekly_price_index(sales: DataFrame, focal_pattern: str) -> DataFrame:
    """Compute the chain-wide index per week (Monday to Sunday), along with the previous week's index."""
    sales_with_week = sales.withColumn("week_start", week_start("date_of_sale"))
    weekly_indices = checkpoint(
        rollup(
            price_index(
                sales_with_week, focal_pattern, ["week_start", *STORE_SECTION_KEY]
            ),
            ["week_start"],
        )
    )
    previous_indices = weekly_indices.selectExpr(
        "week_start + 7 AS week_start", "price_index_rollup AS previous_index"
    )
    return weekly_indices.join(previous_indices, "week_start", "left")


def section_price_index(cells: DataFrame) -> DataFrame:
    """Compute a like-for-like index per section, using only stores with both focal and peer prices."""
    return aggregate(
        filter_not_null(cells, ["price_index"]).withColumn(
            "dearer", round_for_comparison("price_index") > 1
        ),
        ["sub_department", "section"],
        stores="count(*)",
        stores_dearer="count_if(dearer)",
        focal_units="sum(focal_units)",
        weighted_price_index=weighted_mean("price_index", "focal_units"),
        min_price_index="min(price_index)",
        max_price_index="max(price_index)",
    )


def compute_price_index_by_supplier(sales: DataFrame) -> DataFrame:
    """Compute each supplier's price index against all its peers in the cell, without a pairwise join."""
    supplier_prices = aggregate_supplier_prices(sales)
    peer_terms = {f"peer_{name}": expr for name, expr in _WEIGHTED_PRICE_TERMS.items()}
    avg_prices = with_columns(
        with_leave_one_out_sums(
            supplier_prices, STORE_SECTION_KEY, "supplier", peer_terms
        ),
        peer_avg_price=_weighted_price_expr("peer"),
    )
    price_indices = with_columns(
        avg_prices, price_index="try_divide(avg_price, peer_avg_price)"
    )
    return price_indices.select(
        *supplier_prices.columns, "peer_avg_price", "peer_units", "price_index"
    )
