"""Price elasticity: how strongly the quantity on a sales line responds to its discount."""

from pyspark.sql import DataFrame

from tillscope.functions.lines import has_extreme_price
from tillscope.functions.numbers import double_literal
from tillscope.operators.frames import aggregate, with_columns, filter_not_null
from tillscope.schema import PRICE
from tillscope.settings import EXTREME_PRICE_FACTOR


def estimate_price_elasticity(
    sales: DataFrame,
    min_lines: int = 10,
    min_price_variance: float = 1e-6,
    extreme_price_factor: float = EXTREME_PRICE_FACTOR,
) -> DataFrame:
    """Fit a least-squares regression of log(quantity) on log(price / recommended price) for each item.

    A negative `elasticity` means that lower prices sell more. The coefficients are null for items with
    too few sales lines or too little price variance.
    """
    valid_sales = filter_not_null(sales, ["item_code"]).filter(
        ~has_extreme_price(extreme_price_factor)
    )
    observations = with_columns(
        valid_sales.filter(f"{PRICE} > 0 AND rrp > 0"),
        x=f"ln({PRICE} / rrp)",
        y="ln(quantity)",
    )
    slope = f"""
        CASE WHEN count(*) >= {int(min_lines)} AND var_pop(x) >= {double_literal(min_price_variance)}
             THEN try_divide(covar_pop(x, y), var_pop(x)) END"""
    return aggregate(
        observations,
        ["item_code"],
        n_lines="count(*)",
        elasticity=slope,
        intercept=f"avg(y) - {slope} * avg(x)",
    )
