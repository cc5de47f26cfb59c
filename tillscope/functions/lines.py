"""Row-level metrics and flags for sales lines. Flags are never null."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, rlike

from tillscope.functions.numbers import double_literal, finite_or_null
from tillscope.schema import PRICE, SALES_COLUMNS
from tillscope.settings import DISCOUNT_THRESHOLD, EXTREME_PRICE_FACTOR


def is_true(condition: str) -> Column:
    """Evaluate a SQL condition, treating null as false."""
    return expr(f"coalesce({condition}, false)")


def any_null(columns: Iterable[str]) -> Column:
    """Return whether any of the given columns is null."""
    return expr(" OR ".join(f"`{name}` IS NULL" for name in columns))


def null_safe_hash(columns: Iterable[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the columns that accounts for null positions, which plain `xxhash64` ignores."""
    return expr(
        f"xxhash64({int(seed)}, {', '.join(f'isnull(`{name}`), `{name}`' for name in columns)})"
    )


def unit_price() -> Column:
    """Return the price per unit, or null for product returns and lines without a quantity."""
    return finite_or_null(
        "CASE WHEN quantity > 0 THEN try_divide(total_sales, quantity) END"
    )


def has_extreme_price(factor: float = EXTREME_PRICE_FACTOR) -> Column:
    """Return whether the price is more than `factor` times above or below the recommended retail price (RRP)."""
    return is_true(
        f"{PRICE} > {double_literal(factor)} * rrp OR {PRICE} < {double_literal(1 / factor)} * rrp"
    )


def build_issue_flags(
    extreme_price_factor: float = EXTREME_PRICE_FACTOR,
) -> dict[str, Column]:
    """Return the row-level data quality checks, keyed by flag name."""
    return {
        "missing_any": any_null(SALES_COLUMNS),
        "neg_qty": is_true("quantity < 0"),
        "bad_rrp": is_true("rrp IS NULL OR rrp <= 0"),
        "extreme_price": has_extreme_price(extreme_price_factor),
    }


def discount_depth() -> Column:
    """Return the discount as a fraction of RRP; negative if the price exceeds RRP."""
    return expr(f"try_divide(rrp - {PRICE}, rrp)")


def is_promo_line(discount_threshold: float = DISCOUNT_THRESHOLD) -> Column:
    """Return whether the line sold at least `discount_threshold` below RRP.

    Compares prices rather than discount depths because of floating-point error: a price of 0.9 with an
    RRP of 1 gives a depth just under 0.1.
    """
    return is_true(f"{PRICE} <= {double_literal(1 - discount_threshold)} * rrp")


def is_focal(focal_pattern: str) -> Column:
    """Return whether the supplier name contains a case-insensitive match for the regex."""
    return coalesce(rlike("supplier", lit(f"(?iu){focal_pattern}")), lit(False))
