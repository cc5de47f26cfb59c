"""Business parameters for the jobs, with their defaults."""

from collections.abc import Sequence
from dataclasses import dataclass

DISCOUNT_THRESHOLD = 0.10
PROMO_MIN_DAYS = 2
EXTREME_PRICE_FACTOR = 10.0


@dataclass(frozen=True)
class Settings:
    """Parameters for a single job run.

    Attributes:
        focal_pattern: Case-insensitive regex searched for in supplier names to identify the focal
            supplier (the one being analysed). Required only for pricing.
        discount_threshold: Minimum discount, as a fraction of RRP, for a line to count as a promotion.
        promo_min_days: Minimum number of discounted days for a store-item pair to count as on promotion.
        extreme_price_factor: A price this many times above or below RRP is treated as an error.
        save_parquet: Whether results are saved as Parquet as well as CSV.
        date_spellings: Formats for parsing date strings, in priority order, such as 'd/m/y' and 'd mon y'.
    """

    focal_pattern: str | None = None
    discount_threshold: float = DISCOUNT_THRESHOLD
    promo_min_days: int = PROMO_MIN_DAYS
    extreme_price_factor: float = EXTREME_PRICE_FACTOR
    save_parquet: bool = False
    date_spellings: Sequence[str] = ()

    def __post_init__(self) -> None:
        if not 0 <= self.discount_threshold <= 1:
            raise ValueError("discount_threshold is a fraction between 0 and 1")
        if self.promo_min_days < 1:
            raise ValueError("promo_min_days must be at least 1")
        if not self.extreme_price_factor >= 1:
            raise ValueError("extreme_price_factor must be at least 1")

    def required_focal_pattern(self) -> str:
        """Return `focal_pattern`, raising ValueError if it is unset or empty."""
        if not self.focal_pattern:
            raise ValueError("Comparing prices needs a focal supplier pattern")
        return self.focal_pattern
