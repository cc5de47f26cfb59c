"""A multiplicative model of daily demand, used for forecasting and for estimating promotion uplift.

Expected units are the chain-wide daily mean times one factor each for the item, the store and the
type of day. Each factor is the ratio of actual units to those predicted by the preceding factors,
shrunk towards 1 for small samples. Unseen keys default to 1. Factors are lookup tables, each fitted
with one aggregation and applied with a join.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, lit

from tillscope.functions.lines import is_true
from tillscope.functions.numbers import double_literal, weighted_mean
from tillscope.operators.frames import (
    aggregate,
    with_columns,
    filter_not_null,
    sum_exprs,
)
from tillscope.operators.joins import (
    lookup_join,
    materialize_with_join_hint,
    with_group_totals,
)
from tillscope.operators.promotions import (
    EPISODE_MEASURES,
    PAIR_DAY_KEY,
    aggregate_daily_totals,
    assign_promo_episodes,
)
from tillscope.schema import STORE_ITEM_KEY
from tillscope.settings import DISCOUNT_THRESHOLD, EXTREME_PRICE_FACTOR
from tillscope.workspace import checkpoint, pass_tables

NEARBY_DAYS = 14

# Prior strength: each factor is smoothed with this many pseudo-days that sold exactly as expected.
_PRIOR_DAYS = 3
_DISCOUNT_BANDS = 10
# The baseline price is the median over up to this many non-promo days, to be robust to a data entry error.
_MIN_DAYS_FOR_PRICE = 5


@dataclass(frozen=True)
class DemandModel:
    """Fitted demand model: the mean daily units and one factor table per grouping key."""

    mean_units: float
    factors: tuple[tuple[Sequence[str], DataFrame], ...] = ()

    @classmethod
    def fit(
        cls, daily_sales: DataFrame, keys: Sequence[Sequence[str]]
    ) -> "DemandModel":
        """Fit a factor for each key in order. Negative daily units (net returns) are clipped to 0."""
        [[mean_units]] = daily_sales.selectExpr(
            "coalesce(avg(greatest(units, 0)), 0)"
        ).collect()
        observed_ratio = (
            "coalesce(try_divide(sum(greatest(units, 0)), sum(expected)), 1)"
        )
        factor = f"({observed_ratio} * count(*) + {_PRIOR_DAYS}) / (count(*) + {_PRIOR_DAYS})"
        model = cls(mean_units)
        for key in keys:
            factor_table = materialize_with_join_hint(
                aggregate(model.expect(daily_sales), key, _factor=factor)
            )
            model = cls(mean_units, (*model.factors, (key, factor_table)))
        return model

    def expect(self, daily_sales: DataFrame) -> DataFrame:
        """Add an `expected` column with the predicted units for each day."""
        daily_sales = daily_sales.withColumn("expected", lit(self.mean_units))
        for key, factor_table in self.factors:
            with_factor = lookup_join(daily_sales, factor_table, key)
            daily_sales = with_columns(
                with_factor, expected="expected * coalesce(_factor, 1)"
            ).drop("_factor")
        return daily_sales


def _days(sales: DataFrame, discount_threshold: float) -> DataFrame:
    daily_sales = aggregate_daily_totals(
        filter_not_null(sales, PAIR_DAY_KEY), discount_threshold
    )
    discount_depth = "least(greatest(1 - try_divide(price, rrp), 0), 1)"
    return with_columns(
        daily_sales.select(*PAIR_DAY_KEY, "units", "revenue", "price", "rrp", "promo"),
        weekday="weekday(date_of_sale)",
        deal=f"if(promo, int(rint({discount_depth} * {_DISCOUNT_BANDS})), NULL)",
        priced="price IS NOT NULL",
    )


def forecast_daily_units(
    sales: DataFrame,
    forecast_start: date,
    discount_threshold: float = DISCOUNT_THRESHOLD,
) -> DataFrame:
    """Train on the days before `forecast_start` and predict units for the remaining days at their given prices.

    Predictions minimize absolute error, so they estimate median rather than mean daily units.
    """
    is_training = col("date_of_sale") < lit(forecast_start.isoformat()).cast("date")
    with pass_tables(sales.sparkSession, "demand") as save:
        daily_sales = save(
            _days(sales, discount_threshold).drop("revenue", "price", "rrp", "promo")
        )
        train_days = daily_sales.filter(is_training)
        forecast_days = daily_sales.filter(~is_training)
        model = DemandModel.fit(
            train_days, [["item_code"], ["store_name"], ["weekday", "deal"]]
        )
        calibrated = lookup_join(
            model.expect(forecast_days),
            _fit_median_ratio(model.expect(train_days)),
            ["priced"],
        )
        predictions = with_columns(
            calibrated, predicted_units="expected * coalesce(share, 1)"
        )
        return checkpoint(predictions.select(*PAIR_DAY_KEY, "units", "predicted_units"))


def _fit_median_ratio(daily_sales: DataFrame) -> DataFrame:
    """Fit the multiplier of expected units that minimizes absolute error, for days with and without a price.

    This is the median of units / expected, weighted by expected. It is computed from a histogram with
    1% bins, which bounds the window size. Days without a price mostly have only returns and get about 0.
    """
    binned = with_columns(
        daily_sales,
        share="coalesce(exp(rint(100 * ln(try_divide(units, expected))) / 100), 0)",
    )
    histogram = aggregate(binned, ["priced", "share"], weight="sum(expected)")
    window = Window.partitionBy("priced")
    reaches_median = 2 * F.sum("weight").over(window.orderBy("share")) >= F.sum(
        "weight"
    ).over(window)
    upper_half = histogram.withColumn("past_half", reaches_median).filter("past_half")
    return broadcast(aggregate(upper_half, ["priced"], share="min(share)"))


def estimate_promo_uplift(
    sales: DataFrame,
    discount_threshold: float = DISCOUNT_THRESHOLD,
    nearby_days: int = NEARBY_DAYS,
    extreme_price_factor: float = EXTREME_PRICE_FACTOR,
) -> DataFrame:
    """Estimate the incremental units and revenue of each promotion episode over its baseline.

    The baseline is fitted on non-promo days only. A store-item pair with few or no such days falls back
    on the same item in other stores and other items in the same store. `basis` is 'item' in all those
    cases. An item that was never sold at its regular price has basis 'chain': its promotions are
    assumed to have the pooled uplift of all other promotions.

    Days without sales have no rows, so both actuals and baseline cover only days on which the item sold.

    Args:
        nearby_days: Baseline revenue uses the store-item price on non-promo days within this many days
            of the promotion. It falls back to the item's price in that period, scaled by the store's
            price level, and finally to the recommended price, which can be stale.
        extreme_price_factor: A non-promo price at least this many times the recommended price is a data entry error.
    """
    with pass_tables(sales.sparkSession, "demand") as save:
        daily_sales = save(_days(sales, discount_threshold))
        episodes = checkpoint(
            _episodes_with_baseline(daily_sales, nearby_days, extreme_price_factor)
        )
    basis_filter = "FILTER (WHERE basis = 'item')"
    baseline_ratio = f"coalesce(try_divide(sum(expected) {basis_filter}, sum(greatest(units, 0)) {basis_filter}), 1)"
    episodes = with_columns(
        with_group_totals(episodes, [], without_lift=baseline_ratio),
        baseline_units="if(basis = 'item', expected, greatest(units, 0) * without_lift)",
    )
    return episodes.selectExpr(
        *STORE_ITEM_KEY,
        "start_date",
        "end_date",
        "promo_days",
        "basis",
        "units",
        "baseline_units",
        "units - baseline_units AS extra_units",
        "revenue",
        "baseline_units * usual_price AS baseline_revenue",
        "revenue - baseline_units * usual_price AS extra_revenue",
    )


def _episodes_with_baseline(
    daily_sales: DataFrame, nearby_days: int, extreme_price_factor: float
) -> DataFrame:
    """Return each promotion episode with its baseline units (`expected`) and baseline price (`usual_price`).

    A long episode can span a price change, so it is priced in segments, one per recommended price.
    """
    non_promo = daily_sales.filter("NOT promo AND units > 0")
    model = DemandModel.fit(
        non_promo, [["item_code"], ["store_name"], ["weekday"], STORE_ITEM_KEY]
    )
    sums = sum_exprs(["revenue", "expected"])
    segments = aggregate(
        model.expect(assign_promo_episodes(daily_sales)),
        [*STORE_ITEM_KEY, "episode", "rrp"],
        **EPISODE_MEASURES,
        **sums,
    )
    is_price_outlier = is_true(
        f"rrp > 0 AND price >= {double_literal(extreme_price_factor)} * rrp"
    )
    priced_segments = _with_baseline_price(
        segments, non_promo.filter("price > 0").filter(~is_price_outlier), nearby_days
    )
    return aggregate(
        lookup_join(
            priced_segments,
            aggregate(non_promo, ["item_code"], seen="true"),
            ["item_code"],
        ),
        [*STORE_ITEM_KEY, "episode"],
        start_date="min(start_date)",
        end_date="max(end_date)",
        **sum_exprs(["promo_days", "units", *sums]),
        usual_price=coalesce(
            weighted_mean("usual_price", "expected"), avg("usual_price")
        ),
        basis="if(count(seen) > 0, 'item', 'chain')",
    )


def _with_baseline_price(
    segments: DataFrame, non_promo: DataFrame, nearby_days: int
) -> DataFrame:
    """Add `usual_price` to each promotion segment. The collected arrays are bounded at one entry per date."""
    item_day_key = ["item_code", "date_of_sale"]
    comparable = with_group_totals(
        non_promo, item_day_key, chain="avg(ln(price))", stores="count(*)"
    ).filter("stores > 1")
    price_levels = materialize_with_join_hint(
        aggregate(comparable, ["store_name"], level="exp(avg(ln(price) - chain))")
    )

    def with_price_level(df: DataFrame) -> DataFrame:
        return lookup_join(df, price_levels, ["store_name"]).fillna(1, subset=["level"])

    def build_price_expr(history_column: str) -> str:
        """Build SQL for the median price of the nearest days, preferring those with the same recommended price."""
        distance = "greatest(datediff(start_date, day.date_of_sale), datediff(day.date_of_sale, end_date))"
        in_range = f"filter({history_column}, day -> {distance} <= {nearby_days})"
        candidates = f"coalesce(nullif(filter({in_range}, day -> abs(day.rrp - rrp) < 0.01 * rrp), array()), {in_range})"
        by_distance = f"sort_array(transform({candidates}, day -> struct({distance}, day.price AS price)))"
        nearest_prices = (
            f"sort_array(slice({by_distance}, 1, {_MIN_DAYS_FOR_PRICE}).price)"
        )
        return f"transform(array({nearest_prices}), prices -> get(prices, int((size(prices) - 1) / 2)))[0]"

    price_history = "collect_list(struct(date_of_sale, price, rrp))"
    chain_prices = aggregate(
        with_price_level(non_promo),
        item_day_key,
        price="exp(avg(ln(price / level)))",
        rrp="avg(rrp)",
    )
    with_store_history = lookup_join(
        with_price_level(segments),
        aggregate(non_promo, STORE_ITEM_KEY, pair_days=price_history),
        STORE_ITEM_KEY,
    )
    with_chain_history = lookup_join(
        with_columns(with_store_history, own_price=build_price_expr("pair_days")).drop(
            "pair_days"
        ),
        aggregate(chain_prices, ["item_code"], item_days=price_history),
        ["item_code"],
    )
    return with_columns(
        with_chain_history,
        usual_price=f"coalesce(own_price, level * {build_price_expr('item_days')}, if(rrp > 0, rrp, NULL))",
    )
