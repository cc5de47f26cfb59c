"""Geary-Khamis price levels, for comparing prices across stores with different assortments.

An item's chain price is its average price after deflating by each store's level, and a store's level
is its actual sales divided by the cost of its basket at chain prices. The two depend on each other, so
they are solved by fixed-point iteration. Each iteration is linear in the *deflator* (1 / level), and
keeps the deflated sales of every connected component of stores equal to its actual sales. The levels
are therefore normalized without computing the connected components.
"""

import math
from collections.abc import Callable
from contextlib import closing
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zip_with

from tillscope.functions.lines import has_extreme_price
from tillscope.operators.frames import aggregate, with_columns, filter_not_null
from tillscope.operators.joins import choose_join_strategy, get_shuffle_partitions
from tillscope.schema import STORE_ITEM_KEY
from tillscope.settings import EXTREME_PRICE_FACTOR
from tillscope.workspace import checkpoint, pass_tables

# Ridge term that keeps the mixing weights well defined when past residuals are nearly collinear.
_RIDGE = 1e-13
# Reset the history once it has this many iterations and the squared error has dropped by this factor.
_SHORTEST_MEMORY, _GAIN_TO_RESTART = 16, 1e8
# The solver has stalled if the error reaches no new minimum for this many iterations.
_PATIENCE = 50


def estimate_store_price_levels(
    sales: DataFrame,
    tolerance: float = 1e-10,
    extreme_price_factor: float = EXTREME_PRICE_FACTOR,
) -> DataFrame:
    """Return each store's valid line count and `price_level`; above 1 is more expensive than its peers.

    Plain iteration converges slowly when stores share few items, so each estimate combines recent results
    to minimize their residual (Anderson acceleration). Stores with similar assortments converge in about
    ten iterations, and a path graph of stores in about one per store. There is no fixed iteration limit.

    Raises:
        RuntimeError: If the error stops decreasing while a level still changes by more than `tolerance`.
    """
    valid_sales = filter_not_null(sales, STORE_ITEM_KEY).filter(
        "quantity > 0 AND total_sales > 0"
    )
    lines = valid_sales.filter(~has_extreme_price(extreme_price_factor))
    with closing(_Baskets(lines)) as baskets, pass_tables(
        sales.sparkSession, "price-levels"
    ) as save:
        stores = _iterate_until_converged(baskets, tolerance, save)
        return checkpoint(
            stores.selectExpr("store_name", "n_lines", "1 / results[0] AS price_level")
        )


class _Baskets:
    """Sales totals per store and item, materialized once so that no iteration shuffles them.

    If the store or item dimension is too large to broadcast, a copy of the totals is partitioned by that
    key and cached. Lost cache partitions are recomputed from the checkpoint.
    """

    def __init__(self, lines: DataFrame) -> None:
        totals = checkpoint(
            aggregate(
                lines,
                STORE_ITEM_KEY,
                n_lines="count(*)",
                units="sum(quantity)",
                value="sum(total_sales)",
            )
        )
        dimensions = {
            key: aggregate(totals, [key], n_lines="sum(n_lines)")
            for key in STORE_ITEM_KEY
        }
        self.stores = dimensions["store_name"]
        self._strategies = {
            key: choose_join_strategy(dimension)
            for key, dimension in dimensions.items()
        }
        self._rows = totals
        self._partitioned = {
            key: totals.repartition(get_shuffle_partitions(lines.sparkSession), key)
            .sortWithinPartitions(key)
            .persist()
            for key, strategy in self._strategies.items()
            if strategy != "broadcast"
        }
        # Spark only uses a cache's partitioning once the cache is materialized.
        for cached_df in self._partitioned.values():
            cached_df.count()

    def reprice(self, stores: DataFrame) -> DataFrame:
        """Run one iteration: compute chain prices from each store's `deflator`, then its next deflator as `result`."""
        deflated = self._with(stores.select("store_name", "deflator"), "store_name")
        prices = aggregate(
            deflated, ["item_code"], chain_price="sum(value * deflator) / sum(units)"
        )
        repriced = self._with(prices, "item_code")
        return aggregate(
            repriced, ["store_name"], result="sum(units * chain_price) / sum(value)"
        )

    def close(self) -> None:
        for cached_df in self._partitioned.values():
            cached_df.unpersist()

    def _with(self, table: DataFrame, key: str) -> DataFrame:
        return self._partitioned.get(key, self._rows).join(
            table.hint(self._strategies[key]), key
        )


def _iterate_until_converged(
    baskets: _Baskets, tolerance: float, save: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    empty_history = {"results": "array()", "errors": "array()"}
    estimates = with_columns(baskets.stores, deflator="1D", **empty_history)
    gram_matrix = np.empty((0, 0))
    best_error, best_iteration = math.inf, 0
    for iteration in count():
        stores = save(_update_history(estimates, baskets.reprice(estimates)))
        max_change, gram_matrix = _measure_convergence(stores, gram_matrix)
        if max_change <= tolerance:
            return stores
        error = gram_matrix[0, 0]
        best_error, best_iteration = min(
            (best_error, best_iteration), (error, iteration)
        )
        if iteration - best_iteration >= _PATIENCE or not 0 < error < math.inf:
            raise RuntimeError(
                f"Store price levels did not settle: they still move by {max_change:.1e}"
            )
        estimates = stores.withColumn("deflator", _best_mix(gram_matrix))
        if (
            len(gram_matrix) >= _SHORTEST_MEMORY
            and error * _GAIN_TO_RESTART < gram_matrix[-1, -1]
        ):
            estimates = with_columns(estimates, **empty_history)
            gram_matrix = np.empty((0, 0))


def _update_history(estimates: DataFrame, results: DataFrame) -> DataFrame:
    """Prepend each store's latest result and residual (result minus estimate) to its history."""
    return results.join(estimates, "store_name").selectExpr(
        "store_name",
        "n_lines",
        "array(result) || results AS results",
        "array(result - deflator) || errors AS errors",
    )


def _measure_convergence(
    stores: DataFrame, previous_gram_matrix: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the latest iteration's maximum relative change and the Gram matrix of the residual history."""
    stats_by_lag = aggregate(
        stores.selectExpr(
            "errors[0] AS newest",
            "results[0] AS result",
            "posexplode(errors) AS (age, past)",
        ),
        ["age"],
        overlap="sum(newest * past)",
        move="max(abs(try_divide(newest, result)))",
    )
    rows = sorted(stats_by_lag.collect())
    if not rows:
        return 0.0, previous_gram_matrix
    gram_matrix = np.pad(previous_gram_matrix, (1, 0))
    gram_matrix[0, :] = gram_matrix[:, 0] = [row.overlap for row in rows]
    return rows[0].move, gram_matrix


def _best_mix(gram_matrix: np.ndarray) -> Column:
    """Combine past results with weights that sum to 1 and minimize the combined residual (Anderson mixing)."""
    scale = 1 / np.sqrt(np.diag(gram_matrix))
    regularized = gram_matrix * np.outer(scale, scale) + _RIDGE * np.eye(len(scale))
    weights = scale * np.linalg.solve(regularized, scale)
    normalized_weights = lit((weights / weights.sum()).tolist())
    terms = zip_with(
        "results", normalized_weights, lambda result, weight: result * weight
    )
    return F.aggregate(terms, lit(0.0), lambda total, term: total + term)
