"""Rankings, exception lists and headline metrics over the five result tables.

Every sort is deterministic: nulls come last, measures are compared to nine decimals, and the row's key
breaks ties. Reports are therefore independent of input partitioning.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, count_if, desc, lit, row_number

from tillscope.functions.lines import is_true
from tillscope.functions.numbers import round_for_comparison, double_literal
from tillscope.operators.frames import (
    aggregate,
    with_columns,
    filter_not_null,
    stack_rows,
    append_null_row,
)
from tillscope.operators.health import HEALTH_MEASURES, RATE_COLUMNS, SCORE_COLUMN
from tillscope.operators.ranking import (
    asc_nulls_last,
    compute_exact_quantiles,
    rank_rows,
)
from tillscope.schema import STORE_SECTION_KEY, ITEM_ATTRIBUTES, STORE_ITEM_KEY
from tillscope.workspace import checkpoint

UPLIFT_COLUMN = "promo_uplift_pct"
COVERAGE_COLUMN = "promo_coverage_sku"
DISCOUNT_DEPTH_COLUMN = "avg_discount_depth_all"

RELIABLE_MIN_SCORE = 70.0
RELIABLE_MAX_RATE = 0.10
LEADERBOARD_COLUMNS = (
    *STORE_ITEM_KEY,
    "description",
    "supplier",
    UPLIFT_COLUMN,
    COVERAGE_COLUMN,
    DISCOUNT_DEPTH_COLUMN,
)

_PROMO_LABEL_COLUMNS = ("position", *STORE_ITEM_KEY, "description")


def rank_by_health(health: DataFrame, key: str, limit: int | None = None) -> DataFrame:
    """Rank the groups of a health table from worst score to best, with null scores last."""
    ranked = rank_rows(health, asc_nulls_last(SCORE_COLUMN, key), limit)
    return ranked.select(key, "position", "rows", *HEALTH_MEASURES)


def get_worst_stores(store_health: DataFrame, limit: int | None = 20) -> DataFrame:
    """Return the stores with the lowest data health scores."""
    return rank_by_health(store_health, "store_name", limit)


def rank_suppliers(supplier_health: DataFrame) -> DataFrame:
    """Rank all suppliers by data health score, worst first."""
    return rank_by_health(supplier_health, "supplier")


def is_unreliable(
    min_score: float = RELIABLE_MIN_SCORE, max_rate: float = RELIABLE_MAX_RATE
) -> Column:
    """Check whether the score is too low or any rate is too high. If the score is null, only rates apply."""
    return is_true(
        f"{SCORE_COLUMN} < {double_literal(min_score)} OR greatest({', '.join(RATE_COLUMNS)}) > {double_literal(max_rate)}"
    )


def unreliable_stores(
    store_health: DataFrame,
    min_score: float = RELIABLE_MIN_SCORE,
    max_rate: float = RELIABLE_MAX_RATE,
) -> DataFrame:
    """Rank all stores, worst first, and add an `unreliable` flag."""
    stores = rank_by_health(store_health, "store_name")
    return stores.withColumn("unreliable", is_unreliable(min_score, max_rate))


def get_critical_stores(
    store_health: DataFrame,
    min_score: float = 50.0,
    max_rate: float = 0.50,
    limit: int = 10,
) -> DataFrame:
    """Return the lowest-scoring stores that breach the critical data health thresholds."""
    critical = store_health.filter(is_unreliable(min_score, max_rate))
    return get_worst_stores(critical, limit).select(
        "store_name", "position", SCORE_COLUMN, *RATE_COLUMNS
    )


def median_health_score(health: DataFrame) -> DataFrame:
    """Return one row with the exact median health score, which is null if there are no scores."""
    return compute_exact_quantiles(
        health, [], SCORE_COLUMN, {"median_health_score": 0.5}
    )


def count_unreliable_stores(
    store_health: DataFrame,
    min_score: float = RELIABLE_MIN_SCORE,
    max_rate: float = RELIABLE_MAX_RATE,
) -> DataFrame:
    """Return one row with the number of unreliable stores."""
    unreliable_count = count_if(is_unreliable(min_score, max_rate))
    return aggregate(store_health, [], unreliable_stores=unreliable_count)


def headline_figures(
    store_health: DataFrame,
    price_rollup: DataFrame,
    min_score: float = RELIABLE_MIN_SCORE,
) -> DataFrame:
    """Return one row with the median store score, unreliable store count and chain-wide price index."""
    return count_unreliable_stores(store_health, min_score).select(
        median_health_score(store_health).scalar().alias("median_health_score"),
        "unreliable_stores",
        price_rollup.select("price_index_rollup").scalar().alias("price_index_rollup"),
    )


def compute_health_correlation(
    health: DataFrame, metrics: Sequence[str] = (*RATE_COLUMNS, SCORE_COLUMN)
) -> DataFrame:
    """Compute the Pearson correlation for each ordered pair of metrics, over groups where both are non-null.

    The result is null if either metric is constant, a case where Spark's `corr` fails in ANSI mode.
    """
    # A null row does not affect the correlations and ensures every pair appears for empty input.
    padded = append_null_row(health.select(*metrics))
    # (a, b) and (b, a) use the same operand order, so the matrix is exactly symmetric.
    pairs = stack_rows(
        {"metric_a": f"'{a}'", "metric_b": f"'{b}'", "a": min(a, b), "b": max(a, b)}
        for a, b in product(metrics, repeat=2)
    )
    pairwise_complete = with_columns(
        padded.select(pairs), a="if(b IS NULL, NULL, a)", b="if(a IS NULL, NULL, b)"
    )
    return aggregate(
        pairwise_complete,
        ["metric_a", "metric_b"],
        corr="""
            CASE WHEN min(a) < max(a) AND min(b) < max(b)
                 THEN try_divide(covar_pop(a, b), sqrt(covar_pop(a, a) * covar_pop(b, b))) END""",
    )


def fill_null_measures(summary: DataFrame) -> DataFrame:
    """Replace numeric nulls in the promotion summary with 0, leaving string columns unchanged."""
    return summary.fillna(0)


def _get_top_promos(
    summary: DataFrame, measures: Sequence[str], limit: int, variants: DataFrame | None
) -> DataFrame:
    """Return the top rows of a promotion summary, or of `build_pair_summary` output joined to `variants`.

    All sort keys before the attributes are pair-level and every pair has a variant, so the top rows
    come from the top pairs. The limit can therefore be applied before the join.
    """
    pair_sort_keys = [
        *(round_for_comparison(name).desc_nulls_last() for name in measures),
        *asc_nulls_last(*STORE_ITEM_KEY),
    ]
    if variants is not None:
        summary = variants.join(
            broadcast(summary.orderBy(*pair_sort_keys).limit(limit)), "item_code"
        )
    return rank_rows(
        summary, [*pair_sort_keys, *asc_nulls_last(*ITEM_ATTRIBUTES)], limit
    )


def promo_leaderboard(
    summary: DataFrame,
    columns: Sequence[str] = LEADERBOARD_COLUMNS,
    limit: int = 50,
    variants: DataFrame | None = None,
) -> DataFrame:
    """Return the top promotions by uplift and then coverage, with the selected summary columns.

    Like the other top-N reports, this accepts a saved summary, or `build_pair_summary` output with item `variants`.
    """
    return _get_top_promos(
        summary, [UPLIFT_COLUMN, COVERAGE_COLUMN], limit, variants
    ).select("position", *columns)


def top_uplift(
    summary: DataFrame, limit: int = 10, variants: DataFrame | None = None
) -> DataFrame:
    """Return the promotions with the highest uplift, with each item's baseline and promo price."""
    top_promos = _get_top_promos(summary, [UPLIFT_COLUMN], limit, variants)
    return top_promos.select(
        *_PROMO_LABEL_COLUMNS,
        UPLIFT_COLUMN,
        COVERAGE_COLUMN,
        "baseline_avg_price",
        "promo_avg_price",
    )


def top_coverage(
    summary: DataFrame, limit: int = 10, variants: DataFrame | None = None
) -> DataFrame:
    """Return the rows whose item was promoted in the largest share of its stores."""
    return _get_top_promos(summary, [COVERAGE_COLUMN], limit, variants).select(
        *_PROMO_LABEL_COLUMNS, COVERAGE_COLUMN, UPLIFT_COLUMN
    )


def depth_vs_uplift(summary: DataFrame) -> DataFrame:
    """Return discount depth and uplift for every row where both are non-null."""
    return filter_not_null(summary, [DISCOUNT_DEPTH_COLUMN, UPLIFT_COLUMN]).select(
        col(DISCOUNT_DEPTH_COLUMN).alias("avg_discount_depth"),
        col(UPLIFT_COLUMN).alias("uplift_pct"),
    )


def get_high_roi_promos(
    summary: DataFrame,
    min_uplift: float = 0.40,
    max_depth: float = 0.15,
    limit: int = 20,
    variants: DataFrame | None = None,
) -> DataFrame:
    """Return promotions with a high uplift from a small discount, highest uplift first."""
    high_roi = summary.filter(
        (col(UPLIFT_COLUMN) >= min_uplift) & (col(DISCOUNT_DEPTH_COLUMN) <= max_depth)
    )
    return _get_top_promos(high_roi, [UPLIFT_COLUMN], limit, variants).select(
        *_PROMO_LABEL_COLUMNS, "supplier", UPLIFT_COLUMN, DISCOUNT_DEPTH_COLUMN
    )


def get_over_discounted_promos(
    summary: DataFrame,
    min_depth: float = 0.25,
    max_uplift: float = 0.10,
    limit: int = 20,
    variants: DataFrame | None = None,
) -> DataFrame:
    """Return promotions with a deep discount but little or no uplift, deepest discount first."""
    over_discounted = summary.filter(
        (col(DISCOUNT_DEPTH_COLUMN) >= min_depth) & (col(UPLIFT_COLUMN) <= max_uplift)
    )
    return _get_top_promos(
        over_discounted, [DISCOUNT_DEPTH_COLUMN], limit, variants
    ).select(*_PROMO_LABEL_COLUMNS, "supplier", UPLIFT_COLUMN, DISCOUNT_DEPTH_COLUMN)


def build_promo_findings(summary: DataFrame, limit: int = 15) -> DataFrame:
    """Union `get_high_roi_promos` and `get_over_discounted_promos`, with a `finding` label on each row."""
    output_columns = [*_PROMO_LABEL_COLUMNS, UPLIFT_COLUMN, DISCOUNT_DEPTH_COLUMN]
    high_roi = get_high_roi_promos(summary, limit=limit).withColumn(
        "finding", lit("high_roi")
    )
    over_discounted = get_over_discounted_promos(summary, limit=limit).withColumn(
        "finding", lit("over_discounted")
    )
    return high_roi.unionByName(over_discounted).select("finding", *output_columns)


def indexed_stores(cells: DataFrame) -> DataFrame:
    """Return the distinct stores in the price index, ordered by name."""
    return rank_rows(
        cells.select("store_name").distinct(), asc_nulls_last("store_name")
    )


def store_price_index(cells: DataFrame, store: str | None = None) -> DataFrame:
    """Rank store-section cells by ascending price index, optionally filtered to one store.

    `store_position` is the rank within the store; each window partition holds one row per section.
    """
    if store is not None:
        cells = cells.filter(col("store_name") == store)
    sort_keys = [
        round_for_comparison("price_index").asc_nulls_last(),
        *asc_nulls_last(*STORE_SECTION_KEY),
    ]
    store_position = row_number().over(
        Window.partitionBy("store_name").orderBy(*sort_keys)
    )
    ranked = rank_rows(
        cells.withColumn("store_position", store_position.cast("long")), sort_keys
    )
    return ranked.select(*cells.columns, "position", "store_position")


def compute_store_mean_index(cells: DataFrame) -> DataFrame:
    """Compute the unweighted mean price index per store, omitting stores with no index."""
    indexed = filter_not_null(cells, ["price_index"])
    return aggregate(indexed, ["store_name"], mean_price_index="avg(price_index)")


def _mean_index_sort_keys() -> list[Column]:
    return [round_for_comparison("mean_price_index"), col("store_name")]


def rank_stores_by_mean_index(cells: DataFrame) -> DataFrame:
    """Rank stores by ascending mean price index."""
    return rank_rows(compute_store_mean_index(cells), _mean_index_sort_keys())


def get_price_index_extremes(cells: DataFrame, per_side: int = 5) -> DataFrame:
    """Return the stores with the lowest mean index, then the highest. With few stores, the two lists overlap."""
    means = checkpoint(compute_store_mean_index(cells))
    sort_keys = _mean_index_sort_keys()
    lowest = means.orderBy(*sort_keys).limit(per_side).withColumn("side", lit("lowest"))
    highest = (
        means.orderBy(*map(desc, sort_keys))
        .limit(per_side)
        .withColumn("side", lit("highest"))
    )
    extremes = rank_rows(
        lowest.union(highest), [col("side") == "highest", *sort_keys], 2 * per_side
    )
    return extremes.select("position", "side", "store_name", "mean_price_index")
