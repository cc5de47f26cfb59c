from itertools import product

import pytest

from tests.builders import make_df
from tests.comparing import assert_same_rows
from tillscope.operators import reports
from tillscope.operators.health import RATE_COLUMNS, SCORE_COLUMN
from tillscope.sources.results import (
    PRICE_INDEX,
    PROMO_SUMMARY,
    RESULT_SCHEMAS,
    STORE_HEALTH,
)


def make_result_df(spark, table_name, columns, *rows):
    defaults = dict.fromkeys(RATE_COLUMNS, 0.0)
    return make_df(
        spark,
        [defaults | dict(zip(columns, row)) for row in rows],
        RESULT_SCHEMAS[table_name],
    )


@pytest.fixture
def stores(spark):
    rows = [
        ("b", 70.0, 0.1),
        ("B", 70.0, 0.1001),
        ("C", None, 0.6),
        ("D", 69.9, 0.0),
        ("A", None, 0.0),
    ]
    return make_result_df(
        spark, STORE_HEALTH, ["store_name", SCORE_COLUMN, "dup_rate"], *rows
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_rankings_are_sorted_with_null_scores_last(stores):
    ranking = (
        reports.unreliable_stores(stores)
        .select("position", "store_name", "unreliable")
        .collect()
    )
    assert ranking == [
        (1, "D", True),
        (2, "B", True),
        (3, "b", False),
        (4, "A", False),
        (5, "C", True),
    ]
    assert [
        row.store_name for row in reports.get_worst_stores(stores, 2).collect()
    ] == ["D", "B"]


def test_store_with_null_score_can_be_critical_by_issue_rate(stores):
    assert_same_rows(
        reports.get_critical_stores(stores).select("store_name", "position"), [("C", 1)]
    )


def test_constant_metric_has_null_correlation(stores):
    matrix = {
        (row.metric_a, row.metric_b): row.corr
        for row in reports.compute_health_correlation(stores).collect()
    }
    varying_metrics = ("dup_rate", SCORE_COLUMN)
    assert len(matrix) == 36
    assert {pair for pair, corr in matrix.items() if corr is not None} == set(
        product(varying_metrics, varying_metrics)
    )
    assert matrix[SCORE_COLUMN, SCORE_COLUMN] == 1


def test_price_index_extremes_overlap_with_few_stores(spark):
    rows = [("A", 1.2), ("B", 0.8), ("C", 1.0)]
    price_index_df = make_result_df(
        spark, PRICE_INDEX, ["store_name", "price_index"], *rows
    )
    extremes = [
        row[:3] for row in reports.get_price_index_extremes(price_index_df).collect()
    ]
    assert extremes == list(
        zip(range(1, 7), ["lowest"] * 3 + ["highest"] * 3, "BCABCA")
    )


def test_price_index_ranking_filters_by_store(spark):
    rows = [("A", "OIL", None), ("A", "TEA", 1.5), ("B", "OIL", 0.5)]
    price_index_df = make_result_df(
        spark, PRICE_INDEX, ["store_name", "section", "price_index"], *rows
    )
    ranked_df = reports.store_price_index(price_index_df, "A").select(
        "section", "position", "store_position"
    )
    assert_same_rows(ranked_df, [("TEA", 1, 1), ("OIL", 2, 2)])


def test_floating_point_error_does_not_break_ties(spark):
    rows = [("B", 0.1 + 0.2), ("A", 0.3), ("0", None)]
    summary_df = make_result_df(
        spark, PROMO_SUMMARY, ["store_name", reports.UPLIFT_COLUMN], *rows
    )
    leaderboard_df = reports.promo_leaderboard(summary_df, columns=["store_name"])
    assert [tuple(row) for row in leaderboard_df.collect()] == [
        (1, "A"),
        (2, "B"),
        (3, "0"),
    ]


def test_null_uplift_is_over_discounted_only_after_zero_fill(spark):
    summary_df = make_result_df(
        spark, PROMO_SUMMARY, ["item_code", reports.DISCOUNT_DEPTH_COLUMN], ("X", 0.25)
    )
    assert reports.get_over_discounted_promos(summary_df).isEmpty()
    [promo] = reports.get_over_discounted_promos(
        reports.fill_null_measures(summary_df)
    ).collect()
    assert (promo.promo_uplift_pct, promo.description) == (0, None)
