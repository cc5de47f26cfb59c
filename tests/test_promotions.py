import pytest

from tests.builders import day, make_lines, make_sales_df
from tests.comparing import assert_same_rows
from tillscope.operators import promotions
from tillscope.schema import ITEM_ATTRIBUTES

WORKED_EXAMPLE = make_lines(
    "store_name item_code date_of_sale quantity total_sales",
    ("A", "W", day(1), 5, 500),
    ("A", "W", day(2), 5, 500),
    ("A", "X", day(1), 10, 1000),
    ("A", "X", day(2), 20, 2000),
    ("A", "X", day(3), 30, 2700),
    ("A", "X", day(4), 20, 1600),
    ("A", "X", day(4), 10, 1000),
    ("B", "X", day(1), 8, 400),
)


def test_promo_summary_matches_worked_example(spark):
    summary_df = promotions.promo_summary(make_sales_df(spark, WORKED_EXAMPLE)).drop(
        *ITEM_ATTRIBUTES
    )
    expected = [
        ("A", "W", 5.0, 0.0, 0, 2, None, 0.0, 100.0, 100.0, 0.0, 10.0, 100.0, None),
        ("A", "X", 15.0, 30.0, 2, 2, 1.0, 0.5, 72.0, 100.0, 0.28, 98.0, 100.0, 230 / 3),
        ("B", "X", 0.0, 8.0, 1, 0, None, 0.5, 72.0, 100.0, 0.28, 98.0, 100.0, 230 / 3),
    ]
    assert_same_rows(summary_df, expected)


@pytest.mark.parametrize(
    ("threshold", "min_days", "promoted"), [(0.10, 1, 2), (0.15, 2, 0), (0.30, 1, 1)]
)
def test_promo_pair_count_respects_threshold_and_min_days(
    spark, threshold, min_days, promoted
):
    counts_df = promotions.count_on_promo_pairs(
        make_sales_df(spark, WORKED_EXAMPLE), threshold, min_days
    )
    assert_same_rows(counts_df, [(3, promoted)])


def test_promo_flag_compares_prices_instead_of_discount_depth(spark):
    tagged_df = promotions.tag_lines(
        make_sales_df(
            spark, make_lines("total_sales rrp", (0.9, 1), (5, 0), (120, 100))
        )
    )
    tags_by_rrp = {
        line.rrp: (line.discount_depth, line.is_promo_day)
        for line in tagged_df.collect()
    }
    assert tags_by_rrp == {1: (1 - 0.9, True), 0: (None, False), 100: (-0.2, False)}
    assert tags_by_rrp[1][0] < 0.1


def test_uplift_is_null_when_baseline_or_promo_units_net_to_zero(spark):
    def make_item_rows(item, baseline_returns, promo_returns):
        sales_rows = [
            (item, day(n), 2, revenue)
            for n, revenue in [(1, 200), (2, 200), (3, 100), (4, 100)]
        ]
        return [
            *sales_rows,
            (item, day(1), -baseline_returns, 0),
            (item, day(3), -promo_returns, 0),
        ]

    rows = [
        *make_item_rows("no baseline", 4, 0),
        *make_item_rows("no promotion", 0, 4),
        *make_item_rows("halved", 0, 2),
    ]
    sales_df = make_sales_df(
        spark, make_lines("item_code date_of_sale quantity total_sales", *rows)
    )
    uplift_df = promotions.compute_promo_uplift(sales_df)
    expected = [("no baseline", None), ("no promotion", None), ("halved", -0.5)]
    assert_same_rows(uplift_df.select("item_code", "promo_uplift_pct"), expected)


def test_promo_episode_ends_only_on_regular_price_day(spark):
    rows = make_lines(
        "date_of_sale total_sales",
        (day(1), 50),
        (day(9), 70),
        (day(10), 100),
        (day(11), 80),
    )
    episodes_df = promotions.promo_episodes(make_sales_df(spark, rows))
    expected = [
        ("A", "X", day(1), day(9), 2, 2.0, 60.0),
        ("A", "X", day(11), day(11), 1, 1.0, 80.0),
    ]
    assert_same_rows(episodes_df, expected)
