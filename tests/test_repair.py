"""Tests for RRP history and for imputing missing values from other sales lines."""

from tests.builders import day, make_lines, make_sales_df
from tests.comparing import assert_same_rows
from tillscope.operators.list_prices import build_rrp_history
from tillscope.operators.repair import repair_lines


def test_rrp_history_ignores_single_day_outliers_and_breaks_ties_by_higher_price(spark):
    rrps_by_day = {
        1: [90],
        2: [100],
        3: [100, 100, 90],
        4: [70],
        5: [100],
        9: [100, 120],
        12: [120],
        13: [0],
    }
    rows = [
        ("X", day(day_number), rrp)
        for day_number, rrps in rrps_by_day.items()
        for rrp in rrps
    ]
    history_df = build_rrp_history(
        make_sales_df(
            spark, make_lines("item_code date_of_sale rrp", *rows, ("once", day(1), 5))
        )
    )
    assert_same_rows(
        history_df,
        [("X", day(2), day(8), 100.0, 6, 2), ("X", day(9), None, 120.0, 3, 1)],
    )


def test_missing_values_are_imputed_only_from_unambiguous_matches(spark):
    columns = "item_code item_barcode supplier rrp date_of_sale"
    reference_rows = [
        ("X", "1", "b", 100.0, day(2)),
        ("X", "1", "a", 100.0, day(3)),
        *[("X", "shared", "", 100.0, day(4))] * 2,
        ("Y", "shared", "c", 5.0, day(1)),
        ("Y", "", "c", 5.0, day(1)),
    ]
    expected_repairs = {
        (None, "1", None, -1.0, day(9)): (
            "X",
            "1",
            "a",
            100.0,
            day(9),
            ["item_code", "supplier", "rrp"],
        ),
        ("X", None, "", None, day(1)): ("X", "1", "", None, day(1), ["item_barcode"]),
    }
    unrepairable_rows = [
        (None, "shared", None, 0.0, day(3)),
        (None, "", "c", 5.0, day(1)),
        ("X", "1", "", None, None),
    ]

    repaired_df = repair_lines(
        make_sales_df(
            spark,
            make_lines(columns, *reference_rows, *expected_repairs, *unrepairable_rows),
        )
    )
    expected = [
        *((*line, []) for line in reference_rows + unrepairable_rows),
        *expected_repairs.values(),
    ]
    assert_same_rows(repaired_df.select(*columns.split(), "repaired"), expected)
