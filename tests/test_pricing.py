from tests.builders import make_lines, make_sales_df
from tests.comparing import assert_same_rows
from tillscope.operators import pricing

WORKED_EXAMPLE = make_lines(
    "store_name section supplier quantity total_sales",
    ("A", "OIL", "Acme Ltd", 1, 10),
    ("A", "OIL", "Acme Ltd", 3, 60),
    ("A", "OIL", "V1", 2, 20),
    ("A", "OIL", "V2", 6, 120),
    ("A", "OIL", None, 9, 900),
    ("A", "SOAP", "ACME TWO", 4, 100),
    ("A", "SOAP", "V1", 5, 50),
    ("A", "SOAP", "V2", -1, -10),
    ("B", "OIL", "V1", 2, 110),
)


def test_price_index_matches_worked_example(spark):
    index_df = pricing.price_index(make_sales_df(spark, WORKED_EXAMPLE), "acme")
    expected = [
        ("A", "OIL", 15.0, 4.0, 17.5, 8.0, 15 / 17.5),
        ("A", "SOAP", 25.0, 4.0, None, 4.0, None),
        ("B", "OIL", None, None, 55.0, 2.0, None),
    ]
    assert_same_rows(index_df.drop("sub_department"), expected)
    assert_same_rows(pricing.rollup(index_df), [(20.0, 25.0, 0.8)])


def test_price_index_is_invariant_to_currency_unit(spark):
    lines_in_cents = [
        line | {"total_sales": line["total_sales"] * 100} for line in WORKED_EXAMPLE
    ]
    rollup_df = pricing.rollup(
        pricing.price_index(make_sales_df(spark, lines_in_cents), "^acme (ltd|two)$")
    )
    assert_same_rows(rollup_df, [(2000.0, 2500.0, 0.8)])


def test_price_index_is_null_when_no_supplier_matches_pattern(spark):
    [rollup] = pricing.rollup(
        pricing.price_index(make_sales_df(spark, WORKED_EXAMPLE), "nobody")
    ).collect()
    assert (rollup.focal_avg_price_rollup, rollup.price_index_rollup) == (None, None)


def test_supplier_outlier_price_does_not_affect_its_peer_average(spark):
    rows = make_lines(
        "supplier quantity total_sales",
        ("V1", 1, 10.5),
        ("V2", 1e18, 1e30),
        ("V3", 3, 61.5),
    )
    index_df = pricing.compute_price_index_by_supplier(
        make_sales_df(spark, rows)
    ).filter("supplier = 'V2'")
    assert_same_rows(
        index_df.select("peer_avg_price", "peer_units"), [(18.0, 4.0)], tolerance=0
    )
