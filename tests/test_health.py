from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

from tests.builders import (
    make_edge_case_lines,
    day,
    make_lines,
    make_sales_df,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tillscope.operators import health
from tillscope.operators.sampling import sample_issue_lines
from tillscope.queries import dataset, health_sql
from tillscope.schema import SALES_COLUMNS

WORKED_EXAMPLE = make_lines(
    "store_name item_code date_of_sale quantity total_sales rrp supplier",
    ("A", "X", day(1), 1, 100, 100, "V1"),
    ("A", "X", day(1), 1, 100, 102, "V1"),
    ("A", "Y", day(1), -1, -50, 50, "V2"),
    ("A", "Y", day(2), 1, 50, None, None),
    ("B", "X", day(1), 1, 100, 100, "V1"),
    ("B", "X", day(2), 1, 2000, 110, "V1"),
    ("C", "X", day(1), 1, 100, 100, "V1"),
)


def test_health_scores_match_worked_example(spark):
    stores_df, suppliers_df = health.compute_store_and_supplier_health(
        make_sales_df(spark, WORKED_EXAMPLE)
    )
    actual_df = stores_df.union(suppliers_df).drop(
        "score_completeness", "score_uniqueness", "score_validity"
    )
    expected = [
        ("A", 4, 0.5, 0.5, 0.25, 0.25, 0.0, 1.4142, 1.0, 63.75),
        ("B", 2, 0.0, 0.0, 0.0, 0.0, 0.5, 7.0711, 0.0, 72.5),
        ("C", 1, 0.0, 0.0, 0.0, 0.0, 0.0, None, None, None),
        ("V1", 5, 0.0, 0.4, 0.0, 0.0, 0.2, 4.3359, 1.0, 83.0),
        ("V2", 1, 1.0, 0.0, 1.0, 0.0, 0.0, None, 1.0, 45.0),
    ]
    assert_same_rows(actual_df, expected, tolerance=1e-4)


def test_scores_are_null_when_all_rrp_stddevs_are_equal(spark):
    constant_rrp_lines = make_lines(
        "store_name rrp", *[("A", 0.1)] * 7, *[("B", 0.7)] * 11
    )
    scores_df = health.compute_health(
        make_sales_df(spark, constant_rrp_lines).repartition(3), ["store_name"]
    )
    assert_same_rows(
        scores_df.select("avg_rrp_std", health.SCORE_COLUMN),
        [(0.0, None)] * 2,
        tolerance=0,
    )


def test_rates_are_rounded_half_to_even_after_scoring(spark):
    one_return_in_32 = make_lines(
        "date_of_sale quantity", *[(day(n), 1 if n > 1 else -1) for n in range(1, 33)]
    )
    [store] = health.compute_health(
        make_sales_df(spark, one_return_in_32), ["store_name"]
    ).collect()
    assert (store.neg_qty_rate, store.score_validity) == (0.0312, 0.96875)


@pytest.mark.parametrize(
    ("factor", "flagged"),
    [(10, {9.0, 1001.0}), (2, {9.0, 10.0, 1000.0, 1001.0})],
    ids=["ten", "two"],
)
def test_extreme_price_flag_excludes_boundary_values(spark, factor, flagged):
    sales_df = make_sales_df(
        spark, make_lines("total_sales", [9], [10], [50], [200], [1000], [1001], [None])
    )
    outliers_df = health.flag_lines(sales_df, factor).filter("extreme_price")
    assert {line.total_sales for line in outliers_df.collect()} == flagged


def test_single_null_date_switches_all_lines_to_barcode_key(spark):
    dated_lines = make_lines(
        "item_code item_barcode", ("X", "1"), ("X", "2"), ("Y", "3"), ("Z", "3")
    )
    undated_lines = make_lines("store_name item_code date_of_sale", ("B", "W", None))

    def get_duplicate_item_codes(rows):
        duplicates_df = health.flag_lines(make_sales_df(spark, rows)).filter("dup_key")
        return sorted(line.item_code for line in duplicates_df.collect())

    assert get_duplicate_item_codes(dated_lines) == ["X", "X"]
    assert get_duplicate_item_codes(dated_lines + undated_lines) == ["Y", "Z"]


def test_duplicate_key_is_selected_per_month(spark):
    repeated_sales = [("A", day(n), barcode) for n in (1, 32) for barcode in "12"]
    rows = make_lines(
        "store_name date_of_sale item_barcode",
        *repeated_sales,
        (None, day(33), "1"),
        ("A", None, "1")
    )
    monthly_df = health.compute_monthly_store_health(make_sales_df(spark, rows))
    assert_same_rows(
        monthly_df.select("month_start", "dup_rate"), [(day(1), 1.0), (day(32), 0.0)]
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_health_with_natural_key_matches_sql(spark, tmp_path):
    complete_key_lines = [
        line
        for line in make_edge_case_lines(900, seed=5)
        if None not in map(line.get, health.NATURAL_KEY)
    ]
    data_dir = write_tables(tmp_path, pos_lines=complete_key_lines)
    scores_df = health.compute_health(
        dataset.sales(spark, data_dir).repartition(5), ["store_name", "supplier"]
    )
    assert_matches_sql(scores_df, health_sql.STORE_SUPPLIER_HEALTH, data_dir)


def test_sample_is_deterministic_subset_of_flagged_lines(spark):
    flagged_df = health.flag_lines(
        make_sales_df(spark, make_edge_case_lines(400, seed=6))
    )
    population = Counter(
        (flag, *line[:14])
        for line in flagged_df.collect()
        for flag in health.FLAG_COLUMNS
        if line[flag] and line.store_name is not None
    )
    group_sizes = Counter((store, issue) for issue, store, *_ in population.elements())
    sample = sample_issue_lines(flagged_df).collect()

    assert (
        not Counter(
            (row.issue, *(row[name] for name in SALES_COLUMNS)) for row in sample
        )
        - population
    )
    expected = [
        (*group, index + 1, n)
        for group, n in group_sizes.items()
        for index in range(min(n, 5))
    ]
    assert_same_rows([row[:4] for row in sample], expected)
    assert_same_rows(sample_issue_lines(flagged_df.repartition(5)), sample)
    assert set(sample_issue_lines(flagged_df, seed=1).collect()) != set(sample)


def test_exact_duplicates_are_sampled_at_same_rate_as_other_lines(spark):
    quantities = [-1] * 10 + list(range(-11, -1))
    return_lines = make_lines(
        "store_name quantity",
        *[(str(store), n) for store in range(200) for n in quantities]
    )
    sample_df = sample_issue_lines(
        health.flag_lines(make_sales_df(spark, return_lines))
    ).filter("issue = 'neg_qty'")
    duplicate_share = sample_df.agg(avg((col("quantity") == -1).cast("int"))).first()[0]
    assert duplicate_share == pytest.approx(0.5, abs=0.05)
