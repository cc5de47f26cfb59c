from collections import Counter

import pytest
from pyspark.sql.functions import col, expr

from tests.builders import make_df
from tests.comparing import assert_same_rows
from tillscope.operators import profiling, sketches
from tillscope.queries import dataset
from tillscope.queries import profiling as queries
from tillscope.schema import COUNT, NUMBER, TEXT, TEXT_COLUMNS, build_schema


@pytest.fixture(scope="module")
def edge_values(spark):
    rows = [
        {
            "constant": 0.1,
            "lone": 7.0 if n == 0 else None,
            "offset": 1e12 + n,
            "id": str(n),
            "zeros": 0,
        }
        for n in range(3)
    ]
    schema = build_schema(
        constant=NUMBER, lone=NUMBER, void=NUMBER, offset=NUMBER, id=TEXT, zeros=COUNT
    )
    return profiling.compute_value_counts(make_df(spark, rows, schema)).saved()


def test_numeric_statistics_for_degenerate_columns(edge_values):
    statistics_df = profiling.compute_numeric_statistics(edge_values)
    actual_df = statistics_df.select(
        "column_name", "n_values", "std", "p25", "kurtosis"
    )
    expected = [
        ("constant", 3, 0.0, 0.1, None),
        ("lone", 1, None, 7.0, None),
        ("void", 0, None, None, None),
        ("offset", 3, 1.0, 1e12 + 0.5, -1.5),
        ("zeros", 3, 0.0, 0.0, None),
    ]
    assert_same_rows(actual_df, expected, tolerance=1e-14)


def test_histogram_uses_one_bin_for_constant_column_and_last_bin_for_maximum(
    edge_values,
):
    histogram_df = profiling.compute_histogram(edge_values, bins=2).select(
        "column_name", "bin", "n_values"
    )
    expected = [
        ("constant", 0, 3),
        ("lone", 0, 1),
        ("offset", 0, 1),
        ("offset", 1, 2),
        ("zeros", 0, 3),
    ]
    assert_same_rows(histogram_df, expected)


def test_alerts_for_degenerate_columns(edge_values):
    alerts_by_column = {
        "constant": ["constant"],
        "lone": ["constant", "missing"],
        "void": ["missing"],
        "offset": ["unique"],
        "id": ["unique"],
        "zeros": ["constant", "zeros"],
    }
    expected = [
        (name, alert) for name, alerts in alerts_by_column.items() for alert in alerts
    ]
    summary_df = profiling.compute_column_summary(edge_values)
    moments_df = profiling.compute_numeric_moments(edge_values)
    assert_same_rows(profiling.build_column_alerts(summary_df, moments_df), expected)


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir", "empty_dir"])
def tables(request, spark):
    """Return the data directory, its sales row count, and the non-null values of each column."""
    data_dir = request.getfixturevalue(request.param)
    table = dataset.sales(spark, data_dir).toArrow()
    return (
        data_dir,
        len(table),
        {name: table[name].drop_null().to_pylist() for name in table.column_names},
    )


def test_approx_distinct_counts_are_within_tolerance(spark, tables):
    data_dir, _, columns = tables
    rows = queries.approx_distinct_counts(spark, data_dir).collect()
    assert sorted(row.column_name for row in rows) == sorted(columns)
    for name, n_values, estimate in rows:
        assert n_values == len(columns[name])
        assert estimate == pytest.approx(len(set(columns[name])), rel=0.03)


def test_approx_quantiles_are_within_rank_error_bound(spark, tables):
    data_dir, _, columns = tables
    rows = queries.approx_quantiles(spark, data_dir).collect()
    assert len(rows) == 20
    for name, pct, n_values, estimate in rows:
        assert n_values == len(columns[name])
        assert (estimate is None) == (n_values == 0)
        assert (
            sum(value < estimate for value in columns[name])
            <= (pct / 100 + 0.001) * n_values + 1
        )
        assert (
            sum(value <= estimate for value in columns[name])
            >= (pct / 100 - 0.001) * n_values - 1
        )


def test_approx_frequent_values_include_all_heavy_hitters_and_no_rare_values(
    spark, tables
):
    data_dir, n_rows, columns = tables
    exact_counts = Counter(
        (name, value) for name in TEXT_COLUMNS for value in columns[name]
    )
    approx_counts = {
        (name, value): n
        for name, value, n in queries.approx_frequent_values(spark, data_dir).collect()
    }
    assert {key for key, n in exact_counts.items() if n >= 0.01 * n_rows} <= set(
        approx_counts
    )
    for key, estimate in approx_counts.items():
        assert exact_counts[key] >= 0.005 * n_rows
        assert abs(estimate - exact_counts[key]) <= 0.005 * n_rows


def test_frequent_value_is_detected_when_cardinality_exceeds_sketch_capacity(spark):
    text_col = expr(
        "CASE WHEN id % 100 = 0 THEN 'frequent' WHEN id % 201 = 1 THEN 'rare' ELSE string(id) END"
    )
    [row] = sketches.estimate_frequent_values(
        spark.range(0, 400_000, 1, 4).select(text_col.alias("text"))
    ).collect()
    assert (row.text_value, row.approx_rows) == (
        "frequent",
        pytest.approx(4000, abs=1000),
    )


def test_estimates_are_accurate_when_cardinality_exceeds_sketch_capacity(spark):
    numbers_df = spark.range(0, 2_000_000, 1, 16).select(
        (col("id") * 7919 % 2_000_000).alias("number")
    )
    assert sketches.estimate_distinct_counts(
        numbers_df
    ).first().approx_distinct == pytest.approx(2_000_000, rel=0.03)
    for row in sketches.estimate_quantiles(numbers_df).collect():
        assert row.approx_value / 2_000_000 == pytest.approx(row.pct / 100, abs=0.001)
