import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.builders import make_edge_case_lines, day, make_df, make_lines, make_sales_df
from tests.comparing import assert_same_rows, connect
from tillscope.models import demand, price_levels, sections, segments
from tillscope.operators import joins
from tillscope.operators.health import RATE_COLUMNS
from tillscope.queries import health_sql, models, promotions_sql
from tillscope.sources.results import RESULT_SCHEMAS, STORE_HEALTH


def run_reference_sql(data_dir, sql):
    with connect(data_dir) as connection:
        return connection.sql(sql).df()


@pytest.mark.parametrize(
    "query",
    [
        models.store_price_levels,
        models.store_health_segments,
        models.daily_units_model,
        models.section_from_description,
        models.modelled_promo_gain,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def solve_price_levels(units, revenue):
    """Solve for store price levels by least squares, given store-by-item matrices of units and revenue."""
    store_revenue = revenue.sum(axis=1)
    coefficients = np.vstack(
        [
            (units / units.sum(axis=0)) @ revenue.T - np.diag(store_revenue),
            store_revenue,
        ]
    )
    return (
        1
        / np.linalg.lstsq(
            coefficients, [0] * len(store_revenue) + [store_revenue.sum()]
        )[0]
    ).tolist()


def test_price_levels_match_direct_solution(spark, awkward_dir):
    valid_pdf = run_reference_sql(awkward_dir, health_sql.LINE_ISSUE_FLAGS).query(
        "quantity > 0 and total_sales > 0 and not extreme_price and item_code.notna()"
    )
    totals_pdf = valid_pdf.pivot_table(
        ["quantity", "total_sales"], "store_name", "item_code", "sum", fill_value=0
    )
    levels = solve_price_levels(
        totals_pdf["quantity"].to_numpy(), totals_pdf["total_sales"].to_numpy()
    )

    expected = zip(
        totals_pdf.index, valid_pdf.groupby("store_name").size().tolist(), levels
    )
    assert_same_rows(models.store_price_levels(spark, awkward_dir), expected)


def test_price_levels_of_sparsely_connected_and_isolated_stores(spark):
    true_levels = {"A": 1.0, "B": 1.25, "C": 2.0, "D": 0.5}
    exclusive_items = [
        (store, f"only {store}", 1000, 100_000 * level)
        for store, level in true_levels.items()
    ]
    shared_items = [
        (store, item, 1, 100 * true_levels[store])
        for item in ("AB", "BC", "CD")
        for store in item
    ]
    rows = make_lines(
        "store_name item_code quantity total_sales",
        *exclusive_items,
        *shared_items,
        ("E", "lone", 2, 70),
    )
    total_units = 1002 * 2 + 1001 * 2
    mean_level = (1001 * (1.0 + 0.5) + 1002 * (1.25 + 2.0)) / total_units

    levels_df = price_levels.estimate_store_price_levels(
        make_sales_df(spark, rows)
    ).drop("n_lines")
    expected = [(store, level / mean_level) for store, level in true_levels.items()] + [
        ("E", 1.0)
    ]
    assert_same_rows(levels_df, expected, tolerance=1e-7)


def test_price_levels_converge_without_reshuffling_cached_data(
    spark, monkeypatch, executed_plans
):
    """Each store shares one item with the next, and no table is small enough to broadcast."""
    monkeypatch.setattr(joins, "_MAX_HASH_TABLE_BYTES", 0)
    rng = np.random.default_rng(0)
    units = (np.eye(20, 21) + np.eye(20, 21, 1)) * rng.integers(1, 9, (20, 21))
    revenue = units * rng.uniform(70, 140, units.shape)
    rows = [
        (f"{store:02}", str(item), units[store, item], revenue[store, item])
        for store, item in np.argwhere(units)
    ]

    levels_df = price_levels.estimate_store_price_levels(
        make_sales_df(
            spark, make_lines("store_name item_code quantity total_sales", *rows)
        )
    )
    assert [row.price_level for row in sorted(levels_df.collect())] == pytest.approx(
        solve_price_levels(units, revenue), rel=1e-7
    )
    iteration_plans = [plan for plan in executed_plans if "chain_price" in plan]
    assert len(iteration_plans) >= 20
    for plan in iteration_plans:
        assert plan.count("InMemoryTableScan") == 2
        assert not re.search(
            r"Exchange.*\n(.*(Filter|Project).*\n)*.*InMemoryTableScan", plan
        )


def test_price_levels_raise_when_convergence_stalls(spark, monkeypatch):
    monkeypatch.setattr(price_levels, "_PATIENCE", 2)
    monkeypatch.setattr(price_levels, "_best_mix", lambda _: lit(1.0))
    with pytest.raises(RuntimeError, match="did not settle"):
        price_levels.estimate_store_price_levels(
            make_sales_df(spark, make_edge_case_lines(200, seed=1))
        )


def test_health_segments_converge_with_low_within_cluster_variance(spark, medium_dir):
    stores_pdf = models.store_health_segments(spark, medium_dir).toPandas()
    points = stores_pdf[list(RATE_COLUMNS)].to_numpy()
    centroids_pdf = stores_pdf.groupby("segment")[list(RATE_COLUMNS)].mean()
    distances = np.linalg.norm(points[:, None] - centroids_pdf.to_numpy(), axis=2)

    assert list(centroids_pdf.index) == [0, 1, 2, 3]
    assert centroids_pdf.sum(axis=1).is_monotonic_increasing
    assert distances.argmin(axis=1).tolist() == stores_pdf.segment.tolist()
    assert stores_pdf.distance.to_numpy() == pytest.approx(
        distances.min(axis=1), abs=1e-9
    )
    assert (stores_pdf.distance**2).sum() < 0.5 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_clustering_handles_fewer_distinct_points_than_segments(spark):
    rows = [
        dict.fromkeys(RATE_COLUMNS, rate) | {"store_name": store}
        for store, rate in zip("ABC", [0.5, 0.1, 0.5])
    ]
    segments_df = segments.cluster_stores_by_health(
        make_df(spark, rows, RESULT_SCHEMAS[STORE_HEALTH])
    )
    assert_same_rows(
        segments_df.drop(*RATE_COLUMNS), [("A", 1, 0.0), ("B", 0, 0.0), ("C", 1, 0.0)]
    )


def test_forecast_outperforms_item_mean_baseline_on_holdout(spark, medium_dir):
    daily_pdf = run_reference_sql(medium_dir, promotions_sql.DAILY_SALES)
    train_pdf = daily_pdf[daily_pdf.date_of_sale < "2024-06-01"]
    forecast_pdf = models.daily_units_model(spark, medium_dir).toPandas()
    item_means = forecast_pdf.item_code.map(
        train_pdf.groupby("item_code").units.mean()
    ).fillna(train_pdf.units.mean())

    assert len(forecast_pdf) == len(daily_pdf) - len(train_pdf)
    assert forecast_pdf.predicted_units.between(0, 1e6).all()
    mae = (forecast_pdf.units - forecast_pdf.predicted_units).abs().mean()
    assert mae < 0.9 * (forecast_pdf.units - item_means).abs().mean()


def test_forecast_has_no_target_leakage(spark):
    rows = make_edge_case_lines(400, seed=7) + make_lines(
        "store_name item_code date_of_sale", ("new", "new", day(170))
    )
    sales_df = make_sales_df(spark, rows)
    is_holdout = col("date_of_sale") >= lit(models.FORECAST_START_DATE)
    inflated_df = sales_df.withColumn(
        "quantity", col("quantity") * when(is_holdout, 64).otherwise(1)
    )
    forecast_df, inflated_forecast_df = (
        demand.forecast_daily_units(df, models.FORECAST_START_DATE)
        for df in (sales_df, inflated_df)
    )

    predictions = forecast_df.drop("units").collect()
    assert all(0 <= row.predicted_units < 1e6 for row in predictions)
    assert_same_rows(inflated_forecast_df.drop("units"), predictions)


def test_forecast_is_zero_without_training_data(spark):
    forecast_df = demand.forecast_daily_units(
        make_sales_df(spark, make_lines("quantity", [5])), day(1)
    )
    assert_same_rows(forecast_df.select("units", "predicted_units"), [(5.0, 0.0)])


def test_promo_uplift_recovers_known_effect(spark):
    """Promotions double the units at 80% of the price. One store-item pair and one item are always promoted."""
    rng = random.Random(0)
    rows = []
    for store in range(1, 7):
        for item in range(1, 7):
            for day_number in range(1, 85):
                is_promo = item == 6 or (store, item) == (5, 4) or rng.random() < 0.2
                units = store * item * (2 if is_promo else 1)
                rows.append(
                    (
                        str(store),
                        str(item),
                        day(day_number),
                        units,
                        units * (80 if is_promo else 100),
                    )
                )
    sales_df = make_sales_df(
        spark,
        make_lines("store_name item_code date_of_sale quantity total_sales", *rows),
    )

    for episode in demand.estimate_promo_uplift(sales_df).collect():
        baseline_units = (
            int(episode.store_name) * int(episode.item_code) * episode.promo_days
        )
        assert episode.basis == ("chain" if episode.item_code == "6" else "item")
        assert episode.extra_units == pytest.approx(baseline_units, rel=0.15)
        assert episode.extra_revenue == pytest.approx(60 * baseline_units, rel=0.25)


def make_constant_sales(store, item, day_numbers, price, rrp):
    """Build one sales line of ten units for each of the given days."""
    rows = [
        (store, item, day(day_number), 10, 10 * price, rrp)
        for day_number in day_numbers
    ]
    return make_lines(
        "store_name item_code date_of_sale quantity total_sales rrp", *rows
    )


@pytest.mark.parametrize(
    "first_promo_day", [61, 80], ids=["at the rise", "after the rise"]
)
def test_promo_uplift_uses_new_baseline_price_after_increase(spark, first_promo_day):
    """The price rises from 100 to 150 on day 61. Five promo days at 120 add no units, so revenue falls by 1,500."""
    rows = [
        *make_constant_sales("A", "X", range(1, 61), 100, 100),
        *make_constant_sales("A", "X", range(61, first_promo_day), 150, 150),
        *make_constant_sales(
            "A", "X", range(first_promo_day, first_promo_day + 5), 120, 150
        ),
        *make_constant_sales("A", "X", [first_promo_day + 5], 1500, 150),
        *make_constant_sales("A", "X", [first_promo_day + 9], 150, 150),
    ]
    [episode] = demand.estimate_promo_uplift(make_sales_df(spark, rows)).collect()
    assert episode.extra_revenue == pytest.approx(-1500)


def test_promo_uplift_uses_store_specific_price_level(spark):
    """Store B's prices are 50% higher than A's. It never sells Y at its regular price, which would be 300."""
    rows = [
        *make_constant_sales("A", "X", range(1, 31), 100, 100),
        *make_constant_sales("B", "X", range(1, 31), 150, 100),
        *make_constant_sales("A", "Y", range(1, 36), 200, 200),
        *make_constant_sales("A", "X", range(31, 36), 80, 100),
        *make_constant_sales("B", "X", range(31, 36), 80, 100),
        *make_constant_sales("B", "Y", range(31, 36), 160, 200),
    ]
    uplift_df = demand.estimate_promo_uplift(make_sales_df(spark, rows)).select(
        "store_name", "item_code", "extra_revenue"
    )
    assert_same_rows(
        uplift_df, [("A", "X", -1000.0), ("B", "X", -3500.0), ("B", "Y", -7000.0)]
    )


def test_token_shared_by_many_sections_contributes_to_prediction(spark):
    labeled = [(f"a{n}", "MIX", f"S{n:02}") for n in range(11)] + [
        (f"b{n}", "OIL", "OIL") for n in range(3)
    ]
    predictions_df = sections.propose_sections(
        make_sales_df(
            spark,
            make_lines("item_code description section", *labeled, ("c", "MIX", None)),
        )
    )
    assert_same_rows(predictions_df, [("c", "MIX", "S00")])


def test_promo_uplift_covers_every_episode(spark, awkward_dir):
    uplift_df = models.modelled_promo_gain(spark, awkward_dir).where(
        "baseline_units >= 0"
    )
    common_columns = [
        "store_name",
        "item_code",
        "start_date",
        "end_date",
        "promo_days",
        "units",
    ]
    with connect(awkward_dir) as connection:
        episodes = (
            connection.sql(promotions_sql.PROMO_EPISODES)
            .select(*common_columns)
            .fetchall()
        )
    assert_same_rows(uplift_df.select(*common_columns), episodes)


def test_section_prediction_is_accurate_on_holdout_items(spark, medium_dir):
    items_pdf = run_reference_sql(
        medium_dir, "SELECT DISTINCT item_code, description, section FROM pos_lines"
    )
    items_pdf = items_pdf.dropna(subset="item_code")
    is_holdout = items_pdf.item_code.str[-1].isin(["0", "1"])
    to_predict_pdf = items_pdf[
        items_pdf.item_code.isin(
            items_pdf.item_code[is_holdout | items_pdf.section.isna()]
        )
    ]
    predictions_pdf = models.section_from_description(spark, medium_dir).toPandas()

    join_keys = ["item_code", "description"]
    assert_same_rows(
        predictions_pdf[join_keys].to_numpy(),
        to_predict_pdf[join_keys].dropna().drop_duplicates().to_numpy(),
    )
    evaluation_pdf = items_pdf[is_holdout].dropna().merge(predictions_pdf, on=join_keys)
    assert (evaluation_pdf.section == evaluation_pdf.predicted_section).mean() > 0.8


def test_section_prediction_ignores_case_and_whitespace_and_defaults_to_most_frequent(
    spark,
):
    labeled = [
        ("1", "GREEN TEA 50G", "TEA"),
        ("2", "FRY OIL 50G", "OIL"),
        ("3", "SEED OIL", "OIL"),
    ]
    unlabeled = [
        ("4", " black tea 50g ", None),
        ("5", "", None),
        ("6", "???", None),
        ("7", None, None),
    ]

    def predict_sections(rows):
        predictions_df = sections.propose_sections(
            make_sales_df(spark, make_lines("item_code description section", *rows))
        )
        return predictions_df.drop("description")

    assert_same_rows(
        predict_sections(labeled + unlabeled),
        [("4", "TEA"), ("5", "OIL"), ("6", "OIL")],
    )
    assert_same_rows(
        predict_sections(unlabeled), [("4", None), ("5", None), ("6", None)]
    )
