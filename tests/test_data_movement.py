"""Check that full sales rows are not shuffled, even when their lookup keys are too numerous to broadcast."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.builders import (
    make_edge_case_lines,
    day,
    make_delivery,
    make_df,
    make_lines,
    make_sales_df,
)
from tests.comparing import assert_same_rows
from tillscope import filesystem
from tillscope.operators import bitsets, health, joins, promotions, reports
from tillscope.operators.deliveries import get_latest_lines
from tillscope.operators.frames import aggregate
from tillscope.plans import analytics, audit
from tillscope.plans.history import SalesHistory
from tillscope.schema import DELIVERY_SCHEMA
from tillscope.settings import Settings
from tillscope.sources import stored

SHUFFLE_JOIN = "SortMergeJoin|ShuffledHashJoin"


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(node):
    """Count the shuffle records written by a plan. The plan must already have run, with AQE disabled."""
    records_written = node.metrics().get("shuffleRecordsWritten")
    children = node.children()
    child_total = sum(
        count_shuffled_rows(children.apply(n)) for n in range(children.size())
    )
    return child_total + (
        records_written.get().value() if records_written.isDefined() else 0
    )


@pytest.mark.parametrize(("limit", "shuffled"), [(10_000, False), (100, True)])
def test_promo_tagging_avoids_shuffle_join_when_bitset_fits(
    spark, monkeypatch, limit, shuffled
):
    monkeypatch.setattr(joins, "_MAX_HASH_TABLE_BYTES", limit)
    promo_status = {
        (f"S{store}", f"I{item}"): (store * item) % 3 == 1
        for store in range(50)
        for item in range(70)
    }
    rows = [
        (*pair, day(n), 50 if on_promo or n == 1 else 100)
        for pair, on_promo in promo_status.items()
        for n in (1, 2)
    ]
    rows += [
        (*pair, day(n), 50) for pair in [(None, "I1"), ("S1", None)] for n in (1, 2)
    ]
    tagged_df = promotions.tag_lines(
        make_sales_df(
            spark, make_lines("store_name item_code date_of_sale total_sales", *rows)
        )
    )

    assert bool(re.search(SHUFFLE_JOIN, get_executed_plan(tagged_df))) == shuffled
    expected = [
        (store, item, promo_status.get((store, item), False))
        for store, item, *_ in rows
    ]
    assert_same_rows(tagged_df.select("store_name", "item_code", "on_promo"), expected)


@pytest.fixture
def few_repeats(spark):
    """Return sales with 2,000 keys: 100 have an exact duplicate and 100 have a second sale from another supplier."""
    rows = [(f"I{n % 20}", day(1 + n // 20), 100, "V1") for n in range(2000)]
    rows += rows[:100] + [(item, date, 50, "V2") for item, date, *_ in rows[100:200]]
    return make_sales_df(
        spark, make_lines("item_code date_of_sale total_sales supplier", *rows)
    )


def test_duplicate_candidates_include_all_duplicates_and_few_false_positives(
    few_repeats,
):
    rows = bitsets.flag_duplicate_candidates(
        few_repeats, health.NATURAL_KEY, "suspect"
    ).collect()
    assert all(row.suspect for row in rows if row.date_of_sale <= day(10))
    assert len(rows) == 2200 and sum(row.suspect for row in rows) < 500


@pytest.mark.parametrize("limit", [0, 200, 5000])
def test_duplicate_detection_is_exact_despite_bitset_collisions(
    few_repeats, monkeypatch, limit
):
    monkeypatch.setattr(joins, "_MAX_HASH_TABLE_BYTES", limit)
    duplicate_keys_df = health.duplicate_keys(few_repeats)
    assert not re.search(SHUFFLE_JOIN, get_executed_plan(duplicate_keys_df))
    assert_same_rows(
        duplicate_keys_df.select("n_lines", "n_distinct_lines"), [(2, 1), (2, 2)] * 100
    )
    assert_same_rows(
        health.flag_lines(few_repeats).groupBy("dup_key").count(),
        [(True, 400), (False, 1800)],
    )


def test_initial_history_load_avoids_sort(spark, tmp_path, executed_plans):
    dates = [day(n) for n in (40, 3, 35, 1, 2)]
    history = SalesHistory(spark, tmp_path)
    history.start_from(
        make_sales_df(spark, make_lines("date_of_sale", *zip(dates))).coalesce(1)
    )

    assert executed_plans and "Sort" not in "".join(executed_plans)
    assert_same_rows(history.read().select("date_of_sale"), list(zip(dates)))
    assert len(list(tmp_path.glob("settled/month=*/*.parquet"))) == 2
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_in_place_daily_totals_match_shuffled_aggregation(few_repeats):
    assert_same_rows(
        promotions.aggregate_daily_totals(few_repeats, in_place=True),
        promotions.aggregate_daily_totals(few_repeats),
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_get_latest_lines_avoids_shuffle_join(spark):
    old_delivery = make_delivery(1, 0, make_lines("item_code", ["old"]))
    new_delivery = make_delivery(2, 1, make_lines("item_code", ["new"]))
    latest_df = get_latest_lines(
        make_df(spark, old_delivery + new_delivery + new_delivery, DELIVERY_SCHEMA)
    )
    assert not re.search(SHUFFLE_JOIN, get_executed_plan(latest_df))
    assert_same_rows(latest_df.select("item_code"), [["new"]])


@pytest.mark.parametrize("limit", [0, 5000])
def test_compute_health_groups_by_hash_instead_of_natural_key(
    few_repeats, monkeypatch, executed_plans, limit
):
    monkeypatch.setattr(joins, "_MAX_HASH_TABLE_BYTES", limit)
    scores_df = health.compute_health(few_repeats, ["supplier"])

    assert not re.search(r"keys=\[[^]]*date_of_sale", "".join(executed_plans))
    assert_same_rows(
        scores_df.select("supplier", "rows", "dup_rate"),
        [("V1", 2100, 0.1429), ("V2", 100, 1.0)],
    )


def test_supplier_ranking_with_barcode_key_avoids_grouping_by_full_key(
    spark, executed_plans
):
    rows = [(None, str(n), "V1" if n else "V2") for n in range(200)] + [
        (None, "0", "V3"),
        (None, "x", "V3"),
    ]
    scores_df = health.compute_health(
        make_sales_df(spark, make_lines("item_code item_barcode supplier", *rows)),
        ["supplier"],
    )
    ranking_df = reports.rank_suppliers(scores_df).select(
        "position", "supplier", "dup_rate"
    )

    assert not re.search(r"keys=\[[^]]*date_of_sale", "".join(executed_plans))
    assert_same_rows(ranking_df, [(1, "V2", 1.0), (2, "V3", 0.5), (3, "V1", 0.0)])


@pytest.mark.parametrize("n_lines", [2000, 8000])
def test_hashes_per_task_stay_bounded_as_table_grows(spark, monkeypatch, n_lines):
    partition_sizes = []

    def aggregate_spy(df, by, **measures):
        partition_sizes.extend(
            size for _, size in df.groupBy(spark_partition_id()).count().collect()
        )
        return aggregate(df, by, **measures)

    monkeypatch.setattr(bitsets, "_HASHES_PER_TASK", 200, raising=False)
    monkeypatch.setattr(bitsets, "aggregate", aggregate_spy)
    rows = [(f"I{n}", "V1") for n in range(n_lines)] + [
        (f"I{n}", "V2") for n in range(n_lines // 100)
    ]
    scores_df = health.compute_health(
        make_sales_df(spark, make_lines("item_code supplier", *rows)).coalesce(1),
        ["supplier"],
    )

    assert max(partition_sizes) < 300
    ranking_df = reports.rank_suppliers(scores_df).select(
        "position", "supplier", "dup_rate"
    )
    assert_same_rows(ranking_df, [(1, "V2", 1.0), (2, "V1", 0.01)])


def test_pair_totals_skip_daily_shuffle_for_single_line_days(few_repeats, set_conf):
    set_conf({"spark.sql.adaptive.enabled": "false"})
    pair_totals_df = promotions.aggregate_pair_totals(few_repeats).select(
        "promo_days_count", "baseline_days_count", "units"
    )

    assert_same_rows(pair_totals_df.collect(), [(5, 95, 110.0)] * 20)
    assert (
        0
        < count_shuffled_rows(pair_totals_df._jdf.queryExecution().executedPlan())
        < 1000
    )


def test_audited_run_groups_only_duplicate_candidates_by_day(
    few_repeats, tmp_path, executed_plans
):
    settings = Settings(focal_pattern="V1")
    audit_df = audit.reconcile_line_counts(
        few_repeats, analytics.analyse(few_repeats, str(tmp_path), settings), settings
    )

    daily_agg_plans = [
        plan for plan in executed_plans if re.search(r"keys=\[[^]]*date_of_sale", plan)
    ]
    assert daily_agg_plans and all(
        re.search("Filter.*_words", plan) for plan in daily_agg_plans
    )
    assert_same_rows(audit_df.select("lines_loaded", "lines_used"), [(2200, 2200)] * 5)


def test_large_run_avoids_shuffling_every_pair_from_every_partition(
    spark, tmp_path, monkeypatch
):
    rows = [
        (f"S{n % 5}", f"I{n // 5 % 60}", day(1 + n // 300), 70 + n % 7 * 5, f"V{n % 3}")
        for n in range(4800)
    ]
    sales_df = make_sales_df(
        spark,
        make_lines(
            "store_name item_code date_of_sale total_sales supplier", *rows, *rows[:50]
        ),
    )
    sales_df = sales_df.repartitionByRange(8, "date_of_sale")
    settings = Settings(focal_pattern="V1")
    original_promo_summary = promotions.promo_summary
    partial_agg_counts = []
    expected = analytics.analyse(sales_df, str(tmp_path / "small"), settings)

    def promo_summary_spy(df, *args):
        partial_agg_counts.append(
            df.select(spark_partition_id(), "store_name", "item_code")
            .distinct()
            .count()
        )
        return original_promo_summary(df, *args)

    monkeypatch.setattr(stored, "_ROWS_PER_TASK", 1000, raising=False)
    monkeypatch.setattr(promotions, "promo_summary", promo_summary_spy)
    actual = analytics.analyse(sales_df, str(tmp_path / "large"), settings)

    assert 300 <= sum(partial_agg_counts) <= 600
    for name, expected_df in expected.items():
        assert_same_rows(actual[name], expected_df)


@pytest.mark.parametrize("n_without_item", [0, 4000])
def test_clustered_copy_preserves_rows_avoids_skew_and_is_cleaned_up(
    spark, monkeypatch, n_without_item
):
    monkeypatch.setattr(stored, "_ROWS_PER_TASK", 500)
    item_lines = make_lines(
        "item_code", *[[f"I{n}"] for n in range(4000)], *[[None]] * n_without_item
    )
    sales_df = make_sales_df(
        spark, item_lines + make_edge_case_lines(100, seed=4)
    ).repartition(8)
    with stored.clustered(sales_df, "item_code") as clustered_df:
        assert clustered_df.dtypes == sales_df.dtypes
        assert_same_rows(clustered_df, sales_df)
        assert (
            max(
                size
                for _, size in clustered_df.groupBy(spark_partition_id())
                .count()
                .collect()
            )
            < len(item_lines) / 3
        )
        files = clustered_df.inputFiles()
    assert files and not any(filesystem.exists(spark, path) for path in files)
