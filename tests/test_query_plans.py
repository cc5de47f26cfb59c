"""Tests for query plan performance: scan pruning, avoiding Python UDFs, and skew handling."""

import re
from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests import builders
from tests.comparing import assert_same_rows
from tillscope.operators import health, joins, promotions, reports
from tillscope.queries import dataset, loading, pricing, profiling
from tillscope.queries import health as health_queries
from tillscope.queries import promotions as promotion_queries
from tillscope.sources import exports
from tillscope.workspace import checkpoint


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        health_queries.line_issue_flags,
        health_queries.daily_issue_rates,
        health_queries.health_by_store,
        promotion_queries.line_discounts,
        promotion_queries.promo_threshold_sweep,
        promotion_queries.promo_summary,
        promotion_queries.promo_cannibalisation,
        health_queries.rrp_history,
        pricing.every_supplier_price_index,
        profiling.profile_histogram,
        loading.coerce_text_lines,
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(
    spark, small_dir, executed_plans, query
):
    query(spark, small_dir).write.format("noop").mode("overwrite").save()
    assert any("FileScan parquet" in plan for plan in executed_plans)
    assert not re.search("Python|MapIn|Cartesian|NestedLoop", "".join(executed_plans))


def test_store_and_supplier_health_uses_two_scans(spark, small_dir, executed_plans):
    for scores_df in health.compute_store_and_supplier_health(
        dataset.sales(spark, small_dir)
    ):
        checkpoint(scores_df)
    assert "".join(executed_plans).count("FileScan parquet") == 2


@pytest.mark.parametrize(
    "query",
    [
        promotion_queries.promo_threshold_sweep,
        health_queries.line_issue_flags,
        loading.coerce_text_lines,
    ],
)
def test_codegen_method_size_is_below_jit_limit(
    spark, small_dir, set_conf, capsys, query
):
    set_conf({"spark.sql.adaptive.enabled": "false"})
    query(spark, small_dir).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_all_export_formats_are_decoded_in_one_python_operator(
    spark, small_dir, plan_of
):
    plan = plan_of(exports.decode(dataset.load_export_files(spark, small_dir)))
    assert re.findall(r"\(\d+\) (\w*(?:Python|MapIn)\w*)", plan) == ["MapInArrow"]


def test_price_index_scans_once_with_column_pruning_and_filter_pushdown(
    spark, small_dir, plan_of
):
    plan = plan_of(
        pricing.price_index(spark, small_dir).filter(col("store_name") == "WEB SHOP")
    )
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    expected_columns = {
        "store_name",
        "sub_department",
        "section",
        "supplier",
        "quantity",
        "total_sales",
    }
    assert {field.split(":")[0] for field in read_schema.split(",")} == expected_columns
    assert "EqualTo(store_name,WEB SHOP)" in plan


def test_top_values_are_limited_before_shuffle(spark, small_dir, plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial",
        plan_of(profiling.profile_top_values(spark, small_dir)),
    )


@pytest.fixture
def flooded_sales(spark, small_dir):
    """Return skewed sales: the sample lines plus 50% more rows, all duplicates of a single line."""
    sales_df = dataset.sales(spark, small_dir)
    duplicates_df = builders.make_sales_df(
        spark, builders.make_lines("total_sales", *[[50]] * (sales_df.count() // 2))
    )
    return checkpoint(sales_df.union(duplicates_df).repartition(8))


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("tag", [health.flag_lines, promotions.tag_lines])
def test_skewed_key_is_distributed_across_tasks(flooded_sales, monkeypatch, tag):
    broadcast_rows = tag(flooded_sales).collect()
    monkeypatch.setattr(joins, "_MAX_HASH_TABLE_BYTES", 0)
    monkeypatch.setattr(joins, "_ROWS_PER_SHARD", 100)
    shuffle_rows = tag(flooded_sales).withColumn("task", spark_partition_id()).collect()

    assert_same_rows([row[:-1] for row in shuffle_rows], broadcast_rows)
    assert (
        max(Counter(row.task for row in shuffle_rows).values()) < len(shuffle_rows) / 4
    )


@pytest.fixture
def catch_all_item(spark):
    """Return one item code with a different description in each of 200 stores (40,000 summary rows)."""
    rows = builders.make_lines(
        "store_name description", *[(f"S{i}", f"D{i}") for i in range(200)]
    )
    return builders.make_sales_df(spark, rows)


def test_catch_all_item_summary_is_distributed_across_tasks(
    catch_all_item, monkeypatch
):
    monkeypatch.setattr(joins, "_TILE_SIDE", 20)
    summary_df = promotions.promo_summary(catch_all_item)
    partition_sizes = [
        size for _, size in summary_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == summary_df.distinct().count() == 40_000
    assert max(partition_sizes) < 40_000 / 4


def test_top_promos_are_limited_before_joining_variants(catch_all_item, executed_plans):
    pairs_df = promotions.build_pair_summary(catch_all_item)
    variants_df = promotions.get_item_variants(catch_all_item)
    top_promos_df = checkpoint(reports.top_uplift(pairs_df, variants=variants_df))
    top_pairs_broadcast_pattern = r"BroadcastExchange.*\n(.*(Filter|Project).*\n)*.*TakeOrderedAndProject\(limit=10"
    assert re.search(top_pairs_broadcast_pattern, executed_plans[-1])
    assert_same_rows(
        top_promos_df, reports.top_uplift(promotions.promo_summary(catch_all_item))
    )


def test_aqe_splits_skewed_join_with_group_totals(flooded_sales, set_conf, plan_of):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    joined_df = joins.with_group_totals(
        flooded_sales, ["store_name"], store_lines="count(*)"
    )
    assert len(joined_df.collect()) == flooded_sales.count()
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize(
    ("limit", "strategy"),
    [(24_000, "broadcast"), (3_000, "shuffle_hash"), (2_999, "merge")],
)
def test_join_strategy_depends_on_measured_size(spark, monkeypatch, limit, strategy):
    monkeypatch.setattr(joins, "_MAX_HASH_TABLE_BYTES", limit)
    assert joins.choose_join_strategy(spark.range(1000)) == strategy


def test_broadcast_size_is_limited_by_smallest_heap():
    session = Mock(
        conf={"spark.driver.memory": "64G", "spark.executor.memory": "4096m"}
    )
    session.sparkContext.master = "yarn"
    assert joins.get_max_hash_table_bytes(session) == 64 << 20
