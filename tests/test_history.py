import pytest

from tests.builders import (
    make_edge_case_deliveries,
    make_edge_case_lines,
    day,
    make_delivery,
    make_df,
    make_lines,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.stops import stop_while_replacing
from tillscope.plans.history import SalesHistory, UpliftTable, merge_deliveries
from tillscope.queries import incremental_sql
from tillscope.schema import DELIVERY_SCHEMA, STANDARD_COLUMNS

COLUMNS = "store_name date_of_sale item_code"
INITIAL_LINES = make_lines(
    COLUMNS, ("A", day(1), "old"), ("A", day(2), "kept"), (None, None, "stray")
)


def merge(spark, history_dir, deliveries, initial_lines=INITIAL_LINES, **options):
    deliveries_df = make_df(spark, deliveries, DELIVERY_SCHEMA)
    return merge_deliveries(
        deliveries_df, history_dir, make_df(spark, initial_lines), **options
    )


def read_item_codes(table):
    return sorted(row.item_code for row in table.read().collect())


def test_merge_is_invariant_to_order_batching_replays_and_compaction(spark, tmp_path):
    """The delivery rows are in random order, so most deliveries span both batches."""
    initial_lines = make_edge_case_lines(600, seed=8)
    deliveries = make_edge_case_deliveries(40, seed=9)
    data_dir = write_tables(
        tmp_path / "data", pos_lines=initial_lines, pos_deliveries=deliveries
    )
    history_dir = tmp_path / "history"
    midpoint = len(deliveries) // 2

    history, _ = merge(
        spark, history_dir, deliveries[midpoint:], initial_lines, keep_uplift=True
    )
    history.compact()
    history, uplift = merge(
        spark, history_dir, deliveries[: midpoint + 30], initial_lines
    )

    merged_df = history.read().select(*STANDARD_COLUMNS, "delivery_id")
    assert_matches_sql(merged_df, incremental_sql.MERGED_HISTORY, data_dir)
    assert_matches_sql(uplift.read(), incremental_sql.MERGED_UPLIFT, data_dir)


def test_merge_ignores_stale_version_without_rewriting_base_files(spark, tmp_path):
    merge(
        spark,
        tmp_path,
        make_delivery(1, 9, make_lines(COLUMNS, ("A", day(1), "newer"))),
    )
    base_files = set((tmp_path / "settled").rglob("*.parquet"))
    history, _ = merge(
        spark,
        tmp_path,
        make_delivery(2, 8, make_lines(COLUMNS, ("A", day(1), "older"))),
    )

    assert read_item_codes(history) == ["kept", "newer", "stray"]
    assert set((tmp_path / "settled").rglob("*.parquet")) == base_files


def test_uplift_update_reads_only_replaced_days_and_appends_only_affected_pairs(
    spark, tmp_path
):
    merge(
        spark,
        tmp_path,
        [],
        [*INITIAL_LINES, *make_lines(COLUMNS, ("A", day(40), "old"))],
        keep_uplift=True,
    )
    files_before = set((tmp_path / "uplift").rglob("*.parquet"))
    # Deliberately corrupt the February partition so that any read of it fails.
    [february_file] = (tmp_path / "settled").glob("month=2024-02-01/*.parquet")
    february_file.write_bytes(b"damaged")
    _, uplift = merge(
        spark, tmp_path, make_delivery(1, 0, make_lines(COLUMNS, ("A", day(1), "new")))
    )

    assert_same_rows(
        uplift.read().select("item_code", "baseline_days_count"),
        [("kept", 1), ("new", 1), ("old", 1)],
    )
    files_after = set((tmp_path / "uplift").rglob("*.parquet"))
    assert (
        files_before < files_after
        and spark.read.parquet(*map(str, files_after - files_before)).count() == 2
    )
    assert not list(tmp_path.glob("*.staged*"))


@pytest.mark.parametrize("table", ["uplift", "recent"])
def test_retry_after_interrupted_merge_does_not_lose_or_duplicate_rows(
    spark, tmp_path, table
):
    merge(
        spark,
        tmp_path,
        make_delivery(1, 0, make_lines(COLUMNS, ("A", day(3), "neighbour"))),
    )
    restatement = make_delivery(2, 1, make_lines(COLUMNS, ("A", day(1), "new")))
    with stop_while_replacing(table):
        merge(spark, tmp_path, restatement, keep_uplift=True)
    history, uplift = merge(spark, tmp_path, restatement)

    assert read_item_codes(history) == ["kept", "neighbour", "new", "stray"]
    assert read_item_codes(uplift) == ["kept", "neighbour", "new"]


def test_interrupted_compaction_completes_on_retry(spark, tmp_path):
    history, _ = merge(
        spark, tmp_path, make_delivery(1, 0, make_lines(COLUMNS, ("A", day(1), "new")))
    )
    with stop_while_replacing("settled"):
        history.compact()
    SalesHistory(spark, tmp_path).compact()

    compacted_df = spark.read.parquet(str(tmp_path / "settled"))
    assert_same_rows(compacted_df.select("item_code"), [["kept"], ["new"], ["stray"]])
    assert spark.read.parquet(str(tmp_path / "recent")).isEmpty()


def test_initial_lines_do_not_overwrite_history_created_without_them(spark, tmp_path):
    delivery = make_delivery(1, 0, make_lines(COLUMNS, ("A", day(1), "delivered")))
    history, _ = merge_deliveries(make_df(spark, delivery, DELIVERY_SCHEMA), tmp_path)
    history.compact()
    history, _ = merge(spark, tmp_path, [])
    assert read_item_codes(history) == ["delivered"]


def test_existing_tables_reject_mismatched_settings(spark, tmp_path):
    SalesHistory(spark, tmp_path)
    UpliftTable(spark, tmp_path)
    with pytest.raises(ValueError, match="use a new folder"):
        SalesHistory(spark, tmp_path, columns=COLUMNS.split())
    with pytest.raises(ValueError, match="use a new folder"):
        UpliftTable(spark, tmp_path, discount_threshold=0.2)
