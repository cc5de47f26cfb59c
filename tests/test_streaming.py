"""Check that streaming jobs match the batch queries across micro-batches and after a mid-batch failure."""

from functools import partial
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import (
    make_arrow_table,
    make_edge_case_deliveries,
    make_edge_case_lines,
    make_parquet_bytes,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.stops import stop_while_replacing
from tillscope import filesystem
from tillscope.operators.health import NATURAL_KEY
from tillscope.queries import dataset, health_sql, incremental_sql, pricing_sql
from tillscope.streaming import export_ingest
from tillscope.streaming.base import read_file_stream
from tillscope.streaming.daily_sales import DailySales
from tillscope.streaming.export_ingest import DropFolderIngest
from tillscope.streaming.issue_rates import IssueRates
from tillscope.streaming.price_index import PriceIndex
from tillscope.streaming.promo_status import PromoStatus
from tillscope.streaming.store_health import StoreHealth
from tillscope.workspace import get_shared_folder

# Sort lines with a null in the natural key last, so the duplicate detection key changes in the second batch.
ROWS = {
    "pos_lines": sorted(
        make_edge_case_lines(900, seed=10),
        key=lambda line: None in map(line.get, NATURAL_KEY),
    ),
    "pos_deliveries": make_edge_case_deliveries(40, seed=11),
}
FocalPriceIndex = partial(PriceIndex, focal_pattern=dataset.FOCAL_PATTERN)


@pytest.mark.parametrize(
    ("job", "table", "stopped_at", "sql"),
    [
        (
            DailySales,
            "pos_deliveries",
            "daily_sales",
            incremental_sql.DELIVERED_DAILY_SALES,
        ),
        (
            IssueRates,
            "pos_deliveries",
            "issue_rates",
            incremental_sql.SENDING_DAY_ISSUE_RATES,
        ),
        (PromoStatus, "pos_lines", "promo_status", incremental_sql.PROMO_STATUS),
        (FocalPriceIndex, "pos_lines", "chain_totals", pricing_sql.PRICE_INDEX),
        (StoreHealth, "pos_lines", "store_totals", health_sql.STORE_HEALTH),
    ],
    ids=["daily sales", "issue rates", "promo status", "price index", "store health"],
)
def test_stream_matches_sql_after_each_batch_and_recovers_from_failure(
    spark, tmp_path, job, table, stopped_at, sql
):
    rows = ROWS[table]
    schema = dataset.TABLE_SCHEMAS[table]
    first_batch = rows[: len(rows) * 2 // 3]
    second_batch = rows[len(rows) * 2 // 3 :]
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_stream():
        return job(spark, tmp_path / "job").catch_up(
            read_file_stream(spark, input_dir, schema)
        )

    pq.write_table(make_arrow_table(first_batch, schema), input_dir / "early.parquet")
    assert_matches_sql(
        run_stream(), sql, write_tables(tmp_path / "early", **{table: first_batch})
    )

    pq.write_table(make_arrow_table(second_batch, schema), input_dir / "late.parquet")
    with stop_while_replacing(stopped_at):
        run_stream()
    full_data_dir = write_tables(tmp_path / "all", **{table: rows})
    assert_matches_sql(run_stream(), sql, full_data_dir)
    if job is FocalPriceIndex:
        assert_matches_sql(
            job(spark, tmp_path / "job").rollup(),
            pricing_sql.PRICE_INDEX_ROLLUP,
            full_data_dir,
        )


@pytest.mark.parametrize(
    "job",
    [PromoStatus, FocalPriceIndex, StoreHealth],
    ids=["promos", "prices", "health"],
)
def test_small_batch_writes_incrementally_and_cleans_up_checkpoints(
    spark, small_dir, tmp_path, job
):
    history = pq.read_table(dataset.path(small_dir, "pos_lines"))
    input_dir = tmp_path / "inbox"
    job_dir = tmp_path / "job"
    input_dir.mkdir()
    scratch_files_before = set(
        filesystem.list_files_recursive(spark, get_shared_folder(spark))
    )

    def run_batch_and_list_files(file_name, rows):
        pq.write_table(rows, input_dir / file_name)
        job(spark, job_dir).catch_up(
            read_file_stream(spark, input_dir, dataset.TABLE_SCHEMAS["pos_lines"])
        )
        return set(job_dir.glob("*/[ab]/*/*.parquet"))

    base_files = run_batch_and_list_files("history.parquet", history)
    all_files = run_batch_and_list_files(
        "more.parquet", history.take(list(range(0, len(history), 50))[:100])
    )
    assert base_files < all_files
    assert (
        max(
            pq.read_metadata(part_file).num_rows for part_file in all_files - base_files
        )
        <= 100
    )
    assert (
        set(filesystem.list_files_recursive(spark, get_shared_folder(spark)))
        <= scratch_files_before
    )


def test_drop_folder_files_are_ingested_exactly_once(spark, tmp_path):
    drop_dir = tmp_path / "drop"
    drop_dir.mkdir()
    job = DropFolderIngest(spark, tmp_path / "job")

    (drop_dir / "first file.csv").write_text("Store,Qty\nA,1\nA,1\n")
    (drop_dir / "notes.json").write_text("{}")
    job.catch_up(job.arrivals(drop_dir, max_files_per_batch=1))

    (drop_dir / "empty.csv").touch()
    (drop_dir / "_again [2].csv").write_text("Store,Qty\nA,1\nA,1\n")
    (drop_dir / "other.pq").write_bytes(
        make_parquet_bytes(pa.table({"Units": [2], "Store Name": ["B"]}))
    )
    # The unclosed quote is synthetic test data.
    (drop_dir / "torn.csv").write_text('Store\n"C')
    with stop_while_replacing("refused_files"):
        job.watch(drop_dir)
    loaded_df = job.watch(drop_dir)

    assert_same_rows(
        loaded_df.select("store_name", "quantity"), [("A", 1.0)] * 4 + [("B", 2.0)]
    )
    rejected_df = job.refused_files().select("file_name", "status")
    assert_same_rows(
        rejected_df,
        [
            ("notes.json", "unsupported"),
            ("torn.csv", "unreadable"),
            ("empty.csv", "unreadable"),
        ],
    )


def test_empty_drop_folder_is_polled_at_configured_interval(
    spark, tmp_path, monkeypatch
):
    mock_time = Mock(**{"sleep.side_effect": InterruptedError})
    monkeypatch.setattr(export_ingest, "time", mock_time)
    (tmp_path / "drop").mkdir()
    with pytest.raises(InterruptedError):
        DropFolderIngest(spark, tmp_path / "job").watch(tmp_path / "drop", "5 minutes")
    mock_time.sleep.assert_called_once_with(300)
