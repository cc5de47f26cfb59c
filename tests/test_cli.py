"""End-to-end tests of the CLI jobs, from input files to saved tables."""

import csv

import pyarrow.parquet as pq
import pytest

from tests.builders import make_arrow_table, day, make_delivery, make_lines
from tillscope.cli import main
from tillscope.plans.ingest import sales_path
from tillscope.schema import DELIVERY_SCHEMA
from tillscope.settings import Settings
from tillscope.sources.results import RESULT_SCHEMAS

SALES_CSV = """Store,SKU,Sub Dept,Segment,Qty,Sales,RRP,Vendor,Date
A,X,FATS,OIL,1,100,100,Acme,2024-01-01
A,X,FATS,OIL,1,100,100,Acme,2024-01-02
A,X,FATS,OIL,3,282,100,Acme,2024-01-03
A,X,FATS,OIL,3,282,100,Acme,2024-01-04
A,Y,FATS,OIL,1,194,50,Rival,2024-01-01
B,Y,FATS,OIL,1,50,50,Rival,2024-01-01
"""

pytestmark = pytest.mark.usefixtures("spark")


def run(command, input_path, output_dir, *options):
    main(
        [
            *command.split(),
            "--input",
            str(input_path),
            "--output",
            str(output_dir),
            *map(str, options),
        ]
    )


def saved(output_dir, table_name):
    part_files = sorted((output_dir / f"{table_name}.csv").glob("*.csv"))
    return [
        record
        for part_file in part_files
        for record in csv.DictReader(part_file.read_text().splitlines())
    ]


def list_tables(output_dir, extension="csv"):
    return {path.stem for path in output_dir.glob(f"*.{extension}")}


@pytest.fixture
def sales_file(tmp_path):
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop" / "sales.csv").write_text(SALES_CSV)
    return tmp_path / "drop" / "sales.csv"


def test_run_all_applies_options_and_produces_report_inputs(sales_file, tmp_path):
    results_dir = tmp_path / "new" / "results"
    options = [
        "--focal-pattern",
        "acme",
        "--discount-threshold",
        0.05,
        "--extreme-price-factor",
        2,
    ]
    run("run-all", sales_file, results_dir, *options, "--save-parquet")

    assert (
        list_tables(results_dir)
        == list_tables(results_dir, "parquet")
        == set(RESULT_SCHEMAS)
    )
    for name, schema in RESULT_SCHEMAS.items():
        assert list(saved(results_dir, name)[0]) == schema.names
    assert {
        store["extreme_price_rate"]
        for store in saved(results_dir, "data_quality_store")
    } == {"0.2", "0.0"}
    assert (
        saved(results_dir, "price_index_rollup")[0]["focal_avg_price_rollup"] == "97.0"
    )

    run("analyst-report", results_dir, tmp_path / "report")
    [finding] = saved(tmp_path / "report", "findings")
    assert (finding["finding"], finding["item_code"], finding["promo_uplift_pct"]) == (
        "high_roi",
        "X",
        "2.0",
    )

    run("promos", sales_file, results_dir)
    assert [
        pair["promo_uplift_pct"] for pair in saved(results_dir, "promo_summary")
    ] == [""] * 3


def test_dashboard_accepts_partial_results_but_report_requires_all_tables(
    sales_file, tmp_path
):
    results_dir = tmp_path / "results"
    views_dir = tmp_path / "views"
    run("pricing", sales_file, results_dir, "--focal-pattern", "acme")
    run("dashboard", results_dir, views_dir, "--store", "A", "--columns", "item_code")

    assert [cell["price_index"] for cell in saved(views_dir, "store_price_index")] == [
        "0.5"
    ]
    assert [store["store_name"] for store in saved(views_dir, "indexed_stores")] == [
        "A",
        "B",
    ]
    assert (
        saved(views_dir, "promo_leaderboard") == saved(views_dir, "store_ranking") == []
    )
    assert saved(views_dir, "headline_figures")[0]["unreliable_stores"] == "0"
    with pytest.raises(SystemExit, match="data_quality_store.csv has not been saved"):
        run("analyst-report", results_dir, tmp_path / "report")


def test_single_stage_audit_reports_row_counts(sales_file, tmp_path, caplog):
    sales_file.write_text(
        SALES_CSV
        + "B,Y,FATS,OIL,1,7,50,Rival,soon\nB,Z,FATS,OIL,1,9,50,Rival,1 Feb 2024\n"
    )
    run(
        "audit",
        sales_file,
        tmp_path,
        "--stages",
        "promos",
        "--date-spellings",
        "y-m-d",
        "d mon y",
    )
    [audit_row] = saved(tmp_path, "run_audit")
    assert list(audit_row.values()) == ["promo_summary", "8", "7", "1", "7.0", "4"]
    assert "Loaded 8 lines" in caplog.text and "Saved 4 rows" in caplog.text


def test_repair_output_is_loadable_and_repair_cannot_overwrite_its_input(
    sales_file, tmp_path
):
    sales_file.write_text(SALES_CSV + "B,X,FATS,,1,100,,Acme,2024-01-05\n")
    run("repair", sales_file, tmp_path)
    repair_counts = {
        row["column_name"]: row["n_repaired"]
        for row in saved(tmp_path, "repair_report")
    }
    assert {name: count for name, count in repair_counts.items() if count != "0"} == {
        "section": "1",
        "rrp": "1",
    }

    run(
        "pricing",
        tmp_path / "repaired_sales.parquet",
        tmp_path,
        "--focal-pattern",
        "acme",
    )
    assert sorted(cell["price_index"] for cell in saved(tmp_path, "price_index")) == [
        "0.5",
        "2.0",
    ]
    with pytest.raises(SystemExit, match="would replace it"):
        run("repair", tmp_path / "repaired_sales.parquet", tmp_path)


def test_ingested_exports_can_be_profiled_and_quarantined(sales_file, tmp_path):
    (sales_file.parent / "readme.md").write_text("Exports of week 1")
    run("ingest", sales_file.parent, tmp_path / "loaded")
    assert [
        row["file_name"] for row in saved(tmp_path / "loaded", "refused_files")
    ] == ["readme.md"]

    table_path = sales_path(tmp_path / "loaded")
    run("profile", table_path, tmp_path / "profile")
    assert len(list_tables(tmp_path / "profile")) == 7
    assert saved(tmp_path / "profile", "profile_overview")[0]["n_rows"] == "6"
    assert (
        "<td>supplier</td><td>1</td><td>Acme</td>"
        in (tmp_path / "profile" / "profile.html").read_text()
    )

    run("quarantine", table_path, tmp_path / "checked")
    validated_path = tmp_path / "checked" / "lines.parquet"
    assert pq.read_table(validated_path / "destination=accepted").shape == (0, 19)
    assert pq.read_table(validated_path / "destination=quarantine").shape == (6, 19)


def test_deliveries_can_be_merged_and_streamed(sales_file, tmp_path):
    feed_path = tmp_path / "feed.parquet"
    pq.write_table(
        make_arrow_table(
            make_delivery(1, 0, make_lines("date_of_sale", [day(1)])), DELIVERY_SCHEMA
        ),
        feed_path,
    )

    run(
        "merge-deliveries",
        feed_path,
        tmp_path / "history",
        "--first-lines",
        sales_file,
        "--compact",
    )
    assert len(pq.read_table(tmp_path / "history" / "settled")) == 5
    run("stream issue-rates", feed_path, tmp_path / "rates")
    assert pq.read_table(tmp_path / "rates" / "issue_rates")["alert"].to_pylist() == [
        False
    ]


def test_run_all_exports_builds_results_from_landing_directory(sales_file, tmp_path):
    run(
        "run-all-exports",
        sales_file.parent,
        tmp_path / "results",
        "--focal-pattern",
        "acme",
    )
    assert list_tables(tmp_path / "results") == {*RESULT_SCHEMAS, "refused_files"}


def test_query_command_lists_queries_and_saves_results(small_dir, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "promo_episodes: When each promotion began" in capsys.readouterr().out
    run("query profile_overview", small_dir, tmp_path)
    assert saved(tmp_path, "profile_overview")[0]["n_columns"] == "14"


def test_failed_run_writes_no_output(sales_file, tmp_path):
    with pytest.raises(SystemExit, match="focal supplier"):
        run("run-all", sales_file, tmp_path / "results")
    assert not (tmp_path / "results").exists()


@pytest.mark.parametrize(
    "wrong",
    [{"discount_threshold": 10}, {"promo_min_days": 0}, {"extreme_price_factor": 0}],
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        Settings(**wrong)
