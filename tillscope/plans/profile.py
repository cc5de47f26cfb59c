"""Profiling job: compute statistics for every column of a sales table."""

from collections.abc import Iterable, Sequence
from html import escape

from pyspark.sql import DataFrame, SparkSession

from tillscope import filesystem
from tillscope.concurrency import run_concurrently
from tillscope.operators import profiling
from tillscope.plans.saving import Tables, save_tables
from tillscope.sources.sales import load_sales
from tillscope.sources.tables import read_table
from tillscope.workspace import checkpoint_all

HTML_REPORT_FILENAME = "profile.html"

_HTML_HEAD = """<!DOCTYPE html>
<meta charset="utf-8">
<title>Sales profile</title>
<style>
body { font-family: sans-serif }
table { border-collapse: collapse }
th, td { border: 1px solid #ccc; padding: 2px 8px; text-align: left; white-space: pre-wrap }
</style>"""


def save_profile(df: DataFrame, reports_dir: str) -> Tables:
    """Profile a flat DataFrame in a single scan, save the seven profile tables, and return them by name."""
    value_counts = profiling.compute_value_counts(df).saved()
    summary, moments = checkpoint_all(
        profiling.compute_column_summary(value_counts),
        profiling.compute_numeric_moments(value_counts),
    )
    tables = {
        "profile_overview": profiling.compute_overview_from_summary(summary),
        "profile_alerts": lambda: profiling.build_column_alerts(summary, moments),
        "profile_columns": summary,
        "profile_numeric": lambda: profiling.compute_numeric_statistics(
            value_counts, moments
        ),
        "profile_text": lambda: profiling.compute_text_lengths_from_counts(
            value_counts
        ),
        "profile_top_values": lambda: profiling.get_top_values(value_counts),
        "profile_histogram": lambda: profiling.compute_histogram(value_counts),
    }
    return save_tables(df.sparkSession, tables, reports_dir)


def save_html_report(spark: SparkSession, tables: Tables, reports_dir: str) -> None:
    """Write the saved profile tables to one HTML page. Their size scales with column count, not row count."""
    page = [_HTML_HEAD]
    collect_tasks = [
        read_table(spark, reports_dir, name, table.schema).collect
        for name, table in tables.items()
    ]
    for (name, table), rows in zip(
        tables.items(), run_concurrently(spark, collect_tasks)
    ):
        title = name.removeprefix("profile_").replace("_", " ").capitalize()
        page += [f"<h2>{title}</h2>", "<table>", _render_html_row("th", table.columns)]
        page += [
            _render_html_row("td", row) for row in sorted(rows, key=lambda row: row[:2])
        ]
        page.append("</table>")
    filesystem.write_text_file(
        spark, filesystem.join(reports_dir, HTML_REPORT_FILENAME), "\n".join(page)
    )


def _render_html_row(tag: str, cells: Iterable[object]) -> str:
    def format_cell(cell: object) -> str:
        if isinstance(cell, float):
            return f"{cell:.6g}"
        return "" if cell is None else escape(str(cell))

    return (
        "<tr>"
        + "".join(f"<{tag}>{format_cell(cell)}</{tag}>" for cell in cells)
        + "</tr>"
    )


def run(
    spark: SparkSession,
    input_path: str,
    reports_dir: str,
    date_formats: Sequence[str] = (),
) -> Tables:
    """Load a CSV, Parquet or workbook input and save its profile as tables and an HTML report."""
    tables = save_profile(load_sales(spark, input_path, date_formats), reports_dir)
    save_html_report(spark, tables, reports_dir)
    return tables
