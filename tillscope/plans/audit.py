"""Audit job: report the lines loaded, the lines and sales value excluded from each result, and the rows written."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillscope.functions.lines import any_null, is_focal
from tillscope.operators.frames import aggregate, with_columns, stack_rows
from tillscope.operators.joins import lookup_join
from tillscope.operators.promotions import PAIR_DAY_KEY
from tillscope.plans import analytics
from tillscope.plans.saving import Tables, opened_sales
from tillscope.schema import STORE_SECTION_KEY
from tillscope.settings import Settings
from tillscope.sources import results
from tillscope.sources.tables import save_table
from tillscope.workspace import checkpoint

RUN_AUDIT_TABLE = "run_audit"

# Each result table excludes lines with a null in any of its grouping keys.
_GROUP_KEYS_BY_TABLE = {
    results.STORE_HEALTH: ("store_name",),
    results.SUPPLIER_HEALTH: ("supplier",),
    results.PROMO_SUMMARY: PAIR_DAY_KEY,
    results.PRICE_INDEX: (*STORE_SECTION_KEY, "supplier"),
}


def reconcile_line_counts(
    sales: DataFrame, tables: Tables, settings: Settings
) -> DataFrame:
    """Count the lines included in and excluded from each result table, in a single pass over the sales.

    The rollup includes a line only if its group (focal or peer) has an average price in its price index cell.
    """
    usage_flags = {
        f"in_{name}": ~any_null(columns)
        for name, columns in _GROUP_KEYS_BY_TABLE.items()
    }
    lines = with_columns(sales, **usage_flags, n_lines="1L")
    if results.PRICE_ROLLUP in tables:
        flagged = with_columns(
            lines, is_focal=is_focal(settings.required_focal_pattern())
        )
        totals = aggregate(
            flagged,
            [*usage_flags, *STORE_SECTION_KEY, "is_focal"],
            n_lines="count(*)",
            total_sales="sum(total_sales)",
        )
        has_price = "in_price_index AND if(is_focal, focal_avg_price, peer_avg_price) IS NOT NULL"
        lines = with_columns(
            lookup_join(totals, tables[results.PRICE_INDEX], STORE_SECTION_KEY),
            in_price_index_rollup=has_price,
        )
    audit_rows = stack_rows(
        {
            "table_name": f"'{name}'",
            "lines_loaded": "coalesce(sum(n_lines), 0)",
            "lines_used": f"coalesce(sum(n_lines) FILTER (WHERE in_{name}), 0)",
            "lines_left_out": f"coalesce(sum(n_lines) FILTER (WHERE NOT in_{name}), 0)",
            "sales_left_out": f"coalesce(sum(total_sales) FILTER (WHERE NOT in_{name}), 0)",
        }
        for name in tables
    )
    return lines.agg(audit_rows)


def run(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    settings: Settings = Settings(),
    stages: Sequence[str] = analytics.ALL_STAGES,
) -> DataFrame:
    """Run the stages and save `run_audit` alongside their tables. Row counts come from the saved output."""
    analytics.validate_run_config(settings, stages)
    with opened_sales(spark, input_path, settings.date_spellings) as sales:
        tables = analytics.analyse(sales, output_dir, settings, stages)
        row_counts = results.compute_control_totals(
            spark, output_dir, tables
        ).selectExpr("table_name", "n_rows AS rows_written")
        audit = checkpoint(
            reconcile_line_counts(sales, tables, settings).join(
                row_counts, "table_name"
            )
        )
    return save_table(audit, output_dir, RUN_AUDIT_TABLE)
