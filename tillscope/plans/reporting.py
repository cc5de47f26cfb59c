"""Reporting jobs: build the dashboard views and the analyst report from saved results."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillscope.operators import reports
from tillscope.plans.saving import Tables, save_tables
from tillscope.sources import results
from tillscope.workspace import checkpoint


def build_dashboard(
    spark: SparkSession,
    results_dir: str,
    output_dir: str,
    min_score: float = reports.RELIABLE_MIN_SCORE,
    leaderboard_columns: Sequence[str] = reports.LEADERBOARD_COLUMNS,
    store: str | None = None,
) -> Tables:
    """Save one table per dashboard view. Views for stages that have not run are empty.

    Args:
        min_score: Stores that score below this are flagged as unreliable.
        leaderboard_columns: Promotion summary columns to include in the leaderboard.
        store: Store to filter the price index view to. Defaults to all stores.
    """
    tables = results.read_results(spark, results_dir, required=False)
    stores = tables[results.STORE_HEALTH]
    price_index = tables[results.PRICE_INDEX]
    promos = checkpoint(tables[results.PROMO_SUMMARY])
    views = {
        "headline_figures": lambda: reports.headline_figures(
            stores, tables[results.PRICE_ROLLUP], min_score
        ),
        "store_ranking": lambda: reports.unreliable_stores(stores, min_score),
        "supplier_ranking": lambda: reports.rank_suppliers(
            tables[results.SUPPLIER_HEALTH]
        ),
        "store_price_index": lambda: reports.store_price_index(price_index, store),
        "indexed_stores": lambda: reports.indexed_stores(price_index),
        "promo_leaderboard": lambda: reports.promo_leaderboard(
            promos, leaderboard_columns
        ),
        "depth_vs_uplift": lambda: reports.depth_vs_uplift(promos),
        "high_roi_promos": lambda: reports.get_high_roi_promos(promos),
        "over_discounted": lambda: reports.get_over_discounted_promos(promos),
    }
    return save_tables(spark, views, output_dir)


def build_analyst_report(
    spark: SparkSession, results_dir: str, output_dir: str
) -> Tables:
    """Save one table per report section, ending with `findings`.

    Unlike the dashboard, the report treats null promotion measures as zero.

    Raises:
        FileNotFoundError: If any of the five result tables is missing.
    """
    tables = results.read_results(spark, results_dir)
    stores = tables[results.STORE_HEALTH]
    promos = checkpoint(reports.fill_null_measures(tables[results.PROMO_SUMMARY]))
    sections = {
        "worst_stores": lambda: reports.get_worst_stores(stores),
        "critical_stores": lambda: reports.get_critical_stores(stores),
        "health_correlation": lambda: reports.compute_health_correlation(stores),
        "top_uplift": lambda: reports.top_uplift(promos),
        "top_coverage": lambda: reports.top_coverage(promos),
        "depth_vs_uplift": lambda: reports.depth_vs_uplift(promos),
        "chain_price_index": tables[results.PRICE_ROLLUP],
        "price_index_extremes": lambda: reports.get_price_index_extremes(
            tables[results.PRICE_INDEX]
        ),
        "findings": lambda: reports.build_promo_findings(promos),
    }
    return save_tables(spark, sections, output_dir)
