"""Main analytics job: build the five result tables from sales lines in three independent stages."""

from collections.abc import Sequence
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillscope.concurrency import run_concurrently
from tillscope.operators import health, pricing, promotions
from tillscope.plans.saving import Tables, opened_sales, save_tables
from tillscope.settings import Settings
from tillscope.sources import results
from tillscope.sources.stored import clustered
from tillscope.workspace import checkpoint


def _run_data_quality_stage(sales: DataFrame, settings: Settings) -> Tables:
    stores, suppliers = health.compute_store_and_supplier_health(
        sales, settings.extreme_price_factor
    )
    return {results.STORE_HEALTH: stores, results.SUPPLIER_HEALTH: suppliers}


def _run_promos_stage(sales: DataFrame, settings: Settings) -> Tables:
    summary = promotions.promo_summary(
        sales, settings.discount_threshold, settings.promo_min_days
    )
    return {results.PROMO_SUMMARY: summary}


def _run_pricing_stage(sales: DataFrame, settings: Settings) -> Tables:
    price_index = checkpoint(
        pricing.price_index(sales, settings.required_focal_pattern())
    )
    return {
        results.PRICE_INDEX: price_index,
        results.PRICE_ROLLUP: pricing.rollup(price_index),
    }


_STAGES = {
    "data-quality": _run_data_quality_stage,
    "promos": _run_promos_stage,
    "pricing": _run_pricing_stage,
}
ALL_STAGES = tuple(_STAGES)


def validate_run_config(settings: Settings, stages: Sequence[str]) -> None:
    """Fail fast on unknown stages or missing settings, before any work is done or any table is overwritten."""
    if unknown := set(stages) - set(_STAGES):
        raise ValueError(f"Unknown stages {sorted(unknown)}; choose from {ALL_STAGES}")
    if "pricing" in stages:
        settings.required_focal_pattern()


def analyse(
    sales: DataFrame,
    output_dir: str,
    settings: Settings,
    stages: Sequence[str] = ALL_STAGES,
) -> Tables:
    """Run the stages on loaded sales, save their tables in `output_dir`, and return them by name.

    Every stage aggregates by store and item or supplier, so multi-stage runs share a copy clustered by item.
    The returned tables are backed by checkpoints, so using them does not rescan the sales.
    """
    validate_run_config(settings, stages)
    spark, stages = sales.sparkSession, list(dict.fromkeys(stages))

    def run_stage(stage: str, lines: DataFrame) -> Tables:
        return save_tables(
            spark, _STAGES[stage](lines, settings), output_dir, settings.save_parquet
        )

    with (
        clustered(sales, "item_code") if len(stages) > 1 else nullcontext(sales)
    ) as lines:
        stage_outputs = run_concurrently(
            spark, [partial(run_stage, stage, lines) for stage in stages]
        )
    return {name: table for tables in stage_outputs for name, table in tables.items()}


def run(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    settings: Settings = Settings(),
    stages: Sequence[str] = ALL_STAGES,
) -> Tables:
    """Load a CSV, Parquet or workbook input once and `analyse` it."""
    validate_run_config(settings, stages)
    with opened_sales(spark, input_path, settings.date_spellings) as sales:
        return analyse(sales, output_dir, settings, stages)
