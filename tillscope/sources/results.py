"""Schemas and readers for the five tables in a results folder."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from tillscope.operators.frames import aggregate
from tillscope.operators.health import HEALTH_MEASURES, SCORE_COLUMN
from tillscope.operators.pricing import CELL_MEASURES, ROLLUP_MEASURES
from tillscope.operators.promotions import ITEM_MEASURES
from tillscope.schema import (
    STORE_SECTION_KEY,
    COUNT,
    ITEM_ATTRIBUTES,
    NUMBER,
    TEXT,
    build_schema,
)
from tillscope.sources.tables import is_saved, read_table

STORE_HEALTH = "data_quality_store"
SUPPLIER_HEALTH = "data_quality_supplier"
PROMO_SUMMARY = "promo_summary"
PRICE_INDEX = "price_index"
PRICE_ROLLUP = "price_index_rollup"

_HEALTH_SCHEMA = build_schema(rows=COUNT, **dict.fromkeys(HEALTH_MEASURES, NUMBER))
UPLIFT_SCHEMA = build_schema(
    store_name=TEXT,
    item_code=TEXT,
    baseline_units=NUMBER,
    promo_units=NUMBER,
    promo_days_count=COUNT,
    baseline_days_count=COUNT,
    promo_uplift_pct=NUMBER,
)
RESULT_SCHEMAS = {
    STORE_HEALTH: build_schema(build_schema(store_name=TEXT), _HEALTH_SCHEMA),
    SUPPLIER_HEALTH: build_schema(build_schema(supplier=TEXT), _HEALTH_SCHEMA),
    PROMO_SUMMARY: build_schema(
        UPLIFT_SCHEMA,
        **dict.fromkeys(ITEM_ATTRIBUTES, TEXT),
        **dict.fromkeys(ITEM_MEASURES, NUMBER),
    ),
    PRICE_INDEX: build_schema(
        **dict.fromkeys(STORE_SECTION_KEY, TEXT), **dict.fromkeys(CELL_MEASURES, NUMBER)
    ),
    PRICE_ROLLUP: build_schema(**dict.fromkeys(ROLLUP_MEASURES, NUMBER)),
}
_CONTROL_TOTAL_COLUMNS = {
    STORE_HEALTH: SCORE_COLUMN,
    SUPPLIER_HEALTH: SCORE_COLUMN,
    PROMO_SUMMARY: "promo_uplift_pct",
    PRICE_INDEX: "price_index",
    PRICE_ROLLUP: "price_index_rollup",
}


def read_results(
    spark: SparkSession, folder: str, required: bool = True
) -> dict[str, DataFrame]:
    """Return the five result tables keyed by name. If not `required`, stages that have not run give empty tables."""
    return {
        name: read_table(spark, folder, name, schema, required)
        for name, schema in RESULT_SCHEMAS.items()
    }


def list_result_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each result table exists in the folder, along with its row and column counts."""
    summary_dfs = (
        aggregate(
            table_df,
            [],
            table_name=lit(name),
            found=lit(is_saved(spark, folder, name)),
            n_rows=count("*"),
            n_columns=lit(len(table_df.columns)).cast("long"),
        )
        for name, table_df in read_results(spark, folder, required=False).items()
    )
    return reduce(DataFrame.union, summary_dfs)


def compute_control_totals(
    spark: SparkSession, folder: str, names: Iterable[str] = tuple(RESULT_SCHEMAS)
) -> DataFrame:
    """Return each saved table's row count and the non-null count and sum of its main metric, to reconcile runs."""
    totals_dfs = (
        aggregate(
            read_table(spark, folder, name, RESULT_SCHEMAS[name]),
            [],
            table_name=lit(name),
            n_rows=count("*"),
            n_values=count(_CONTROL_TOTAL_COLUMNS[name]),
            total=coalesce(F.sum(_CONTROL_TOTAL_COLUMNS[name]), lit(0.0)),
        )
        for name in names
    )
    return reduce(DataFrame.union, totals_dfs)
