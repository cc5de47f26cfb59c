"""Impute missing values in sales lines from other lines for the same item."""

from pyspark.sql import DataFrame

from tillscope.functions.lines import any_null, is_true
from tillscope.operators.frames import (
    aggregate,
    with_columns,
    filter_not_null,
    stack_rows,
)
from tillscope.operators.joins import lookup_join, salted_lookup_join
from tillscope.operators.list_prices import build_rrp_history
from tillscope.workspace import checkpoint

ATTRIBUTE_COLUMNS = (
    "item_barcode",
    "description",
    "category",
    "department",
    "sub_department",
    "section",
    "supplier",
)
REPAIRABLE_COLUMNS = ("item_code", *ATTRIBUTE_COLUMNS, "rrp")


def repair_lines(sales: DataFrame) -> DataFrame:
    """Return all lines with missing values imputed where possible, listing changed columns in `repaired`.

    A missing item code is looked up by barcode, if the barcode maps to exactly one code. Missing attributes
    take the item's most frequent value, and a missing or non-positive RRP takes the one effective on the
    sale date. All lookups are built from the unrepaired input. Empty strings are neither treated as missing
    nor used for imputation.

    Only lines that need repair are joined; the others are never shuffled.
    """
    needs_repair = any_null(REPAIRABLE_COLUMNS) | is_true("rrp <= 0")
    variants = checkpoint(
        aggregate(
            with_columns(sales, gap=needs_repair),
            ["item_code", *ATTRIBUTE_COLUMNS],
            n_lines="count(*)",
            gaps="count_if(gap)",
        )
    )
    incomplete = with_columns(
        sales.filter(needs_repair), _given=f"struct({', '.join(REPAIRABLE_COLUMNS)})"
    )
    barcode_joined = salted_lookup_join(
        incomplete, _build_barcode_lookup(variants), ["item_barcode"], "_gaps"
    ).drop("_gaps")
    with_item_code = with_columns(
        barcode_joined, item_code="coalesce(item_code, _code)"
    )
    effective_rrp = (
        "array_max(filter(_periods, period -> period.valid_from <= date_of_sale)).rrp"
    )
    imputed = with_columns(
        salted_lookup_join(
            with_item_code,
            _build_item_lookup(variants, build_rrp_history(sales)),
            ["item_code"],
            "_gaps",
        ),
        **{name: f"coalesce({name}, _usual_{name})" for name in ATTRIBUTE_COLUMNS},
        rrp=f"if(rrp > 0, rrp, coalesce({effective_rrp}, rrp))",
    )
    changed_columns = ", ".join(
        f"if({name} <=> _given.{name}, NULL, '{name}')" for name in REPAIRABLE_COLUMNS
    )
    repaired = imputed.selectExpr(
        *sales.columns, f"array_compact(array({changed_columns})) AS repaired"
    )
    return repaired.unionByName(
        with_columns(
            sales.filter(~needs_repair), repaired="CAST(array() AS array<string>)"
        )
    )


def _build_barcode_lookup(variants: DataFrame) -> DataFrame:
    unique_code = "if(item_barcode != '' AND min(item_code) = max(item_code), min(item_code), NULL)"
    return aggregate(
        variants, ["item_barcode"], _code=unique_code, _gaps="sum(gaps)"
    ).filter("_gaps > 0")


def _build_item_lookup(variants: DataFrame, rrp_history: DataFrame) -> DataFrame:
    """Return each item's most frequent attributes and RRP periods. Both are null for a null item code."""
    unpivoted = filter_not_null(variants, ["item_code"]).select(
        "item_code",
        "n_lines",
        stack_rows({"name": f"'{name}'", "value": name} for name in ATTRIBUTE_COLUMNS),
    )
    value_counts = aggregate(
        unpivoted.filter("value != ''"),
        ["item_code", "name", "value"],
        n_lines="sum(n_lines)",
    )
    build_mode_expr = "min(if(name = '{}', struct(-n_lines, value), NULL)).value".format
    modes = aggregate(
        value_counts,
        ["item_code"],
        **{f"_usual_{name}": build_mode_expr(name) for name in ATTRIBUTE_COLUMNS},
    )
    prices = aggregate(
        rrp_history, ["item_code"], _periods="collect_list(struct(valid_from, rrp))"
    )
    items = aggregate(variants, ["item_code"], _gaps="sum(gaps)")
    return lookup_join(lookup_join(items, modes, ["item_code"]), prices, ["item_code"])
