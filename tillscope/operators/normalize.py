"""Normalize a raw table to the standard sales schema: map headers, cast types, add the unit price."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col
from pyspark.sql.types import (
    DataType,
    FractionalType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from tillscope.functions.dates import utc_date
from tillscope.functions.lines import unit_price
from tillscope.functions.numbers import finite_or_null
from tillscope.functions.parsing import parse_date, parse_number
from tillscope.operators.frames import aggregate, filter_not_null, stack_rows
from tillscope.schema import (
    DATE,
    NUMBER,
    NUMBER_COLUMNS,
    PRICE,
    STANDARD_COLUMNS,
    STANDARD_SCHEMA,
    TEXT,
)

# Source header aliases for each standard column, in priority order. Matching is case-sensitive.
HEADER_ALIASES = {
    "store_name": ("Store", "StoreName", "Store_Name"),
    "item_code": ("Item_Code", "ItemCode", "SKU", "Sku_Code"),
    "item_barcode": ("Item_Barcode", "Barcode", "ItemBarcode"),
    "description": ("Description", "Item_Description", "ItemDesc"),
    "category": ("Category",),
    "department": ("Department",),
    "sub_department": ("Sub_Department", "SubDepartment", "Sub_Dept"),
    "section": ("Section", "Segment"),
    "quantity": ("Quantity", "Qty", "Units"),
    "total_sales": ("Total_Sales", "Sales_Value", "Sales"),
    "rrp": ("RRP", "Price_RRP"),
    "supplier": ("Supplier", "Vendor", "Manufacturer"),
    "date_of_sale": ("Date_Of_Sale", "Sale_Date", "Transaction_Date", "Date"),
}


def match_headers(headers: Sequence[str | None]) -> list[int | None]:
    """Return the index of the source header for each standard column, or None if unmatched.

    Headers are trimmed, and spaces and hyphens are replaced with underscores before matching. The
    highest-priority alias is used regardless of position; duplicate headers resolve to the leftmost.
    """
    normalized_headers = [
        re.sub("[ -]", "_", (header or "").strip()) for header in headers
    ]
    return [
        next(
            (
                normalized_headers.index(alias)
                for alias in HEADER_ALIASES[name]
                if alias in normalized_headers
            ),
            None,
        )
        for name in STANDARD_COLUMNS
    ]


def match_table_headers(headers: Sequence[str | None]) -> list[int | None]:
    """Match a sales table's headers like `match_headers`, preferring standard names over aliases.

    Raises:
        ValueError: If no header matches, as every value would then load as null.
    """
    positions = [
        headers.index(name) if name in headers else alias_position
        for name, alias_position in zip(STANDARD_COLUMNS, match_headers(headers))
    ]
    if set(positions) == {None}:
        raise ValueError("none of the headers names a sales column")
    return positions


def select_standard_columns(raw_df: DataFrame) -> DataFrame:
    """Select the 13 standard columns without casting. Missing columns are null; extras are dropped.

    Columns are renamed by position because Spark resolves names case-insensitively.
    """
    positions = match_table_headers(raw_df.columns)
    positional_df = raw_df.toDF(
        *(f"_{position}" for position in range(len(raw_df.columns)))
    )
    source_exprs = (
        "NULL" if position is None else f"_{position}" for position in positions
    )
    return positional_df.selectExpr(
        *(f"{expr} AS {name}" for expr, name in zip(source_exprs, STANDARD_COLUMNS))
    )


def coerce_types(lines: DataFrame) -> DataFrame:
    """Cast to the standard types, keeping extra columns. Invalid values, NaN and infinity become null."""
    source_types = {field.name: field.dataType for field in lines.schema}
    converters = {TEXT: _coerce_text, NUMBER: _coerce_number, DATE: _coerce_date}
    cast_exprs = {
        field.name: converters[field.dataType](field.name, source_types[field.name])
        for field in STANDARD_SCHEMA
        if source_types[field.name] != field.dataType
    }
    typed_df = lines.withColumns(cast_exprs) if cast_exprs else lines
    return typed_df.withColumns({name: finite_or_null(name) for name in NUMBER_COLUMNS})


def with_unit_price(lines: DataFrame) -> DataFrame:
    """Add `realised_unit_price` to typed sales lines."""
    return lines.withColumn(PRICE, unit_price())


def normalize_sales(lines: DataFrame) -> DataFrame:
    """Coerce column types and add the unit price. The input must use the standard column names."""
    return with_unit_price(coerce_types(lines))


def coercion_rejects(raw_lines: DataFrame) -> DataFrame:
    """Return the raw values that are coerced to null, with line and distinct store counts for each."""
    checked_columns = (*NUMBER_COLUMNS, "date_of_sale")
    typed_df = coerce_types(
        raw_lines.selectExpr("*", f"struct({', '.join(checked_columns)}) AS raw")
    )
    unpivot_expr = stack_rows(
        {
            "column_name": f"'{name}'",
            "raw_value": f"CASE WHEN {name} IS NULL THEN raw.{name} END",
        }
        for name in checked_columns
    )
    return aggregate(
        filter_not_null(typed_df.select("store_name", unpivot_expr), ["raw_value"]),
        ["column_name", "raw_value"],
        n_lines="count(*)",
        n_stores="count(DISTINCT store_name)",
    )


def _coerce_text(name: str, found: DataType) -> Column:
    """Cast a column to string, formatting whole-number codes without a decimal point or exponent."""
    if isinstance(found, FractionalType):
        digits = F.expr(
            f"CASE WHEN {name} % 1 = 0 THEN string(try_cast({name} AS decimal(38, 0))) END"
        )
        return coalesce(digits, finite_or_null(name).cast("string"))
    return col(name).cast("string")


def _coerce_number(name: str, found: DataType) -> Column:
    if isinstance(found, NumericType):
        return col(name).cast("double")
    return parse_number(f"string({name})")


def _coerce_date(name: str, found: DataType) -> Column:
    if isinstance(found, TimestampNTZType):
        return col(name).cast("date")
    if isinstance(found, TimestampType):
        return utc_date(name)
    return parse_date(f"string({name})")
