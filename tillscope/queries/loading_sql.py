"""DuckDB SQL for the loading queries."""

TEXT_COLUMNS = """store_name, item_code, item_barcode, description, category, department,
    sub_department, section, supplier"""


def build_sales_sql(source: str) -> str:
    """Build SQL over a table or subquery that nulls non-finite numbers and adds the realised unit price."""
    return f"""
    SELECT *, CASE WHEN quantity > 0 THEN total_sales / quantity END AS realised_unit_price
    FROM (
        SELECT * REPLACE (
            CASE WHEN isfinite(quantity) THEN quantity END AS quantity,
            CASE WHEN isfinite(total_sales) THEN total_sales END AS total_sales,
            CASE WHEN isfinite(rrp) THEN rrp END AS rrp)
        FROM {source})
    """


def _build_parse_number_sql(column: str) -> str:
    return rf"""
    CASE WHEN regexp_full_match({column}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
              AND isfinite(try_cast(trim({column}) AS DOUBLE))
         THEN try_cast(trim({column}) AS DOUBLE) END"""


def _build_parse_date_sql(column: str) -> str:
    date_expr = rf"regexp_replace(trim({column}, ' '), '[ T]([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?$', '')"
    return rf"""
    CASE WHEN contains({date_expr}, '0000') THEN NULL
         WHEN regexp_full_match({date_expr}, '\d\d\d\d-\d\d?-\d\d?') THEN try_strptime({date_expr}, '%Y-%m-%d')
         WHEN regexp_full_match({date_expr}, '\d\d?/\d\d?/\d\d\d\d')
         THEN coalesce(try_strptime({date_expr}, '%m/%d/%Y'), try_strptime({date_expr}, '%d/%m/%Y'))
    END::DATE"""


SALES = build_sales_sql("pos_lines")

SALES_READ_BACK_FROM_CSV = f"""
SELECT * REPLACE ({", ".join(f"nullif({column}, '') AS {column}" for column in TEXT_COLUMNS.split(","))})
FROM ({SALES})
"""

TYPED_TEXT_LINES = build_sales_sql(f"""(
    SELECT * REPLACE (
        {_build_parse_number_sql("quantity")} AS quantity,
        {_build_parse_number_sql("total_sales")} AS total_sales,
        {_build_parse_number_sql("rrp")} AS rrp,
        {_build_parse_date_sql("date_of_sale")} AS date_of_sale)
    FROM pos_text_lines)""")

COERCION_REJECTS = f"""
SELECT column_name, raw_value, count(*) AS n_lines, count(DISTINCT store_name) AS n_stores
FROM pos_text_lines UNPIVOT (raw_value FOR column_name IN (quantity, total_sales, rrp, date_of_sale))
WHERE CASE WHEN column_name = 'date_of_sale' THEN {_build_parse_date_sql("raw_value")} IS NULL
           ELSE {_build_parse_number_sql("raw_value")} IS NULL END
GROUP BY ALL
"""
