"""DuckDB SQL for the results of end-to-end jobs."""

from tillscope.queries.health_sql import (
    MEDIAN_HEALTH_SCORE,
    RRP_HISTORY,
    STORE_HEALTH,
    SUPPLIER_HEALTH,
    UNRELIABLE_STORE_COUNT,
)
from tillscope.queries.loading_sql import SALES
from tillscope.queries.pricing_sql import IS_FOCAL, PRICE_INDEX, PRICE_INDEX_ROLLUP
from tillscope.queries.promotions_sql import (
    PROMO_SUMMARY,
    PROMO_ZERO_FILLED,
    build_high_roi_sql,
    build_over_discounted_sql,
)

HEALTH_BY_LEVEL = f"""
SELECT 'store' AS level, * RENAME (store_name AS name) FROM ({STORE_HEALTH})
UNION ALL
SELECT 'supplier', * FROM ({SUPPLIER_HEALTH})
"""

CONTROL_TOTALS = " UNION ALL ".join(
    f"""
    SELECT '{table_name}' AS table_name, count(*) AS n_rows, count({metric_column}) AS n_values,
        coalesce(sum({metric_column}), 0) AS total
    FROM ({table_sql})
    """
    for table_name, table_sql, metric_column in [
        ("data_quality_store", STORE_HEALTH, "data_health_score"),
        ("data_quality_supplier", SUPPLIER_HEALTH, "data_health_score"),
        ("promo_summary", PROMO_SUMMARY, "promo_uplift_pct"),
        ("price_index", PRICE_INDEX, "price_index"),
        ("price_index_rollup", PRICE_INDEX_ROLLUP, "price_index_rollup"),
    ]
)

INVENTORY_AFTER_PRICING = f"""
SELECT table_name, found, n_rows::BIGINT AS n_rows, n_columns::BIGINT AS n_columns
FROM (VALUES
    ('data_quality_store', false, 0, 13),
    ('data_quality_supplier', false, 0, 13),
    ('promo_summary', false, 0, 18),
    ('price_index', true, (SELECT count(*) FROM ({PRICE_INDEX})), 8),
    ('price_index_rollup', true, 1, 3)
) AS saved (table_name, found, n_rows, n_columns)
"""

HEADLINE_FIGURES = f"""
SELECT ({MEDIAN_HEALTH_SCORE}) AS median_health_score,
    ({UNRELIABLE_STORE_COUNT}) AS unreliable_stores, price_index_rollup
FROM ({PRICE_INDEX_ROLLUP})
"""

_SAVED_SUMMARY = f"""
SELECT * REPLACE (
    nullif(store_name, '') AS store_name, nullif(item_code, '') AS item_code,
    nullif(description, '') AS description, nullif(supplier, '') AS supplier,
    nullif(sub_department, '') AS sub_department, nullif(section, '') AS section)
FROM ({PROMO_ZERO_FILLED})
"""
PROMO_FINDINGS = f"""
SELECT 'high_roi' AS finding, * EXCLUDE (supplier) FROM ({build_high_roi_sql(_SAVED_SUMMARY, 15)})
UNION ALL
SELECT 'over_discounted', * EXCLUDE (supplier) FROM ({build_over_discounted_sql(_SAVED_SUMMARY, 15)})
"""

_HAS_CELL = "store_name IS NOT NULL AND sub_department IS NOT NULL AND section IS NOT NULL AND supplier IS NOT NULL"
RUN_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{table_name}' AS table_name, count(*) AS lines_loaded, count(*) FILTER (used) AS lines_used,
        count(*) FILTER (NOT used) AS lines_left_out,
        coalesce(sum(total_sales) FILTER (NOT used), 0) AS sales_left_out,
        (SELECT count(*) FROM ({table_sql})) AS rows_written
    FROM (
        SELECT total_sales, {include_condition} AS used
        FROM ({SALES}) LEFT JOIN ({PRICE_INDEX}) USING (store_name, sub_department, section))
    """
    for table_name, table_sql, include_condition in [
        ("data_quality_store", STORE_HEALTH, "store_name IS NOT NULL"),
        ("data_quality_supplier", SUPPLIER_HEALTH, "supplier IS NOT NULL"),
        (
            "promo_summary",
            PROMO_SUMMARY,
            "store_name || item_code || date_of_sale IS NOT NULL",
        ),
        ("price_index", PRICE_INDEX, _HAS_CELL),
        (
            "price_index_rollup",
            PRICE_INDEX_ROLLUP,
            f"{_HAS_CELL} AND if({IS_FOCAL}, focal_avg_price, peer_avg_price) IS NOT NULL",
        ),
    ]
)

_ATTRIBUTE_COLUMNS = (
    "item_barcode",
    "description",
    "category",
    "department",
    "sub_department",
    "section",
    "supplier",
)
_FILL_WITH_MODE_TEMPLATE = """
    coalesce(line.{0}, (
        SELECT {0} FROM given WHERE item_code = line.item_code AND {0} <> ''
        GROUP BY {0} ORDER BY count(*) DESC, {0} LIMIT 1)) AS {0}"""
_IS_CHANGED_TEMPLATE = "({0} IS DISTINCT FROM original.{0})::BIGINT"
REPAIRED_SALES = f"""
WITH given AS ({SALES}),
periods AS ({RRP_HISTORY}),
coded AS (
    SELECT * REPLACE (
        coalesce(line.item_code, (
            SELECT min(item_code) FROM given WHERE item_barcode = line.item_barcode AND item_barcode <> ''
            HAVING count(DISTINCT item_code) = 1)) AS item_code),
        line AS original
    FROM given line),
completed AS (
    SELECT * REPLACE (
        {", ".join(map(_FILL_WITH_MODE_TEMPLATE.format, _ATTRIBUTE_COLUMNS))},
        if(line.rrp > 0, line.rrp, coalesce((
            SELECT rrp FROM periods
            WHERE item_code = line.item_code
              AND line.date_of_sale BETWEEN valid_from AND coalesce(valid_to, 'infinity')), line.rrp)) AS rrp)
    FROM coded line)
SELECT * EXCLUDE (original), {" + ".join(map(_IS_CHANGED_TEMPLATE.format, ["item_code", *_ATTRIBUTE_COLUMNS, "rrp"]))} AS n_repaired
FROM completed
"""
