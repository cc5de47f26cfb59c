"""DuckDB SQL for the pricing queries."""

from tillscope.queries.dataset import FOCAL_PATTERN
from tillscope.queries.loading_sql import SALES

IS_FOCAL = f"contains(lower(supplier), '{FOCAL_PATTERN}')"
_CELL_KEY = "store_name, sub_department, section"


def _build_supplier_prices_sql(sales_sql: str, group_key: str) -> str:
    return f"""
    SELECT {group_key}, supplier, {IS_FOCAL} AS is_focal,
        avg(realised_unit_price) AS avg_price, coalesce(sum(quantity), 0) AS units
    FROM ({sales_sql})
    WHERE supplier IS NOT NULL AND {" AND ".join(f"{column} IS NOT NULL" for column in group_key.split(","))}
    GROUP BY ALL
    """


def _build_side_measures_sql(side: str) -> str:
    return f"""
    CASE WHEN sum({side}.units) > 0 AND count({side}.avg_price) = count(*)
         THEN sum({side}.avg_price * {side}.units) / sum({side}.units) END AS {side}_avg_price,
    sum({side}.units) AS {side}_units
    """


def _build_price_index_sql(sales_sql: str, group_key: str) -> str:
    return f"""
    WITH suppliers AS ({_build_supplier_prices_sql(sales_sql, group_key)})
    SELECT *, focal_avg_price / nullif(peer_avg_price, 0) AS price_index
    FROM (SELECT {group_key}, {_build_side_measures_sql("focal")} FROM suppliers focal WHERE is_focal GROUP BY ALL)
    FULL JOIN (
        SELECT {group_key}, {_build_side_measures_sql("peer")} FROM suppliers peer WHERE NOT is_focal GROUP BY ALL
    ) USING ({group_key})
    """


ROLLUP_MEASURES = """
    sum(focal_avg_price * focal_units) / sum(focal_units) FILTER (focal_avg_price IS NOT NULL)
        AS focal_avg_price_rollup,
    sum(peer_avg_price * peer_units) / sum(peer_units) FILTER (peer_avg_price IS NOT NULL)
        AS peer_avg_price_rollup,
    focal_avg_price_rollup / nullif(peer_avg_price_rollup, 0) AS price_index_rollup
"""

SUPPLIER_CELL_PRICE = _build_supplier_prices_sql(SALES, _CELL_KEY)
PRICE_INDEX = _build_price_index_sql(SALES, _CELL_KEY)
PRICE_INDEX_ROLLUP = f"SELECT {ROLLUP_MEASURES} FROM ({PRICE_INDEX})"

INDEXED_STORES = f"""
SELECT store_name, row_number() OVER (ORDER BY store_name) AS position
FROM ({PRICE_INDEX}) GROUP BY store_name
"""

STORE_PRICE_INDEX = f"""
SELECT *, row_number() OVER (ORDER BY round(price_index, 9) NULLS LAST, {_CELL_KEY}) AS position,
    row_number() OVER (PARTITION BY store_name ORDER BY round(price_index, 9) NULLS LAST, {_CELL_KEY})
        AS store_position
FROM ({PRICE_INDEX})
"""

STORE_MEAN_PRICE_INDEX = f"""
SELECT store_name, avg(price_index) AS mean_price_index,
    row_number() OVER (ORDER BY round(avg(price_index), 9), store_name) AS position
FROM ({PRICE_INDEX}) WHERE price_index IS NOT NULL GROUP BY store_name
"""

PRICE_INDEX_EXTREMES = f"""
WITH stores AS (SELECT *, count(*) OVER () AS n FROM ({STORE_MEAN_PRICE_INDEX}))
SELECT position, 'lowest' AS side, store_name, mean_price_index FROM stores WHERE position <= 5
UNION ALL
SELECT position - n + 2 * least(n, 5), 'highest', store_name, mean_price_index
FROM stores WHERE position > n - 5
"""

EVERY_SUPPLIER_PRICE_INDEX = f"""
WITH suppliers AS ({SUPPLIER_CELL_PRICE})
SELECT *, avg_price / nullif(peer_avg_price, 0) AS price_index
FROM (
    SELECT own.*, {_build_side_measures_sql("peer")}
    FROM suppliers own LEFT JOIN suppliers peer
        ON own.store_name = peer.store_name AND own.sub_department = peer.sub_department
        AND own.section = peer.section AND own.supplier <> peer.supplier
    GROUP BY ALL)
"""

_SALES_WITH_WEEK = (
    f"SELECT *, date_trunc('week', date_of_sale)::DATE AS week_start FROM ({SALES})"
)
WEEKLY_PRICE_INDEX = f"""
WITH weeks AS (
    SELECT week_start, {ROLLUP_MEASURES}
    FROM ({_build_price_index_sql(_SALES_WITH_WEEK, f"week_start, {_CELL_KEY}")}) GROUP BY week_start
)
SELECT weeks.*, earlier.price_index_rollup AS previous_index
FROM weeks LEFT JOIN weeks earlier ON earlier.week_start = weeks.week_start - 7
"""

SECTION_PRICE_INDEX = f"""
SELECT sub_department, section, count(*) AS stores,
    count(*) FILTER (round(price_index, 9) > 1) AS stores_dearer,
    sum(cell.focal_units) AS focal_units,
    sum(price_index * cell.focal_units) / sum(cell.focal_units) AS weighted_price_index,
    min(price_index) AS min_price_index, max(price_index) AS max_price_index
FROM ({PRICE_INDEX}) cell WHERE price_index IS NOT NULL GROUP BY ALL
"""
