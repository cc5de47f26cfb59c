"""DuckDB SQL for the promotion queries."""

from tillscope.queries.loading_sql import SALES
from tillscope.queries.pricing_sql import IS_FOCAL

_HAS_PAIR = "store_name IS NOT NULL AND item_code IS NOT NULL"

LINE_DISCOUNTS = f"""
SELECT *, {_HAS_PAIR} AND count(DISTINCT CASE WHEN is_promo_day THEN date_of_sale END)
        OVER (PARTITION BY store_name, item_code) >= 2 AS on_promo
FROM (
    SELECT *, (rrp - realised_unit_price) / nullif(rrp, 0) AS discount_depth,
        coalesce(realised_unit_price <= 0.9::DOUBLE * rrp, false) AS is_promo_day
    FROM ({SALES}))
"""


def build_daily_sales_sql(sales_sql: str) -> str:
    """Build SQL that aggregates a sales query by store, item and day."""
    return f"""
    SELECT store_name, item_code, date_of_sale, coalesce(sum(quantity), 0) AS units,
        avg(realised_unit_price) AS price, avg(line.rrp) AS rrp,
        coalesce(bool_or(realised_unit_price <= 0.9::DOUBLE * line.rrp), false) AS promo
    FROM ({sales_sql}) line WHERE {_HAS_PAIR} AND date_of_sale IS NOT NULL GROUP BY ALL
    """


def build_uplift_sql(sales_sql: str) -> str:
    """Build SQL that computes promotion uplift per store-item pair from a sales query."""
    return f"""
    SELECT *,
        CASE WHEN baseline_units > 0 AND promo_units <> 0
                  AND promo_days_count >= 2 AND baseline_days_count >= 2
             THEN (promo_units - baseline_units) / baseline_units END AS promo_uplift_pct
    FROM (
        SELECT store_name, item_code,
            coalesce(avg(units) FILTER (NOT promo), 0) AS baseline_units,
            coalesce(avg(units) FILTER (promo), 0) AS promo_units,
            count(*) FILTER (promo) AS promo_days_count,
            count(*) FILTER (NOT promo) AS baseline_days_count
        FROM ({build_daily_sales_sql(sales_sql)}) GROUP BY ALL)
    """


DAILY_SALES = build_daily_sales_sql(SALES)
PROMO_UPLIFT = build_uplift_sql(SALES)

PROMO_DAYS = f"""
SELECT store_name, item_code, count(DISTINCT date_of_sale) FILTER (is_promo_day) AS promo_days, on_promo
FROM ({LINE_DISCOUNTS}) WHERE {_HAS_PAIR} GROUP BY ALL
"""

ON_PROMO_PAIR_COUNT = f"""
SELECT count(*) AS pairs, count(*) FILTER (on_promo) AS pairs_on_promo FROM ({PROMO_DAYS})
"""

BASELINE_PROMO_PRICE = f"""
SELECT item_code, avg(price) FILTER (NOT promo) AS baseline_avg_price,
    avg(price) FILTER (promo) AS promo_avg_price
FROM ({DAILY_SALES}) GROUP BY ALL
"""

PROMO_COVERAGE = f"""
SELECT item_code, count(*) AS stores, count(*) FILTER (on_promo) AS stores_on_promo,
    stores_on_promo / stores AS promo_coverage_sku
FROM ({PROMO_DAYS}) GROUP BY item_code
"""

PRICE_STATS_BY_STATUS = f"""
SELECT item_code, on_promo, avg(realised_unit_price) AS avg_price, avg(rrp) AS avg_rrp,
    avg(discount_depth) AS avg_discount_depth, coalesce(sum(quantity), 0) AS units
FROM ({LINE_DISCOUNTS}) WHERE item_code IS NOT NULL GROUP BY ALL
"""

ITEM_PRICE_STATS = f"""
SELECT item_code, avg(avg_price) AS avg_price_all, avg(avg_rrp) AS avg_rrp_all,
    avg(avg_discount_depth) AS avg_discount_depth_all, sum(units) AS units_all
FROM ({PRICE_STATS_BY_STATUS}) GROUP BY ALL
"""

ITEM_ATTRIBUTES = f"""
SELECT *, count(*) OVER (PARTITION BY item_code) AS n_variants
FROM (
    SELECT item_code, description, supplier, sub_department, section, count(*) AS n_lines
    FROM pos_lines WHERE item_code IS NOT NULL GROUP BY ALL)
"""

PROMO_SUMMARY = f"""
SELECT * EXCLUDE (n_lines, n_variants, stores, stores_on_promo)
FROM ({PROMO_UPLIFT})
JOIN ({ITEM_ATTRIBUTES}) USING (item_code)
LEFT JOIN ({PROMO_COVERAGE}) USING (item_code)
LEFT JOIN ({ITEM_PRICE_STATS}) USING (item_code)
LEFT JOIN ({BASELINE_PROMO_PRICE}) USING (item_code)
"""

PROMO_THRESHOLD_SWEEP = f"""
WITH grid AS (
    SELECT threshold_pct, unnest([1, 2, 3, 7])::BIGINT AS min_days
    FROM (SELECT unnest(range(5, 35, 5)) AS threshold_pct)
), pairs AS (
    SELECT threshold_pct, store_name, item_code, count(DISTINCT date_of_sale) AS days
    FROM (SELECT *, unnest(range(5, 35, 5)) AS threshold_pct FROM ({SALES}) WHERE {_HAS_PAIR})
    WHERE realised_unit_price <= (1 - threshold_pct / 100) * rrp GROUP BY ALL
)
SELECT threshold_pct, min_days, count(*) FILTER (days >= min_days) AS pairs_on_promo,
    count(DISTINCT item_code) FILTER (days >= min_days) AS items_on_promo
FROM grid LEFT JOIN pairs USING (threshold_pct) GROUP BY threshold_pct, min_days
"""

PROMO_EPISODES = f"""
SELECT store_name, item_code, min(date_of_sale) AS start_date, max(date_of_sale) AS end_date,
    count(*) AS promo_days, sum(units) AS units, avg(price) AS avg_price
FROM (
    SELECT *, row_number() OVER (PARTITION BY store_name, item_code ORDER BY date_of_sale)
        - row_number() OVER (PARTITION BY store_name, item_code, promo ORDER BY date_of_sale) AS run
    FROM ({DAILY_SALES}))
WHERE promo GROUP BY store_name, item_code, run
"""

PROMO_ZERO_FILLED = f"""
SELECT store_name, item_code, description, supplier, sub_department, section,
    coalesce(promo_uplift_pct, 0) AS promo_uplift_pct,
    coalesce(promo_coverage_sku, 0) AS promo_coverage_sku,
    coalesce(avg_discount_depth_all, 0) AS avg_discount_depth_all,
    coalesce(baseline_avg_price, 0) AS baseline_avg_price,
    coalesce(promo_avg_price, 0) AS promo_avg_price
FROM ({PROMO_SUMMARY})
"""

DEPTH_VS_UPLIFT = f"""
SELECT avg_discount_depth_all AS avg_discount_depth, promo_uplift_pct AS uplift_pct
FROM ({PROMO_SUMMARY}) WHERE avg_discount_depth_all IS NOT NULL AND promo_uplift_pct IS NOT NULL
"""


def _build_top_promos_sql(
    summary_sql: str,
    order_by: list[str],
    select_cols: str,
    limit: int,
    where: str = "true",
) -> str:
    return f"""
    SELECT row_number() OVER (
            ORDER BY {", ".join(f"round({name}, 9) DESC NULLS LAST" for name in order_by)},
                store_name, item_code, description, supplier, sub_department, section) AS position,
        store_name, item_code, description, {select_cols}
    FROM ({summary_sql}) WHERE {where} ORDER BY position LIMIT {limit}
    """


def build_high_roi_sql(summary_sql: str, limit: int) -> str:
    """Build SQL that ranks the low-discount, high-uplift promotions in a summary by uplift."""
    where = (
        "promo_uplift_pct >= 0.40::DOUBLE AND avg_discount_depth_all <= 0.15::DOUBLE"
    )
    select_cols = "supplier, promo_uplift_pct, avg_discount_depth_all"
    return _build_top_promos_sql(
        summary_sql, ["promo_uplift_pct"], select_cols, limit, where
    )


def build_over_discounted_sql(summary_sql: str, limit: int) -> str:
    """Build SQL that ranks the high-discount, low-uplift promotions in a summary by discount depth."""
    where = (
        "avg_discount_depth_all >= 0.25::DOUBLE AND promo_uplift_pct <= 0.10::DOUBLE"
    )
    select_cols = "supplier, promo_uplift_pct, avg_discount_depth_all"
    return _build_top_promos_sql(
        summary_sql, ["avg_discount_depth_all"], select_cols, limit, where
    )


PROMO_LEADERBOARD = _build_top_promos_sql(
    PROMO_SUMMARY,
    ["promo_uplift_pct", "promo_coverage_sku"],
    "supplier, promo_uplift_pct, promo_coverage_sku, avg_discount_depth_all",
    limit=50,
)
TOP_UPLIFT = _build_top_promos_sql(
    PROMO_ZERO_FILLED,
    ["promo_uplift_pct"],
    "promo_uplift_pct, promo_coverage_sku, baseline_avg_price, promo_avg_price",
    limit=10,
)
TOP_COVERAGE = _build_top_promos_sql(
    PROMO_ZERO_FILLED,
    ["promo_coverage_sku"],
    "promo_coverage_sku, promo_uplift_pct",
    limit=10,
)
HIGH_ROI_PROMOS = build_high_roi_sql(PROMO_SUMMARY, 20)
OVER_DISCOUNTED = build_over_discounted_sql(PROMO_SUMMARY, 20)

PROMO_CANNIBALISATION = f"""
WITH days AS (
    SELECT store_name, sub_department, section, item_code, {IS_FOCAL} AS is_focal, date_of_sale,
        coalesce(sum(quantity), 0) AS units, bool_or(is_promo_day) AS promo
    FROM ({LINE_DISCOUNTS})
    WHERE store_name || sub_department || section || supplier || item_code || date_of_sale IS NOT NULL
    GROUP BY ALL),
marked AS (
    SELECT *, bool_or(promo AND is_focal)
        OVER (PARTITION BY store_name, sub_department, section, date_of_sale) AS exposed
    FROM days),
series AS (
    SELECT store_name, sub_department, section, item_code, is_focal,
        count(*) FILTER (exposed) AS n_exposed, sum(units) FILTER (exposed) AS sold,
        count(*) FILTER (NOT exposed) AS n_quiet, avg(units) FILTER (NOT exposed) AS usual
    FROM marked WHERE NOT promo GROUP BY ALL)
SELECT sub_department, section, is_focal, count(*) AS n_series, sum(n_exposed)::BIGINT AS exposed_days,
    sum(sold) AS exposed_units, sum(usual * n_exposed) AS expected_units,
    sum(sold) / sum(usual * n_exposed) AS units_ratio
FROM series WHERE n_exposed >= 2 AND n_quiet >= 2 AND usual > 0 GROUP BY ALL
"""
