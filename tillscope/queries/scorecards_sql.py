"""DuckDB SQL for the scorecard queries."""

from tillscope.queries.health_sql import SUPPLIER_HEALTH, UNRELIABLE_STORES
from tillscope.queries.pricing_sql import (
    EVERY_SUPPLIER_PRICE_INDEX,
    IS_FOCAL,
    PRICE_INDEX,
    ROLLUP_MEASURES,
    STORE_MEAN_PRICE_INDEX,
)
from tillscope.queries.promotions_sql import (
    LINE_DISCOUNTS,
    PROMO_DAYS,
    PROMO_SUMMARY,
    PROMO_UPLIFT,
)

STORE_SCORECARD = f"""
SELECT store_name, data_health_score, unreliable, count(item_code) AS items_sold,
    count(*) FILTER (on_promo) AS items_on_promo, median(promo_uplift_pct) AS median_uplift,
    mean_price_index
FROM ({UNRELIABLE_STORES})
LEFT JOIN ({STORE_MEAN_PRICE_INDEX}) USING (store_name)
LEFT JOIN ({PROMO_DAYS}) USING (store_name)
LEFT JOIN ({PROMO_UPLIFT}) USING (store_name, item_code)
GROUP BY ALL
"""

SUPPLIER_SCORECARD = f"""
SELECT supplier, data_health_score, count(DISTINCT store_name) AS stores,
    count(DISTINCT item_code) AS items_sold, coalesce(sum(total_sales), 0) AS sales_value,
    avg(is_promo_day::DOUBLE) AS promo_line_share, mean_price_index
FROM ({SUPPLIER_HEALTH})
JOIN ({LINE_DISCOUNTS}) USING (supplier)
LEFT JOIN (
    SELECT supplier, avg(price_index) AS mean_price_index
    FROM ({EVERY_SUPPLIER_PRICE_INDEX}) GROUP BY ALL
) USING (supplier)
GROUP BY ALL
"""

FOCAL_PROMOS_VS_PEERS = f"""
SELECT sub_department, section, is_focal, count(*) AS pairs,
    count(*) FILTER (promo_days_count >= 2) AS pairs_on_promo,
    median(promo_uplift_pct) AS median_uplift, avg(avg_discount_depth_all) AS mean_discount_depth
FROM (
    SELECT DISTINCT sub_department, section, {IS_FOCAL} AS is_focal, store_name, item_code,
        promo_days_count, promo_uplift_pct, avg_discount_depth_all
    FROM ({PROMO_SUMMARY})
    WHERE supplier IS NOT NULL AND sub_department IS NOT NULL AND section IS NOT NULL)
GROUP BY ALL
"""

PRICE_INDEX_BY_RELIABILITY = f"""
SELECT store_group, count(DISTINCT store_name) AS stores, {ROLLUP_MEASURES}
FROM (SELECT unnest(['all', 'reliable', 'unreliable']) AS store_group)
LEFT JOIN (
    SELECT store_name, unnest(['all', if(unreliable, 'unreliable', 'reliable')]) AS store_group
    FROM ({UNRELIABLE_STORES})
) USING (store_group)
LEFT JOIN ({PRICE_INDEX}) USING (store_name)
GROUP BY store_group
"""
