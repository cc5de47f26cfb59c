"""DuckDB SQL for the final state of the incrementally built tables."""

from tillscope.queries.health_sql import (
    CURRENT_DELIVERED_LINES,
    STANDARD_COLUMNS,
    build_flags_sql,
)
from tillscope.queries.loading_sql import build_sales_sql
from tillscope.queries.promotions_sql import (
    DAILY_SALES,
    build_daily_sales_sql,
    build_uplift_sql,
)

_MERGED_SALES = build_sales_sql(f"""(
    SELECT {STANDARD_COLUMNS}, delivery_id FROM ({CURRENT_DELIVERED_LINES})
    UNION ALL
    SELECT {STANDARD_COLUMNS}, NULL
    FROM pos_lines ANTI JOIN pos_deliveries USING (store_name, date_of_sale))""")

MERGED_HISTORY = f"SELECT * EXCLUDE (realised_unit_price) FROM ({_MERGED_SALES})"
MERGED_UPLIFT = build_uplift_sql(_MERGED_SALES)
DELIVERED_DAILY_SALES = build_daily_sales_sql(
    build_sales_sql(f"({CURRENT_DELIVERED_LINES})")
)

SENDING_DAY_ISSUE_RATES = f"""
SELECT store_name, make_timestamp(epoch_us(sent_at))::DATE AS sent_date, count(*) AS rows,
    sum(missing_any::DOUBLE) / count(*) AS missing_rate,
    sum(neg_qty::DOUBLE) / count(*) AS neg_qty_rate,
    sum(bad_rrp::DOUBLE) / count(*) AS bad_rrp_rate,
    sum(extreme_price::DOUBLE) / count(*) AS extreme_price_rate,
    greatest(missing_rate, neg_qty_rate, bad_rrp_rate, extreme_price_rate) > 0.10::DOUBLE AS alert
FROM ({build_flags_sql(build_sales_sql("(SELECT DISTINCT * FROM pos_deliveries)"))})
GROUP BY store_name, sent_date
"""

PROMO_STATUS = f"""
SELECT store_name, item_code, count(*) AS promo_days, min(date_of_sale) AS first_promo_date,
    list(date_of_sale ORDER BY date_of_sale)[2] AS confirmed_date, max(date_of_sale) AS last_promo_date
FROM ({DAILY_SALES}) WHERE promo GROUP BY ALL HAVING count(*) >= 2
"""
