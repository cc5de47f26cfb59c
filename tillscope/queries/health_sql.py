"""DuckDB SQL for the health queries."""

from tillscope.queries.loading_sql import SALES, TEXT_COLUMNS, build_sales_sql

STANDARD_COLUMNS = """store_name, item_code, item_barcode, description, category, department,
    sub_department, section, quantity, total_sales, rrp, supplier, date_of_sale"""
_RATE_COLUMNS = "missing_rate, dup_rate, neg_qty_rate, bad_rrp_rate, extreme_price_rate"
_NULL_CHECK_COLUMNS = [
    *TEXT_COLUMNS.split(","),
    "rrp",
    "date_of_sale",
    "realised_unit_price",
]


def build_flags_sql(sales_sql: str, scope: str = "1") -> str:
    """Build SQL that adds the five issue flags to sales. The duplicate detection key is chosen per `scope` value."""
    return f"""
    SELECT *,
        {" OR ".join(f"{name} IS NULL" for name in _NULL_CHECK_COLUMNS)} AS missing_any,
        CASE WHEN bool_or(store_name IS NULL OR date_of_sale IS NULL OR item_code IS NULL)
                  OVER (PARTITION BY {scope})
             THEN count(*) OVER (PARTITION BY store_name, date_of_sale, item_barcode, description)
             ELSE count(*) OVER (PARTITION BY store_name, date_of_sale, item_code)
        END > 1 AS dup_key,
        coalesce(quantity < 0, false) AS neg_qty,
        rrp IS NULL OR rrp <= 0 AS bad_rrp,
        coalesce(realised_unit_price > 10 * rrp OR realised_unit_price < 0.1::DOUBLE * rrp, false)
            AS extreme_price
    FROM ({sales_sql})
    """


def _build_rates_sql(flags_sql: str, group_by: str) -> str:
    return f"""
    SELECT {group_by}, count(*) AS rows,
        sum(missing_any::DOUBLE) / count(*) AS missing_rate,
        sum(dup_key::DOUBLE) / count(*) AS dup_rate,
        sum(neg_qty::DOUBLE) / count(*) AS neg_qty_rate,
        sum(bad_rrp::DOUBLE) / count(*) AS bad_rrp_rate,
        sum(extreme_price::DOUBLE) / count(*) AS extreme_price_rate
    FROM ({flags_sql})
    WHERE {" AND ".join(f"{name} IS NOT NULL" for name in group_by.split(","))}
    GROUP BY ALL
    """


def _round_to_four_places(expr: str) -> str:
    return f"round_even(({expr}) * 10000, 0) / 10000"


def _build_health_sql(sales_sql: str, group_by: str, scope: str = "1") -> str:
    score = """(score_completeness * 0.30::DOUBLE + score_uniqueness * 0.30::DOUBLE
        + score_validity * 0.25::DOUBLE + score_consistency * 0.15::DOUBLE) * 100"""
    return f"""
    WITH items AS (
        SELECT {group_by}, stddev_samp(rrp) AS rrp_std
        FROM ({sales_sql}) WHERE item_code IS NOT NULL GROUP BY {group_by}, item_code
    ), aspects AS (
        SELECT *,
            1 - missing_rate AS score_completeness,
            1 - dup_rate AS score_uniqueness,
            1 - greatest(neg_qty_rate, bad_rrp_rate, extreme_price_rate) AS score_validity,
            CASE WHEN count(avg_rrp_std) OVER peers < 2 THEN 1
                 ELSE 1 - (avg_rrp_std - min(avg_rrp_std) OVER peers)
                     / nullif(max(avg_rrp_std) OVER peers - min(avg_rrp_std) OVER peers, 0)
            END AS score_consistency
        FROM ({_build_rates_sql(build_flags_sql(sales_sql, scope), group_by)})
        LEFT JOIN (SELECT {group_by}, avg(rrp_std) AS avg_rrp_std FROM items GROUP BY ALL) USING ({group_by})
        WINDOW peers AS (PARTITION BY {scope})
    )
    SELECT {group_by}, rows, {", ".join(f"{_round_to_four_places(rate)} AS {rate}" for rate in _RATE_COLUMNS.split(","))},
        score_completeness, score_uniqueness, score_validity, avg_rrp_std, score_consistency,
        {_round_to_four_places(score)} AS data_health_score
    FROM aspects
    """


def _build_health_ranking_sql(health_sql: str, key: str) -> str:
    return f"""
    SELECT {key}, row_number() OVER (ORDER BY data_health_score NULLS LAST, {key}) AS position,
        * EXCLUDE ({key})
    FROM ({health_sql})
    """


LINE_ISSUE_FLAGS = build_flags_sql(SALES)
DAILY_ISSUE_RATES = _build_rates_sql(LINE_ISSUE_FLAGS, "store_name, date_of_sale")
STORE_HEALTH = _build_health_sql(SALES, "store_name")
SUPPLIER_HEALTH = _build_health_sql(SALES, "supplier")
STORE_SUPPLIER_HEALTH = _build_health_sql(SALES, "store_name, supplier")
MONTHLY_STORE_HEALTH = _build_health_sql(
    f"SELECT *, date_trunc('month', date_of_sale)::DATE AS month_start FROM ({SALES})",
    "month_start, store_name",
    scope="month_start",
)

CURRENT_DELIVERED_LINES = """
SELECT * FROM (SELECT DISTINCT * FROM pos_deliveries)
QUALIFY rank() OVER (PARTITION BY store_name, date_of_sale ORDER BY sent_at DESC, delivery_id DESC) = 1
"""
DELIVERED_STORE_HEALTH = _build_health_sql(
    build_sales_sql(f"({CURRENT_DELIVERED_LINES})"), "store_name"
)

DUPLICATE_KEYS = f"""
SELECT store_name, date_of_sale, item_code, count(*) AS n_lines,
    count(DISTINCT ({STANDARD_COLUMNS})) AS n_distinct_lines
FROM ({SALES}) GROUP BY store_name, date_of_sale, item_code HAVING count(*) > 1
"""

RRP_STABILITY = f"""
SELECT store_name, item_code, count(rrp) AS n_rrp, avg(rrp) AS avg_rrp, stddev_samp(rrp) AS rrp_std,
    avg(stddev_samp(rrp)) OVER (PARTITION BY store_name) AS avg_rrp_std
FROM ({SALES}) WHERE store_name IS NOT NULL AND item_code IS NOT NULL GROUP BY store_name, item_code
"""

QUARANTINE_ACCOUNT = f"""
SELECT missing_any, dup_key, neg_qty, bad_rrp, extreme_price,
    CASE WHEN missing_any OR dup_key OR neg_qty OR bad_rrp OR extreme_price
         THEN 'quarantine' ELSE 'accepted' END AS destination,
    count(*) AS n_lines, coalesce(sum(quantity), 0) AS units,
    coalesce(sum(total_sales), 0) AS sales_value
FROM ({LINE_ISSUE_FLAGS}) GROUP BY ALL
"""

WORST_STORES = f"{_build_health_ranking_sql(STORE_HEALTH, 'store_name')} ORDER BY position LIMIT 20"
SUPPLIER_RANKING = _build_health_ranking_sql(SUPPLIER_HEALTH, "supplier")
UNRELIABLE_STORES = f"""
SELECT *, coalesce(data_health_score < 70, false) OR greatest({_RATE_COLUMNS}) > 0.10::DOUBLE AS unreliable
FROM ({_build_health_ranking_sql(STORE_HEALTH, "store_name")})
"""
_UNRANKED_CRITICAL_STORES = f"FROM ({STORE_HEALTH}) WHERE data_health_score < 50 OR greatest({_RATE_COLUMNS}) > 0.5"
CRITICAL_STORES = f"""
SELECT store_name, position, data_health_score, {_RATE_COLUMNS}
FROM ({_build_health_ranking_sql(_UNRANKED_CRITICAL_STORES, "store_name")}) WHERE position <= 10
"""
MEDIAN_HEALTH_SCORE = (
    f"SELECT median(data_health_score) AS median_health_score FROM ({STORE_HEALTH})"
)
UNRELIABLE_STORE_COUNT = f"""
SELECT count(*) AS unreliable_stores FROM ({UNRELIABLE_STORES}) WHERE unreliable
"""

HEALTH_CORRELATION = f"""
WITH metrics AS (
    SELECT store_name, metric, value FROM ({STORE_HEALTH})
    UNPIVOT INCLUDE NULLS (value FOR metric IN ({_RATE_COLUMNS}, data_health_score))
    UNION ALL
    SELECT NULL, unnest(string_split('{_RATE_COLUMNS}, data_health_score', ', ')), NULL
)
SELECT a.metric AS metric_a, b.metric AS metric_b,
    CASE WHEN isfinite(corr(a.value, b.value)) THEN corr(a.value, b.value) END AS corr
FROM metrics a JOIN metrics b ON a.store_name IS NOT DISTINCT FROM b.store_name GROUP BY ALL
"""

RRP_HISTORY = f"""
WITH used AS (
    SELECT item_code, date_of_sale, rrp FROM ({SALES})
    WHERE item_code IS NOT NULL AND date_of_sale IS NOT NULL AND rrp > 0),
daily AS (
    SELECT * FROM used GROUP BY item_code, date_of_sale, rrp
    QUALIFY row_number() OVER (PARTITION BY item_code, date_of_sale ORDER BY count(*) DESC, rrp DESC) = 1),
confirmed AS (
    SELECT * FROM daily WINDOW dates AS (PARTITION BY item_code ORDER BY date_of_sale)
    QUALIFY rrp = lag(rrp) OVER dates OR rrp = lead(rrp) OVER dates),
starts AS (
    SELECT * FROM confirmed
    QUALIFY rrp IS DISTINCT FROM lag(rrp) OVER (PARTITION BY item_code ORDER BY date_of_sale)),
spans AS (
    SELECT item_code, date_of_sale AS valid_from,
        lead(date_of_sale) OVER (PARTITION BY item_code ORDER BY date_of_sale) - 1 AS valid_to, rrp
    FROM starts)
SELECT spans.*, count(*) AS n_lines, count(*) FILTER (used.rrp <> spans.rrp) AS n_deviating
FROM spans JOIN used USING (item_code)
WHERE date_of_sale BETWEEN valid_from AND coalesce(valid_to, 'infinity')
GROUP BY ALL
"""
