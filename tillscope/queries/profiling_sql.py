"""DuckDB SQL for the exact profiling queries."""

from collections.abc import Iterable

from tillscope.queries.loading_sql import SALES
from tillscope.schema import NUMBER_COLUMNS, PRICE, SALES_COLUMNS, TEXT_COLUMNS

_PROFILED_NUMERIC_COLUMNS = (*NUMBER_COLUMNS, PRICE)


def _build_per_column_sql(columns: Iterable[str], select_sql: str) -> str:
    """Build a union of `select_sql` per column; the `cells` CTE exposes its values as v, text, number and day."""

    def build_column_sql(column: str) -> str:
        column_type = (
            "text"
            if column in TEXT_COLUMNS
            else "number" if column in _PROFILED_NUMERIC_COLUMNS else "date"
        )
        return f"""
        SELECT '{column}' AS column_name, * FROM (
            WITH about AS (SELECT '{column_type}' AS kind), cells AS (
                SELECT {column} AS v,
                    {"NULL" if column_type == "number" else column}::VARCHAR AS text,
                    {column if column_type == "number" else "NULL"}::DOUBLE AS number,
                    {column if column_type == "date" else "NULL"}::DATE AS day
                FROM sales)
            {select_sql})
        """

    return (
        f"WITH sales AS ({SALES}) {' UNION ALL '.join(map(build_column_sql, columns))}"
    )


COLUMN_SUMMARY = _build_per_column_sql(
    SALES_COLUMNS,
    """
    SELECT (FROM about) AS kind, count(*) AS n_rows, count(*) - count(v) AS n_missing,
        n_missing / nullif(n_rows, 0) AS missing_share, count(DISTINCT v) AS n_distinct,
        min(day) AS first_date, max(day) AS last_date
    FROM cells
    """,
)

TABLE_OVERVIEW = f"""
SELECT max(c.n_rows) AS n_rows, count(*) AS n_columns, sum(n_missing)::BIGINT AS missing_cells,
    missing_cells / nullif(sum(c.n_rows), 0) AS missing_share
FROM ({COLUMN_SUMMARY}) c
"""

NUMERIC_STATISTICS = _build_per_column_sql(
    _PROFILED_NUMERIC_COLUMNS,
    """
    SELECT count(v) AS n_values, count(*) FILTER (v = 0) AS n_zeros,
        count(*) FILTER (v < 0) AS n_negative, min(v) AS min_value, max(v) AS max_value,
        sum(v) AS total, avg(v) AS mean, stddev_samp(v) AS std,
        quantile_cont(v, 0.05) AS p05, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
        quantile_cont(v, 0.75) AS p75, quantile_cont(v, 0.95) AS p95,
        CASE WHEN min(v) < max(v) THEN avg(d ** 3) / avg(d ** 2) ** 1.5 END AS skewness,
        CASE WHEN min(v) < max(v) THEN avg(d ** 4) / avg(d ** 2) ** 2 - 3 END AS kurtosis
    FROM (SELECT v, v - avg(v) OVER () AS d FROM cells)
    """,
)

HISTOGRAM = _build_per_column_sql(
    _PROFILED_NUMERIC_COLUMNS,
    """
    , bins AS (
        SELECT low, span, unnest(range(CASE WHEN span > 0 THEN 50 WHEN span = 0 THEN 1 END)) AS bin
        FROM (SELECT min(v) AS low, max(v) - min(v) AS span FROM cells)
    ), binned AS (
        SELECT v, least(49, coalesce(floor(
            (v - min(v) OVER ()) / nullif(max(v) OVER () - min(v) OVER (), 0) * 50), 0)) AS bin
        FROM cells WHERE v IS NOT NULL
    )
    SELECT bins.bin, low + span * bins.bin / 50 AS lower_bound,
        low + span * (bins.bin + 1) / 50 AS upper_bound, count(v) AS n_values
    FROM bins LEFT JOIN binned ON bins.bin = binned.bin GROUP BY ALL
    """,
)

TOP_VALUES = _build_per_column_sql(
    SALES_COLUMNS,
    """
    SELECT row_number() OVER (ORDER BY count(*) DESC, v) AS position, text AS text_value,
        number AS number_value, count(*) AS n_rows
    FROM cells WHERE v IS NOT NULL GROUP BY v, text, number ORDER BY position LIMIT 10
    """,
)

TEXT_LENGTHS = _build_per_column_sql(
    TEXT_COLUMNS,
    """
    SELECT count(v) AS n_values, count(*) FILTER (v = '') AS n_empty, min(length(v)) AS min_length,
        avg(length(v)) AS mean_length, max(length(v)) AS max_length
    FROM cells
    """,
)

COLUMN_ALERTS = f"""
FROM (
    SELECT column_name, unnest([
        CASE WHEN n_distinct = 1 THEN 'constant' END,
        CASE WHEN n_distinct > 1 AND n_distinct = n_rows - n_missing THEN 'unique' END,
        CASE WHEN 100 * n_missing > n_rows THEN 'missing' END,
        CASE WHEN 100 * n_zeros > n_rows THEN 'zeros' END,
        CASE WHEN abs(skewness) > 20 THEN 'skewed' END]) AS alert
    FROM ({COLUMN_SUMMARY}) LEFT JOIN ({NUMERIC_STATISTICS}) USING (column_name))
WHERE alert IS NOT NULL
"""
