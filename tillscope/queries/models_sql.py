"""DuckDB SQL for the models that have a closed-form solution."""

from tillscope.queries.health_sql import LINE_ISSUE_FLAGS

PRICE_ELASTICITY = f"""
SELECT item_code, count(*) AS n_lines,
    CASE WHEN n_lines >= 10 AND var_pop(x) >= 1e-6 THEN regr_slope(y, x) END AS elasticity,
    CASE WHEN n_lines >= 10 AND var_pop(x) >= 1e-6 THEN regr_intercept(y, x) END AS intercept
FROM (
    SELECT item_code, ln(realised_unit_price / rrp) AS x, ln(quantity) AS y
    FROM ({LINE_ISSUE_FLAGS})
    WHERE item_code IS NOT NULL AND realised_unit_price > 0 AND rrp > 0 AND NOT extreme_price)
GROUP BY item_code
"""
