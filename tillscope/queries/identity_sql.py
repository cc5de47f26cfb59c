"""DuckDB SQL for the entity resolution queries."""

ITEM_IDENTITY_GROUPS = """
WITH RECURSIVE scans AS (
    SELECT DISTINCT item_code, item_barcode FROM pos_lines WHERE item_code IS NOT NULL
), reach (item_code, other) AS (
    SELECT item_code, item_code FROM scans
    UNION
    SELECT reach.item_code, far.item_code
    FROM reach JOIN scans near ON near.item_code = reach.other
    JOIN scans far ON far.item_barcode = near.item_barcode AND far.item_barcode <> ''
)
SELECT item_code, min(other) AS group_code, count(*) AS group_size FROM reach GROUP BY ALL
"""

SIMILAR_SUPPLIER_NAMES = """
WITH names AS (
    SELECT supplier, upper(regexp_replace(supplier, '[^A-Za-z0-9]', '', 'g')) AS form, count(*) AS n
    FROM pos_lines WHERE form <> '' GROUP BY ALL
)
SELECT a.supplier AS supplier_a, b.supplier AS supplier_b,
    levenshtein(a.form, b.form) AS distance, a.n AS lines_a, b.n AS lines_b
FROM names a
JOIN (SELECT *, length(form) + unnest([-1, 0, 1]) AS near_length FROM names) b
    ON length(a.form) = b.near_length
WHERE a.supplier < b.supplier AND distance <= 1
"""
