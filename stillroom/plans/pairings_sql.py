"""DuckDB SQL equivalents of the pairing jobs."""

from stillroom.plans.common_sql import words

_MENTIONS = f"""
notes AS (
    SELECT vendor_code, array_to_string({words("name")}, ' ') AS product,
           array_to_string({words("description")}, ' ') AS note
    FROM sheet_rows WHERE layout IN ('notes', 'launch') AND product <> ''
),
products AS (
    SELECT *, count(*) OVER (PARTITION BY vendor_code) AS size
    FROM (SELECT DISTINCT vendor_code, product FROM notes)
),
mentions AS (
    SELECT vendor_code, n.product, p.product AS mentioned, count(*) AS descriptions
    FROM notes n JOIN products p USING (vendor_code)
    WHERE n.product <> p.product AND contains(' ' || note || ' ', ' ' || p.product || ' ')
    GROUP BY ALL
)"""

DESCRIPTION_MENTIONS = f"WITH {_MENTIONS} FROM mentions"

PAIRING_RANK = f"""
WITH RECURSIVE {_MENTIONS},
arrows AS (SELECT *, count(*) OVER (PARTITION BY vendor_code, product) AS degree FROM mentions),
scores AS (
    SELECT 0 AS step, vendor_code, product, 1 / size AS score FROM products
    UNION ALL
    SELECT step + 1, vendor_code, product,
           0.15::DOUBLE / size + 0.85 * (coalesce(passed, 0) + coalesce(spread, 0) / size)
    FROM scores JOIN products USING (vendor_code, product)
    LEFT JOIN (SELECT vendor_code, mentioned AS product, sum(score / degree) AS passed
               FROM scores JOIN arrows USING (vendor_code, product)
               GROUP BY vendor_code, mentioned) USING (vendor_code, product)
    LEFT JOIN (SELECT vendor_code, sum(score) AS spread
               FROM scores ANTI JOIN arrows USING (vendor_code, product)
               GROUP BY vendor_code) USING (vendor_code)
    WHERE step < 20
)
SELECT vendor_code, product, score,
       (SELECT count(*) FROM mentions m
        WHERE m.vendor_code = s.vendor_code AND mentioned = s.product) AS mentioned_by
FROM scores s WHERE step = 20"""
