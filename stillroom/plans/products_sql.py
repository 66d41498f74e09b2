"""DuckDB SQL equivalents of the product jobs."""

from stillroom.plans.common_sql import CLEAN_ROWS, PRODUCTS, edit_distance, name_key
from stillroom.schemas import SHEET_CELLS

CONSOLIDATE_SHEETS = f"WITH {PRODUCTS} FROM products"

SHEET_CONFLICTS = f"""
WITH {PRODUCTS},
comparable AS (
    SELECT vendor_code, name_key, row_id, place,
           round(specific_gravity, 2)::DOUBLE AS specific_gravity,
           if(flash_above, NULL, round(flash_point))::DOUBLE AS flash_point,
           rate_min_pct::DOUBLE AS rate_min_pct, rate_max_pct::DOUBLE AS rate_max_pct
    FROM product_rows
)
SELECT vendor_code, name_key, field, count(DISTINCT value) AS variants, min(value) AS lowest,
       max(value) AS highest, arg_min(value, place) AS chosen,
       arg_min(row_id, place) AS chosen_row_id
FROM comparable
UNPIVOT (value FOR field IN (specific_gravity, flash_point, rate_min_pct, rate_max_pct))
GROUP BY vendor_code, name_key, field HAVING variants > 1"""

SHEET_DUPLICATE_KEYS = f"""
WITH {CLEAN_ROWS}
SELECT vendor_code, layout, key_column, key_value, count(*) AS copies, min(row_id) AS first_row_id,
       max(row_id) AS last_row_id, count(DISTINCT cells) = 1 AS identical
FROM (SELECT *, json_array({", ".join(SHEET_CELLS)}) AS cells FROM clean_rows)
UNPIVOT (key_value FOR key_column IN (name, sku, gallon_sku))
GROUP BY vendor_code, layout, key_column, key_value HAVING copies > 1"""

MATCH_SHEET_NAMES = f"""
WITH {CLEAN_ROWS},
named AS (
    SELECT DISTINCT vendor_code, name, layout IN ('rates', 'shop') AS is_left,
           nullif({name_key("name")}, '') AS name_key
    FROM clean_rows WHERE name IS NOT NULL AND layout IN ('rates', 'shop', 'lab', 'physical')
),
inexact AS (FROM named QUALIFY count(*) OVER (PARTITION BY vendor_code, name) = 1),
same_key AS (
    SELECT vendor_code, l.name AS left_name, r.name AS right_name,
           count(*) OVER (PARTITION BY vendor_code, name_key) = 1 AS accepted
    FROM inexact l JOIN inexact r USING (vendor_code, name_key) WHERE l.is_left AND NOT r.is_left
),
unkeyed AS (
    FROM inexact ANTI JOIN (SELECT vendor_code, unnest([left_name, right_name]) AS name
                            FROM same_key WHERE accepted) USING (vendor_code, name)
),
near AS (
    SELECT *, count(*) OVER (PARTITION BY vendor_code, left_name ORDER BY distance) = 1
              AND count(*) OVER (PARTITION BY vendor_code, right_name ORDER BY distance) = 1
              AS accepted
    FROM (SELECT vendor_code, l.name AS left_name, r.name AS right_name,
                 {edit_distance("lower(l.name)", "lower(r.name)")}::INT AS distance
          FROM unkeyed l JOIN unkeyed r USING (vendor_code) WHERE l.is_left AND NOT r.is_left)
    WHERE distance <= 2
),
offers AS (
    SELECT *, 'normalised' AS tier FROM same_key
    UNION ALL BY NAME SELECT *, 'fuzzy' AS tier FROM near
)
SELECT vendor_code, left_name, right_name, tier, distance FROM offers WHERE accepted
UNION ALL
SELECT vendor_code, name, name, 'exact', NULL FROM named
GROUP BY vendor_code, name HAVING count(*) = 2
UNION ALL
SELECT vendor_code, if(is_left, name, NULL), if(is_left, NULL, name),
       if(count(accepted) > 0, 'ambiguous', 'unmatched'), NULL
FROM inexact
LEFT JOIN (SELECT vendor_code, unnest([left_name, right_name]) AS name, accepted FROM offers)
    USING (vendor_code, name)
GROUP BY vendor_code, name, is_left HAVING bool_or(accepted) IS NOT TRUE"""
