"""DuckDB SQL equivalents of the row-level sheet jobs."""

from stillroom.plans.common_sql import (
    CLEAN_ROWS,
    INGREDIENTS,
    MEASUREMENTS,
    RATES,
    trimmed,
)

CLEAN_SHEET_CELLS = f"WITH {CLEAN_ROWS} FROM clean_rows"

PARSE_USAGE_RATES = f"WITH {RATES} FROM rates"

PARSE_MEASUREMENTS = f"WITH {MEASUREMENTS} FROM measurements"

EXTRACT_INGREDIENTS = f"WITH {INGREDIENTS} FROM ingredients"

SPLIT_PRODUCT_LABELS = rf"""
WITH {CLEAN_ROWS},
labels AS (
    SELECT row_id, name AS label, replace(name, '**', ' ') AS plain,
           regexp_extract(plain, '\(([^()]*)\)', 1) AS bracketed,
           regexp_extract_all(regexp_replace(plain, '\([^()]*\)', ' ', 'g'), '[^ \t\xA0]+') AS parts
    FROM clean_rows WHERE name IS NOT NULL
),
marked AS (
    SELECT *, parts[1] IS NOT DISTINCT FROM 'DX' AS dx,
           [w FOR w IN parts IF regexp_full_match(w, 'II|[vV][0-9]{{1,3}}')] AS versions
    FROM labels
)
SELECT row_id, label,
       nullif(array_to_string([w FOR w IN parts[if(dx, 2, 1):]
                               IF w <> 'Flavor' AND NOT list_contains(versions, w)], ' '), '')
           AS base_name,
       nullif({trimmed("bracketed")}, '') AS qualifier,
       if(versions[1] = 'II', 2, try_cast(versions[1][2:] AS INT)) AS version,
       dx, contains(label, '**') AS starred
FROM marked"""

GRAVITY_WEIGHT_CHECK = f"""
WITH {MEASUREMENTS}
SELECT row_id, vendor_code, g.value AS specific_gravity, w.value AS weight_per_gallon,
       (g.value * 8.345)::DOUBLE AS expected_weight, w.value / (g.value * 8.345) AS ratio,
       abs(w.value - g.value * 8.345) * 20 > g.value * 8.345 AS suspect
FROM sheet_rows
JOIN (FROM measurements WHERE measure = 'specific_gravity' AND status = 'exact') g USING (row_id)
JOIN (FROM measurements WHERE measure = 'weight_per_gallon' AND status = 'exact') w USING (row_id)
WHERE g.value > 0"""
