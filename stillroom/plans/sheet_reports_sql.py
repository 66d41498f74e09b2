"""DuckDB SQL equivalents of the sheet summary reports."""

from stillroom.plans.common_sql import (
    CLEAN_ROWS,
    INGREDIENTS,
    MEASUREMENTS,
    PRODUCTS,
    RATES,
)

LAB_COMPOUND_REPORT = f"""
WITH {MEASUREMENTS},
tests AS (
    SELECT row_id, vendor_code,
           unnest(['diacetyl_ppm', 'acetyl_propionyl_ppm', 'acetoin_ppm']) AS measure
    FROM sheet_rows WHERE layout = 'lab'
)
SELECT vendor_code, measure[:-5] AS compound, count(*) AS tests,
       count(*) FILTER (status IN ('exact', 'above')) AS measured,
       count(*) FILTER (status = 'not_detected') AS not_detected,
       count(*) FILTER (status = 'pending') AS pending,
       count(*) - measured - not_detected - pending AS unusable,
       median(value::DOUBLE) AS median_ppm, max(value) AS max_ppm,
       first(row_id ORDER BY value DESC, row_id) FILTER (value IS NOT NULL) AS max_row_id
FROM tests LEFT JOIN measurements USING (row_id, measure) GROUP BY vendor_code, measure"""

CARRIER_PROFILE = f"""
WITH {PRODUCTS}, {INGREDIENTS},
recipes AS (
    SELECT vendor_code, name_key,
           coalesce(string_agg(DISTINCT ingredient, '+' ORDER BY ingredient), '') AS ingredients
    FROM product_rows JOIN ingredients USING (row_id, vendor_code) GROUP BY vendor_code, name_key
)
SELECT ingredients, count(*) AS products, count(DISTINCT vendor_code) AS vendors,
       avg(specific_gravity) AS mean_gravity, count(flash_point) AS with_flash,
       count(*) FILTER (flash_point < 100 AND NOT flash_above) AS low_flash,
       min(flash_point) FILTER (NOT flash_above) AS min_flash
FROM recipes JOIN products USING (vendor_code, name_key) GROUP BY ingredients"""

USAGE_RATE_ROLLUP = f"""
WITH {CLEAN_ROWS}, {RATES},
listings AS (
    SELECT vendor_code AS code, coalesce(lower(category), 'none') AS family, rate_min_pct,
           rate_max_pct, (rate_min_pct + rate_max_pct) / 2 AS midpoint
    FROM clean_rows JOIN rates USING (row_id)
    WHERE layout = 'rates' AND field = 'use_rate' AND status IN ('single', 'range')
)
SELECT CASE grouping(code, family) WHEN 0 THEN 'vendor_category' WHEN 1 THEN 'vendor'
            WHEN 2 THEN 'category' ELSE 'all' END AS level,
       coalesce(code, '*') AS vendor_code, coalesce(family, '*') AS category, count(*) AS listings,
       min(rate_min_pct) AS lowest_pct, max(rate_max_pct) AS highest_pct,
       avg(midpoint) AS mean_mid_pct, median(midpoint) AS median_mid_pct
FROM listings GROUP BY CUBE (code, family) HAVING count(*) > 0"""
