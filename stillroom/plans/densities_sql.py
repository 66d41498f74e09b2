"""DuckDB SQL equivalents of the exact (non-approximate) density jobs."""

from stillroom.plans.common_sql import PRODUCTS, name_key

DENSITY_OUTLIERS = """
WITH centred AS (
    SELECT *, median(density::DECIMAL(18, 6)) OVER (PARTITION BY vendor_id) AS centre
    FROM flavor WHERE density IS NOT NULL QUALIFY count(*) OVER (PARTITION BY vendor_id) >= 10
),
spread_out AS (
    SELECT *, median(abs(density - centre)) OVER (PARTITION BY vendor_id) AS spread FROM centred
)
SELECT id AS flavor_id, vendor_id, density, centre::DOUBLE AS vendor_median,
       spread::DOUBLE AS vendor_spread
FROM spread_out WHERE abs(density - centre) > 5 * spread"""

BACKFILL_DENSITY = f"""
WITH {PRODUCTS}
SELECT f.id AS flavor_id, f.density AS old_density,
       try_cast(round(specific_gravity, 4) AS DECIMAL(5, 4)) AS sheet_density,
       coalesce(old_density, sheet_density) AS density,
       CASE WHEN sheet_density IS NULL THEN 'no_sheet' WHEN old_density IS NULL THEN 'filled'
            WHEN abs(old_density - sheet_density) <= 0.01 THEN 'agrees' ELSE 'differs' END AS action
FROM (SELECT *, {name_key("name")} AS name_key FROM flavor) f
LEFT JOIN vendor v ON v.id = f.vendor_id
LEFT JOIN products p ON p.vendor_code = v.code AND p.name_key = f.name_key"""
