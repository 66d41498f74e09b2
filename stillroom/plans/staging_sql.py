"""DuckDB SQL equivalents of the staging jobs."""

from stillroom.plans.common_sql import IS_ACTIVE, density

STAGING = f"""
checked_flavors AS (
    SELECT src_file, src_pos, mix_sid AS identifier, vendor.mix_sid AS vendor_identifier, name,
           slug, typed AS density,
           CASE WHEN NOT {IS_ACTIVE} THEN 'skipped'
                WHEN mix_sid IS NULL THEN 'no_identifier'
                WHEN count(*) OVER (PARTITION BY mix_sid, {IS_ACTIVE}) > 1 THEN 'repeated_identifier'
                WHEN (vendor.mix_sid IN (SELECT mix_sid FROM vendor_feed)) IS NOT TRUE
                    THEN 'no_vendor'
                WHEN name IS NULL THEN 'no_name'
                WHEN length(name) > 200 OR length(slug) > 200 OR length(vendor.mix_sid) > 200
                    THEN 'too_long'
                WHEN f.density IS NOT NULL AND typed IS NULL THEN 'bad_density'
                ELSE 'staged' END AS status
    FROM (SELECT *, {density("density")} AS typed FROM flavor_feed) f
),
checked_vendors AS (
    SELECT mix_sid AS identifier, name, slug, abbreviation AS code, src_file, src_pos,
           CASE WHEN name IS NULL THEN 'no_name' WHEN code IS NULL THEN 'no_code'
                WHEN length(name) > 200 OR length(slug) > 200 OR length(code) > 5 THEN 'too_long'
                ELSE 'staged' END AS status
    FROM vendor_feed WHERE mix_sid IN (SELECT vendor.mix_sid FROM flavor_feed WHERE {IS_ACTIVE})
    QUALIFY row_number() OVER (PARTITION BY mix_sid ORDER BY src_file, src_pos) = 1
),
staged_flavors AS (FROM checked_flavors WHERE status = 'staged'),
staged_vendors AS (FROM checked_vendors WHERE status = 'staged')"""

STAGE_FLAVORS = f"WITH {STAGING} FROM checked_flavors"

STAGE_VENDORS = f"WITH {STAGING} FROM checked_vendors"

LOAD_STAGING_DATABASE = f"""
WITH {STAGING}
SELECT f.identifier, vendor_identifier, f.name, f.slug, density, v.name AS vendor_name,
       v.code AS vendor_code
FROM staged_flavors f LEFT JOIN staged_vendors v ON v.identifier = f.vendor_identifier"""
