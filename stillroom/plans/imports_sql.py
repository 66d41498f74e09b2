"""DuckDB SQL equivalents of the import jobs."""

from stillroom.plans.common_sql import PRODUCTS, trimmed
from stillroom.plans.downloads_sql import PAGES
from stillroom.plans.merging_sql import OLD_VENDOR_ID, load
from stillroom.plans.sheet_files_sql import SHEET_LINES
from stillroom.plans.staging_sql import STAGING

IMPORT_CATALOG = f"""
WITH {PAGES}, flavor_feed AS (FROM paged_flavors), vendor_feed AS (FROM paged_vendors), {load()}
SELECT * EXCLUDE (vendor_identifier) FROM outcomes"""

IMPORT_CATALOG_STRICT = f"""
WITH {load()},
statuses AS (
    SELECT 'flavor' AS entity, status, src_file, src_pos FROM checked_flavors
    UNION ALL SELECT 'vendor', status, src_file, src_pos FROM checked_vendors
),
counts AS (
    SELECT entity, status, count(*) AS records, min(src_file) AS first_file,
           first(src_pos ORDER BY src_file, src_pos) AS first_pos,
           bool_and(status IN ('staged', 'skipped')) OVER () AS committed
    FROM statuses GROUP BY entity, status
)
SELECT *,
       if(committed, (SELECT count(*) FROM merged_vendors), (SELECT count(*) FROM vendor))
           AS vendors_after,
       if(committed, (SELECT count(*) FROM merged_flavors), (SELECT count(*) FROM flavor))
           AS flavors_after
FROM counts"""

FIRST_CATALOG_LOAD = f"""
WITH {STAGING},
vendors AS (
    SELECT identifier AS vendor_identifier, dense_rank() OVER (ORDER BY name, code) AS vendor_id,
           name AS vendor_name, code AS vendor_code
    FROM staged_vendors
)
SELECT row_number() OVER (ORDER BY vendor_id, name) AS flavor_id, vendor_id, vendor_name,
       vendor_code, identifier, name, slug, density
FROM (FROM staged_flavors JOIN vendors USING (vendor_identifier)
      QUALIFY row_number() OVER (PARTITION BY vendor_id, name ORDER BY src_file, src_pos) = 1)"""

ONBOARD_SUPPLIER = f"""
WITH {load(supplier=7, own_links_only=True)}
SELECT identifier, flavor_id, old_id, {OLD_VENDOR_ID}, vendor_identifier, name
FROM added_flavor_links"""

APPEND_VENDORS = f"""
WITH {PAGES},
records AS (
    SELECT src_file, src_pos,
           if(json_type(element, '$.id') LIKE '%BIGINT', try_cast(element ->> 'id' AS BIGINT), NULL)
               AS id,
           if(json_type(element, '$.abbreviation') = 'VARCHAR', element ->> 'abbreviation', NULL)
               AS code,
           if(json_type(element, '$.name') = 'VARCHAR', element ->> 'name', NULL) AS name,
           (length(name) <= 200 AND length(code) <= 5) IS TRUE AS fits
    FROM page_elements WHERE feed = 'vendors'
)
SELECT * EXCLUDE (fits),
       CASE WHEN id IS NULL THEN 'no_id' WHEN NOT fits THEN 'invalid'
            WHEN id IN (SELECT id FROM vendor) THEN 'exists'
            WHEN row_number() OVER (PARTITION BY id, fits ORDER BY src_file, src_pos) > 1
                THEN 'repeat'
            ELSE 'inserted' END AS outcome
FROM records"""

IMPORT_SHEETS = f"""
WITH {SHEET_LINES},
sheet_rows AS (
    SELECT row_number() OVER (ORDER BY file_name, row_no) AS row_id, *
    FROM (FROM delimited_rows
          UNION ALL BY NAME FROM markdown_rows WHERE file_name NOT LIKE '%.csv.md')
),
{PRODUCTS},
flavor_feed AS (
    SELECT vendor_code, name_key, vendor_code || ':' || name_key AS mix_sid, mix_sid AS src_file,
           0 AS src_pos, name, NULL::VARCHAR AS slug, specific_gravity::VARCHAR AS density,
           true AS confirmed, false AS rejected, {{'mix_sid': vendor_code}} AS vendor
    FROM products
),
vendor_feed AS (
    SELECT mix_sid, mix_sid AS abbreviation, mix_sid AS src_file, 0 AS src_pos,
           min(nullif({trimmed("name")}, '')) AS name, NULL::VARCHAR AS slug
    FROM (SELECT {trimmed("abbreviation")} AS mix_sid, name FROM vendor_directory)
    WHERE mix_sid <> '' GROUP BY mix_sid
),
{load(supplier=4, own_links_only=True)}
SELECT vendor_code, name_key, c.name, c.density, outcome
FROM flavor_feed JOIN checked_flavors c USING (src_file) JOIN outcomes USING (src_file)
WHERE entity = 'flavor'"""

# Per vendor, records with no conflict against existing rows are reduced in feed order into a list
# of claimed keys.
SKIP_FLAVOR_CONFLICTS = f"""
WITH {load()},
claims AS (
    SELECT id, vendor_id, identifier, unnest(['name:' || lower(name), 'slug:' || slug]) AS key
    FROM flavor_inserts
),
held AS (
    SELECT vendor_id, key, min(id) AS blocker_id
    FROM (SELECT id, vendor_id, unnest(['name:' || lower(name), 'slug:' || slug]) AS key
          FROM merged_flavors WHERE action <> 'inserted')
    GROUP BY ALL
),
unblocked AS (
    SELECT id, vendor_id, list_append(list(key), 'id:' || id) AS wanted
    FROM claims LEFT JOIN held USING (vendor_id, key)
    GROUP BY id, vendor_id HAVING count(blocker_id) = 0
),
taken AS (
    SELECT unnest(list_reduce(
        list(wanted ORDER BY id), lambda got, more: if(list_has_any(got, more), got, got || more)
    )) AS key
    FROM unblocked GROUP BY vendor_id
),
clashes AS (
    SELECT c.id, string_agg(c.key[:4], ',' ORDER BY c.key) AS broken_keys,
           min(blocker_id) AS blocker_id, arg_min(w.identifier, w.id) AS blocker_identifier
    FROM claims c LEFT JOIN held USING (vendor_id, key)
    LEFT JOIN (FROM claims WHERE 'id:' || id IN (FROM taken)) w
        ON w.vendor_id = c.vendor_id AND w.key = c.key AND w.id < c.id
    WHERE blocker_id IS NOT NULL OR w.id IS NOT NULL GROUP BY c.id
)
SELECT identifier, vendor_identifier, name, slug,
       if(broken_keys IS NULL, 'inserted', 'conflict') AS outcome, broken_keys, blocker_id,
       blocker_identifier,
       (SELECT count(*) FROM merged_flavors) - (SELECT count(*) FROM clashes) AS flavors_after
FROM flavor_inserts LEFT JOIN clashes USING (id)"""
