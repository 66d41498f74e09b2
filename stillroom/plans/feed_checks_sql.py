"""DuckDB SQL equivalents of the feed data quality checks."""

from stillroom.plans.common_sql import IS_ACTIVE, VENDOR_IDS
from stillroom.plans.staging_sql import STAGING

_FIRST_POSITION = """
    min(src_file) AS first_file, first(src_pos ORDER BY src_file, src_pos) AS first_pos"""

_DUPLICATES = f"""
SELECT '{{entity}}' AS entity, mix_sid AS identifier, count(*) AS records,
       count(DISTINCT src_file) AS pages, count(DISTINCT json_array({{content}})) AS variants,
       {_FIRST_POSITION}, first(name ORDER BY src_file, src_pos) AS first_name
FROM {{entity}}_feed WHERE mix_sid IS NOT NULL GROUP BY mix_sid HAVING count(*) > 1"""

DUPLICATE_FEED_IDENTIFIERS = " UNION ALL ".join(
    _DUPLICATES.format(entity=entity, content=content)
    for entity, content in [
        ("flavor", "name, slug, density, confirmed, rejected, vendor.mix_sid"),
        ("vendor", "id, name, slug, abbreviation"),
    ]
)

RANK_DUPLICATE_FLAVORS = f"""
WITH {VENDOR_IDS}
SELECT src_file, src_pos, mix_sid AS identifier, vendor_id, name,
       row_number() OVER in_order AS ordinal,
       count(*) OVER (PARTITION BY vendor_id, name) AS group_size,
       first_value(mix_sid) OVER in_order AS winner_identifier
FROM flavor_feed JOIN vendor_ids ON vendor_identifier = vendor.mix_sid
WHERE {IS_ACTIVE} AND name IS NOT NULL
WINDOW in_order AS (PARTITION BY vendor_id, name ORDER BY src_file, src_pos)"""

ORPHAN_VENDOR_REFERENCES = f"""
WITH orphans AS (
    SELECT f.vendor.mix_sid AS vendor_identifier, count(*) AS records,
           count(DISTINCT mix_sid) AS flavors, {_FIRST_POSITION}
    FROM flavor_feed f ANTI JOIN vendor_feed v ON v.mix_sid = f.vendor.mix_sid
    WHERE {IS_ACTIVE} AND f.vendor.mix_sid IS NOT NULL GROUP BY 1
),
known AS (
    SELECT identifier AS vendor_identifier, vendor_id, name AS vendor_name
    FROM vendor_identifier JOIN vendor ON id = vendor_id WHERE data_supplier_id = 2
    QUALIFY row_number() OVER (PARTITION BY identifier ORDER BY id) = 1
)
FROM orphans LEFT JOIN known USING (vendor_identifier)"""

_COLLISIONS = """
SELECT DISTINCT '{entity}' AS entity, identifier, data_supplier_id, e.id AS entity_id,
       e.name AS catalog_name, feed_name
FROM {entity}_identifier l JOIN {entity} e ON e.id = l.{entity}_id
JOIN (SELECT mix_sid AS identifier, first(name ORDER BY src_file, src_pos) AS feed_name
      FROM {entity}_feed GROUP BY mix_sid) USING (identifier)
WHERE data_supplier_id <> 2 AND NOT EXISTS (
    FROM {entity}_identifier own
    WHERE own.data_supplier_id = 2 AND own.identifier = l.identifier AND own.{entity}_id = e.id)"""

CROSS_SUPPLIER_COLLISIONS = " UNION ALL ".join(
    _COLLISIONS.format(entity=entity) for entity in ("flavor", "vendor")
)

PREVIEW_FLAVOR_CHANGES = f"""
WITH {STAGING}, {VENDOR_IDS},
pairs AS (
    SELECT flavor_id, identifier,
           [f.name, f.slug, f.density::VARCHAR, f.vendor_id::VARCHAR] AS olds,
           [s.name, s.slug, s.density::VARCHAR, v.vendor_id::VARCHAR] AS news
    FROM staged_flavors s JOIN flavor_identifier USING (identifier) JOIN flavor f ON id = flavor_id
    LEFT JOIN vendor_ids v USING (vendor_identifier) WHERE data_supplier_id = 2
    QUALIFY row_number() OVER (PARTITION BY flavor_id ORDER BY src_file, src_pos) = 1
)
SELECT *, CASE WHEN old_value IS NULL THEN 'filled' WHEN new_value IS NULL THEN 'erased'
               ELSE 'changed' END AS kind
FROM (SELECT flavor_id, unnest(['name', 'slug', 'density', 'vendor_id']) AS field, identifier,
             unnest(olds) AS old_value, unnest(news) AS new_value FROM pairs)
WHERE old_value IS DISTINCT FROM new_value AND NOT (field = 'vendor_id' AND new_value IS NULL)"""

STALE_FLAVOR_LINKS = f"""
SELECT flavor_id, vendor_id, f.name, count(DISTINCT identifier) AS identifiers,
       CASE WHEN count(src_file) = 0 THEN 'absent' WHEN bool_or(rejected) THEN 'rejected'
            ELSE 'unconfirmed' END AS reason,
       max(fetched_at) AS last_fetched_at
FROM flavor f JOIN flavor_identifier ON flavor_id = id AND data_supplier_id = 2
LEFT JOIN flavor_feed ON mix_sid = identifier
GROUP BY flavor_id, vendor_id, f.name HAVING NOT bool_or({IS_ACTIVE})"""

RENAME_CHAINS = f"""
WITH RECURSIVE wanted AS (
    SELECT flavor_id, first(name ORDER BY src_file, src_pos) AS new_name
    FROM flavor_identifier JOIN flavor_feed ON mix_sid = identifier
    WHERE data_supplier_id = 2 AND {IS_ACTIVE} AND name IS NOT NULL GROUP BY flavor_id
),
renames AS (
    SELECT flavor_id, name AS old_name, new_name,
           (SELECT min(id) FROM flavor b WHERE b.vendor_id = f.vendor_id AND b.name = new_name)
               AS blocker_id
    FROM wanted JOIN flavor f ON id = flavor_id WHERE name IS DISTINCT FROM new_name
),
ending AS (
    SELECT flavor_id, if(blocker_id IS NULL, 'free', 'blocked') AS status, 0 AS hops FROM renames
    WHERE blocker_id IS NULL OR blocker_id NOT IN (SELECT flavor_id FROM renames)
    UNION ALL
    SELECT r.flavor_id, status, hops + 1 FROM renames r JOIN ending e ON r.blocker_id = e.flavor_id
)
SELECT renames.*, coalesce(e.status, 'ring') AS status, if(e.status = 'free', hops, NULL) AS wave
FROM renames LEFT JOIN ending e USING (flavor_id)"""
