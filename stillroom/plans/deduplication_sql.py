"""DuckDB SQL equivalents of the deduplication jobs."""

from stillroom.plans.common_sql import edit_distance, lower_trimmed

_SURVIVORS = """
live_links AS (FROM {entity}_identifier JOIN {entity} ON id = {entity}_id),
ties AS (
    SELECT a.id, b.id AS other
    FROM live_links a JOIN live_links b USING (data_supplier_id, identifier)
    UNION SELECT a.id, b.id FROM keyed a JOIN keyed b USING (name, second)
),
reach AS (
    SELECT id, id AS origin FROM {entity}
    UNION SELECT other, origin FROM reach JOIN ties USING (id)
),
survivors AS (SELECT id, min(origin) AS survivor_id FROM reach GROUP BY id)"""

FLAVOR_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE keyed AS (SELECT id, name, vendor_id AS second FROM flavor),
{_SURVIVORS.format(entity="flavor")}
SELECT id AS flavor_id, survivor_id, count(*) OVER (PARTITION BY survivor_id) AS cluster_size,
       count(DISTINCT vendor_id) OVER (PARTITION BY survivor_id) AS cluster_vendors
FROM survivors JOIN flavor USING (id)"""

MERGE_DUPLICATE_VENDORS = f"""
WITH RECURSIVE keyed AS (
    SELECT id, nullif({lower_trimmed("name")}, '') AS name, nullif({lower_trimmed("code")}, '') AS second
    FROM vendor
),
{_SURVIVORS.format(entity="vendor")}
SELECT id AS vendor_id, survivor_id, count(*) OVER (PARTITION BY survivor_id) AS group_size,
       (SELECT count(*) FROM flavor f WHERE f.vendor_id = s.id AND s.id <> s.survivor_id)
           AS flavors_moved,
       (SELECT count(*) FROM flavor f JOIN survivors o ON o.id = f.vendor_id
        WHERE o.survivor_id = s.survivor_id) AS survivor_flavors,
       (SELECT count(DISTINCT (data_supplier_id, identifier)) FROM live_links
        JOIN survivors o USING (id) WHERE o.survivor_id = s.survivor_id) AS survivor_links
FROM survivors s"""

MERGE_DUPLICATE_FLAVORS = f"""
WITH RECURSIVE keyed AS (SELECT id, name, vendor_id AS second FROM flavor),
{_SURVIVORS.format(entity="flavor")}
SELECT survivor_id AS flavor_id, first(vendor_id ORDER BY id) AS vendor_id,
       first(name ORDER BY id) AS name, any_value(slug ORDER BY id) AS slug,
       any_value(density ORDER BY id) AS density, count(*) - 1 AS merged,
       (SELECT coalesce(list_sort(list(DISTINCT data_supplier_id || ':' || identifier)), [])
        FROM live_links JOIN survivors o USING (id) WHERE o.survivor_id = s.survivor_id)
           AS identifiers
FROM survivors s JOIN flavor USING (id) GROUP BY survivor_id"""

MISSPELT_FLAVOR_PAIRS = f"""
WITH names AS (
    SELECT vendor_id, {lower_trimmed("name")} AS plain, min(id) AS id FROM flavor
    WHERE length(plain) >= 6 GROUP BY ALL
)
SELECT vendor_id, a.plain AS name_a, b.plain AS name_b,
       {edit_distance("a.plain", "b.plain")}::INT AS distance, a.id AS id_a, b.id AS id_b
FROM names a JOIN names b USING (vendor_id)
WHERE a.plain < b.plain AND abs(length(a.plain) - length(b.plain)) <= 2 AND distance <= 2"""
