"""DuckDB SQL equivalents of the catalog reports."""

from stillroom.plans.common_sql import lower_trimmed, name_key, trimmed

_FINDINGS = """
SELECT '{entity}' AS entity, {entity}_id AS entity_id, 'dangling_link' AS finding
FROM {entity}_identifier WHERE {entity}_id NOT IN (SELECT id FROM {entity})
UNION SELECT '{entity}', {entity}_id, 'repeated_link' FROM {entity}_identifier
GROUP BY {entity}_id, data_supplier_id, identifier HAVING count(*) > 1
UNION SELECT '{entity}', {entity}_id, 'shared_identifier' FROM {entity}_identifier
QUALIFY count(DISTINCT {entity}_id) OVER (PARTITION BY data_supplier_id, identifier) > 1
UNION SELECT '{entity}', id, 'unlinked' FROM {entity}
WHERE id NOT IN (SELECT {entity}_id FROM {entity}_identifier)
UNION SELECT '{entity}', id, 'null_key' FROM {entity} WHERE name IS NULL OR {second} IS NULL
UNION SELECT '{entity}', id, 'duplicate_key' FROM {entity}
WHERE name IS NOT NULL AND {second} IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY name, {second}) > 1"""

CATALOG_INTEGRITY_AUDIT = f"""
{_FINDINGS.format(entity="vendor", second="code")}
UNION {_FINDINGS.format(entity="flavor", second="vendor_id")}
UNION SELECT 'flavor', id, 'no_vendor' FROM flavor WHERE vendor_id NOT IN (SELECT id FROM vendor)"""

_LINK_LIST = (
    "coalesce(list_sort(list(DISTINCT data_supplier_id || ':' || identifier)), [])"
)

CATALOG_LISTING = f"""
SELECT f.id AS flavor_id, f.name, f.slug, density, vendor_id, v.name AS vendor_name,
       code AS vendor_code,
       (SELECT {_LINK_LIST} FROM flavor_identifier l WHERE l.flavor_id = f.id) AS identifiers,
       (SELECT {_LINK_LIST} FROM vendor_identifier l WHERE l.vendor_id = f.vendor_id)
           AS vendor_identifiers
FROM flavor f LEFT JOIN vendor v ON v.id = f.vendor_id"""

TRANSLATE_SUPPLIER_IDENTIFIERS = """
SELECT s.identifier, count(DISTINCT f.id) AS flavors, count(DISTINCT t.identifier) AS targets,
       CASE WHEN flavors = 0 THEN 'dangling' WHEN targets = 0 THEN 'no_target'
            WHEN targets = 1 THEN 'translated' ELSE 'ambiguous' END AS status,
       if(targets = 1, min(t.identifier), NULL) AS target_identifier
FROM flavor_identifier s LEFT JOIN flavor f ON f.id = s.flavor_id
LEFT JOIN flavor_identifier t ON t.flavor_id = f.id AND t.data_supplier_id = 2
WHERE s.data_supplier_id = 1 GROUP BY s.identifier"""

RECONCILE_VENDOR_DIRECTORY = f"""
WITH d AS (
    SELECT upper({trimmed("abbreviation")}) AS code,
           list_distinct(list(nullif({lower_trimmed("name")}, ''))) AS names,
           min(nullif({trimmed("website")}, '')) AS website
    FROM vendor_directory GROUP BY 1
),
c AS (
    SELECT upper({trimmed("code")}) AS code,
           list_distinct(list(nullif({lower_trimmed("name")}, ''))) AS names, min(id) AS vendor_id
    FROM vendor GROUP BY 1
)
SELECT code,
       CASE WHEN c.code IS NULL THEN 'directory_only' WHEN d.code IS NULL THEN 'catalog_only'
            WHEN len(d.names) > 1 OR len(c.names) > 1 THEN 'ambiguous'
            WHEN d.names[1] = c.names[1] THEN 'agree' ELSE 'differ' END AS status,
       coalesce(len(d.names), 0) AS directory_names, coalesce(len(c.names), 0) AS catalog_names,
       vendor_id, website
FROM d FULL JOIN c USING (code) WHERE code <> ''"""

FLAVORS_ACROSS_VENDORS = f"""
SELECT {name_key("name")} AS name_key, first(name ORDER BY uses DESC, name) AS usual_name,
       count(DISTINCT vendor_id) AS vendors, count(*) AS flavors, min(density) AS min_density,
       median(density::DOUBLE) AS median_density, max(density) AS max_density
FROM (SELECT *, count(*) OVER (PARTITION BY name) AS uses FROM flavor)
WHERE name_key <> '' GROUP BY 1 HAVING vendors > 1"""
