"""DuckDB SQL equivalents of the merge jobs."""

from stillroom.plans.staging_sql import STAGING


def load(supplier: int = 2, own_links_only: bool = False) -> str:
    """Build the CTEs for staging, the vendor and flavor merges, and each record's outcome."""
    supplier_filter = f"data_supplier_id = {supplier}"
    scope_filter = supplier_filter if own_links_only else "true"
    return f"""{STAGING},
vendor_updates AS (
    SELECT v.id, s.* FROM staged_vendors s
    JOIN vendor_identifier l USING (identifier) JOIN vendor v ON v.id = l.vendor_id WHERE {scope_filter}
    QUALIFY row_number() OVER (PARTITION BY v.id ORDER BY src_file, src_pos) = 1
),
vendor_inserts AS (
    SELECT row_number() OVER (ORDER BY src_file, src_pos) + greatest(
               0, (SELECT max(id) FROM vendor), (SELECT max(vendor_id) FROM vendor_identifier),
               (SELECT max(vendor_id) FROM flavor)) AS id, *
    FROM (FROM staged_vendors ANTI JOIN vendor_updates USING (identifier)
          ANTI JOIN vendor USING (name, code)
          QUALIFY row_number() OVER (PARTITION BY name, code ORDER BY src_file, src_pos) = 1)
),
merged_vendors AS (
    SELECT id, id AS old_id, name, slug, code, 'updated' AS action FROM vendor_updates
    UNION ALL SELECT id, NULL, name, slug, code, 'inserted' FROM vendor_inserts
    UNION ALL SELECT id, id, name, slug, code, 'kept'
    FROM vendor ANTI JOIN vendor_updates USING (id)
),
added_vendor_links AS (
    SELECT s.identifier, {supplier} AS data_supplier_id, coalesce(old_id, i.id) AS vendor_id,
           old_id, name, code
    FROM (FROM staged_vendors ANTI JOIN (FROM vendor_identifier WHERE {supplier_filter}) USING (identifier)) s
    LEFT JOIN (SELECT name, code, min(id) AS old_id FROM vendor GROUP BY ALL) USING (name, code)
    LEFT JOIN vendor_inserts i USING (name, code)
    WHERE coalesce(old_id, i.id) IS NOT NULL
),
resolved AS (
    SELECT *, row_number() OVER (PARTITION BY vendor_id, name ORDER BY src_file, src_pos) AS ordinal
    FROM staged_flavors JOIN (
        SELECT identifier AS vendor_identifier, min(vendor_id) AS vendor_id
        FROM (FROM vendor_identifier UNION ALL BY NAME FROM added_vendor_links)
        WHERE {supplier_filter} GROUP BY identifier
    ) USING (vendor_identifier)
),
flavor_updates AS (
    SELECT f.id, f.vendor_id, r.name, r.slug, r.density, identifier FROM resolved r
    JOIN flavor_identifier l USING (identifier) JOIN flavor f ON f.id = l.flavor_id WHERE {scope_filter}
    QUALIFY row_number() OVER (PARTITION BY f.id ORDER BY src_file, src_pos) = 1
),
new_flavors AS (
    FROM resolved ANTI JOIN flavor_updates USING (identifier)
    ANTI JOIN flavor USING (vendor_id, name) WHERE ordinal = 1
),
flavor_inserts AS (
    SELECT row_number() OVER (ORDER BY src_file, src_pos) + greatest(
               0, (SELECT max(id) FROM flavor), (SELECT max(flavor_id) FROM flavor_identifier)
           ) AS id, *
    FROM new_flavors ANTI JOIN flavor_updates USING (vendor_id, name)
),
merged_flavors AS (
    SELECT id, vendor_id, id AS old_id, name, slug, density, 'updated' AS action FROM flavor_updates
    UNION ALL SELECT id, vendor_id, NULL, name, slug, density, 'inserted' FROM flavor_inserts
    UNION ALL SELECT id, vendor_id, id, name, slug, density, 'kept'
    FROM flavor ANTI JOIN flavor_updates USING (id)
),
added_flavor_links AS (
    SELECT r.identifier, {supplier} AS data_supplier_id, coalesce(old_id, i.id) AS flavor_id,
           old_id, r.vendor_identifier, name, vendor_id
    FROM (FROM resolved ANTI JOIN (FROM flavor_identifier WHERE {supplier_filter}) USING (identifier)) r
    LEFT JOIN (SELECT vendor_id, name, min(id) AS old_id FROM flavor GROUP BY ALL)
        USING (vendor_id, name)
    LEFT JOIN flavor_inserts i USING (vendor_id, name)
    WHERE r.ordinal = 1 AND coalesce(old_id, i.id) IS NOT NULL
),
outcomes AS (
    SELECT 'flavor' AS entity, src_file, src_pos, identifier, vendor_identifier,
           CASE WHEN status = 'skipped' THEN 'skipped' WHEN status <> 'staged' THEN 'invalid'
                WHEN identifier NOT IN (SELECT identifier FROM resolved) THEN 'unresolved'
                WHEN identifier IN (SELECT identifier FROM flavor_updates) THEN 'updated'
                WHEN identifier IN (SELECT identifier FROM resolved WHERE ordinal > 1)
                    THEN 'duplicate'
                WHEN identifier IN (SELECT identifier FROM flavor_inserts) THEN 'inserted'
                WHEN identifier IN (SELECT identifier FROM new_flavors) THEN 'conflict'
                WHEN identifier IN (SELECT identifier FROM added_flavor_links) THEN 'adopted'
                ELSE 'unchanged' END AS outcome
    FROM checked_flavors
    UNION ALL
    SELECT 'vendor', src_file, src_pos, identifier, NULL,
           CASE WHEN status <> 'staged' THEN 'invalid'
                WHEN identifier IN (SELECT identifier FROM vendor_updates) THEN 'updated'
                WHEN identifier IN (SELECT identifier FROM vendor_inserts) THEN 'inserted'
                WHEN identifier IN (SELECT identifier FROM added_vendor_links) THEN 'adopted'
                ELSE 'unchanged' END
    FROM checked_vendors
)"""


OLD_VENDOR_ID = (
    "if(vendor_id IN (SELECT id FROM vendor_inserts), NULL, vendor_id) AS old_vendor_id"
)

MERGE_VENDORS = f"WITH {load()} FROM merged_vendors"

LINK_VENDORS = f"WITH {load()} FROM added_vendor_links"

MERGE_FLAVORS = f"""
WITH {load()}
SELECT f.id, vendor_id, f.old_id, {OLD_VENDOR_ID}, v.code AS vendor_code, f.name, f.slug, density,
       f.action
FROM merged_flavors f LEFT JOIN merged_vendors v ON v.id = f.vendor_id"""

LINK_FLAVORS = f"WITH {load()} SELECT * EXCLUDE (vendor_id) FROM added_flavor_links"

LOAD_REPORT_BY_VENDOR = f"""
WITH {load()}
SELECT coalesce(vendor_identifier, '') AS vendor_identifier, count(*) AS records,
       count(*) FILTER (outcome = 'skipped') AS skipped,
       count(*) FILTER (outcome = 'invalid') AS invalid,
       count(*) FILTER (outcome = 'unresolved') AS unresolved,
       count(*) FILTER (outcome = 'updated') AS updated,
       count(*) FILTER (outcome = 'duplicate') AS duplicate,
       count(*) FILTER (outcome = 'conflict') AS conflict,
       count(*) FILTER (outcome = 'inserted') AS inserted,
       count(*) FILTER (outcome = 'adopted') AS adopted,
       count(*) FILTER (outcome = 'unchanged') AS unchanged
FROM outcomes WHERE entity = 'flavor' GROUP BY 1"""

SCOPED_LOAD_REPORT = f"""
WITH {load(own_links_only=True)}
SELECT entity, outcome, count(*) AS records FROM outcomes GROUP BY entity, outcome"""

_FIELD_CHANGES_TEMPLATE = """
    SELECT '{entity}' AS entity, id AS entity_id, if(old_id IS NULL, 'added', 'edited') AS change,
           '{field}' AS field, o.{field}::VARCHAR AS old_value, n.{field}::VARCHAR AS new_value
    FROM merged_{entity}s n LEFT JOIN {entity} o USING (id)
    WHERE old_value IS DISTINCT FROM new_value"""

_CHANGED_VALUES_SQL = " UNION ALL ".join(
    _FIELD_CHANGES_TEMPLATE.format(entity=entity, field=field)
    for entity, extra_fields in [
        ("vendor", ["code"]),
        ("flavor", ["vendor_id", "density"]),
    ]
    for field in ["name", "slug", *extra_fields]
)

IMPORT_CHANGE_LOG = f"""
WITH {load()} {_CHANGED_VALUES_SQL}
UNION ALL
SELECT 'vendor', vendor_id, 'added', 'link', NULL, '2:' || identifier FROM added_vendor_links
UNION ALL
SELECT 'flavor', flavor_id, 'added', 'link', NULL, '2:' || identifier FROM added_flavor_links"""
