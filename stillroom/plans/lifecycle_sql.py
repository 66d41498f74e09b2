"""DuckDB SQL equivalents of the archiving and version history jobs."""

from stillroom.plans.common_sql import IS_ACTIVE, density
from stillroom.plans.downloads_sql import PAGES


def _actions(entity: str, is_live: str, is_in_use: str) -> str:
    return f"""
{entity}_records AS (
    FROM paged_{entity}s UNION ALL BY NAME
    FROM {entity}_feed ANTI JOIN paged_{entity}s USING (mix_sid)
),
{entity}_links AS (
    SELECT {entity}_id AS id, data_supplier_id = 2 AS own,
           identifier IN (SELECT mix_sid FROM {entity}_records WHERE {is_live})
               OR NOT EXISTS (FROM {entity}_records) AS live
    FROM {entity}_identifier
),
{entity}_actions AS (
    SELECT '{entity}' AS entity, id AS entity_id, name,
           CASE WHEN id NOT IN (SELECT id FROM {entity}_links WHERE own) THEN 'not_from_source'
                WHEN id IN (SELECT id FROM {entity}_links WHERE own AND live) THEN 'live'
                WHEN id IN (SELECT id FROM {entity}_links WHERE NOT own) THEN 'shared'
                WHEN {is_in_use} THEN 'in_use' ELSE 'archived' END AS action, links
    FROM {entity}
    LEFT JOIN (SELECT id, count(*) AS links FROM {entity}_links GROUP BY id) USING (id)
)"""


_HAS_FLAVORS = """id IN (
    SELECT vendor_id FROM flavor f JOIN flavor_actions a ON f.id = a.entity_id
    WHERE a.action <> 'archived')"""

ARCHIVE_WITHDRAWN_ENTRIES = f"""
WITH {PAGES}, {_actions("flavor", IS_ACTIVE, "false")}, {_actions("vendor", "true", _HAS_FLAVORS)}
SELECT * EXCLUDE (links), if(action = 'archived', links, 0) AS links_moved
FROM (FROM vendor_actions UNION ALL FROM flavor_actions)"""

FLAVOR_VERSION_HISTORY = f"""
WITH {PAGES},
records AS (
    SELECT *, 'earlier' AS download FROM flavor_feed UNION ALL BY NAME
    SELECT r.*, fetched_at, 'latest' AS download
    FROM paged_flavors r JOIN (FROM page_files WHERE feed = 'flavors') USING (src_file)
),
contents AS (
    SELECT mix_sid, download, fetched_at,
           {{'name': name, 'slug': slug, 'density': {density("density")},
             'vendor_mix_sid': vendor.mix_sid, 'active': {IS_ACTIVE}}} AS content,
           row_number() OVER (
               PARTITION BY mix_sid ORDER BY download, fetched_at, src_file, src_pos) AS place
    FROM records WHERE mix_sid IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (content IS DISTINCT FROM previous)
                  OVER (PARTITION BY mix_sid ORDER BY place) AS version
    FROM (SELECT *, lag(content) OVER (PARTITION BY mix_sid ORDER BY place) AS previous
          FROM contents)
),
versions AS (
    SELECT mix_sid, version, content, arg_min(download, place) AS download,
           arg_min(fetched_at, place) AS fetched_at, count(*) AS records
    FROM numbered GROUP BY mix_sid, version, content
)
SELECT mix_sid, version, content.*, download, fetched_at, records,
       version = max(version) OVER (PARTITION BY mix_sid) AS is_current
FROM versions"""
