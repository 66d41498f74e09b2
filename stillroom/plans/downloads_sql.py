"""DuckDB SQL equivalents of the page file jobs."""

from stillroom.plans.common_sql import density


def _text(path: str) -> str:
    value = f"(element ->> '$.{path}')"
    return rf"""CASE json_type(element, '$.{path}')
        WHEN 'VARCHAR' THEN {value} WHEN 'BIGINT' THEN {value} WHEN 'UBIGINT' THEN {value}
        WHEN 'DOUBLE' THEN regexp_replace({value}, '\.0$', '') END"""


def _is_truthy(path: str) -> str:
    value = f"(element -> '$.{path}')::VARCHAR"
    return f"""({value} NOT IN ('null', 'false', '0', '0.0', '""')) IS TRUE"""


PAGES = rf"""
page_files AS (
    SELECT split_part(file_path, '/', 1) AS feed, split_part(file_path, '/', 2) AS src_file,
           fetched_at, landed_at, if(json_valid(body), body, NULL)::JSON AS content,
           if(json_type(content) = 'ARRAY', content -> '$[*]', NULL) AS elements
    FROM feed_pages WHERE regexp_full_match(file_path, '(flavors|vendors)/[^/]*\.json')
),
page_elements AS (
    SELECT feed, src_file, unnest(range(len(elements)))::INT AS src_pos, unnest(elements) AS element
    FROM page_files
),
paged_flavors AS (
    SELECT src_file, src_pos, {_text("mix_sid")} AS mix_sid, {_text("name")} AS name,
           {_text("slug")} AS slug, {_text("density")} AS density,
           {_is_truthy("confirmed")} AS confirmed, {_is_truthy("rejected")} AS rejected,
           {{'mix_sid': {_text("vendor.mix_sid")}}} AS vendor
    FROM page_elements WHERE feed = 'flavors'
),
paged_vendors AS (
    SELECT src_file, src_pos, {_text("mix_sid")} AS mix_sid, {_text("name")} AS name,
           {_text("slug")} AS slug, {_text("abbreviation")} AS abbreviation
    FROM page_elements WHERE feed = 'vendors'
)"""

READ_FLAVOR_PAGES = f"""
WITH {PAGES} SELECT * EXCLUDE (vendor), vendor.mix_sid AS vendor_mix_sid FROM paged_flavors"""

AUDIT_FEED_PAGES = rf"""
WITH {PAGES},
numbered AS (
    SELECT *, src_file[5:-6]::BIGINT AS page FROM page_files
    WHERE regexp_full_match(src_file, 'page[1-9][0-9]{{0,7}}\.json')
),
expected AS (
    SELECT feed, max(page) AS highest, unnest(generate_series(1, max(page))) AS page
    FROM numbered GROUP BY feed
)
SELECT feed, page,
       CASE WHEN src_file IS NULL THEN 'missing' WHEN content IS NULL THEN 'unreadable'
            WHEN elements IS NULL THEN 'not_array' WHEN len(elements) = 0 THEN 'empty'
            WHEN len(elements) < 100 THEN 'short' ELSE 'full' END AS status,
       len(elements)::INT AS records, page = highest AND status = 'full' AS maybe_cut_off
FROM expected LEFT JOIN numbered USING (feed, page)"""

REPAIR_DOWNLOAD = rf"""
WITH {PAGES},
numbered AS (
    SELECT *, src_file[5:-6]::BIGINT AS page FROM page_files
    WHERE regexp_full_match(src_file, 'page[1-9][0-9]{{0,7}}\.json')
),
losses AS (
    SELECT feed, greatest(planned, max(page)) - count(elements) AS lost_pages
    FROM (VALUES ('flavors', 80), ('vendors', 1)) plan(feed, planned)
    LEFT JOIN numbered USING (feed) GROUP BY feed, planned
),
latest AS (
    SELECT feed, 'latest' AS origin, src_file, src_pos, mix_sid, name, slug
    FROM (SELECT *, 'flavors' AS feed FROM paged_flavors
          UNION ALL BY NAME SELECT *, 'vendors' AS feed FROM paged_vendors)
    SEMI JOIN numbered USING (feed, src_file)
),
earlier AS (
    SELECT feed, 'earlier' AS origin, src_file, src_pos, mix_sid, name, slug
    FROM (SELECT *, 'flavors' AS feed FROM flavor_feed
          UNION ALL BY NAME SELECT *, 'vendors' AS feed FROM vendor_feed)
    ANTI JOIN latest USING (feed, mix_sid) WHERE mix_sid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed, mix_sid ORDER BY src_file, src_pos) = 1
)
FROM (FROM latest UNION ALL FROM earlier) JOIN losses USING (feed)
WHERE origin = 'latest' OR lost_pages > 0"""

READ_PAGES_UNTIL_BAD = f"""
WITH {PAGES},
marked AS (
    SELECT feed, src_file, coalesce(len(elements), 0)::INT AS records,
           min(src_file) FILTER (content IS NULL) OVER (PARTITION BY feed) AS first_bad
    FROM page_files
)
SELECT feed, src_file, records,
       CASE WHEN src_file > first_bad THEN 'not_reached' WHEN src_file = first_bad THEN 'failed'
            ELSE 'read' END AS status,
       (sum(records) OVER (PARTITION BY feed ORDER BY src_file) - records)::BIGINT AS records_before
FROM marked"""

PROFILE_FEED_FIELDS = f"""
WITH {PAGES},
objects AS (
    SELECT *, count(*) OVER (PARTITION BY feed) AS total
    FROM page_elements WHERE json_type(element) = 'OBJECT'
),
fields AS (
    SELECT feed, src_file, total, unnest(json_keys(element)) AS field,
           unnest(json_type(element, '$.*')) AS kind
    FROM objects
)
SELECT feed, field,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS records, count(DISTINCT src_file) AS pages, count(*) / max(total) AS share
FROM fields GROUP BY ALL"""

_FIRST_RECORDS = f"""
    SELECT mix_sid, confirmed IS TRUE AS confirmed, rejected IS TRUE AS rejected,
           {density("density")} AS density, name, slug, vendor.mix_sid AS vendor
    FROM {{feed}} WHERE mix_sid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY mix_sid ORDER BY src_file, src_pos) = 1"""

_DIFFERING_FIELDS = ", ".join(
    f"if(o.{field} IS DISTINCT FROM n.{field}, '{field}', NULL)"
    for field in ("confirmed", "rejected", "density", "name", "slug", "vendor")
)

COMPARE_FEED_DOWNLOADS = f"""
WITH {PAGES},
o AS ({_FIRST_RECORDS.format(feed="flavor_feed")}),
n AS ({_FIRST_RECORDS.format(feed="paged_flavors")})
FROM (
    SELECT mix_sid,
           CASE WHEN o.mix_sid IS NULL THEN 'added' WHEN n.mix_sid IS NULL THEN 'removed'
                ELSE 'edited' END AS change,
           if(change = 'edited', concat_ws(',', {_DIFFERING_FIELDS}), NULL) AS changed_fields,
           o.name AS old_name, n.name AS new_name
    FROM o FULL JOIN n USING (mix_sid)
)
WHERE changed_fields IS DISTINCT FROM ''"""
