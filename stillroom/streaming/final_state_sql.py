"""DuckDB reference queries for testing the streaming jobs' output after all input is processed."""

from stillroom.plans.common_sql import IS_ACTIVE, VENDOR_IDS
from stillroom.plans.downloads_sql import PAGES

STREAM_PAGE_MONITOR = f"""
WITH {PAGES}
SELECT feed, date_trunc('hour', fetched_at) AS hour_start, count(*) AS pages,
       count(*) - count(elements) AS bad_pages, coalesce(sum(len(elements)), 0)::BIGINT AS records,
       count(*) FILTER (landed_at > fetched_at + INTERVAL 10 MINUTE) AS late_pages,
       max(landed_at) AS last_landed_at
FROM page_files GROUP BY 1, 2"""

STREAM_FLAVOR_UPDATES = f"""
SELECT mix_sid, name, slug, density, vendor.mix_sid AS vendor_mix_sid, fetched_at, {IS_ACTIVE} AS active,
       count(*) OVER (PARTITION BY mix_sid) AS versions,
       min(fetched_at) OVER (PARTITION BY mix_sid) AS first_fetched_at
FROM flavor_feed WHERE mix_sid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY mix_sid ORDER BY fetched_at DESC, src_file DESC, src_pos DESC) = 1"""

# When the input is read in a single batch, each product is emitted with its smallest identifier.
STREAM_NEW_FLAVORS = f"""
WITH {VENDOR_IDS}
SELECT vendor_id, name, min(mix_sid) AS identifier
FROM flavor_feed JOIN vendor_ids ON vendor_identifier = vendor.mix_sid
ANTI JOIN flavor USING (vendor_id, name)
WHERE {IS_ACTIVE} AND mix_sid IS NOT NULL AND name IS NOT NULL GROUP BY vendor_id, name"""

STREAM_VENDOR_WAIT = f"""
WITH earliest AS (
    FROM vendor_feed
    QUALIFY row_number() OVER (PARTITION BY mix_sid ORDER BY landed_at, src_file, src_pos) = 1
)
SELECT f.src_file, f.src_pos, f.mix_sid AS identifier, f.vendor.mix_sid AS vendor_identifier,
       CASE WHEN v.landed_at <= f.landed_at THEN 'ready'
            WHEN v.landed_at <= f.landed_at + INTERVAL 24 HOUR THEN 'waited'
            ELSE 'timed_out' END AS status,
       if(status = 'timed_out', NULL, greatest(f.landed_at, v.landed_at)) AS released_at,
       if(status = 'timed_out', NULL, v.name) AS vendor_name
FROM flavor_feed f LEFT JOIN earliest v ON v.mix_sid = f.vendor.mix_sid WHERE {IS_ACTIVE}"""

STREAM_PAGE_LEDGER = f"""
WITH {PAGES}
SELECT 2 AS data_supplier_id, landed_at::DATE AS day, src_file,
       coalesce(len(elements), 0) AS records,
       CASE WHEN content IS NULL THEN 'unreadable'
            WHEN elements IS NULL THEN 'not_array' END AS fault
FROM page_files WHERE feed = 'flavors'"""
