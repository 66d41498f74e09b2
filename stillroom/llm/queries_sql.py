"""DuckDB equivalents of the jobs in ``queries`` that can be expressed in SQL."""

ARCHIVE_PAGES = """
    WITH payloads AS (
        SELECT page_id, coalesce(html, '') AS payload,
               max(page_id) OVER (PARTITION BY coalesce(html, '')) AS newest
        FROM pages
    ), marked AS (
        SELECT *, strlen(payload) >= 1000 AND page_id < newest AS revisits FROM payloads
    )
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           if(revisits, 'revisit', 'response') AS record_type,
           if(revisits, newest, NULL) AS refers_to
    FROM marked
"""
