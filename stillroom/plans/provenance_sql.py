"""DuckDB SQL equivalents of the product provenance jobs."""

from stillroom.plans.common_sql import (
    CLEAN_ROWS,
    INGREDIENTS,
    IS_ACTIVE,
    MEASUREMENTS,
    name_key,
)
from stillroom.plans.sheet_files_sql import SHEET_LINES

LINK_FLAVOR_SUBSTANCES = f"""
WITH {CLEAN_ROWS}, {MEASUREMENTS}, {INGREDIENTS},
own_rows AS (
    SELECT f.id AS flavor_id, row_id, layout
    FROM (SELECT *, {name_key("name")} AS name_key FROM flavor) f
    JOIN vendor v ON v.id = f.vendor_id
    JOIN (SELECT *, {name_key("name")} AS name_key FROM clean_rows) r
        ON r.vendor_code = v.code AND r.name_key = f.name_key AND r.name_key <> ''
),
findings AS (
    SELECT flavor_id, row_id, 'label' AS source, ingredient AS substance, 'declared' AS finding,
           NULL AS value
    FROM own_rows JOIN ingredients USING (row_id) WHERE ingredient IS NOT NULL
    UNION ALL
    SELECT flavor_id, r.row_id, 'lab', substance,
           CASE WHEN status IN ('exact', 'above') THEN 'measured'
                WHEN status IN ('pending', 'not_detected') THEN status ELSE 'unknown' END, value
    FROM (SELECT *, unnest(['diacetyl', 'acetyl_propionyl', 'acetoin']) AS substance
          FROM own_rows WHERE layout = 'lab') r
    LEFT JOIN measurements m ON m.row_id = r.row_id AND measure = substance || '_ppm'
)
SELECT flavor_id, source, substance, finding, max(value) AS max_ppm, count(*) AS evidence,
       min(row_id) AS first_row_id
FROM findings GROUP BY flavor_id, source, substance, finding
QUALIFY row_number() OVER (
    PARTITION BY flavor_id, source, substance
    ORDER BY list_position(['measured', 'pending', 'not_detected', 'unknown'], finding)
) = 1"""

PRODUCT_SOURCE_COVERAGE = f"""
WITH {CLEAN_ROWS}, {SHEET_LINES},
first_vendors AS (
    FROM vendor_feed QUALIFY row_number() OVER (PARTITION BY mix_sid ORDER BY src_file, src_pos) = 1
),
entries AS (
    SELECT code AS vendor_code, f.name, f.id, 'catalog' AS source
    FROM flavor f JOIN vendor v ON v.id = f.vendor_id
    UNION ALL SELECT abbreviation, f.name, NULL, if({IS_ACTIVE}, 'kept', 'skipped')
    FROM flavor_feed f JOIN first_vendors v ON v.mix_sid = f.vendor.mix_sid
    UNION ALL SELECT vendor_code, name, NULL, 'sheet' FROM clean_rows
    UNION ALL SELECT vendor_code, name, NULL, 'list' FROM list_rows
)
SELECT vendor_code, name_key, min(id) AS flavor_id,
       count(*) FILTER (source = 'catalog') AS catalog_entries,
       count(*) FILTER (source = 'kept') AS kept_records,
       count(*) FILTER (source = 'skipped') AS skipped_records,
       count(*) FILTER (source = 'sheet') AS sheet_entries,
       count(*) FILTER (source = 'list') AS list_entries,
       CASE WHEN catalog_entries > 0 THEN if(sheet_entries + list_entries > 0, 'backed', 'unbacked')
            WHEN kept_records > 0 THEN 'in_feed'
            WHEN sheet_entries + list_entries > 0 THEN 'published' ELSE 'skipped_only' END AS status
FROM (SELECT *, {name_key("name")} AS name_key FROM entries)
WHERE vendor_code IS NOT NULL AND name_key <> '' GROUP BY vendor_code, name_key"""
