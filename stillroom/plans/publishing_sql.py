"""DuckDB SQL equivalents of the publishing jobs."""

EXPORT_FEED_PAGES = """
SELECT id, number // 100 + 1 AS page, (number % 100)::INT AS pos,
       (SELECT min(identifier) FROM flavor_identifier
        WHERE flavor_id = id AND data_supplier_id = 2) AS mix_sid,
       (SELECT min(identifier) FROM vendor_identifier l
        WHERE l.vendor_id = f.vendor_id AND data_supplier_id = 2) AS vendor_mix_sid,
       name, slug, density
FROM (SELECT *, row_number() OVER (ORDER BY id) - 1 AS number FROM flavor) f"""

PUBLISH_MARKDOWN_SHEETS = r"""
WITH sheets AS (
    SELECT vendor_code, layout, row_id,
           CASE layout WHEN 'sku' THEN [name, sku, gallon_sku, specific_gravity]
                       WHEN 'rates' THEN [name, use_rate, category]
                       ELSE [name, starting_rate, use_rate, pk_group, description] END AS cells,
           CASE layout WHEN 'sku' THEN 'name | sku | gallon_sku | specific_gravity'
                       WHEN 'rates' THEN 'name | use_rate | category'
                       ELSE 'name | starting_rate | use_rate | pk_group | description'
           END AS heading
    FROM sheet_rows WHERE layout IN ('sku', 'rates', 'launch')
)
SELECT vendor_code, layout,
       row_number() OVER (PARTITION BY vendor_code, layout ORDER BY row_id) + 2 AS line_no,
       array_to_string([regexp_replace(replace(coalesce(c, ''), '|', '\|'), '[\r\n]', ' ', 'g')
                        FOR c IN cells], ' | ') AS line
FROM sheets
UNION ALL SELECT DISTINCT vendor_code, layout, 1, heading FROM sheets
UNION ALL SELECT DISTINCT vendor_code, layout, 2, regexp_replace(heading, '\w+', '---', 'g')
FROM sheets"""

PUBLISH_CATALOG = """
WITH sizes AS (
    SELECT 'vendor' AS table_name, count(*) AS rows_before, count(*) AS rows_after FROM vendor
    UNION ALL SELECT 'flavor', count(*), count(*) FROM flavor
    UNION ALL SELECT 'vendor_identifier', count(*), count(DISTINCT l) FILTER (id IS NOT NULL)
    FROM vendor_identifier l LEFT JOIN vendor ON id = vendor_id
    UNION ALL SELECT 'flavor_identifier', count(*), count(DISTINCT l) FILTER (id IS NOT NULL)
    FROM flavor_identifier l LEFT JOIN flavor ON id = flavor_id
)
SELECT table_name, rows_before, rows_before AS rows_after_stop, rows_after FROM sizes"""
