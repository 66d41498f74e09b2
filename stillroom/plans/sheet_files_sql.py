"""DuckDB SQL equivalents of the sheet file jobs."""

from collections.abc import Sequence

from stillroom.plans.common_sql import cleaned, lower_trimmed, trimmed
from stillroom.schemas import LAYOUTS, SHEET_CELLS
from stillroom.sources.sheets import DELIMITED_CELLS


def _select_by_position(columns: Sequence[str]) -> str:
    def build_column_expr(column: str) -> str:
        cases = " ".join(
            f"WHEN '{layout}' THEN cells[{layout_cols.index(column) + 1}]"
            for layout, layout_cols in LAYOUTS.items()
            if column in layout_cols
        )
        return f"nullif(CASE layout {cases} END, '') AS {column}"

    return ", ".join(map(build_column_expr, columns))


_ROW_NO = "row_number() OVER (PARTITION BY file_name ORDER BY line_no)::INT"
_QUOTED = '"((?:[^"]|"")*)"?'

SHEET_LINES = rf"""
file_lines AS (
    SELECT file_name, vendor_code, layout, unnest(lines) AS line,
           unnest(range(len(lines))) AS line_no
    FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS lines FROM sheet_files)
),
delimited_lines AS (
    SELECT *, {_ROW_NO} - 1 AS row_no,
           if(contains(first(line) OVER (PARTITION BY file_name ORDER BY line_no), chr(9)),
              regexp_extract_all(chr(9) || line, '\t((?:{_QUOTED})?[^\t]*)', 1),
              regexp_extract_all(',' || line, ',((?:{_QUOTED})?[^,]*)', 1)) AS raw
    FROM file_lines
    WHERE file_name LIKE '%.csv' AND layout IN ('sku', 'rates', 'launch') AND line <> ''
),
delimited_rows AS (
    SELECT file_name, row_no, vendor_code, layout, {_select_by_position(DELIMITED_CELLS)}
    FROM (SELECT *, [replace(regexp_extract(c, '^{_QUOTED}', 1), '""', '"')
                     || regexp_replace(c, '^{_QUOTED}', '') FOR c IN raw] AS cells
          FROM delimited_lines WHERE row_no > 0)
),
rules AS (
    SELECT file_name, min(line_no) AS rule_no FROM file_lines
    WHERE file_name LIKE '%.md' AND layout IN {tuple(LAYOUTS)}
      AND regexp_full_match(line, '[-|: ]+') AND contains(line, '-') AND contains(line, '|')
    GROUP BY file_name
),
markdown_rows AS (
    SELECT file_name, {_ROW_NO} AS row_no, vendor_code, layout, {_select_by_position(SHEET_CELLS)}
    FROM (SELECT *, [trim(replace(c, '\|', '|'), ' ')
                     FOR c IN regexp_extract_all('|' || line, '\|((?:\\\||[^|])*)', 1)] AS cells
          FROM file_lines JOIN rules USING (file_name)
          WHERE line_no > rule_no AND contains(line, '|'))
),
list_rows AS (
    SELECT file_name, {_ROW_NO} AS row_no, vendor_code, entry AS line,
           CASE WHEN failed THEN NULL WHEN tagged THEN {trimmed("entry[:-3]")}
                ELSE entry END AS name,
           if(tagged AND NOT failed, entry[-2:], NULL) AS tag,
           CASE WHEN failed THEN 'rejected' WHEN tagged OR layout = 'list' THEN 'ok'
                ELSE 'untagged' END AS status
    FROM (SELECT *, {trimmed("line")} AS entry, starts_with(entry, 'Failed to parse:') AS failed,
                 layout = 'tagged_list' AND regexp_matches(entry, ' (PG|NF)$') AS tagged
          FROM file_lines WHERE layout IN ('list', 'tagged_list'))
    WHERE entry <> ''
)"""

READ_DELIMITED_SHEETS = f"WITH {SHEET_LINES} FROM delimited_rows"

READ_MARKDOWN_SHEETS = f"WITH {SHEET_LINES} FROM markdown_rows"

READ_NAME_LISTS = f"WITH {SHEET_LINES} FROM list_rows"

INGEST_SHEET_FOLDER = rf"""
WITH formats AS (
    SELECT file_name, body,
           CASE WHEN file_name LIKE '%.md' THEN 'markdown' WHEN file_name LIKE '%.csv'
                THEN 'delimited' WHEN file_name LIKE 'scrape%' THEN 'list' END AS format,
           lower(regexp_extract(file_name, if(format = 'list', '[^.]*$', '^[^_.]*'))) AS token
    FROM sheet_files
),
measured AS (
    WITH sheet_files AS (
        SELECT file_name, '' AS vendor_code, if(format = 'list', 'list', 'sku') AS layout, body
        FROM formats
    ), {SHEET_LINES}
    SELECT file_name, max(width) AS width, count(row_no) AS data_rows,
           count(*) FILTER (regexp_matches(line, ' (PG|NF)$')) AS tagged
    FROM (SELECT file_name FROM formats
          UNION ALL BY NAME FROM delimited_rows UNION ALL BY NAME FROM markdown_rows
          UNION ALL BY NAME FROM list_rows
          UNION ALL BY NAME SELECT file_name, len(raw) AS width
          FROM delimited_lines WHERE row_no = 0
          UNION ALL BY NAME SELECT file_name, len(string_split(line, '|')) AS width
          FROM file_lines JOIN rules USING (file_name) WHERE line_no = rule_no)
    GROUP BY file_name
),
described AS (
    SELECT file_name, format,
           CASE WHEN format = 'list' THEN if(2 * tagged > data_rows, 'tagged_list', 'list')
                WHEN width = 2 THEN 'notes' WHEN width = 4 THEN 'sku' WHEN width = 9 THEN 'lab'
                WHEN width = 3 THEN if(contains(file_name, '.csv'), 'rates', 'shop')
                WHEN width = 5 THEN if(contains(file_name, '.csv'), 'launch', 'physical')
           END AS layout,
           (SELECT min(nullif({trimmed("abbreviation")}, '')) FROM vendor_directory
            WHERE token IN ({lower_trimmed("abbreviation")}, replace({lower_trimmed("name")}, ' ', '')))
               AS vendor_code,
           data_rows
    FROM formats JOIN measured USING (file_name)
)
SELECT *, CASE WHEN layout IS NULL THEN 'no_layout' WHEN vendor_code IS NULL THEN 'no_vendor'
               ELSE 'ok' END AS status
FROM described"""

VERIFY_MARKDOWN_TWINS = f"""
WITH {SHEET_LINES},
all_rows AS (
    SELECT file_name, [{", ".join(map(cleaned, SHEET_CELLS))}] AS cells
    FROM (FROM delimited_rows UNION ALL BY NAME FROM markdown_rows)
),
originals AS (FROM all_rows WHERE file_name LIKE '%.csv'),
twins AS (SELECT file_name[:-4] AS file_name, cells FROM all_rows WHERE file_name LIKE '%.csv.md'),
lost AS (FROM originals EXCEPT ALL FROM twins),
added AS (FROM twins EXCEPT ALL FROM originals),
counts AS (
    SELECT file_name,
           (SELECT count(*) FROM originals r WHERE r.file_name = f.file_name) AS csv_rows,
           (SELECT count(*) FROM twins r WHERE r.file_name = f.file_name) AS twin_rows,
           (SELECT count(*) FROM lost r WHERE r.file_name = f.file_name) AS only_in_csv,
           (SELECT count(*) FROM added r WHERE r.file_name = f.file_name) AS only_in_twin
    FROM sheet_files f WHERE file_name LIKE '%.csv'
)
SELECT file_name,
       CASE WHEN file_name || '.md' NOT IN (SELECT file_name FROM sheet_files) THEN 'no_twin'
            WHEN only_in_csv + only_in_twin = 0 THEN 'in_sync' ELSE 'outdated' END AS status,
       * EXCLUDE (file_name)
FROM counts"""

RESOLVE_LISTED_NAMES = f"""
WITH {SHEET_LINES},
listed AS (SELECT DISTINCT vendor_code, name FROM list_rows WHERE name IS NOT NULL),
pool AS (SELECT code, f.id, f.name FROM flavor f JOIN vendor v ON v.id = f.vendor_id),
forms AS (
    SELECT *, 'whole' AS status, {lower_trimmed("name")} AS form FROM pool
    UNION ALL SELECT *, 'cut', {lower_trimmed("regexp_extract(name, '^[^(&,''-]*')")} FROM pool
)
SELECT vendor_code, l.name, coalesce(f.status, 'unknown') AS status, count(id) AS candidates,
       if(count(id) = 1, min(id), NULL) AS flavor_id,
       if(count(id) = 1, min(f.name), NULL) AS catalog_name
FROM listed l LEFT JOIN forms f ON code = vendor_code AND form = {lower_trimmed("l.name")}
GROUP BY vendor_code, l.name, f.status
QUALIFY row_number() OVER (PARTITION BY vendor_code, l.name ORDER BY f.status DESC) = 1"""
