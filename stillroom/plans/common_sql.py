"""DuckDB expressions and common table expressions shared by the ``*_sql`` modules."""

from stillroom.schemas import SHEET_CELLS

IS_ACTIVE = "(confirmed IS TRUE AND rejected IS NOT TRUE)"

_NUMBER_PATTERN = r"([0-9]+(?:\.[0-9]+)?|\.[0-9]+)"


def trimmed(text: str) -> str:
    return f"trim({text}, ' ' || chr(9) || chr(160))"


def lower_trimmed(text: str) -> str:
    return f"lower({trimmed(text)})"


def cleaned(cell: str) -> str:
    stripped = trimmed(cell)
    unescaped = trimmed(f"""replace({stripped}[2:-2], '""', '"')""")
    unquoted = (
        f"""CASE WHEN {stripped} LIKE '"%"' THEN {unescaped} ELSE {stripped} END"""
    )
    return f"nullif(nullif({unquoted}, ''), 'NA')"


def words(text: str) -> str:
    return rf"regexp_extract_all(lower({text}), '[\pL\pN]+')"


def name_key(name: str) -> str:
    normalized = (
        f"translate(lower({name}), 'àáâäçèéêëìíîïñòóôöùúûü', 'aaaaceeeeiiiinoooouuuu')"
    )
    tokens = words(f"replace({normalized}, '&', ' and ')")
    return f"array_to_string(list_sort([w FOR w IN {tokens} IF w <> 'flavor']), ' ')"


def density(text: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    numeric_text = (
        f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN trim({text}) END"
    )
    return f"try_cast(round(try_cast({numeric_text} AS DECIMAL(38, 20)), 4) AS DECIMAL(5, 4))"


def edit_distance(a: str, b: str) -> str:
    """Build a SQL expression for the character-level Levenshtein distance.

    DuckDB counts bytes, so the characters of both strings are first mapped to single bytes.
    """
    alphabet = (
        f"array_to_string(list_sort(list_distinct(string_split({a} || {b}, ''))), '')"
    )
    single_bytes = "array_to_string([chr(n::INT) FOR n IN range(1, 128)], '')"
    a, b = (f"translate({text}, {alphabet}, {single_bytes})" for text in (a, b))
    return f"levenshtein({a}, {b})"


CLEAN_ROWS = f"""
clean_rows AS (
    SELECT row_id, vendor_code, layout, {", ".join(f"{cleaned(c)} AS {c}" for c in SHEET_CELLS)}
    FROM sheet_rows
)"""

RATES = f"""
rate_parts AS (
    SELECT row_id, field, {cleaned("raw")} AS cell,
           regexp_extract(cell, '^{_NUMBER_PATTERN}(?: *[-–] *{_NUMBER_PATTERN})?(?: *%)?$', ['a', 'b']) AS parts,
           try_cast(parts['a'] AS DECIMAL(38, 20)) AS low,
           if(parts['b'] = '', low, try_cast(parts['b'] AS DECIMAL(38, 20))) AS high
    FROM sheet_rows UNPIVOT (raw FOR field IN (use_rate, starting_rate))
),
rates AS (
    SELECT row_id, field,
           CASE WHEN cell IS NULL THEN 'missing'
                WHEN (high BETWEEN low AND 100) IS NOT TRUE THEN 'invalid'
                WHEN parts['b'] = '' THEN 'single' ELSE 'range' END AS status,
           if(status IN ('single', 'range'), round(low, 2), NULL)::DECIMAL(5, 2) AS rate_min_pct,
           if(status IN ('single', 'range'), round(high, 2), NULL)::DECIMAL(5, 2) AS rate_max_pct
    FROM rate_parts
)"""

MEASUREMENTS = rf"""
measured_cells AS (
    SELECT row_id, measure, {cleaned("raw")} AS cell,
           try_cast(regexp_extract(cell, '^(?:\$|> *)?{_NUMBER_PATTERN}$', 1) AS DECIMAL(38, 20)) AS number
    FROM sheet_rows UNPIVOT (raw FOR measure IN (specific_gravity, flash_point, weight_per_gallon,
                                                 diacetyl_ppm, acetyl_propionyl_ppm, acetoin_ppm))
),
measurements AS (
    SELECT row_id, measure, try_cast(round(number, 6) AS DECIMAL(12, 6)) AS value,
           CASE WHEN cell IS NULL THEN 'missing'
                WHEN upper(cell) = 'ND' THEN 'not_detected'
                WHEN upper(cell) = 'AT LAB' THEN 'pending'
                WHEN value IS NULL THEN 'invalid'
                WHEN cell LIKE '>%' THEN 'above' ELSE 'exact' END AS status
    FROM measured_cells
)"""

PRODUCTS = f"""{CLEAN_ROWS}, {RATES}, {MEASUREMENTS},
product_rows AS (
    SELECT c.row_id, vendor_code, layout, {name_key("name")} AS name_key,
           row_number() OVER (ORDER BY list_position(
               ['lab', 'physical', 'sku', 'rates', 'launch', 'shop', 'notes'], layout
           ) NULLS LAST, c.row_id) AS place,
           name, sku, category, description, g.value AS specific_gravity, f.value AS flash_point,
           f.status = 'above' AS flash_above, rate_min_pct, rate_max_pct
    FROM clean_rows c
    LEFT JOIN (FROM measurements WHERE measure = 'specific_gravity' AND status = 'exact') g
        USING (row_id)
    LEFT JOIN (FROM measurements WHERE measure = 'flash_point' AND value IS NOT NULL) f
        USING (row_id)
    LEFT JOIN (FROM rates WHERE field = 'use_rate') r USING (row_id)
    WHERE name_key <> ''
),
products AS (
    SELECT vendor_code, name_key,
           any_value(COLUMNS(* EXCLUDE (row_id, vendor_code, layout, name_key, place))
                     ORDER BY place),
           count(*) AS source_rows
    FROM product_rows GROUP BY vendor_code, name_key
)"""

INGREDIENTS = """
ingredients AS (
    SELECT DISTINCT row_id, vendor_code, ingredient,
           contains(lower(description), 'natural') IS TRUE AS is_natural,
           regexp_matches(lower(description), 'artifici?al') IS TRUE AS is_artificial
    FROM sheet_rows LEFT JOIN ingredient_terms ON contains(lower(description), lower(term))
    WHERE layout = 'shop'
)"""

VENDOR_IDS = """
vendor_ids AS (
    SELECT identifier AS vendor_identifier, min(vendor_id) AS vendor_id
    FROM vendor_identifier WHERE data_supplier_id = 2 GROUP BY identifier
)"""
