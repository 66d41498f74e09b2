"""Table schemas and related constants shared across jobs."""

# ID of the data supplier whose identifiers appear in the JSON feeds.
FEED_SUPPLIER = 2

# A download has one folder per feed. PAGE_SIZE is the number of records requested per page.
FEEDS = ("flavors", "vendors")
PAGE_SIZE = 100

# Feed sort key: page file name (lexicographic), then position within the page.
FEED_ORDER = ("src_file", "src_pos")

# Catalog column length limits in characters, and the data type for density in g/ml.
MAX_TEXT_LENGTH = 200
MAX_CODE_LENGTH = 5
DENSITY_TYPE = "decimal(5,4)"

# The columns of each sheet layout, in file order. Layouts are listed from most to least trusted,
# which sets the precedence when two sheets have conflicting values.
LAYOUTS = {
    "lab": (
        "name",
        "use_rate",
        "flash_point",
        "specific_gravity",
        "diacetyl_ppm",
        "acetyl_propionyl_ppm",
        "acetoin_ppm",
        "gcms",
        "msds",
    ),
    "physical": ("name", "sku", "specific_gravity", "flash_point", "weight_per_gallon"),
    "sku": ("name", "sku", "gallon_sku", "specific_gravity"),
    "rates": ("name", "use_rate", "category"),
    "launch": ("name", "starting_rate", "use_rate", "pk_group", "description"),
    "shop": ("name", "description", "url"),
    "notes": ("name", "description"),
}

# The layouts that vendors send as CSV or TSV files.
DELIMITED_LAYOUTS = ("sku", "rates", "launch")

# Union of the columns across all layouts.
SHEET_CELLS = (
    "name",
    "sku",
    "gallon_sku",
    "use_rate",
    "starting_rate",
    "category",
    "pk_group",
    "description",
    "url",
    "flash_point",
    "specific_gravity",
    "weight_per_gallon",
    "diacetyl_ppm",
    "acetyl_propionyl_ppm",
    "acetoin_ppm",
    "gcms",
    "msds",
)

_TIMES = "fetched_at timestamp_ntz, landed_at timestamp_ntz"

TABLES = {
    "feed_pages": f"file_path string, {_TIMES}, body string",
    "flavor_feed": (
        "mix_sid string, name string, slug string, density string, confirmed boolean, "
        f"rejected boolean, vendor struct<mix_sid: string>, src_file string, src_pos int, {_TIMES}"
    ),
    "vendor_feed": (
        "id bigint, mix_sid string, name string, slug string, abbreviation string, "
        f"src_file string, src_pos int, {_TIMES}"
    ),
    "vendor": "id bigint, name string, slug string, code string",
    "vendor_identifier": "vendor_id bigint, data_supplier_id int, identifier string",
    "flavor": f"id bigint, vendor_id bigint, name string, slug string, density {DENSITY_TYPE}",
    "flavor_identifier": "flavor_id bigint, data_supplier_id int, identifier string",
    "sheet_files": "file_name string, vendor_code string, layout string, body string",
    "sheet_rows": "row_id bigint, vendor_code string, layout string, "
    + ", ".join(f"{cell} string" for cell in SHEET_CELLS),
    "vendor_directory": "name string, abbreviation string, website string",
    "ingredient_terms": "term string, ingredient string",
}
