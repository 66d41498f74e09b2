"""Find mentions of a vendor's product names in that vendor's descriptions.

Descriptions are split into word n-grams and equi-joined to the names instead of being compared with
every name, so the cost scales with the amount of text rather than the vendor's product count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_or,
    col,
    collect_list,
    count_distinct,
    element_at,
    get,
    lit,
    pmod,
    posexplode,
    shiftright,
    size,
    split,
    struct,
    transform,
)

from stillroom.functions.bits import single_bit_mask
from stillroom.functions.text import words
from stillroom.operators.columns import with_columns_no_pushdown
from stillroom.operators.keys import skew_safe_join

# The layouts whose descriptions are tasting notes.
NOTE_LAYOUTS = ("notes", "launch")

_NOTE_COLUMNS = ("row_id", "vendor_code", "product")
# Maximum number of 64-bit slots per Bloom filter.
_BLOOM_FILTER_SLOTS = 512


def extract_tasting_notes(sheet_rows: DataFrame) -> DataFrame:
    """Return each note's ``description`` and ``product`` (its name tokens joined by spaces)."""
    notes = sheet_rows.filter(col("layout").isin(*NOTE_LAYOUTS))
    with_product = with_columns_no_pushdown(
        notes, {"product": array_join(words("name"), " ")}
    )
    return with_product.filter(col("product") != "").select(
        *_NOTE_COLUMNS, "description"
    )


def find_mentions(notes: DataFrame) -> DataFrame:
    """Count the ``descriptions`` of each product in which another product is ``mentioned``."""
    products = notes.select("vendor_code", col("product").alias("mentioned")).distinct()
    candidates = _find_candidate_ngrams(notes, products).filter(
        col("mentioned") != col("product")
    )
    mentions = skew_safe_join(
        candidates, products, ["vendor_code", "mentioned"], "left_semi"
    )
    return mentions.groupBy("vendor_code", "product", "mentioned").agg(
        count_distinct("row_id").alias("descriptions")
    )


def _find_candidate_ngrams(notes: DataFrame, products: DataFrame) -> DataFrame:
    """Return each note's n-grams that pass the vendor's Bloom filter for names of that length."""
    tokenized = with_columns_no_pushdown(notes, {"words": words("description")}).drop(
        "description"
    )
    ngrams = skew_safe_join(
        tokenized, _build_name_bloom_filters(products), ["vendor_code"], "inner"
    ).select("*", posexplode("words").alias("start", "first"))
    last_word = get("words", col("start") + col("width") - 1)
    slot, mask = _get_slot_and_mask(col("first"), last_word)
    might_match = last_word.isNotNull() & (
        get("cells", slot % size("cells")).bitwiseAND(mask) != 0
    )
    phrase = array_join(F.slice("words", col("start") + 1, "width"), " ")
    return with_columns_no_pushdown(
        ngrams.filter(might_match), {"mentioned": phrase}
    ).select(*_NOTE_COLUMNS, "mentioned")


def _build_name_bloom_filters(products: DataFrame) -> DataFrame:
    """Build a Bloom filter (``cells``) per vendor and name length in words (``width``).

    Each name sets one bit, hashed from its first and last words. The filter has no false negatives
    and drops most other n-grams before the join. It has about one slot per name, up to
    ``_BLOOM_FILTER_SLOTS``, so it is small for a vendor with few products and sparse for one with
    many.
    """
    name_words = split("mentioned", " ")
    slot, mask = _get_slot_and_mask(
        element_at(name_words, 1), element_at(name_words, -1)
    )
    used_slots = (
        products.groupBy(
            "vendor_code", size(name_words).alias("width"), slot.alias("cell")
        )
        .agg(bit_or(mask).alias("bits"))
        .groupBy("vendor_code", "width")
        .agg(collect_list(struct("cell", "bits")).alias("used"))
    )

    def merge_slot_bits(_: Column, index: Column) -> Column:
        slot_entries = F.filter(
            "used", lambda entry: entry["cell"] % size("used") == index
        )
        return aggregate(
            slot_entries["bits"], lit(0).cast("long"), lambda acc, x: acc.bitwiseOR(x)
        )

    return used_slots.select(
        "vendor_code", "width", transform("used", merge_slot_bits).alias("cells")
    )


def _get_slot_and_mask(first_word: Column, last_word: Column) -> tuple[Column, Column]:
    hashed = F.hash(first_word, last_word)
    return pmod(shiftright(hashed, 6), lit(_BLOOM_FILTER_SLOTS)), single_bit_mask(
        hashed
    )
