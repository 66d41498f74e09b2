"""Trimming, case folding and normalized keys for name matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    replace,
    sort_array,
    translate,
)

# Padding characters: space, tab and no-break space. Spark's built-in trim removes only spaces.
PADDING_CHARS = " \t\N{NO-BREAK SPACE}"

# Accented letters that are normalized in name keys, and their ASCII equivalents.
ACCENTED = "àáâäçèéêëìíîïñòóôöùúûü"
UNACCENTED = "aaaaceeeeiiiinoooouuuu"

_WORD_PATTERN = r"[\p{L}\p{N}]+"


def trim_padding(text: Column | str) -> Column:
    return btrim(text, lit(PADDING_CHARS))


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def fold(text: Column | str) -> Column:
    """Trim padding and lowercase the text."""
    return lower(trim_padding(text))


def words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens, preserving order."""
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)


def tokenize_name(name: Column | str) -> Column:
    """Return a product name's tokens in order, without accents or "flavor"; ``&`` becomes "and"."""
    normalized = translate(lower(name), ACCENTED, UNACCENTED)
    tokens = regexp_extract_all(
        replace(normalized, lit("&"), lit(" and ")), lit(_WORD_PATTERN), 0
    )
    return array_remove(tokens, "flavor")


def name_key(name: Column | str) -> Column:
    """Build a normalized key for matching a product name across vendor sheets.

    The key ignores case, accents, punctuation and word order, so ``Pear (Twin)`` and
    ``Twin Pear Flavor`` share the key ``pear twin``.
    """
    return array_join(sort_array(tokenize_name(name)), " ")
