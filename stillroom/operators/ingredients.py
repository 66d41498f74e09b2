"""Extract ingredients from shop descriptions.

The text is too often malformed to parse (``Glycol andTriacetin``), so vocabulary terms are matched
as case-insensitive substrings, ignoring word boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    col,
    collect_set,
    explode,
    explode_outer,
    length,
    lit,
    lower,
    sequence,
    substr,
    transform,
    when,
)

from stillroom.operators.keys import skew_safe_join

# Vocabularies up to this size are inlined as literals; larger ones are joined.
MAX_INLINE_TERMS = 200

# Deliberately includes a misspelling found in descriptions.
ARTIFICIAL_PATTERN = "artificial|artifical"


def find_ingredients(
    df: DataFrame,
    id_columns: Sequence[str],
    vocabulary: DataFrame,
    max_inline_terms: int = MAX_INLINE_TERMS,
) -> DataFrame:
    """Return a row per ``description`` and matched ``ingredient``, or one with null if none match.

    ``id_columns`` identify a row, and ``vocabulary`` maps each ``term`` to its ``ingredient``. The
    flags ``is_natural`` and ``is_artificial`` reflect the origin claimed in the description.
    """
    text = col("_text")
    texts = df.select(*id_columns, lower("description").alias("_text")).withColumns(
        {
            "is_natural": text.contains("natural").eqNullSafe(True),
            "is_artificial": text.rlike(ARTIFICIAL_PATTERN).eqNullSafe(True),
        }
    )
    terms = vocabulary.select(lower("term").alias("term"), "ingredient")
    inline_terms = terms.take(max_inline_terms + 1)
    if len(inline_terms) <= max_inline_terms:
        matches = array(
            [when(text.contains(term), ingredient) for term, ingredient in inline_terms]
        )
        ingredients = array_except(matches.cast("array<string>"), array(lit(None)))
        with_ingredients = texts.withColumn("ingredient", explode_outer(ingredients))
    else:
        with_ingredients = texts.join(
            _join_terms(texts, id_columns, terms), list(id_columns), "left"
        )
    return with_ingredients.select(
        *id_columns, "ingredient", "is_natural", "is_artificial"
    )


def _join_terms(
    texts: DataFrame, id_columns: Sequence[str], terms: DataFrame
) -> DataFrame:
    """Join each text's character n-grams to ``terms``, for every distinct term length."""
    term_lengths = terms.agg(collect_set(length("term"))).first()[0]
    last_start = length("_text") - col("_width") + 1
    starts = sequence(lit(1), last_start)
    ngrams = transform(starts, lambda start: substr("_text", start, "_width"))
    candidates = (
        texts.withColumn("_width", explode(lit(term_lengths)))
        .filter(last_start >= 1)
        .select(*id_columns, explode(array_distinct(ngrams)).alias("term"))
    )
    return (
        skew_safe_join(candidates, terms, ["term"], "inner")
        .select(*id_columns, "ingredient")
        .distinct()
    )
