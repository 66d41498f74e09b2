"""Match two lists of names one-to-one, in tiers of decreasing confidence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    lit,
    lower,
    max_by,
    min_by,
    struct,
    when,
)

from stillroom.functions.text import name_key, null_if_empty
from stillroom.operators.keys import skew_safe_join, union_by_name, drop_nulls
from stillroom.operators.spelling import edit_distance_join
from stillroom.scratch import materialize

_PAIR_COLUMNS = ("left_name", "right_name")


def match_names(
    left: DataFrame, right: DataFrame, keys: Sequence[str], max_distance: int = 2
) -> DataFrame:
    """Match the distinct ``name`` values of both sides within each group of ``keys``.

    Each ``tier`` processes only the names that are still unmatched: ``exact`` for identical names,
    ``normalised`` for a name key with exactly one name on each side, then ``fuzzy`` for unique
    mutual nearest neighbours within ``max_distance`` edits. Matching is conservative because
    different products can be two edits apart. A remaining name is ``ambiguous`` if any tier had a
    candidate for it, and ``unmatched`` otherwise.
    """
    combined = union_by_name(
        drop_nulls(df, ["name"]).select(*keys, "name", lit(is_left).alias("is_left"))
        for df, is_left in [(left, True), (right, False)]
    )
    names = materialize(
        combined.groupBy(*keys, "name")
        .agg(
            bool_or("is_left").alias("is_left"),
            bool_or(~col("is_left")).alias("is_right"),
        )
        .withColumn("name_key", null_if_empty(name_key("name")))
    )
    is_exact_match = col("is_left") & col("is_right")
    exact = (
        names.filter(is_exact_match)
        .select(*keys, "name", "name")
        .toDF(*keys, *_PAIR_COLUMNS)
    )
    normalised, remaining = _match_by_name_key(names.filter(~is_exact_match), keys)
    fuzzy, unmatched = _match_by_edit_distance(remaining, keys, max_distance)
    tiers = [
        exact.withColumn("tier", lit("exact")),
        normalised.withColumn("tier", lit("normalised")),
        fuzzy.withColumn("tier", lit("fuzzy")),
        unmatched.select(
            *keys,
            _name_for_side(True).alias("left_name"),
            _name_for_side(False).alias("right_name"),
            when(col("had_candidate"), "ambiguous")
            .otherwise("unmatched")
            .alias("tier"),
        ),
    ]
    return union_by_name(tiers).select(*keys, *_PAIR_COLUMNS, "tier", "distance")


def _match_by_name_key(
    names: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return one-to-one name key matches, and the remaining names with lowercased ``text``."""
    groups = names.groupBy(*keys, "name_key").agg(
        F.min(_name_for_side(True)).alias("left_name"),
        F.min(_name_for_side(False)).alias("right_name"),
        count("*").alias("holders"),
    )
    shared_keys = drop_nulls(groups, _PAIR_COLUMNS)
    joined = materialize(
        skew_safe_join(names, shared_keys, [*keys, "name_key"]).withColumn(
            "text", lower("name")
        )
    )
    is_matched = col("holders").eqNullSafe(2)
    remaining = joined.filter(~is_matched).select(
        *keys,
        "name",
        "text",
        "is_left",
        col("holders").isNotNull().alias("had_candidate"),
    )
    return joined.filter(is_matched & col("is_left")), remaining


def _match_by_edit_distance(
    names: DataFrame, keys: Sequence[str], max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the pairs of unique mutual nearest neighbours, and the unmatched names.

    Names that differ only in case are deduplicated into one ``text`` and compared once. They would
    tie for any match, so a text that represents several names is never matched.
    """
    text_key = [*keys, "is_left", "text"]
    only_name = when(count("*") == 1, F.min("name")).alias("only_name")
    texts = materialize(names.groupBy(text_key).agg(only_name))
    pairs = edit_distance_join(
        texts.filter("is_left"), texts.filter("not is_left"), keys, max_distance
    )
    nearest_texts = materialize(_find_nearest_texts(pairs, keys).join(texts, text_key))
    unambiguous = drop_nulls(nearest_texts, ["nearest", "only_name"])
    reverse_matches = unambiguous.select(
        *keys,
        (~col("is_left")).alias("is_left"),
        col("nearest").alias("text"),
        col("text").alias("nearest"),
        col("only_name").alias("partner"),
    )
    joined = skew_safe_join(
        names,
        nearest_texts.join(reverse_matches, [*text_key, "nearest"], "left"),
        text_key,
    )
    is_matched = col("only_name").isNotNull() & col("partner").isNotNull()
    matched = joined.filter(is_matched & col("is_left")).withColumnsRenamed(
        {"name": "left_name", "partner": "right_name"}
    )
    had_candidate = col("had_candidate") | col("distance").isNotNull()
    return matched, joined.filter(~is_matched).withColumn(
        "had_candidate", had_candidate
    )


def _find_nearest_texts(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each text on either side with its minimum ``distance`` and ``nearest`` match.

    ``nearest`` is null if there is a tie.
    """
    both_directions = expr(
        "stack(2, true, left_text, right_text, false, right_text, left_text)"
    )
    candidates = pairs.select(
        *keys, "distance", both_directions.alias("is_left", "text", "other")
    )
    first_nearest = min_by("other", struct("distance", "other"))
    last_nearest = max_by("other", struct(-col("distance"), "other"))
    return candidates.groupBy(*keys, "is_left", "text").agg(
        when(first_nearest == last_nearest, first_nearest).alias("nearest"),
        F.min("distance").alias("distance"),
    )


def _name_for_side(is_left: bool) -> Column:
    return when(col("is_left") == is_left, col("name"))
