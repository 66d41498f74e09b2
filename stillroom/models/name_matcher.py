"""Learning which differently written names mean one product.

A query is a name that looks for its target among the names in the same scope. Some queries come
with the truth, and the matcher learns from those. It first learns the filler words, which one
spelling of a product tends to have and the other to lack. Candidates are the names that, without
fillers, differ by a typing error or by one word. A logistic regression then scores the candidates.

All names here are plain: the result of ``name_words``, joined by spaces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    array_union,
    arrays_overlap,
    col,
    concat,
    count,
    count_if,
    explode,
    length,
    levenshtein,
    lit,
    pmod,
    regexp_replace,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
)

from stillroom.models.holdout import TEST_EVERY
from stillroom.operators.columns import with_columns_no_pushdown
from stillroom.operators.key_filter import hash_keys, prefilter_by_keys
from stillroom.operators.keys import (
    get_first_per_key,
    skew_safe_join,
    union_by_name,
    drop_nulls,
)
from stillroom.operators.spelling import edit_distance_join
from stillroom.scratch import materialize, save_tables

QUERY_KEY = ["scope", "query"]

# A filler must be missing on one side of at least this share, and this number, of known pairs.
MIN_STOP_WORD_SHARE = 0.001
MIN_STOP_WORD_PAIRS = 3

# Few queries lack an equal target, so an index of spellings pays only in scopes with more names.
MAX_UNINDEXED_NAMES = 1024


def match_queries(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each query's best ``target`` and its ``score``, learnt from the queries with a ``truth``.

    A fifth of the truths are ``held_out`` of all learning.
    """
    is_test = col("truth").isNotNull() & (
        pmod(F.hash(*QUERY_KEY), lit(TEST_EVERY)) == 0
    )
    queries, targets = save_tables(
        {
            "queries": queries.withColumn("held_out", is_test),
            "targets": targets.distinct(),
        }
    ).values()
    known = drop_nulls(queries, ["truth"]).filter(~col("held_out"))

    fillers = learn_stop_words(known)
    pairs = find_candidates(queries.select(QUERY_KEY), targets, fillers)
    pairs = materialize(_with_features(pairs, fillers))
    label = _has_same_name_key("target", "truth").cast("int").alias("label")
    examples = skew_safe_join(pairs, known, QUERY_KEY, "inner").select(
        "features", label
    )
    scored = _score_pairs(pairs, materialize(examples))
    ranked = scored.select(
        *QUERY_KEY, "target", "score", (-col("score")).alias("place")
    )
    return queries.join(
        get_first_per_key(ranked, QUERY_KEY, ["place", "target"]), QUERY_KEY, "left"
    )


def learn_stop_words(known: DataFrame) -> list[str]:
    """The words that most pairs with them have on one side only.

    Their least share bounds their number, whatever the size of ``known``.
    """
    query = split("query", " ")
    truth = split("truth", " ")
    related = known.filter(arrays_overlap(query, truth))
    uses = related.withColumn("word", explode(array_union(query, truth)))
    on_both_sides = array_contains(query, col("word")) & array_contains(
        truth, col("word")
    )
    counts = uses.groupBy("word").agg(
        count_if(~on_both_sides).alias("missed"), count_if(on_both_sides).alias("kept")
    )
    least = max(MIN_STOP_WORD_PAIRS, MIN_STOP_WORD_SHARE * known.count())
    fillers = counts.filter((col("missed") >= least) & (col("missed") > col("kept")))
    return sorted(row.word for row in fillers.collect())


def find_candidates(
    queries: DataFrame, targets: DataFrame, fillers: Sequence[str]
) -> DataFrame:
    """For each query: the equal target, or else all whose cores are two edits or a word away."""
    names = targets.select(
        "scope", col("target").alias("query"), lit(True).alias("is_equal")
    )
    compared = materialize(queries.join(names, QUERY_KEY, "left"))
    equal = compared.filter("is_equal").select(*QUERY_KEY, col("query").alias("target"))
    unequal = compared.filter(col("is_equal").isNull()).drop("is_equal")
    sought = prefilter_by_keys(targets, [["scope"]], hash_keys(unequal, [["scope"]]))
    query_forms, target_forms = save_tables(
        {
            "query": _generate_name_variants(unequal, "query", fillers),
            "target": _generate_name_variants(sought, "target", fillers),
        }
    ).values()
    is_whole = col("is_whole")
    whole_queries = query_forms.filter(is_whole).drop("is_whole")
    whole_targets = target_forms.filter(is_whole).drop("is_whole")
    # Most forms of the targets equal no query's, and are dropped before they are shuffled.
    form = ["scope", "text"]
    reached = prefilter_by_keys(target_forms, [form], hash_keys(query_forms, [form]))
    whole_reached = reached.filter(is_whole).drop("is_whole")
    similar = [
        _find_fuzzy_candidates(whole_queries, whole_targets),
        skew_safe_join(query_forms.filter(~is_whole), whole_reached, form, "inner"),
        skew_safe_join(reached.filter(~is_whole), whole_queries, form, "inner"),
    ]
    return (
        union_by_name(similar)
        .select(*QUERY_KEY, "target")
        .distinct()
        .unionByName(equal)
    )


def evaluate_matches(matches: DataFrame, min_score: float) -> DataFrame:
    """Precision and recall on the held-out queries, for the model and for equal name keys."""
    held_out = matches.filter("held_out")
    is_right = _has_same_name_key("target", "truth")
    proposes = {
        "model": col("score") >= min_score,
        "baseline": _has_same_name_key("query", "target"),
    }
    shares = {"precision": [], "recall": []}
    for name, proposed in proposes.items():
        found = count_if(proposed & is_right)
        shares["precision"].append(try_divide(found, count_if(proposed)).alias(name))
        shares["recall"].append(try_divide(found, count("*")).alias(name))
    return union_by_name(
        held_out.agg(
            lit(metric).alias("metric"), count("*").alias("test_rows"), *values
        )
        for metric, values in shares.items()
    )


def _remove_stop_words(name: str, fillers: Sequence[str]) -> Column:
    """The distinct words of a name that are no fillers, or all its words if it has no others."""
    parts = split(name, " ")
    telling = array_except(parts, lit(list(fillers)))
    return when(size(telling) > 0, telling).otherwise(parts)


def _generate_name_variants(
    names: DataFrame, column: str, fillers: Sequence[str]
) -> DataFrame:
    """Each name's core as ``text``: whole, both as written and sorted, and less each one word."""
    cores = with_columns_no_pushdown(
        names, {"core": _remove_stop_words(column, fillers)}
    )
    ordered = sort_array("core")
    shortened = transform(ordered, lambda word: array_remove(ordered, word))
    forms = array_distinct(concat(array("core", ordered), shortened))
    exploded = cores.withColumn("form", explode(forms))
    return exploded.filter(size("form") > 0).select(
        "scope",
        column,
        array_join("form", " ").alias("text"),
        (size("form") == size("core")).alias("is_whole"),
    )


def _find_fuzzy_candidates(
    query_forms: DataFrame, target_forms: DataFrame
) -> DataFrame:
    sides = {"left_text": target_forms, "right_text": query_forms}
    texts = (forms.select("scope", "text").distinct() for forms in sides.values())
    pairs = edit_distance_join(*texts, ["scope"])
    for text, forms in sides.items():
        pairs = skew_safe_join(
            pairs, forms.withColumnRenamed("text", text), ["scope", text], "inner"
        )
    return pairs


def _sort_and_join(parts: Column | str) -> Column:
    return array_join(sort_array(parts), " ")


def _has_same_name_key(a: str, b: str) -> Column:
    return sort_array(split(a, " ")) == sort_array(split(b, " "))


def _with_features(pairs: DataFrame, fillers: Sequence[str]) -> DataFrame:
    cores = with_columns_no_pushdown(
        pairs,
        {
            "a": _remove_stop_words("query", fillers),
            "b": _remove_stop_words("target", fillers),
        },
    )
    fewest_edits = F.least(
        levenshtein(_sort_and_join("a"), _sort_and_join("b")),
        levenshtein(array_join("a", " "), array_join("b", " ")),
    )
    compared = with_columns_no_pushdown(
        cores, {"edits": when(col("a") == col("b"), 0).otherwise(fewest_edits)}
    )
    edits = col("edits")
    digits = [regexp_replace(_sort_and_join(core), "[^0-9]+", "") for core in "ab"]
    features = [
        col("query") == col("target"),
        _has_same_name_key("query", "target"),
        edits == 0,
        edits <= 1,
        edits <= 2,
        edits / length(_sort_and_join("a")),
        size(array_intersect("a", "b")) / size(array_union("a", "b")),
        size("a") == size("b"),
        digits[0] == digits[1],
    ]
    vector = array_to_vector(array([feature.cast("double") for feature in features]))
    return compared.select(*pairs.columns, vector.alias("features"))


def _score_pairs(pairs: DataFrame, examples: DataFrame) -> DataFrame:
    """Without examples of both kinds there is nothing to learn, and only equal keys match."""
    if examples.select("label").distinct().count() < 2:
        return pairs.withColumn(
            "score", _has_same_name_key("query", "target").cast("double")
        )
    model = LogisticRegression(regParam=1e-3, maxIter=25).fit(examples)
    return model.transform(pairs).withColumn("score", vector_to_array("probability")[1])
