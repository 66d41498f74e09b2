"""Recommend substitute products from other vendors.

The similarity of two products is the total weight of their matching features. This allows an exact
search without pairwise comparison: products are grouped by every combination of their features,
and since that combination is a lower bound on similarity within the group, only the group's top
vendors are needed as candidates. A skewed group with a third of all products adds no extra cost.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    crc32,
    desc,
    explode,
    expr,
    floor,
    inline,
    log,
    log2,
    lower,
    row_number,
    split,
    struct,
    to_json,
    when,
)

from stillroom.functions.text import tokenize_name, null_if_empty
from stillroom.operators.keys import get_first_per_key, skew_safe_join
from stillroom.operators.mentions import NOTE_LAYOUTS
from stillroom.operators.products import (
    PRODUCT_KEY,
    consolidate_products,
    aggregate_product_ingredients,
    product_rows,
    rank_product_rows,
)
from stillroom.scratch import materialize
from stillroom.sources.tables import read_table

# Contribution of each matching feature to the similarity score, in percent.
FEATURE_WEIGHTS = {
    "full_name": 25,
    "main_word": 35,
    "keynote": 15,
    "category": 12,
    "ingredients": 8,
    "usage_band": 5,
}


def suggest_substitutes(
    spark: SparkSession, data_dir: str, top: int = 3, min_similarity: int = 20
) -> DataFrame:
    """Return each product's best match from each of the ``top`` closest other vendors."""
    sheet_rows = read_table(spark, data_dir, "sheet_rows")
    products = extract_product_features(
        sheet_rows, read_table(spark, data_dir, "ingredient_terms")
    )
    return rank_similar_products(
        materialize(products), FEATURE_WEIGHTS, top, min_similarity
    )


def extract_product_features(sheet_rows: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each product's ``FEATURE_WEIGHTS`` features, null where its sheets have no data."""
    products = materialize(
        consolidate_products(rank_product_rows(sheet_rows)).drop("description")
    )
    name_tokens = products.select(
        *PRODUCT_KEY, explode(split("name_key", " ")).alias("word")
    )
    name_token_stats = materialize(
        name_tokens.groupBy("word").agg(
            (count_if(col("word") == col("name_key")) / (count("*") + 1)).alias(
                "alone"
            ),
            count("*").alias("names"),
        )
    )
    enriched = products
    for feature_df in (
        _extract_main_words(name_tokens, name_token_stats),
        _extract_top_keywords(sheet_rows, name_token_stats),
        aggregate_product_ingredients(sheet_rows, vocabulary),
    ):
        enriched = enriched.join(feature_df, list(PRODUCT_KEY), "left")
    midpoint_rate = (col("rate_min_pct") + col("rate_max_pct")) / 2
    return enriched.select(
        *PRODUCT_KEY,
        "name",
        col("name_key").alias("full_name"),
        "main_word",
        "keynote",
        lower("category").alias("category"),
        null_if_empty("ingredients").alias("ingredients"),
        floor(log2(midpoint_rate)).cast("string").alias("usage_band"),
    )


def rank_similar_products(
    products: DataFrame, weights: Mapping[str, int], top: int, min_similarity: int
) -> DataFrame:
    """For each product, rank the best match from each other vendor and keep the first ``top``.

    Ties on similarity go to the product with more non-null features. A checksum of the product key
    breaks the remaining ties, so that no vendor is favoured by its code.
    """
    null_count = sum(col(feature).isNull().cast("int") for feature in weights)
    tiebreaker = crc32(concat_ws(":", *PRODUCT_KEY)).alias("lot")
    members = _explode_feature_combinations(
        products, weights, min_similarity
    ).withColumn(
        "product",
        struct(null_count.alias("unknown_traits"), tiebreaker, *PRODUCT_KEY, "name"),
    )
    # Keep ``top`` + 1 vendors per group, since one of them may be the product's own vendor.
    vendor_best = members.groupBy("group", "vendor_code").agg(
        F.min("product").alias("offer")
    )
    group_rank = row_number().over(Window.partitionBy("group").orderBy("offer"))
    top_per_group = vendor_best.withColumn("place", group_rank).filter(
        col("place") <= top + 1
    )

    substitute = col("offer")
    # The planner underestimates both sides at the size of ``products`` and might broadcast one.
    substitutes = top_per_group.select("group", "offer").hint("merge")
    candidates = skew_safe_join(
        members.drop("product"), substitutes, ["group"], "inner"
    )
    is_other_vendor = substitute["vendor_code"] != col("vendor_code")
    matches = candidates.filter(is_other_vendor).repartition(*PRODUCT_KEY)
    best_first = [desc("similarity"), substitute]
    by_vendor = Window.partitionBy(*PRODUCT_KEY, substitute["vendor_code"]).orderBy(
        best_first
    )
    best = matches.withColumn("place", row_number().over(by_vendor)).filter(
        col("place") == 1
    )
    ranked = best.withColumn(
        "rank", row_number().over(Window.partitionBy(*PRODUCT_KEY).orderBy(best_first))
    )
    return ranked.filter(col("rank") <= top).select(
        *PRODUCT_KEY,
        "name",
        "rank",
        *(
            substitute[column].alias(f"substitute_{column}")
            for column in (*PRODUCT_KEY, "name")
        ),
        (col("similarity") / 100).alias("similarity"),
        "shared_traits",
    )


def _explode_feature_combinations(
    products: DataFrame, weights: Mapping[str, int], min_similarity: int
) -> DataFrame:
    """Return a row per product and non-null feature combination that meets ``min_similarity``."""
    features = list(weights)
    subset_exprs = [
        f"struct({sum(1 << features.index(f) for f in subset)}, {score}, '{', '.join(subset)}')"
        for size in range(1, len(features) + 1)
        for subset in combinations(features, size)
        if (score := sum(weights[feature] for feature in subset)) >= min_similarity
    ]
    subsets = inline(expr(f"array({', '.join(subset_exprs)})"))
    exploded = products.select(
        "*", subsets.alias("chosen", "similarity", "shared_traits")
    )
    null_mask = sum(
        col(f).isNull().cast("int") * (1 << i) for i, f in enumerate(features)
    )
    subset_mask = col("chosen")
    values = [
        when(subset_mask.bitwiseAND(1 << i) != 0, col(f))
        for i, f in enumerate(features)
    ]
    complete = exploded.filter(subset_mask.bitwiseAND(null_mask) == 0)
    return complete.withColumn("group", to_json(array(values)))


def _extract_main_words(
    name_tokens: DataFrame, name_token_stats: DataFrame
) -> DataFrame:
    """Pick the token of each name most often used as a full name, e.g. "strawberry" over "ripe"."""
    scored = skew_safe_join(name_tokens, name_token_stats, ["word"]).withColumn(
        "place", -col("alone")
    )
    top_tokens = get_first_per_key(scored, PRODUCT_KEY, ["place", "names", "word"])
    return top_tokens.select(*PRODUCT_KEY, col("word").alias("main_word"))


def _extract_top_keywords(
    sheet_rows: DataFrame, name_token_stats: DataFrame
) -> DataFrame:
    """Return the top TF-IDF keyword from each product's tasting notes.

    Tokens from product names are excluded, since notes use them to recommend pairings. Tokens that
    appear in only one product's notes are also excluded.
    """
    notes = product_rows(sheet_rows.filter(col("layout").isin(*NOTE_LAYOUTS)))
    terms = notes.select(
        *PRODUCT_KEY, explode(tokenize_name("description")).alias("word")
    )
    terms = materialize(terms.groupBy(*PRODUCT_KEY, "word").count())
    doc_freq = (
        terms.groupBy("word")
        .agg(count("*").alias("products"))
        .filter(col("products") > 1)
    )
    max_doc_freq = doc_freq.agg(F.max("products")).first()[0] or 1
    keywords = skew_safe_join(
        terms, doc_freq.join(name_token_stats, "word", "left_anti"), ["word"], "inner"
    )
    scored = keywords.withColumn(
        "place", col("count") * log(col("products") / max_doc_freq)
    )
    top_keywords = get_first_per_key(scored, PRODUCT_KEY, ["place", "word"])
    return top_keywords.select(*PRODUCT_KEY, col("word").alias("keynote"))
