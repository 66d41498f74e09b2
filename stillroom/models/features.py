"""Product name features shared by several models."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    flatten,
    lit,
    right,
    transform,
)

from stillroom.functions.text import tokenize_name

# Feature hashing keeps model size independent of vocabulary size.
NUM_HASHED_FEATURES = 1 << 15

_SUFFIX_LENGTH = 3


def extract_name_terms(name: Column | str) -> Column:
    """Return a name's tokens, their suffixes, and each suffix tagged with its token position.

    Suffixes generalize to unseen words (any ``-berry`` is a fruit), and positions distinguish a
    blend's primary flavor from its secondary one.
    """
    tokens = coalesce(tokenize_name(name), array())

    def build_token_terms(token: Column, position: Column) -> Column:
        suffix = concat(lit("-"), right(token, lit(_SUFFIX_LENGTH)))
        return array(token, suffix, concat(position.cast("string"), suffix))

    return flatten(transform(tokens, build_token_terms))


def with_hashed_features(df: DataFrame, terms: Column) -> DataFrame:
    """Add ``features``, a sparse binary vector of each row's hashed terms."""
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(df.withColumn("terms", terms)).drop("terms")
