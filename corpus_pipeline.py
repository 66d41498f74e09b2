"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns. ``sf_dir`` is the directory of the corpus tables.

Null texts fail the quality rules. From the second stage on, rows that share a ``doc_id`` count as
one document and rows with a null ``doc_id`` are dropped. Other columns may be null, absent or have
any name, and empty input produces empty output. No stage truncates long texts: each text is held
in full by one task and processed in near-linear time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from stillroom.llm.corpus import read_corpus_table
from stillroom.llm.decontamination import drop_contaminated
from stillroom.llm.quality_rules import drop_low_quality
from stillroom.llm.queries import plan_document_packing
from stillroom.llm.repeated_passages import remove_repeated_passages
from stillroom.llm.simhash import drop_near_duplicates
from stillroom.scratch import LoopCheckpointer


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or do not resemble natural language."""
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicate documents, keeping the lowest ``doc_id`` in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeats of earlier 100-byte passages and drop documents with no text left."""
    deduped_df = remove_repeated_passages(docs)
    text_length = length("text").cast("long")
    return (
        deduped_df.withColumn("n_chars", text_length)
        if "n_chars" in docs.columns
        else deduped_df
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into 2048-token sequences and return one row per document chunk."""
    return plan_document_packing(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeats),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to ``documents``, checkpointing each stage's output to Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpointer = LoopCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs
