"""Jobs that apply each corpus operator, with production settings, to a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_min,
    col,
    crc32,
    length,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from stillroom.llm.chat import format_conversations
from stillroom.llm.corpus import deduplicate_by_key, read_corpus_table, sanitize_text
from stillroom.llm.decontamination import find_leaks, filter_significant_leaks
from stillroom.llm.instruction_data import encode_exchanges
from stillroom.llm.main_text import extract_main_text
from stillroom.llm.marked_pages import fit_from_semantic_markup
from stillroom.llm.packing import SequenceLimits, split_examples, assign_sequences
from stillroom.llm.quality_classifier import (
    add_scores,
    add_statistics,
    fit_quality_model,
)
from stillroom.llm.quality_rules import QUALITY_SCHEMA, evaluate_quality
from stillroom.llm.repeated_passages import mark_repeated_passages
from stillroom.llm.simhash import group_near_duplicates
from stillroom.llm.token_counts import count_tokens
from stillroom.llm.token_files import read_token_files, write_token_files
from stillroom.llm.tokenization import ID_TYPE, encode_documents
from stillroom.llm.web_archives import extract_page_id, read_archives, write_archives
from stillroom.scratch import materialize, scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with matched items and minimum edit distance.

    One- or two-word items also occur in clean text, so they go in ``incidental_item_ids`` instead.
    """
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    significant_leaks = filter_significant_leaks("leaks")
    return find_leaks(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        (size(significant_leaks) > 0).alias("contaminated"),
        size(significant_leaks).cast("long").alias("n_items"),
        significant_leaks["item_id"].alias("item_ids"),
        array_min(significant_leaks["edits"]).alias("min_edits"),
        array_except("leaks", significant_leaks)["item_id"].alias(
            "incidental_item_ids"
        ),
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = BYTE_TOKENIZER,
    limit: int = 1024,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those with more than ``limit`` tokens."""
    return count_tokens(_read_documents(spark, data_dir), tokenizer).select(
        "doc_id",
        octet_length(sanitize_text()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )


def export_token_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer: str = WORD_TOKENIZER,
    end_id: int = 2,
) -> DataFrame:
    """Write the documents as token files and return each one's offset, length and checksum."""
    path = output or scratch_folder(spark, "tokens")
    write_token_files(_read_documents(spark, data_dir), path, tokenizer, end_id)
    return read_token_files(spark, path).select(
        "doc_id",
        "start",
        (octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document passes the quality rules, with the underlying metrics."""
    return evaluate_quality(_read_documents(spark, data_dir)).select(
        "doc_id", *QUALITY_SCHEMA.names
    )


def repeated_passage_report(
    spark: SparkSession, data_dir: str, min_bytes: int = 100
) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a digest of the remainder."""
    n_bytes = octet_length(sanitize_text()).cast("long")
    return mark_repeated_passages(_read_documents(spark, data_dir), min_bytes).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model with a third of the labels held out, then score every document."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
    documents = _read_documents(spark, data_dir)
    features = materialize(add_statistics(documents).select("doc_id", "statistics"))
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    training_data = features.join(
        labels.select("doc_id", "quality").distinct(), "doc_id"
    )
    return add_scores(features, fit_quality_model(training_data)).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment when packed into 2048-token sequences."""
    return plan_document_packing(_read_documents(spark, data_dir))


def plan_document_packing(
    documents: DataFrame,
    tokenizer: str = WORD_TOKENIZER,
    end_id: int = 1,
    limits: SequenceLimits = SequenceLimits(),
) -> DataFrame:
    """Build a ``packing_plan`` for the given documents, with checksums in place of token ids.

    A null text encodes to just ``end_id``. Rows are deduplicated by ``doc_id``, keeping the minimum
    text, and null ids are dropped. Other columns are ignored, and empty input gives empty output.
    Each text is tokenized in a single task regardless of length, and split in linear time.
    """
    segments = split_examples(
        encode_documents(deduplicate_by_key(documents), tokenizer, end_id), limits
    )
    return _build_packing_plan(segments, limits).drop("loss_tokens")


def instruction_packing_plan(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = BYTE_TOKENIZER,
    end_id: int = 50256,
    limits: SequenceLimits = SequenceLimits(tokens=2048, segments=8, loss_tokens=1536),
) -> DataFrame:
    """Pack the prompt-response pairs in ``conversations``, capping the loss tokens per sequence.

    Returns one row per segment. The last ``loss_tokens`` of a segment belong to the response.
    """
    formatted = format_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    )
    segments = split_examples(
        encode_exchanges(formatted, tokenizer, end_id), limits, "prompt_tokens"
    )
    return _build_packing_plan(segments, limits).withColumnsRenamed(
        {"doc_id": "example_id", "doc_tokens": "example_tokens"}
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages as WARC files with deduplicated payloads and return the written records."""
    path = output or scratch_folder(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path).select(
        extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        extract_page_id("refers_to").alias("refers_to"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate cluster."""
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return group_near_duplicates(_read_documents(spark, data_dir)).withColumn(
        "fingerprint", hex_fingerprint
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text, removing boilerplate such as menus, ads and comments.

    The block classifier is first trained on a bounded sample of pages with semantic article markup.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    articles = extract_main_text(pages, fit_from_semantic_markup(pages))
    return articles.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def _build_packing_plan(segments: DataFrame, limits: SequenceLimits) -> DataFrame:
    with_checksums = segments.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )
    return assign_sequences(with_checksums, limits)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
