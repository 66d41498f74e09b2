"""Tests that each pipeline stage feeds the next and clean documents pass every stage."""

from __future__ import annotations

import pytest

import corpus_pipeline
from stillroom.llm import queries
from stillroom.llm.corpus import deduplicate_by_key, read_corpus_table
from stillroom.scratch import materialize
from tests.builders import table
from tests.llm.corpora import EDGE_CASE_TEXTS, prose, with_extra_columns, write_corpus
from tests.llm.test_packing import assert_valid_packing


def test_each_stage_removes_expected_content(spark, tmp_path):
    passage = prose(100, 60)
    benchmark_item = prose(101, 30)
    clean_texts = {n: prose(n, 200) for n in range(20)} | {
        20: f"{prose(20, 9000)} {passage}"
    }
    dirty_texts = {
        30: prose(30, 200).upper(),
        31: f"{clean_texts[20]} More.",
        32: f"{prose(32, 100)}({passage})",
        33: f"{prose(33, 100)} {benchmark_item}",
    }
    texts = clean_texts | dirty_texts | dict(enumerate(EDGE_CASE_TEXTS, 40))
    rows = [*texts.items(), (0, clean_texts[0]), (None, prose(34, 200))]
    data_dir = write_corpus(tmp_path, documents=rows, benchmark=[(1, benchmark_item)])
    docs_df = with_extra_columns(
        read_corpus_table(spark, data_dir, "documents"),
        "kept",
        "leaks",
        "ids",
        "_lookup_doc_id",
    )
    *filters, (_, pack) = corpus_pipeline.STAGES

    columns, remaining_dirty_ids = docs_df.columns, []
    for _, stage in filters:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        remaining_dirty_ids.append(
            {row.doc_id for row in docs_df.collect()} - clean_texts.keys()
        )
        assert docs_df.columns == columns
    assert remaining_dirty_ids == [{None, 31, 32, 33}, {32, 33}, {32, 33}, {32}]

    expected_texts = clean_texts | {32: f"{prose(32, 100)}()"}
    assert sorted(docs_df.select("doc_id", "text", "n_chars", "kept").collect()) == [
        (doc_id, text, len(text), "own") for doc_id, text in expected_texts.items()
    ]
    assert_valid_packing(pack(spark, docs_df, data_dir).collect(), expected_texts)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []


def test_filter_stages_do_not_require_or_add_extra_columns(spark, tmp_path):
    rows = [(1, prose(1, 200))]
    docs_df = table(spark, rows, "doc_id long, text string")
    data_dir = write_corpus(tmp_path)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs_df, data_dir).collect() == rows


def test_deduplication_tie_break_is_independent_of_row_order(spark):
    rows = [(1, "a", "fr"), (1, "a", "de"), (1, "b", "aa")]
    for ordered_rows in (rows, rows[::-1]):
        docs_df = table(spark, ordered_rows, "doc_id long, text string, lang string")
        assert deduplicate_by_key(docs_df).collect() == [(1, "a", "de")]


@pytest.mark.parametrize(
    "job",
    [
        queries.benchmark_leaks,
        queries.token_counts,
        queries.export_token_ids,
        queries.quality_verdicts,
        queries.repeated_passage_report,
        queries.quality_scores,
        queries.packing_plan,
        queries.instruction_packing_plan,
        queries.near_duplicate_components,
        queries.page_articles,
    ],
)
def test_query_returns_no_rows_for_empty_corpus(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []
