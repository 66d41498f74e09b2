"""Tests that articles are extracted in full without boilerplate and the min cut is optimal."""

from __future__ import annotations

import html
import re
import time
from itertools import product
from random import Random
from statistics import mean

import pytest

from stillroom.llm import main_text
from stillroom.llm.block_features import BlockFeatures
from stillroom.llm.corpus import SCHEMAS, read_corpus_table
from stillroom.llm.html_blocks import parse_page
from stillroom.llm.main_text import (
    BlockModel,
    extract_main_text,
    fit_block_model,
    label_blocks,
)
from stillroom.llm.marked_pages import fit_from_semantic_markup
from stillroom.llm.minimum_cut import find_source_side
from stillroom.llm.queries import page_articles
from tests.builders import get_executed_plan, read_rows, row_multiset, table
from tests.llm.corpora import prose, with_extra_columns
from tests.llm.web_pages import LAYOUTS, web_page

LABELED_PAGE_SCHEMA = "html string, main_text string"


def article(markup: str, model: BlockModel = BlockModel()) -> str:
    return " ".join(
        text
        for text, *_, is_content in main_text._label_page_blocks(markup, model)
        if is_content
    )


def extract_marked_article(markup: str) -> str:
    inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())


def test_min_cut_finds_lowest_cost_labeling_with_fewest_nodes():
    rng = Random(1)
    for _ in range(300):
        terminals = [rng.randint(-6, 6) for _ in range(rng.randint(2, 8))]
        edges = [
            (*rng.sample(range(len(terminals)), 2), rng.randint(0, 4))
            for _ in range(10)
        ]

        def cost(labels: tuple[bool, ...]) -> tuple[int, int]:
            unary_cost = sum(
                abs(t) for t, label in zip(terminals, labels) if label != (t > 0)
            )
            return unary_cost + sum(
                c for a, b, c in edges if labels[a] != labels[b]
            ), sum(labels)

        best = min(product([False, True], repeat=len(terminals)), key=cost)
        assert tuple(find_source_side(terminals, edges)) == best


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("<P>a<b>b</b> <i>c</i><br/>d<p>e</div></p></p>f", ["ab c d", "e", "f"]),
        (
            "&lt;b&gt; &amp;amp; &#x41;&#66;&nbsp;&eacute; &x; 1 < 2",
            ["<b> &amp; AB é &x; 1 < 2"],
        ),
        (
            "<script>'</p><!--'</SCRIPT >a<style>p{}</style>b<!-- <p>c -->d<!-->e",
            ["abde"],
        ),
        ("<ul><li>a<ul><li>b<li>c</ul>d<li>e</ul>", list("abcde")),
        (
            '<p title="a>b" hidden>a<p style="display: none">b<p>c<svg><text>d</text></svg>',
            ["c"],
        ),
        ("<h1>a</h2>b<svg/>c<textarea><p>d</textarea><p class='cut off", ["a", "bc"]),
        (
            f"&#{'0' * 5000}65;&#{'9' * 5000};<script>never closed",
            ["A\N{REPLACEMENT CHARACTER}"],
        ),
    ],
    ids=range(7),
)
def test_parses_malformed_html_like_a_browser(markup, blocks):
    assert [block.text for block in parse_page(markup).blocks] == blocks


def test_preserves_word_order_in_random_markup():
    tags = "a article b body div form h1 h3 header li main nav p section table td tr ul x-y".split()
    attrs = [
        "",
        " class=post",
        " id=ad",
        " role=main",
        " itemprop=articleBody",
        " href=/",
        " /",
    ]
    rng = Random(1)
    for _ in range(1500):
        words = [f"w{n}" for n in range(rng.randrange(25))]
        templates = ["<{}{}>", "<{}{}>", "</{}>", "<hr>"]
        random_tags = (
            rng.choice(templates).format(rng.choice(tags), rng.choice(attrs))
            for _ in range(75)
        )
        markup = "".join(
            f"{next(random_tags)}{next(random_tags)} {word} " for word in words
        )
        blocks = main_text._label_page_blocks(markup, BlockModel())
        assert " ".join(text for text, *_ in blocks).split() == words


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_articles_from_every_layout(layout):
    pages = [web_page(layout, seed) for seed in range(40)]
    assert [article(markup) for markup, _ in pages] == [
        expected for _, expected in pages
    ]


@pytest.mark.parametrize(
    "template, kept",
    [
        (
            "<table><tr><td>{menu}{0}<td>{3}<br><br>{2}<td>{1}<tr><td>{0}</table>",
            [3, 2],
        ),
        (
            "<div class=a>{menu}</div><div class=b>{1}</div><div class=c><p>{3}</div>",
            [3],
        ),
        ("{menu}<div class=a><div>{2}</div><div>{0}</div></div><div>{1}</div>", [2, 0]),
        ("<div>{1}</div><article><h1>{0}</h1></article><div><p>{3}</div>", [0]),
        (
            "{menu}<h1>{0}</h1><div class=b><p>{2}</div><div class=c><p>{1}</div>",
            [0, 2],
        ),
        (
            "<div><h1>{0}</h1><p>{2}<ul><li>{0}</ul><table><td>{0}<td>{0}</div>{1}",
            [0, 2, 0, 0, 0],
        ),
        (
            "<div class=content><p>{1}</div><div id=comments><div class=content><p>{3}",
            [1],
        ),
    ],
    ids=[
        "cell",
        "one paragraph",
        "no p",
        "only a title",
        "title outside",
        "rich",
        "long comment",
    ],
)
def test_extracts_articles_with_unusual_structure(template, kept):
    texts = [" ".join(prose(size, size).split()) for size in (3, 20, 40, 90)]
    markup = template.format(
        *texts, menu="<ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul>"
    )
    assert article(markup) == " ".join(texts[idx] for idx in kept)


def test_neighboring_blocks_override_classifier_prediction(spark):
    link_block = '<p><a href="/source">The source</a></p>'
    markup = f"<div><p>{prose(1, 12)}</p>{link_block}<p>{prose(2, 12)}</p></div><div>{link_block}</div>"
    (row,) = label_blocks(table(spark, [(markup,)], "html string")).collect()
    labels = [(block.log_odds > 0, block.is_content) for block in row.blocks]
    assert labels == [(True, True), (False, True), (True, True), (False, False)]


@pytest.mark.parametrize(
    "piece", ["<div>a", "<b>a ", "<p>a<nav>b</nav>", '<a b="', "</i>"]
)
def test_extraction_time_is_linear_regardless_of_nesting(piece):
    def time_extraction(repeats: int) -> float:
        start_time = time.process_time()
        article(piece * repeats)
        return time.process_time() - start_time

    assert time_extraction(40_000) < 40 * time_extraction(4000) + 0.2


def test_handles_edge_case_pages_and_empty_tables(spark, small_batches):
    long_text = " ".join(prose(1, 50_000).split())
    expected = {
        None: "",
        "": "",
        "<nav><a href=/>Home</a></nav><footer>All of this is ours.</footer>": "",
        "<ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul>": "",
        "No markup  at all.": "No markup at all.",
        f"<article><p>{long_text.replace('. ', '.<p>')}": long_text,
    }
    pages_df = table(
        spark, [{"html": markup} for markup in expected] * 2, SCHEMAS["pages"]
    )
    extracted_df = extract_main_text(with_extra_columns(pages_df, "text", "blocks"))
    assert "Exchange" not in get_executed_plan(extracted_df)
    assert row_multiset(extracted_df, "html", "text") == dict.fromkeys(
        expected.items(), 2
    )
    assert row_multiset(extracted_df, "blocks").keys() == {("own",)}
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_model_trained_from_zero_weights_extracts_held_out_pages(spark):
    train_pages = [web_page(layout, seed) for layout in LAYOUTS for seed in range(16)]
    zero_model = BlockModel(BlockFeatures(*[0.0] * len(BlockFeatures._fields)))
    train_df = table(
        spark, [*train_pages, (None, ""), ("a", None)], LABELED_PAGE_SCHEMA
    ).coalesce(2)
    model = fit_block_model(train_df, zero_model)
    held_out = [
        web_page(layout, seed) for layout in LAYOUTS for seed in range(100, 125)
    ]
    assert (
        mean(article(markup, model) == expected for markup, expected in held_out) > 0.9
    )
    assert fit_block_model(table(spark, [], LABELED_PAGE_SCHEMA)) == BlockModel()


def test_model_trained_on_semantic_markup_generalizes_to_pages_without_it(
    spark, sample
):
    zero_model = BlockModel(BlockFeatures(*[0.0] * len(BlockFeatures._fields)))
    train_df = read_corpus_table(spark, sample, "pages").filter("page_id % 2 = 0")
    model = fit_from_semantic_markup(train_df, zero_model, max_pages=200, firmness=1e-4)
    held_out = [
        page["html"] for page in read_rows(sample, "pages") if page["page_id"] % 2
    ]

    def strip_semantic_markup(markup: str) -> str:
        stripped = re.sub(
            r"<(/?)(article|aside|footer|form|header|main|nav)\b", r"<\1div", markup
        )
        return re.sub(' (class|id)="[^"]*"', "", stripped)

    assert (
        mean(
            article(strip_semantic_markup(m), model) == extract_marked_article(m)
            for m in held_out
        )
        > 0.95
    )


def test_training_on_one_layout_does_not_degrade_others(spark, sample):
    model = fit_from_semantic_markup(read_corpus_table(spark, sample, "pages"))
    pages = [web_page(layout, seed) for layout in LAYOUTS for seed in range(40)]
    assert model != BlockModel()
    assert [article(markup, model) for markup, _ in pages] == [
        expected for _, expected in pages
    ]


def test_training_ignores_duplicates_row_order_and_pages_without_articles(spark):
    def fit_model(*markups: str | None) -> BlockModel:
        pages_df = table(
            spark, [(markup,) for markup in markups], "html string"
        ).coalesce(2)
        return fit_from_semantic_markup(
            with_extra_columns(pages_df, "hash"), max_pages=5
        )

    labeled = [web_page("semantic", seed)[0] for seed in range(12)]
    unlabeled = [None, "", web_page("table", 1)[0]]
    expected = pytest.approx(list(fit_model(*labeled).weights))
    assert list(fit_model(*unlabeled, *reversed(labeled * 3)).weights) == expected
    assert (
        fit_model()
        == fit_model(*unlabeled, "<article><p>A teaser.</article>")
        == BlockModel()
    )


def test_extracted_text_matches_article_elements_in_sample(spark, sample):
    expected = {}
    for page in read_rows(sample, "pages"):
        text = extract_marked_article(page["html"])
        expected[page["page_id"], page["url"], text, len(text)] = 1
    assert row_multiset(page_articles(spark, sample)) == expected
