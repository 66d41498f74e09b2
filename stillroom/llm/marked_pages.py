"""Train the block classifier on an unlabelled crawl, using semantic markup as weak supervision.

Many pages identify their article with semantic markup. Each of these is used for training twice:
once unchanged, and once with the tags and attributes that would leak the label masked. This lets
the classifier generalize to pages in the crawl that have no such markup.

A few paragraphs are duplicated at the end of each page as hard negatives. Without them, a crawl
with few comments would train the classifier to treat all prose as content.
"""

from __future__ import annotations

from collections.abc import Iterator
from html import escape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from stillroom.llm.block_features import BlockFeatures, extract_block_features
from stillroom.llm.corpus import sanitize_text
from stillroom.llm.html_blocks import Page, parse_page
from stillroom.llm.main_text import EXAMPLES_SCHEMA, BlockModel, fit_from_examples
from stillroom.llm.tasks import Batches, Columns, map_partitions, slice_batches
from stillroom.scratch import materialize

_ARTICLE_MARKUP_PATTERN = r"(?i)<article|articlebody|role\s*=\s*.?article"
_N_HARD_NEGATIVES = 3
_SEMANTIC_TAGS = frozenset(
    "article aside dialog footer form header main menu nav search".split()
)


def fit_from_semantic_markup(
    pages_df: DataFrame,
    prior: BlockModel = BlockModel(),
    max_pages: int = 1000,
    firmness: float = 0.02,
) -> BlockModel:
    """Fit the weights on up to ``max_pages`` distinct pages whose ``html`` has article markup.

    The pages with the lowest hashes are sampled, so row order and duplicates have no effect.
    ``firmness`` is the per-example strength of L2 regularization towards ``prior``. It prevents
    overfitting to a crawl with few layouts, regardless of its size. Null pages and pages without
    article markup are skipped; if none remain, ``prior`` is returned. Pages are never truncated.
    """
    html_df = pages_df.select(sanitize_text("html").alias("html"))
    html_df = html_df.filter(col("html").rlike(_ARTICLE_MARKUP_PATTERN))
    sorted_hashes_df = (
        html_df.select(xxhash64("html").alias("hash")).distinct().orderBy("hash")
    )
    (max_hash,) = sorted_hashes_df.limit(max_pages).agg(F.max("hash")).first()
    if max_hash is None:
        return prior
    sample_df = html_df.filter(xxhash64("html") <= max_hash).distinct()
    examples_df = materialize(
        map_partitions(sample_df, _build_training_examples, EXAMPLES_SCHEMA)
    )
    n_examples = examples_df.count()
    return (
        fit_from_examples(examples_df, prior, firmness * n_examples)
        if n_examples
        else prior
    )


def _build_training_examples(batches: Batches) -> Iterator[Columns]:
    for batch in slice_batches(batches, "html"):
        examples = [
            example
            for markup in batch["html"].to_pylist()
            for example in _label_page_blocks(markup)
        ]
        yield {
            "features": [list(map(float, features)) for features, _ in examples],
            "is_content": [label for _, label in examples],
        }


def _label_page_blocks(markup: str) -> list[tuple[BlockFeatures, bool]]:
    """Return labelled examples from the original and masked versions of a page.

    Teasers and comments also use article markup, so the article must contain the headline.
    """
    page = parse_page(markup + _build_hard_negatives(parse_page(markup)))
    block_features = extract_block_features(page)
    if not any(block.is_headline and block.in_article for block in block_features):
        return []
    labels = list(map(_infer_label, block_features))
    _mask_semantic_markup(page)
    augmented_examples = zip(block_features + extract_block_features(page), labels * 2)
    return [
        (features, label) for features, label in augmented_examples if label is not None
    ]


def _build_hard_negatives(page: Page) -> str:
    """Return HTML that repeats the page's last paragraphs, structured like a comment section."""
    paragraphs = [escape(block.text) for block in page.blocks if block.box.tag == "p"]
    return f"<div>{''.join(map('<div><p>{}</p></div>'.format, paragraphs[-_N_HARD_NEGATIVES:]))}</div>"


def _infer_label(block: BlockFeatures) -> bool | None:
    """Return whether a block is content, or None for a possible ad or link list in the article."""
    if not block.in_article:
        return False
    is_ambiguous = block.in_inset or block.has_stock_phrase or block.link_share > 0.5
    return (
        True if block.is_headline or block.in_densest_box and not is_ambiguous else None
    )


def _mask_semantic_markup(page: Page) -> None:
    """Replace semantic and custom tags with ``div``, and attributes with generated class names.

    Elements that had the same tag and class get the same generated name.
    """
    class_ids: dict[tuple[str, str], int] = {}
    for element in page.elements:
        key = element.tag, element.attributes.get("class", "")
        if element.tag in _SEMANTIC_TAGS or "-" in element.tag:
            element.tag = "div"
        class_name = f"x{class_ids.setdefault(key, len(class_ids)):06d}"
        element.attributes = {} if key == (element.tag, "") else {"class": class_name}
