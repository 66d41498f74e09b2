"""Extracting the article of a web page from the menus, adverts and comments around it.

A logistic classifier gives each block of text the log-odds of being content. Taken alone it would
lose a one-word paragraph and keep a wordy advert, so neighbours are also asked to agree: blocks
that follow each other, the more the closer they are in the element tree, and blocks with the same
parent. A minimum cut finds the labelling that goes least against all of this.

Pages are labelled in the tasks that read them, so nothing is shuffled. The default weights are a
prior for the web at large, set by hand. ``fit_block_model`` trains them on pages whose articles are
known, and ``marked_pages`` on a crawl without labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from operator import add, mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join

from stillroom.llm.block_features import BlockFeatures, extract_block_features
from stillroom.llm.corpus import temp_column_name, sanitize_text
from stillroom.llm.html_blocks import Block, Element, parse_page
from stillroom.llm.minimum_cut import Edge, find_source_side
from stillroom.llm.tasks import (
    Batches,
    Columns,
    add_columns,
    map_partitions,
    slice_batches,
    tree_reduce_partitions,
)
from stillroom.operators.keys import drop_nulls
from stillroom.scratch import materialize

# Capacities are whole numbers, so many to a unit of log-odds.
_CAPACITY_SCALE = 20
# Blocks further apart in the tree than this are tied no more weakly.
_MAX_DISTANCE = 8

_BLOCK_TYPE = pa.struct(
    {
        "text": pa.string(),
        "tag": pa.string(),
        "log_odds": pa.float64(),
        "is_content": pa.bool_(),
    }
)
EXAMPLES_SCHEMA = pa.schema(
    {"features": pa.list_(pa.float64()), "is_content": pa.bool_()}
)


@dataclass(frozen=True)
class BlockModel:
    """The classifier's weights, and what it costs in log-odds to label two neighbours differently.

    ``adjacency`` holds for successive blocks that are siblings, and falls with their distance in
    the tree. ``kinship`` holds for successive siblings, whatever lies between them. Both shrink by
    ``contrast`` at the border of the densest box, and vanish at one that the page itself marks.
    """

    weights: BlockFeatures = BlockFeatures(
        constant=-3.0,
        length=0.7,
        link_share=-5.0,
        ends_sentence=0.3,
        is_paragraph=0.5,
        is_headline=8.0,
        has_stock_phrase=-4.0,
        in_densest_box=4.5,
        in_inset=-2.5,
        in_article=2.0,
        beside_article=-2.0,
        in_named_content=0.7,
        in_boilerplate=-16.0,
    )
    adjacency: float = 1.5
    kinship: float = 0.7
    contrast: float = 0.4


def label_blocks(
    pages: DataFrame, model: BlockModel = BlockModel(), column: str = "blocks"
) -> DataFrame:
    """Add ``column``: all visible blocks of ``html`` in page order.

    Each has its ``text``, the ``tag`` of its box, the classifier's ``log_odds``, and the cut's
    verdict ``is_content``. Where two labellings cost the same, the one with less content wins.
    """

    def label(markups: pa.Array) -> Columns:
        return {
            column: [
                _label_page_blocks(markup, model) for markup in markups.to_pylist()
            ]
        }

    return add_columns(
        pages, label, pa.schema({column: pa.list_(_BLOCK_TYPE)}), sanitize_text("html")
    )


def extract_main_text(pages: DataFrame, model: BlockModel = BlockModel()) -> DataFrame:
    """Add ``text``: the content blocks of each whole ``html``, joined by single spaces.

    References are decoded, and white space of any script becomes one space. The text is empty for
    a null or empty page, and for one without an article. Every row is handled by itself, so rows
    may repeat, other columns may be null, and an empty table stays empty. A column ``text`` is
    replaced. Time and memory for a page are linear in its length, however it is nested or cut off.
    """
    blocks = temp_column_name()
    content = F.filter(blocks, lambda block: block["is_content"])["text"]
    labelled = label_blocks(pages, model, blocks)
    return labelled.withColumn("text", array_join(content, " ")).drop(blocks)


def fit_block_model(
    pages: DataFrame,
    prior: BlockModel = BlockModel(),
    firmness: float = 0.1,
    max_steps: int = 50,
) -> BlockModel:
    """Learn the classifier's weights from all pages that have an ``html`` and its ``main_text``.

    ``firmness`` pulls towards the weights of ``prior``, which so stay as they are for evidence that
    the pages never show. Pages with a null ``main_text`` are left out.
    """
    known = drop_nulls(pages, ["main_text"]).select(
        sanitize_text("html").alias("html"), "main_text"
    )
    examples = materialize(
        map_partitions(known, _build_training_examples, EXAMPLES_SCHEMA)
    )
    return fit_from_examples(examples, prior, firmness, max_steps)


def fit_from_examples(
    examples: DataFrame, prior: BlockModel, firmness: float, max_steps: int = 50
) -> BlockModel:
    """Logistic regression on stored ``EXAMPLES``, by Newton steps summed over partitions."""
    start = np.array(prior.weights)
    weights = start
    step = np.zeros_like(start)
    lowest = np.inf
    for _ in range(max_steps):
        tried = weights - step
        sums = tree_reduce_partitions(
            examples, partial(_compute_newton_terms, weights=tried), add
        )
        loss = sums[-1, -1] + firmness * np.sum((tried - start) ** 2) / 2
        if loss > lowest:
            step /= 2
        else:
            curvature = sums[:-1, :-1] + firmness * np.eye(len(start))
            step = np.linalg.solve(
                curvature, sums[-1, :-1] + firmness * (tried - start)
            )
            weights, lowest = tried, loss
        if np.abs(step).max() < 1 / _CAPACITY_SCALE:
            break
    return replace(prior, weights=BlockFeatures(*weights.tolist()))


def build_smoothness_edges(
    blocks: list[Block], described: list[BlockFeatures], model: BlockModel
) -> Iterator[Edge]:
    """At most two edges for each block, so that long pages need no pairs of all their blocks."""

    def edge(one: int, other: int, cost: float) -> Edge:
        a, b = described[one], described[other]
        cost *= a.in_boilerplate == b.in_boilerplate
        cost *= 1 if a.in_densest_box == b.in_densest_box else model.contrast
        return one, other, round(_CAPACITY_SCALE * cost)

    for number, (block, following) in enumerate(pairwise(blocks)):
        beyond_siblings = max(_tree_distance(block.box, following.box) - 2, 0)
        yield edge(number, number + 1, model.adjacency / (1 + beyond_siblings))
    last_child: dict[Element | None, int] = {}
    for number, block in enumerate(blocks):
        if (parent := block.box.box) in last_child:
            yield edge(last_child[parent], number, model.kinship)
        last_child[parent] = number


def _label_page_blocks(
    markup: str, model: BlockModel
) -> list[tuple[str, str, float, bool]]:
    page = parse_page(markup)
    described = extract_block_features(page)
    log_odds = [sum(map(mul, model.weights, features)) for features in described]
    edges = build_smoothness_edges(page.blocks, described, model)
    verdicts = find_source_side(
        [round(_CAPACITY_SCALE * odds) for odds in log_odds], edges
    )
    return [
        (b.text, b.box.tag, *found)
        for b, *found in zip(page.blocks, log_odds, verdicts)
    ]


def _tree_distance(one: Element, other: Element) -> int:
    for steps in range(_MAX_DISTANCE):
        if one is other:
            return steps
        one, other = (one.box, other) if one.depth > other.depth else (one, other.box)
    return _MAX_DISTANCE


def _build_training_examples(batches: Batches) -> Iterator[Columns]:
    """A block is content if the known text goes on with it, after the content before it."""
    for rows in slice_batches(batches, "html"):
        features, labels = [], []
        for markup, main_text in zip(*rows.to_pydict().values()):
            page, wanted, position = (
                parse_page(markup),
                " ".join(main_text.split()) + " ",
                0,
            )
            features += [
                list(map(float, found)) for found in extract_block_features(page)
            ]
            for block in page.blocks:
                labels.append(wanted.startswith(f"{block.text} ", position))
                position += labels[-1] * (len(block.text) + 1)
        yield {"features": features, "is_content": labels}


def _compute_newton_terms(batches: Batches, weights: np.ndarray) -> np.ndarray:
    """The Hessian of the logistic loss, with its gradient and the loss itself as a last row."""
    sums = np.zeros((len(weights) + 1,) * 2)
    for batch in batches:
        features = batch["features"].flatten().to_numpy().reshape(-1, len(weights))
        labels = batch["is_content"].to_numpy(zero_copy_only=False)
        log_odds = features @ weights
        chance = (1 + np.tanh(log_odds / 2)) / 2
        sums[:-1, :-1] += features.T * (chance * (1 - chance)) @ features
        sums[-1, :-1] += (chance - labels) @ features
        sums[-1, -1] += np.sum(np.logaddexp(0, log_odds) - labels * log_odds)
    return sums
