"""Features for classifying the blocks of a web page as article content or boilerplate."""

from __future__ import annotations

import math
import re
from collections import Counter
from enum import IntEnum, auto
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

from stillroom.llm.html_blocks import HEADING_TAGS, Block, Element, Page

# Tags and ARIA roles that identify an element as article content or boilerplate.
_ARTICLE_ROLES = frozenset({"article", "articlebody"})
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog aside banner complementary contentinfo dialog footer form menu menubar nav "
    "navigation search toolbar".split()
)
# Keywords in classes and ids that suggest article content or boilerplate.
_ARTICLE_WORDS = re.compile(r"article|body|content|entry|main|post|prose|story|text")
_BOILERPLATE_WORDS = re.compile(
    r"ads?|ad(?:box|slot|unit|sense|vert)\w*|alert|aside|banners?|breadcrumbs?|byline|colophon"
    r"|comment(?!ary)\w*|consent|cookie\w*|copyright|crumbs|disclaimer|discussion|disqus"
    r"|foot(?:er)?|gdpr|legal|login|masthead|\w*menu|meta|modal|\w*nav|nav(?:bar|i|igation)"
    r"|newsletter|notices?|notification|overlay|pager|pagination|popular|popup|promo\w*|rail"
    r"|recommend\w*|related\w*|repl(?:y|ies)|respon(?:d|ses)|search|shar(?:e|ing)|side(?:bar)?"
    r"|signup|skip|social|sponsor\w*|subscri\w+|tags|teasers?|toolbar|topbar|trending|widgets?"
)
_HEADER_WORDS = frozenset({"head", "header", "hdr"})
# Classes such as has-sidebar or tag-social describe the page or its topic, not the element.
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S*"
)
# Allow a short numeric suffix, as in nav2. More digits indicate a meaningless generated name.
_NAME = re.compile(r"(?<![^\W_])([a-zA-Z]+)\d{0,2}(?![^\W_])")
_CAMEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

_BOILERPLATE_PHRASE = re.compile(
    r"©|all rights reserved|uses? cookies|privacy policy|terms of (?:use|service)|our newsletter"
    r"|^(?:advertisement|sponsored|share this|share on|read more|posted by|sign in|sign up)\b"
)
_CLOSING_HEADING = re.compile(
    r"(?:\d+ |readers?'? |user )?(?:comments?|responses|replies)(?: ?\(\d+\))?:?"
    r"|(?:\d+ )?(?:kommentare|commentaires|comentarios)|leave a (?:comment|reply)"
    r"|related(?: articles| posts| stories)?:?|you (?:may|might) also like"
)
_PARAGRAPH_TAGS = frozenset({"p", "pre", "blockquote"})
# Tags for text content, and tags for generic grouping of blocks.
_TEXT_TAGS = _PARAGRAPH_TAGS | HEADING_TAGS | {"ul", "ol", "dl"}
_GROUPING_TAGS = frozenset({"div", "article"})
_SENTENCE_ENDS = tuple('.!?…。！？"”»')
# Boilerplate phrases only count in short blocks. In a long block they are more likely the topic.
_MAX_NOTICE_CHARS = 300
# Score multiplier for the container that holds the first paragraph after the headline.
_LEAD_FACTOR = 6


class BlockFeatures(NamedTuple):
    """The feature values for one block, or the weight of each feature."""

    constant: float
    # Log of the text length, 0 at 40 characters.
    length: float
    link_share: float
    ends_sentence: float
    is_paragraph: float
    is_headline: float
    has_stock_phrase: float
    # Whether the block is in the container with the most prose, and in a nested group within it.
    in_densest_box: float
    in_inset: float
    # Location according to the page's markup. The article is the one around the densest container.
    in_article: float
    beside_article: float
    in_named_content: float
    in_boilerplate: float


class _SemanticHint(IntEnum):
    """An element's role according to its markup. When nested, later members take precedence."""

    PLAIN = auto()
    NAMED_CONTENT = auto()
    MAIN = auto()
    ARTICLE = auto()
    HEADER = auto()
    BOILERPLATE = auto()


class _ElementContext(NamedTuple):
    """An element's effective hint and its nearest enclosing article or main landmark."""

    mark: _SemanticHint = _SemanticHint.PLAIN
    landmark: Element | None = None


_HINT_WEIGHTS = {
    _SemanticHint.NAMED_CONTENT: 1.5,
    _SemanticHint.MAIN: 3,
    _SemanticHint.ARTICLE: 4,
    _SemanticHint.BOILERPLATE: 0,
}


def extract_block_features(page: Page) -> list[BlockFeatures]:
    contexts = _resolve_element_contexts(page)
    hints = _get_block_hints(page, contexts)
    prose_scores = [
        len(block.text) * (1 - block.link_share) * _HINT_WEIGHTS.get(hint, 1)
        for block, hint in zip(page.blocks, hints)
    ]
    headline_idx = _find_headline(page, hints, prose_scores)
    if headline_idx is not None and (
        landmark := contexts[page.blocks[headline_idx].element].landmark
    ):
        prose_scores = [
            score * (landmark.first <= idx < landmark.end)
            for idx, score in enumerate(prose_scores)
        ]
    containers = _find_containers(page, headline_idx)
    densest_containers = _find_densest_containers(
        page, prose_scores, containers, headline_idx
    )
    densest_indices = {
        idx for box in densest_containers for idx in range(box.first, box.end)
    }
    article_landmarks = {contexts[box].landmark for box in densest_containers} - {None}

    def build_features(idx: int, block: Block) -> BlockFeatures:
        hint, container = hints[idx], containers[idx]
        in_article_landmark = contexts[block.element].landmark in article_landmarks
        is_nested = (
            idx in densest_indices and container.depth > densest_containers[0].depth
        )
        return BlockFeatures(
            constant=1,
            length=min(max(math.log(len(block.text) / 40), -1.5), 2.5),
            link_share=block.link_share,
            ends_sentence=block.text.endswith(_SENTENCE_ENDS),
            is_paragraph=block.box.tag in _PARAGRAPH_TAGS,
            is_headline=idx == headline_idx,
            has_stock_phrase=_is_notice(block),
            in_densest_box=idx in densest_indices,
            in_inset=is_nested and container.tag in _GROUPING_TAGS,
            in_article=in_article_landmark and hint is _SemanticHint.ARTICLE,
            beside_article=bool(article_landmarks) and not in_article_landmark,
            in_named_content=hint in (_SemanticHint.NAMED_CONTENT, _SemanticHint.MAIN),
            in_boilerplate=hint is _SemanticHint.BOILERPLATE,
        )

    return [build_features(idx, block) for idx, block in enumerate(page.blocks)]


def _resolve_element_contexts(page: Page) -> dict[Element | None, _ElementContext]:
    char_offsets = [0, *accumulate(len(block.text) for block in page.blocks)]
    h1_counts = [0, *accumulate(block.box.tag == "h1" for block in page.blocks)]

    def is_page_wrapper(element: Element) -> bool:
        """Detect page wrappers, which some sites mark up as a form or name after a sidebar."""
        has_h1 = h1_counts[element.end] > h1_counts[element.first]
        min_share = 0.5 if has_h1 else 0.9 if element.tag == "form" else 1
        return char_offsets[element.end] - char_offsets[element.first] > max(
            min_share * char_offsets[-1], _MAX_NOTICE_CHARS
        )

    contexts = {None: _ElementContext()}
    for element in page.elements:
        parent_context = contexts[element.parent]
        get_attr = element.attributes.get
        role = get_attr("role") or get_attr("itemprop", "")
        hint = _classify_element(
            element.tag, role, get_attr("class", ""), get_attr("id", "")
        )
        if hint is _SemanticHint.HEADER:
            hint = (
                _SemanticHint.BOILERPLATE
                if parent_context.mark is _SemanticHint.PLAIN
                else _SemanticHint.PLAIN
            )
        if (
            hint is _SemanticHint.PLAIN
            or hint is _SemanticHint.BOILERPLATE
            and is_page_wrapper(element)
        ):
            contexts[element] = parent_context
        else:
            landmark = (
                element
                if hint in (_SemanticHint.MAIN, _SemanticHint.ARTICLE)
                else parent_context.landmark
            )
            contexts[element] = _ElementContext(
                max(hint, parent_context.mark), landmark
            )
    return contexts


@lru_cache(maxsize=4096)
def _classify_element(tag: str, role: str, classes: str, name: str) -> _SemanticHint:
    roles = {tag, role.lower()}
    names = _DESCRIPTIVE_CLASS.sub("", f"{classes} {name} {tag if '-' in tag else ''}")
    words = {
        word.lower() for word in _CAMEL_WORD.findall(" ".join(_NAME.findall(names)))
    }
    if roles & _BOILERPLATE_ROLES or any(map(_BOILERPLATE_WORDS.fullmatch, words)):
        return _SemanticHint.BOILERPLATE
    if tag == "header" or words & _HEADER_WORDS:
        return _SemanticHint.HEADER
    if roles & _ARTICLE_ROLES:
        return _SemanticHint.ARTICLE
    if "main" in roles:
        return _SemanticHint.MAIN
    return (
        _SemanticHint.NAMED_CONTENT
        if any(map(_ARTICLE_WORDS.fullmatch, words))
        else _SemanticHint.PLAIN
    )


def _get_block_hints(
    page: Page, contexts: dict[Element | None, _ElementContext]
) -> list[_SemanticHint]:
    """Return block hints. A heading like "3 Comments" makes the rest of its parent boilerplate."""
    hints, boilerplate_end = [], 0
    for idx, block in enumerate(page.blocks):
        is_subheading = block.box.tag in HEADING_TAGS and block.box.tag != "h1"
        if is_subheading and _CLOSING_HEADING.fullmatch(block.text.lower()):
            boilerplate_end = max(boilerplate_end, block.box.box.end)
        hints.append(
            _SemanticHint.BOILERPLATE
            if idx < boilerplate_end
            else contexts[block.element].mark
        )
    return hints


def _find_headline(
    page: Page, hints: list[_SemanticHint], prose_scores: list[float]
) -> int | None:
    """Return the headline's block index, ranking by title overlap and then by following prose."""
    title = page.title[:_MAX_NOTICE_CHARS]
    candidates = []
    for idx, (block, hint) in enumerate(zip(page.blocks, hints)):
        if block.box.tag in HEADING_TAGS and hint is not _SemanticHint.BOILERPLATE:
            shorter, longer = sorted([title, block.text], key=len)
            overlap = (
                len(shorter)
                if shorter in longer and 4 * len(shorter) > len(title)
                else 0
            )
            if overlap or block.box.tag == "h1":
                candidates.append((overlap, sum(prose_scores[idx + 1 : idx + 4]), -idx))
    return -max(candidates)[-1] if candidates else None


def _find_containers(page: Page, headline_idx: int | None) -> list[Element]:
    """Return the container element that each block's text belongs to.

    A single-block wrapper is treated as a paragraph if it has a sibling with the same tag and
    class, or shares a container other than the page root with the headline.
    """
    sibling_counts = Counter(map(_sibling_key, page.elements))
    container_by_element = {}
    for element in page.elements:
        parent = element.box
        use_parent = element.tag in _TEXT_TAGS
        if (
            parent
            and element.end - element.first < 2
            and element.tag not in ("td", "article")
        ):
            has_headline = (
                headline_idx is not None and parent.first <= headline_idx < parent.end
            )
            use_parent = (
                use_parent
                or has_headline
                and parent.box
                or sibling_counts[_sibling_key(element)] > 1
            )
        container_by_element[element] = (
            container_by_element[parent] if use_parent else element
        )
    return [container_by_element[block.box] for block in page.blocks]


def _find_densest_containers(
    page: Page,
    prose_scores: list[float],
    containers: list[Element],
    headline_idx: int | None,
) -> list[Element]:
    """Return the container with the most prose (direct or one level down) and matching siblings.

    An article keeps its paragraphs in one container or in siblings of the same class, whereas each
    comment or teaser has its own. A container that starts with the headline and holds the first
    paragraph is included regardless of its length.
    """
    scores: Counter[Element] = Counter()
    lead = None
    for idx, (block, score, container) in enumerate(
        zip(page.blocks, prose_scores, containers)
    ):
        if not score:
            continue
        scores[container] += score
        if container.box and container.tag not in ("article", "main"):
            scores[container.box] += score if container.tag == "section" else score / 2
        is_paragraph = block.box.tag in _PARAGRAPH_TAGS or block.text.endswith(
            _SENTENCE_ENDS
        )
        if (
            not lead
            and is_paragraph
            and headline_idx is not None
            and idx > headline_idx
        ):
            lead = container
    if not scores:
        return []
    best = max(
        scores, key=lambda box: (scores[box] * _LEAD_FACTOR ** (box is lead), box.depth)
    )
    include_siblings = best.tag == "section" or best.attributes.get("class")
    selected = (
        [box for box in page.elements if _sibling_key(box) == _sibling_key(best)]
        if include_siblings
        else [best]
    )
    return [*selected, lead] if lead and lead.first == headline_idx else selected


def _sibling_key(element: Element) -> tuple[Element | None, str, str | None]:
    return element.parent, element.tag, element.attributes.get("class")


def _is_notice(block: Block) -> bool:
    return len(block.text) < _MAX_NOTICE_CHARS and bool(
        _BOILERPLATE_PHRASE.search(block.text.lower())
    )
