"""Format conversations as training text with a loss mask, using only native Spark expressions.

    <s><|role|>user<|text|>Hello<|next|>Anyone there?</s><|role|>assistant<|text|>Yes</s>

Consecutive turns with the same role are merged into one message, separated by ``<|next|>``. A
control string inside a text or role is escaped with a backslash after its first character, as in
``<\\/s>``, even if it already has backslashes there. This prevents text from injecting a turn and
lets ``parse_turns`` recover every turn exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_repeat,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    flatten,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
    zip_with,
)

from stillroom.llm.corpus import sanitize_text
from stillroom.operators.columns import with_columns_no_pushdown
from stillroom.operators.keys import skew_safe_join
from stillroom.operators.numbering import with_preceding_totals
from stillroom.scratch import materialize

BEGIN = "<s>"
ROLE = "<|role|>"
TEXT = "<|text|>"
NEXT = "<|next|>"
END = "</s>"
# The chat template's markers, plus the instruction markers used by many tokenizers.
CONTROL_STRINGS = (BEGIN, ROLE, TEXT, NEXT, END, "[INST]", "[/INST]")

_CONTROL_START_PATTERN = r"([<\[])"
_CONTROL_LOOKAHEAD = (
    rf"(?=\\*(?:{'|'.join(re.escape(control[1:]) for control in CONTROL_STRINGS)}))"
)
_TURN_ORDER = ("turn", "role", "text")
_MESSAGES_TYPE = "array<struct<role: string, texts: array<string>>>"
_SPANS_TYPE = "array<struct<start: int, length: int>>"


def escape_control_strings(text: Column) -> Column:
    return regexp_replace(text, _CONTROL_START_PATTERN + _CONTROL_LOOKAHEAD, r"$1\\")


def unescape(text: Column) -> Column:
    return regexp_replace(
        text, _CONTROL_START_PATTERN + r"\\" + _CONTROL_LOOKAHEAD, "$1"
    )


def format_conversations(
    turns_df: DataFrame, loss_role: str = "assistant", turns_per_part: int = 256
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns ``conv_id``, ``part``, ``section``, ``is_whole``, ``formatted`` and ``loss_spans``. Each
    part covers ``turns_per_part`` turn numbers and is split into sections of that many turns if
    duplicate or null numbers make it larger. Nearly every conversation therefore fits in one row,
    and no task collects an unbounded one. Concatenating the rows in order gives the same text
    regardless of the split points. Each span holds the ``start`` (zero-based within the row) and
    ``length``, in code points, of a text from ``loss_role``.

    A null text or role is treated as empty, and a null ``conv_id`` as a regular conversation. Null
    turn numbers sort first, ties are broken by role and then text, and duplicate rows are kept as
    repeated turns. Empty input returns no rows.
    """
    bucketed_df = _assign_turn_buckets(turns_df, turns_per_part)
    sorted_turns = sort_array(collect_list(struct(*_TURN_ORDER)))
    parts_df = (
        bucketed_df.groupBy("place")
        .agg(sorted_turns.alias("turns"))
        .join(_get_bucket_boundaries(bucketed_df), "place")
    )
    pieces = _pieces(_merge_turns(col("turns")), col("role_before"))
    rendered = transform(
        "pieces", lambda piece: concat(piece["markers"], piece["text"])
    )
    end_marker = when(col("is_last"), END).otherwise("")
    return with_columns_no_pushdown(parts_df, {"pieces": pieces}).select(
        "place.*",
        (col("role_before").isNull() & col("is_last")).alias("is_whole"),
        concat(array_join(rendered, ""), end_marker).alias("formatted"),
        _compute_loss_spans(col("pieces"), loss_role).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a complete formatted conversation into the ``role`` and ``text`` of each turn."""

    def parse_message(message: Column) -> Column:
        body = substring_index(substring_index(message, TEXT, -1), END, 1)
        texts = transform(split(body, re.escape(NEXT)), unescape)
        role = unescape(substring_index(message, TEXT, 1))
        roles = array_repeat(role, regexp_count(message, lit(re.escape(NEXT))) + 1)
        return zip_with(
            roles, texts, lambda r, t: struct(r.alias("role"), t.alias("text"))
        )

    messages = F.filter(split(formatted, re.escape(ROLE)), lambda _, idx: idx > 0)
    return flatten(transform(messages, parse_message))


def extract_loss_text(formatted: Column, spans: Column) -> Column:
    """Return all text in the loss spans, unescaped and concatenated without a separator."""
    texts = transform(
        spans, lambda span: substring(formatted, span["start"] + 1, span["length"])
    )
    return array_join(transform(texts, unescape), "")


def compute_conversation_digests(parts_df: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests per conversation from ``format_conversations`` output.

    ``turns_sha256`` covers role, newline, text, newline for each turn, and ``loss_sha256`` covers
    the result of ``extract_loss_text``. A digest cannot be computed per part, so multi-part
    conversations are collected into one row. The rest are not shuffled again.
    """
    formatted = col("formatted")
    text_columns = ("formatted", "loss")
    with_loss_df = parts_df.withColumn(
        "loss", extract_loss_text(formatted, col("loss_spans"))
    )
    sorted_parts = sort_array(collect_list(struct("part", "section", *text_columns)))
    multipart_groups = with_loss_df.filter(~col("is_whole")).groupBy("conv_id")
    merged_df = multipart_groups.agg(
        *(array_join(sorted_parts[name], "").alias(name) for name in text_columns)
    )
    conversations_df = (
        with_loss_df.filter("is_whole").select(merged_df.columns).union(merged_df)
    )
    lines = transform("turns", lambda t: concat_ws("\n", t["role"], t["text"], lit("")))
    return with_columns_no_pushdown(
        conversations_df, {"turns": parse_turns(formatted)}
    ).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        F.length(formatted).cast("long").alias("formatted_chars"),
    )


def _assign_turn_buckets(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Assign each turn a bucket key, ``place``, with at most ``max_turns`` turns per bucket."""
    part = floor(col("turn") / max_turns)
    section = lit(0).cast("long")
    bucketed_df = turns_df.select(
        struct("conv_id", part.alias("part"), section.alias("section")).alias("place"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    oversized_df = materialize(
        bucketed_df.groupBy("place")
        .count()
        .filter(col("count") > max_turns)
        .drop("count")
    )
    if oversized_df.isEmpty():
        return bucketed_df
    sections_df = _split_into_sections(
        skew_safe_join(bucketed_df, oversized_df, ["place"], "left_semi"), max_turns
    )
    return skew_safe_join(
        bucketed_df, oversized_df, ["place"], "left_anti"
    ).unionByName(sections_df)


def _split_into_sections(df: DataFrame, max_turns: int) -> DataFrame:
    """Split each part every ``max_turns`` turns, shuffling duplicate turns as one counted row."""
    counts_df = df.groupBy(df.columns).count()
    numbered_df = with_preceding_totals(
        counts_df, ["place"], _TURN_ORDER, {"start": col("count")}
    )
    start = col("start")
    end = col("start") + col("count")
    section = col("section")
    section_ids = sequence(floor(start / max_turns), floor((end - 1) / max_turns))
    n_copies = least(end, (section + 1) * max_turns) - greatest(
        start, section * max_turns
    )
    return (
        numbered_df.withColumn("section", explode(section_ids))
        .withColumn("place", col("place").withField("section", section))
        .repartition("place")
        .withColumn("copy", explode(sequence(lit(1), n_copies)))
        .select(df.columns)
    )


def _get_bucket_boundaries(df: DataFrame) -> DataFrame:
    """Return each bucket's preceding role and whether it is the last, without reading any text."""
    last_roles_df = df.groupBy("place").agg(
        F.max(struct("turn", "role"))["role"].alias("role")
    )
    window = Window.partitionBy("place.conv_id").orderBy("place.part", "place.section")
    return last_roles_df.select(
        "place",
        lag("role").over(window).alias("role_before"),
        lead("role").over(window).isNull().alias("is_last"),
    )


def _merge_turns(turns: Column) -> Column:
    def add_turn(messages: Column, turn: Column) -> Column:
        last = try_element_at(messages, lit(-1))
        text = array(turn["text"])
        extended = last.withField("texts", concat(last["texts"], text))
        new = struct(turn["role"].alias("role"), text.alias("texts"))
        merged = array_append(F.slice(messages, 1, size(messages) - 1), extended)
        return when(last["role"] == turn["role"], merged).otherwise(
            array_append(messages, new)
        )

    return aggregate(turns, array().cast(_MESSAGES_TYPE), add_turn)


def _pieces(messages: Column, previous_role: Column) -> Column:
    """Return each turn's ``role``, escaped ``text`` and the ``markers`` that precede the text."""

    def render_message(message: Column, idx: Column) -> Column:
        role, is_first = message["role"], idx == 0
        header = concat(lit(ROLE), escape_control_strings(role), lit(TEXT))
        prefix = (
            when(is_first & previous_role.isNull(), concat(lit(BEGIN), header))
            .when(is_first & (previous_role == role), NEXT)
            .otherwise(concat(lit(END), header))
        )
        return transform(
            message["texts"],
            lambda text, position: struct(
                role.alias("role"),
                when(position == 0, prefix).otherwise(NEXT).alias("markers"),
                escape_control_strings(text).alias("text"),
            ),
        )

    return flatten(transform(messages, render_message))


def _compute_loss_spans(pieces: Column, loss_role: str) -> Column:
    def add_piece(acc: Column, piece: Column) -> Column:
        start = acc["end"] + F.length(piece["markers"])
        length = F.length(piece["text"])
        span = struct(start.alias("start"), length.alias("length"))
        appended = array_append(acc["spans"], span)
        spans = when(piece["role"] == loss_role, appended).otherwise(acc["spans"])
        return struct((start + length).alias("end"), spans.alias("spans"))

    initial = struct(lit(0).alias("end"), array().cast(_SPANS_TYPE).alias("spans"))
    return aggregate(pieces, initial, add_piece, lambda acc: acc["spans"])
