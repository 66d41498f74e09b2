"""Convert formatted conversations into prompt-answer examples for ``packing``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    inline,
    lit,
    octet_length,
    struct,
    substring,
    to_json,
    transform,
)

from stillroom.llm.tokenization import ID_TYPE, encode_documents


def encode_exchanges(formatted_df: DataFrame, tokenizer: str, eos_id: int) -> DataFrame:
    """Encode one example per loss span in the output of ``chat.format_conversations``.

    ``ids`` contains the prompt (all text since the previous span, ``prompt_tokens`` long), then the
    span's tokens, then ``eos_id``. The prompt and answer are tokenized separately so that no token
    crosses the loss mask boundary. ``doc_id`` lists the conversation, part, section and span index.
    Turns with no subsequent answer carry no training signal and are dropped. Empty input returns
    no rows.
    """

    def build_exchange(span: Column, index: Column) -> Column:
        prev_span = get("loss_spans", index - 1)
        start = coalesce(prev_span["start"] + prev_span["length"], lit(0))
        return struct(
            to_json(array("conv_id", "part", "section", index)).alias("doc_id"),
            substring("formatted", start + 1, span["start"] - start).alias("text"),
            substring("formatted", span["start"] + 1, span["length"]).alias("answer"),
        )

    exchanges_df = formatted_df.select(inline(transform("loss_spans", build_exchange)))
    prompts_df = encode_documents(
        exchanges_df, tokenizer, eos_id, keep=["doc_id", "answer"]
    )
    ids_without_eos = substring("ids", 1, octet_length("ids") - ID_TYPE.itemsize)
    answers_df = prompts_df.select(
        "doc_id", ids_without_eos.alias("prompt"), col("answer").alias("text")
    )
    return encode_documents(
        answers_df, tokenizer, eos_id, keep=["doc_id", "prompt"]
    ).select(
        "doc_id",
        concat("prompt", "ids").alias("ids"),
        (octet_length("prompt") / ID_TYPE.itemsize).cast("long").alias("prompt_tokens"),
    )
