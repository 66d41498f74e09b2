"""Small test corpora. All texts, including the malformed ones, are synthetic."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from stillroom.llm.corpus import SCHEMAS
from stillroom.llm.tokenization import resolve_tokenizer_path
from tests.builders import arrow_table, table

COMMON_WORDS = ("the", "of", "and", "to", "a", "in", "is", "that")
SYLLABLES = (
    "ba",
    "ren",
    "to",
    "lis",
    "mu",
    "dor",
    "é",
    "qua",
    "ne",
    "sti",
    "vol",
    "ik",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "two words",
    "  It's 12,345.6  o'clock ,\n\n  isn't it?\t\n",
    "no\N{NO-BREAK SPACE} \n break\N{EM SPACE}  here\x85 \x1c \N{IDEOGRAPHIC SPACE} ",
    "a<|endoftext|> b  <|endoftext|>\n<|startoftext|>.c",
    "İSTANBUL ΟΔΟΣ Straße e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}. 漢字, 🍓🍓 \x00",
    "new\U0001e4d0letters 1\U0001e4f1 un\U000e0fffassigned",
)


def prose(seed: int, n_words: int, common: Sequence[str] = COMMON_WORDS) -> str:
    """Generate sentences where about a third of the words are common and the rest nearly unique."""
    rng, sentences = Random(seed), []
    words = [
        (
            rng.choice(common)
            if rng.random() < 0.35
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        for _ in range(n_words)
    ]
    for start in range(0, n_words, 12):
        sentences += [
            " ".join(words[start : start + 12]).capitalize(),
            rng.choice([". ", ".\n"]),
        ]
    return "".join(sentences).strip()


def apply_random_edits(
    text: str, n_edits: int, rng: Random, alphabet: str = "xyz"
) -> str:
    """Apply ``n_edits`` random character insertions, deletions or substitutions to the text."""
    characters = list(text)
    for _ in range(n_edits):
        index = rng.randrange(len(characters))
        new_char = rng.choice(alphabet)
        characters[index : index + 1] = rng.choice(
            [[], [new_char], [new_char, characters[index]]]
        )
    return "".join(characters)


def documents(
    spark: SparkSession, texts: Sequence[str | None], lang: str | None = "en"
) -> DataFrame:
    rows = [{"doc_id": n, "text": text, "lang": lang} for n, text in enumerate(texts)]
    return table(spark, rows, SCHEMAS["documents"]).coalesce(2)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that an operator must pass through or overwrite."""
    return df.withColumns(dict.fromkeys(names, lit("own")))


def write_corpus(folder: Path, **tables: Sequence[dict | tuple]) -> str:
    """Write all corpus tables to ``folder`` and return its path. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def reference_token_ids(
    tokenizer_name: str, texts: Sequence[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
