"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import re
from collections.abc import Hashable, Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.making import frame

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "\0",
    "é" * 3,
    "a b　c\x1cd\x85e",
    "😀 漢字\r\n\tİ",
    "12 34 #$%",
]

# Names that collide with the operators' output and intermediate columns.
_CONFLICTING_COLUMNS = [
    "kept",
    "SCORE",
    "n_tokens",
    "n_bytes",
    "size",
    "node",
    "doc_key",
    "start",
    "row",
    "rest",
    "odd.`name",
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a multi-partition DataFrame of documents, using each text's index as its ID."""
    return frame(
        spark, [(i, text, "en", "web") for i, text in enumerate(texts)], DOCUMENT_SCHEMA
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in _CONFLICTING_COLUMNS)
    )


def read_sample_documents(tables_dir: str) -> list[dict]:
    return pq.read_table(Path(tables_dir, "documents.parquet")).to_pylist()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    rng: Random, num_words: int, alphabet: str = "abcdefghijklmnopé"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(num_words)
    )


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def shingles_of(text: str | None, width: int = 5) -> set[tuple]:
    words = [word.encode().lower() for word in split_on_whitespace(text)]
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def is_near_duplicate(left: set, right: set) -> bool:
    return bool(left) and 100 * len(left & right) >= 75 * len(left | right)


def label_connected_components(
    nodes: Sequence[Hashable], edges: Iterable[tuple]
) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
