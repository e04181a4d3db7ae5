"""Tests that per-word encoding produces the same token IDs as tokenizing the full text."""

import json
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from smeltery.llm import queries
from smeltery.llm.arrays import RaggedArray
from smeltery.llm.encoders import WordEncoder
from smeltery.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS

FRAGMENTS = [
    *map(chr, range(1, 0x600)),
    *"     .,'" * 60,
    *["the", "'s", "Σ", "<|endoftext|>", "</w>", "ab"] * 30,
]


def with_a_lettered_token(tokenizer):
    tokenizer["added_tokens"].append(
        {**tokenizer["added_tokens"][0], "id": 49408, "content": "thethe"}
    )


def without_normalizer(tokenizer):
    tokenizer["normalizer"] = None


@pytest.mark.parametrize(
    ("memory_bytes", "change"),
    [
        (2**25, None),
        (2**15, None),
        (2**20, with_a_lettered_token),
        (2**20, without_normalizer),
    ],
    ids=["ample memory", "crowded memory", "lettered token", "no normalizer"],
)
def test_word_encoder_matches_reference_tokenizer(memory_bytes, change):
    tokenizer = json.loads(
        Path(resolve_tokenizer_path(queries.WORD_TOKENIZER)).read_text()
    )
    if change:
        change(tokenizer)
    tokenizer_json = json.dumps(tokenizer)
    rng = Random(1)
    reference = Tokenizer.from_str(tokenizer_json)
    encoder = WordEncoder(tokenizer_json, memory_bytes)
    batches = [
        ["".join(rng.choices(FRAGMENTS, k=20)) for _ in range(50)] for _ in range(40)
    ]
    for texts in [[None], ["plain"], ["1"], list(EDGE_CASE_TEXTS), *batches] * 2:
        expected = [
            reference.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids.tolist()
            for ids in encoder.encode(
                RaggedArray.of_bytes(pa.array(texts, pa.string()))
            )
        ] == expected
