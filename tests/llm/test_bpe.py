"""Tests for byte-level BPE, using the `tokenizers` library as the reference implementation."""

import hashlib
import struct
import sys
from pathlib import Path
from random import Random
from string import ascii_lowercase

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from smeltery.llm import bpe, queries
from smeltery.llm.arrays import RaggedArray
from smeltery.llm.vocabularies import resolve_tokenizer_path
from tests.comparing import assert_same_rows, physical_plan
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    read_sample_documents,
    with_conflicting_columns,
)
from tests.making import frame

FRAGMENTS = [
    *"a l s e v ' . ! 1 é 漢 😀 aa ll 23 's 're the <| <|endoftext|>".split(),
    *" \n\t\0\x1c\x85\xa0　",
    "  ",
]


@pytest.fixture(scope="module")
def vocabulary():
    return resolve_tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_file(vocabulary)


def assert_matches_reference_tokenizer(reference, vocabulary, texts):
    codec = bpe.ByteBpe(*bpe.parse_tokenizer(Path(vocabulary).read_text()))
    ids = codec.encode(RaggedArray.of_bytes(pa.array(texts)))
    for text, actual, expected in zip(
        texts, ids, reference.encode_batch(texts, add_special_tokens=False), strict=True
    ):
        assert actual.tolist() == expected.ids, text[:50]
    assert codec.decode(ids).to_pylist() == texts


def test_word_boundaries_contractions_and_special_tokens(library, vocabulary):
    rng = Random(1)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 9))) for _ in range(20_000)
    ]
    assert_matches_reference_tokenizer(
        library, vocabulary, [*texts, "<|endof", "text|>", "it'", "s"]
    )


def test_characters_from_all_unicode_planes(library, vocabulary):
    code_points = [
        cp
        for cp in [*range(0x3000), *range(0x3000, sys.maxunicode, 23)]
        if not 0xD800 <= cp < 0xE000
    ]
    assert_matches_reference_tokenizer(
        library, vocabulary, [f"a{chr(cp)}'s 1{chr(cp)}  x" for cp in code_points]
    )


def test_very_long_words_and_texts(library, vocabulary):
    rng = Random(2)
    long_words = [
        "".join(rng.choices(alphabet, k=300_000))
        for alphabet in (ascii_lowercase, "ACGT", "漢字文書")
    ]
    assert_matches_reference_tokenizer(
        library, vocabulary, ["a" * 30_001, " " * 5000, *long_words]
    )


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip_without_shuffle(spark, library, vocabulary, packed):
    rows = [
        (None, text, None, None)
        for text in [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            generate_text(Random(3), 50_000),
        ]
    ]
    encoded_df = bpe.encode(
        with_conflicting_columns(frame(spark, rows, DOCUMENT_SCHEMA)),
        vocabulary,
        packed,
    )
    decoded_df = bpe.decode(encoded_df, vocabulary)
    expected = [
        (len(library.encode(text or "").ids), text or "", "extra")
        for _, text, _, _ in rows
    ]
    assert_same_rows(decoded_df.select("n_tokens", "text", "kept"), expected)
    assert "Exchange" not in physical_plan(decoded_df)
    assert bpe.decode(
        bpe.encode(frame(spark, [], DOCUMENT_SCHEMA), vocabulary, packed), vocabulary
    ).isEmpty()


def test_decodes_arbitrary_token_ids(spark, library, vocabulary):
    rng = Random(4)
    sequences = [rng.choices([*range(300), 50256, 70000], k=12) for _ in range(200)]
    df = frame(
        spark,
        [(ids,) for ids in [*sequences, None, [None, -1, 64]]],
        "token_ids array<int>",
    )
    expected = [*library.decode_batch(sequences, skip_special_tokens=False), "", "a"]
    assert_same_rows(
        bpe.decode(df, f"file://{vocabulary}").select("text"), zip(expected)
    )


def test_invalid_utf8_becomes_replacement_character(spark, vocabulary):
    invalid_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert (
        bpe.decode(bpe.encode(invalid_df, vocabulary), vocabulary).first().text == "a�b"
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(
            frame(spark, [], DOCUMENT_SCHEMA),
            resolve_tokenizer_path(queries.WORD_TOKENIZER),
        )


def test_round_trip_query_matches_reference(spark, library, sample_dir):
    expected = []
    for row in read_sample_documents(sample_dir):
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_same_rows(queries.bpe_round_trip(spark, sample_dir), expected)
