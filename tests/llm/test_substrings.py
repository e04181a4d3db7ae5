"""Test the column-wise BWT index against a naive suffix sort, and substring deduplication against sliding-window counts."""

import hashlib
import re
from collections import Counter
from os.path import commonprefix
from random import Random

import pyarrow as pa
import pytest

from smeltery.llm import bwt, queries, substrings
from smeltery.llm.arrays import RaggedArray
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    read_sample_documents,
    with_conflicting_columns,
)
from tests.making import frame


def get_duplicate_passage_masks(texts, ngram_size):
    """Yield a mask per text marking the bytes in any sequence of `ngram_size` words that occurs more than once."""
    spans_by_text = []
    for text in texts:
        matches = list(re.finditer(rb"[^\x20\x09-\x0D]+", text))
        words, bounds = [match[0] for match in matches], enumerate(
            zip(matches, matches[ngram_size - 1 :])
        )
        spans_by_text.append(
            [
                (tuple(words[i : i + ngram_size]), first.start(), last.end())
                for i, (first, last) in bounds
            ]
        )
    ngram_counts = Counter(words for spans in spans_by_text for words, _, _ in spans)
    for text, spans in zip(texts, spans_by_text):
        mask = bytearray(len(text))
        for words, start, end in spans:
            if ngram_counts[words] > 1:
                mask[start:end] = b"\1" * (end - start)
        yield mask


def remove_duplicates_reference(texts, width, min_words=None):
    """Yield (byte count, removed byte count, removed span count, remaining bytes) for each text."""
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[start : start + width]
        for text in texts
        for start in range(len(text) - width + 1)
    )
    masks = (
        get_duplicate_passage_masks(texts, min_words)
        if min_words
        else (bytearray(len(text)) for text in texts)
    )
    for text, mask in zip(texts, masks):
        for start in range(len(text) - width + 1):
            if window_counts[text[start : start + width]] > 1:
                mask[start : start + width] = b"\1" * width
        remaining = bytes(byte for byte, removed in zip(text, mask) if not removed)
        yield len(text), sum(mask), len(re.findall(b"\1+", mask)), remaining


def assert_matches_reference(spark, texts, width, **options):
    cleaned_df = substrings.remove_repeats(
        documents(spark, texts), width, raw=True, **options
    )
    expected = [
        (doc_id, *result)
        for doc_id, result in enumerate(
            remove_duplicates_reference(texts, width, options.get("min_words"))
        )
    ]
    assert_same_rows(
        cleaned_df.select("doc_id", "n_bytes", "n_removed", "n_spans", "text"), expected
    )


@pytest.mark.parametrize("block_rows", [1, 5, 1000])
def test_index_matches_naive_suffix_sort(block_rows):
    rng = Random(block_rows)
    for _ in range(60):
        strings = [
            tuple(rng.choices(range(3), k=rng.randint(0, 9)))
            for _ in range(rng.randint(1, 6))
        ]
        index = bwt.build_index(
            RaggedArray.of_lists(pa.array(strings, pa.list_(pa.int32()))), 2, block_rows
        )
        longest_first = sorted(strings, key=len, reverse=True)
        rows = [
            (string[offset:], (-1, *string)[offset])
            for string in longest_first
            for offset in range(len(string) + 1)
        ]
        suffixes, symbols = zip(*sorted(rows, key=lambda row: row[0]))
        assert tuple(index.symbols) == symbols
        assert index.lcps.tolist() == [
            0,
            *(len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])),
        ]
        suffixes_by_start = [
            string[offset:] for string in strings for offset in range(len(string))
        ]
        long_suffixes = [suffix for suffix in suffixes if len(suffix) >= 2]
        assert (
            [suffixes_by_start[start] for start in index.starts]
            == [suffixes[row] for row in index.rows]
            == long_suffixes
        )


@pytest.mark.parametrize("width", [1, 11, 16])
def test_dense_overlapping_repeats(spark, uncoalesced, width):
    rng = Random(width)
    texts = [
        "".join(rng.choices("abé", [9, 4, 1], k=rng.randint(0, 70))) for _ in range(120)
    ]
    assert_matches_reference(spark, [*texts, *EDGE_CASE_TEXTS], width)


def test_handles_exact_duplicates_shared_passages_and_periodic_texts(
    spark, as_if_large, uncoalesced
):
    rng = Random(1)
    original = generate_text(rng, 400)
    passage = generate_text(rng, 200, "abc")
    long_text = generate_text(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *[original] * 3,
        *(apply_random_edits(rng, original, 4) for _ in range(5)),
        *(
            f"{generate_text(rng, 90)}{delimiter}{passage[:400]}{delimiter}{generate_text(rng, 9)}"
            for delimiter in "XY"
        ),
        *(f"{delimiter}{passage[500:899]}{delimiter}" for delimiter in "XY"),
        *(letter * count for letter, count in zip("wxyz", (399, 400, 401, 5000))),
        *("to and fro " * count for count in (37, 38, 300)),
        long_text + long_text[70_000:70_450],
        long_text[1000:1200],
        long_text[1200:1400],
    ]
    assert_matches_reference(spark, texts, 400)


def test_splitting_skewed_anchor_preserves_result(spark):
    rng = Random(2)
    boilerplate = "a stock phrase that is everywhere"
    texts = [
        boilerplate.join("".join(rng.choices("ab", k=9)) for _ in range(2))
        for _ in range(150)
    ]
    assert_matches_reference(spark, texts, 40, collection_segments=2)


def test_removes_duplicate_passages_regardless_of_byte_length(
    spark, as_if_large, uncoalesced
):
    rng = Random(4)
    words = ["".join(rng.choices("xyé", k=2)) for _ in range(300)]
    original = generate_text(rng, 400)
    passages = words[:49], words[50:100], words[100:175]
    texts = [
        *EDGE_CASE_TEXTS,
        *[original] * 2,
        *(apply_random_edits(rng, original, 7) for _ in range(4)),
        *(
            f"{generate_text(rng, 70)} {separator.join(passage)} {generate_text(rng, 9)}"
            for passage in passages
            for separator in (" ", "\r\n")
        ),
        *(f"{word} " * count for word, count in zip("pqrs", (49, 50, 51, 900))),
        *(
            " ".join(passage)
            for passage in (
                words[180:235] * 2,
                words[240:],
                words[240:270],
                words[270:],
            )
        ),
        "w" * 401,
    ]
    assert_matches_reference(spark, texts, 400, min_words=50)


def test_splitting_skewed_word_anchors_preserves_result(spark):
    rng = Random(5)
    texts = [
        " ".join(rng.choices(["a", "b", "cdé"], [5, 3, 2], k=rng.randint(0, 40)))
        for _ in range(120)
    ]
    assert_matches_reference(
        spark, [*texts, *texts[:5]], 24, min_words=10, collection_segments=2
    )


def test_handles_edge_case_rows(spark):
    duplicate_text = generate_text(Random(3), 30)
    rows = [
        (1, duplicate_text),
        (1, duplicate_text),
        (1, "same id"),
        (None, "no id, ééé 0123456789é"),
        (None, "0123456789è"),
        (2, None),
    ]
    cleaned_df = substrings.remove_repeats(
        with_conflicting_columns(frame(spark, rows, DOCUMENT_SCHEMA)), 10
    )
    expected = [
        (1, ""),
        (1, ""),
        (1, "same id"),
        (None, "no id, ééé "),
        (None, ""),
        (2, None),
    ]
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "rest"),
        [(*row, "extra") for row in expected],
    )
    assert substrings.remove_repeats(frame(spark, [], DOCUMENT_SCHEMA)).isEmpty()


def test_repeated_substrings_query_matches_reference(spark, sample_dir):
    rows = read_sample_documents(sample_dir)
    reference_results = zip(
        rows, remove_duplicates_reference([row["text"] for row in rows], 400)
    )
    expected = [
        (row["doc_id"], *metrics, hashlib.sha256(remaining).hexdigest())
        for row, (*metrics, remaining) in reference_results
    ]
    passage_bytes = map(
        sum,
        get_duplicate_passage_masks([(row["text"] or "").encode() for row in rows], 50),
    )
    expected = [
        (*row, count, row[2] + count > 0) for row, count in zip(expected, passage_bytes)
    ]
    assert_same_rows(queries.repeated_substrings(spark, sample_dir), expected)


def test_repeated_substrings_query_reports_passages_below_removal_threshold(
    spark, tmp_path
):
    rng = Random(6)
    passage = " ".join("".join(rng.choices("xyz", k=4)) for _ in range(51))
    texts = [
        *(f"{prefix} {passage} {generate_text(rng, 60)}" for prefix in "ab"),
        generate_text(rng, 200),
        None,
        "w" * 401,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.repeated_substrings(spark, str(tmp_path))
    expected = [
        (0, 0, 254, True),
        (1, 0, 254, True),
        (2, 0, 0, False),
        (3, 0, 0, False),
        (4, 401, 0, True),
    ]
    assert_same_rows(
        result_df.select("doc_id", "n_removed", "n_passage_bytes", "has_repeats"),
        expected,
    )
