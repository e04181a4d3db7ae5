"""Test near-duplicate document and paragraph detection against brute-force pairwise comparison."""

from functools import partial
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from smeltery.llm import minhash, paragraphs, queries, sql
from smeltery.llm.arrays import RaggedArray
from smeltery.llm.similarity import Banding, SimilarityConfig
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    is_near_duplicate,
    documents,
    apply_random_edits,
    label_connected_components,
    generate_text,
    read_sample_documents,
    shingles_of,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.making import frame


def brute_force_duplicate_classes(texts):
    shingle_sets = dict(enumerate(map(shingles_of, texts)))
    return label_connected_components(
        list(shingle_sets),
        [
            pair
            for pair in combinations(shingle_sets, 2)
            if is_near_duplicate(*map(shingle_sets.get, pair))
        ],
    )


def assert_matches_brute_force(spark, texts, **options):
    expected = [
        (doc_id, len(shingles_of(texts[doc_id])), min_id, min_id == doc_id)
        for doc_id, min_id in brute_force_duplicate_classes(texts).items()
    ]
    assert_same_rows(
        minhash.near_duplicate_classes(documents(spark, texts), **options), expected
    )


def test_signatures_use_two_permutations():
    hasher = minhash.CirculantMinHash(coordinates=16, seed=0, ring=64)
    [signature] = hasher.signatures(
        RaggedArray(np.array([3, 40, 1000], np.uint64), np.array([0, 3]))
    )
    positions = hasher.scatter[[3, 40, 1000 % 64]]
    assert sorted(hasher.scatter) == sorted(hasher.ranks) == list(range(64))
    assert signature.tolist() == [
        np.roll(hasher.ranks, -shift)[positions].min() for shift in range(16)
    ]


def test_signatures_estimate_jaccard_similarity():
    rng = Random(1)
    original = generate_text(rng, 5000)
    texts = [
        original,
        *(apply_random_edits(rng, original, edits) for edits in (50, 150, 600)),
    ]
    shingle_sets = SimilarityConfig().shingles(RaggedArray.of_bytes(pa.array(texts)))
    signatures = minhash.CirculantMinHash(2048, seed=0).signatures(shingle_sets)
    for text, signature in zip(texts, signatures):
        left = shingles_of(original)
        right = shingles_of(text)
        assert (signature == signatures[0]).mean() == pytest.approx(
            len(left & right) / len(left | right), abs=0.04
        )


def test_banding_is_tuned_to_target_recall():
    banding = Banding.tuned(0.75, 0.995, 64)
    assert (
        Banding(banding.bands - 1, banding.rows).recall(0.75)
        < 0.995
        <= banding.recall(0.75)
    )
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.tuned(0.75, 0.999, 2)


def test_handles_transitive_matches_threshold_boundaries_and_short_texts(spark):
    rng = Random(2)
    words = generate_text(rng, 600).split()
    long_text = generate_text(rng, 25_000)
    chain = [" ".join(words[start : start + 100]) for start in range(0, 300, 12)]
    boundary_texts = [
        " ".join(words[start:end])
        for start, end in ((450, 494), (450, 484), (520, 564), (520, 553))
    ]
    short_texts = ["One two", "one\n TWO ", "one two three", "É", "é"]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *chain,
        *boundary_texts,
        *short_texts,
        long_text,
        apply_random_edits(rng, long_text, 300),
    ]
    assert_matches_brute_force(spark, rng.sample(texts, len(texts)))


def test_splitting_large_groups_preserves_all_matches(spark, as_if_large, uncoalesced):
    rng = Random(3)
    variants = [generate_text(rng, 90)]
    passage = generate_text(rng, 70)
    for _ in range(150):
        variants.append(
            apply_random_edits(rng, rng.choice(variants[:12]), rng.randint(0, 3))
        )
    shared_prefix_texts = [
        f"{passage} {generate_text(rng, rng.randint(9, 30))}" for _ in range(80)
    ]
    originals = [f"{passage} {generate_text(rng, 40)}" for _ in range(30)]
    shared_prefix_texts += [
        *originals,
        *(apply_random_edits(rng, text, 2) for text in originals),
    ]
    assert_matches_brute_force(
        spark,
        [*shared_prefix_texts, *variants, *[variants[5]] * 100],
        likeness=SimilarityConfig(block_members=6),
    )


def test_single_lsh_bucket_finds_all_matches(spark, monkeypatch):
    rng = Random(8)
    base_words = generate_text(rng, 60).split()
    texts = [
        " ".join(base_words[rng.randint(0, 12) : rng.randint(35, 60)])
        for _ in range(50)
    ]
    texts = [apply_random_edits(rng, text, rng.randint(0, 3)) for text in texts]
    texts += [apply_random_edits(rng, text, 1) for text in texts]
    monkeypatch.setattr(
        minhash, "CirculantMinHash", partial(minhash.CirculantMinHash, ring=1)
    )
    assert_matches_brute_force(
        spark, texts, likeness=SimilarityConfig(block_members=3), banding=Banding(1, 1)
    )


def test_deduplication_keeps_one_row_per_cluster_and_all_columns(spark):
    rng = Random(4)
    text = generate_text(rng, 80)
    other_text = generate_text(rng, 80)
    rows = [
        (5, text),
        (3, text),
        (3, text),
        (None, text),
        (4, apply_random_edits(rng, text, 1)),
        (5, other_text),
        *[(6, None)] * 2,
    ]
    docs_df = with_conflicting_columns(frame(spark, rows, DOCUMENT_SCHEMA))
    deduplicated_df = minhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(3, text), (5, other_text), (6, None), (6, None)],
    )
    clusters_df = minhash.near_duplicate_classes(docs_df).select(
        "doc_id", "component_id"
    )
    assert_same_rows(
        clusters_df, [(5, 3), (3, 3), (3, 3), (None, 3), (4, 3), (5, 5), (6, 6), (6, 6)]
    )


@pytest.mark.parametrize(
    "operator",
    [
        minhash.near_duplicate_classes,
        minhash.drop_near_duplicates,
        paragraphs.remove_repeated_paragraphs,
    ],
)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(frame(spark, [], DOCUMENT_SCHEMA)).collect() == []


def test_near_duplicate_documents_query_matches_sql(spark, larger_sample_dir):
    result_df = queries.near_duplicate_documents(spark, larger_sample_dir)
    assert_matches_sql(result_df, larger_sample_dir, sql.NEAR_DUPLICATE_CLUSTERS)


def test_keeps_only_first_of_near_duplicate_paragraphs(spark, as_if_large):
    rng = Random(5)
    base_paragraphs = [generate_text(rng, 90) for _ in range(6)]
    lines = [
        apply_random_edits(rng, rng.choice(base_paragraphs), rng.choice([0, 1, 2, 30]))
        for _ in range(120)
    ]
    component_ids = brute_force_duplicate_classes(lines)
    expected_lines = [
        line if component_ids[i] == i else "" for i, line in enumerate(lines)
    ]
    texts, expected = (
        ["\nA heading\n".join(line_list[i : i + 4]) for i in range(0, 120, 4)]
        for line_list in (lines, expected_lines)
    )
    options = {
        "likeness": SimilarityConfig(block_members=4),
        "passage_words": 1000,
        "recall": 0.99999,
    }
    cleaned_df = paragraphs.remove_repeated_paragraphs(
        documents(spark, texts), **options
    )
    assert_same_rows(cleaned_df.select("doc_id", "text"), enumerate(expected))


def test_detects_embedded_passages_without_false_positives(spark):
    rng = Random(6)
    passage = generate_text(rng, 50)
    phrase = generate_text(rng, 31)
    contexts = [
        (
            generate_text(rng, rng.randint(1, 200)),
            generate_text(rng, rng.randint(1, 200)),
        )
        for _ in range(60)
    ]
    texts = [
        f"{prefix} {passage if i < 30 else phrase} {suffix}"
        for i, (prefix, suffix) in enumerate(contexts)
    ]
    cleaned_rows = (
        paragraphs.remove_repeated_paragraphs(documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [
        row.doc_id for row in cleaned_rows if row.text != texts[row.doc_id]
    ] == list(range(1, 30))
    for row, (prefix, suffix) in zip(cleaned_rows[1:30], contexts[1:]):
        assert row.text.startswith(prefix) and row.text.endswith(suffix)
        assert (
            len(split_on_whitespace(row.text))
            <= len(split_on_whitespace(texts[row.doc_id])) - 32
        )


def test_removes_duplicate_passages_in_full(spark):
    rng = Random(9)
    passages = [generate_text(rng, count) for count in (*range(32, 52), 200)]
    # The earliest texts contain every seed n-gram, but no complete passage.
    fragments = [
        " ".join(words[i : i + 19])
        for words in map(str.split, passages)
        for i in range(len(words) - 15)
    ]
    earlier_texts = [
        " ".join(f"{fragment} ({i})" for i, fragment in enumerate(fragments)),
        *passages,
    ]
    embedded_passages = [
        (generate_text(rng, 99), passage.replace(" ", "\n", 9), generate_text(rng, 99))
        for passage in passages
    ]
    cleaned_df = paragraphs.remove_repeated_paragraphs(
        documents(spark, [*earlier_texts, *map(" ".join, embedded_passages)])
    )
    expected = [
        *earlier_texts,
        *(f"{prefix}  {suffix}" for prefix, _, suffix in embedded_passages),
    ]
    assert_same_rows(cleaned_df.select("doc_id", "text"), enumerate(expected))


def test_removes_short_duplicate_documents_and_paragraphs_but_keeps_boilerplate(spark):
    rng = Random(10)
    line = generate_text(rng, 20)
    boilerplate = generate_text(rng, 19)
    multiline_text = generate_text(rng, 29).replace(" ", "\n")
    unchanged = [
        "Hello",
        "one two",
        "two one",
        multiline_text,
        f"a\n{line}\n{boilerplate}",
        boilerplate,
        " ",
        " ",
    ]
    expected_by_input = {
        "Hello": "",
        multiline_text: "",
        f"b\n{line}\nc\n{boilerplate}": f"b\n\nc\n{boilerplate}",
        f"{line} more\nd": "\nd",
    }
    cleaned_df = paragraphs.remove_repeated_paragraphs(
        documents(spark, [*unchanged, *expected_by_input])
    )
    assert_same_rows(
        cleaned_df.select("doc_id", "text"),
        enumerate([*unchanged, *expected_by_input.values()]),
    )


def test_paragraph_deduplication_handles_edge_case_rows(spark):
    rng = Random(7)
    text = generate_text(rng, 40)
    long_text = generate_text(rng, 30_000)
    rows = [*enumerate(EDGE_CASE_TEXTS), (20, text), (20, text), (20, long_text)]
    docs_df = with_conflicting_columns(
        frame(spark, [*rows, (None, f"new\n{text}")], DOCUMENT_SCHEMA)
    )
    assert_same_rows(
        paragraphs.remove_repeated_paragraphs(docs_df).select("doc_id", "text"),
        [*rows, (None, "new\n")],
    )


def test_deduplicated_paragraphs_query_flags_repeats_and_preserves_unique_text(
    spark, larger_sample_dir
):
    results_by_id = {
        row.doc_id: row
        for row in queries.deduplicated_paragraphs(spark, larger_sample_dir).collect()
    }
    seen_long_shingles = set()
    seen_short_shingles = set()
    for document in sorted(
        read_sample_documents(larger_sample_dir), key=lambda row: row["doc_id"]
    ):
        row, word_count = results_by_id.pop(document["doc_id"]), len(
            split_on_whitespace(document["text"])
        )
        long_shingles = shingles_of(document["text"], 50)
        short_shingles = shingles_of(document["text"], 12)
        if word_count >= 50 and long_shingles & seen_long_shingles:
            assert row.has_repeats
        if (
            len(short_shingles) >= word_count - 11
            and not short_shingles & seen_short_shingles
        ):
            assert row.text == document["text"]
        seen_long_shingles |= long_shingles
        seen_short_shingles |= short_shingles
    assert not results_by_id
