"""Test source mixing against reference implementations of target redistribution and sequential block allocation."""

from collections import Counter
from random import Random

import pytest

from smeltery.llm import mixing, queries
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    read_sample_documents,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.making import frame

WEIGHT_SCHEMA = "source string, weight double"


def compute_capped_allocation(sizes, weights):
    capped = set()
    while True:
        remaining = sum(sizes.values()) - sum(3 * sizes[source] for source in capped)
        scale = remaining / sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            source: 3.0 * sizes[source] if source in capped else weights[source] * scale
            for source in sizes
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 3 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


def compute_source_sizes(rows):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_on_whitespace(text))
    return sizes


def generate_corpus(rng):
    sources = ["hot"] * 150 + ["mid"] * 40 + ["twin"] * 40 + ["tiny"] * 2 + [None] * 20
    return [
        (doc_id, generate_text(rng, rng.randint(1, 60)), "en", source)
        for doc_id, source in enumerate(sources)
    ]


def test_quotas_match_highest_quotient_allocation(spark, either_size):
    rows = generate_corpus(Random(1))
    weights = {None: 1.0, "hot": 2.0, "mid": 5.0, "tiny": 4.0, "twin": 5.0}
    sizes = compute_source_sizes(rows)
    mixture = mixing.mix(
        frame(spark, rows, DOCUMENT_SCHEMA),
        frame(spark, weights.items(), WEIGHT_SCHEMA),
        1,
        3,
        16,
        shard_blocks=25,
    )
    targets = dict(rows_of(mixture.targets.frame.select("source", "target")))
    assert targets == pytest.approx(compute_capped_allocation(sizes, weights))

    block_counts, quotas = Counter(), Counter()
    for block_index in range(round(sizes.total() / 16)):
        eligible = [
            source
            for source in weights
            if 16 * block_counts[source] < 3 * sizes[source]
        ]
        selected = max(
            eligible,
            key=lambda source: targets[source] / (2 * block_counts[source] + 1),
        )
        block_counts[selected] += 1
        quotas[block_index // 25, selected] += 1
    assert_same_rows(
        mixture.quotas().drop("words"),
        [(*key, blocks) for key, blocks in quotas.items()],
    )
    expected_words = [
        (source, min(16 * block_counts[source], 3 * sizes[source])) for source in sizes
    ]
    assert_same_rows(mixture.report().groupBy("source").sum("taken"), expected_words)


def test_small_source_reaches_target_under_extreme_skew(spark):
    rows = [
        *((doc_id, "a " * 20_000, "en", "huge") for doc_id in range(100)),
        (100, "two words", "en", "tiny"),
    ]
    docs_df = frame(spark, rows, DOCUMENT_SCHEMA)
    mixture = mixing.mix(docs_df, mixing.assign_cyclic_weights(docs_df, [1]))
    assert_same_rows(
        mixture.report().groupBy("source").sum("taken"),
        [("huge", 1_999_996), ("tiny", 6)],
    )
    assert_same_rows(
        mixture.documents().where("source = 'tiny'").select("text"),
        [("two words",)] * 3,
    )
    full_shards, remainder = divmod(2_000_002, 2**16)
    assert_same_rows(
        mixture.quotas().groupBy("shard").sum("words"),
        enumerate([2**16] * full_shards + [remainder]),
    )


def test_mix_is_deterministic_per_seed_and_documents_match_report(spark):
    rows = generate_corpus(Random(2))
    docs_df = frame(spark, rows, DOCUMENT_SCHEMA)
    weights_df = mixing.assign_cyclic_weights(docs_df, [1, 3])
    assert_same_rows(
        weights_df, zip(["hot", "mid", "tiny", "twin", None], [1.0, 3.0] * 3)
    )
    mixture = mixing.mix(docs_df, weights_df)
    assert_same_rows(
        mixing.mix(docs_df.repartition(5), weights_df).report(), mixture.report()
    )
    assert (
        not mixing.mix(docs_df, weights_df, seed=1)
        .report()
        .exceptAll(mixture.report())
        .isEmpty()
    )

    expected = []
    for row in mixture.report().collect():
        words = split_on_whitespace(rows[row.doc_id][1])
        expected += [
            (row.doc_id, " ".join(words[: row.taken - offset]))
            for offset in range(0, row.taken, row.size)
        ]
    assert_same_rows(mixture.documents().select("doc_id", "text"), expected)


def test_handles_edge_case_rows(spark):
    rng = Random(3)
    rows = [
        *((None, text, None, None) for text in EDGE_CASE_TEXTS * 2),
        (1, generate_text(rng, 60_000), None, "long"),
    ]
    rows += [(2, "left out", None, source) for source in ("unweighted", "negative")] + [
        (3, None, None, "wordless")
    ]
    docs_df = with_conflicting_columns(frame(spark, rows, DOCUMENT_SCHEMA))
    weights_df = frame(
        spark,
        [
            (None, 1.0),
            ("long", 1.0),
            ("negative", -1.0),
            ("wordless", 1.0),
            ("absent", 9.0),
        ],
        WEIGHT_SCHEMA,
    )
    mixture = mixing.mix(docs_df, weights_df, share=0.5, block_words=1)
    sampled_words = dict(rows_of(mixture.report().groupBy("source").sum("taken")))
    null_source_cap = 3 * compute_source_sizes(rows)[None]
    total = compute_source_sizes(rows).total() // 2
    assert sampled_words == {
        None: null_source_cap,
        "long": total - null_source_cap,
        "unweighted": 0,
        "negative": 0,
        "wordless": 0,
    }
    mixed_df = mixture.documents()
    assert mixed_df.columns == docs_df.columns
    assert (
        sum(len(split_on_whitespace(row.text)) for row in mixed_df.collect()) == total
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None, "a")]], ids=["no rows", "no words"]
)
def test_empty_corpus_returns_no_documents(spark, rows):
    docs_df = frame(spark, rows, DOCUMENT_SCHEMA)
    mixture = mixing.mix(docs_df, mixing.assign_cyclic_weights(docs_df, [1]))
    assert_same_rows(mixture.report(), [(1, 0, 0, 0.0, 0, "a")] * len(rows))
    assert mixture.documents().collect() == []


def test_source_mixture_query_matches_reference(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"], None, row["source"])
        for row in read_sample_documents(sample_dir)
    ]
    sizes = compute_source_sizes(rows)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_capped_allocation(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    )
    report_df = queries.source_mixture(spark, sample_dir)
    expected = [
        (doc_id, len(split_on_whitespace(text)), sizes[source], targets[source])
        for doc_id, text, _, source in rows
    ]
    assert_same_rows(report_df.drop("taken", "source"), expected)
    assert dict(rows_of(report_df.groupBy("source").sum("taken"))) == pytest.approx(
        targets, abs=2
    )
    assert report_df.where("taken > 3 * size").isEmpty()


@pytest.mark.parametrize("block_words", [1, 7])
def test_shards_match_quotas_and_reassemble_into_mixed_documents(spark, block_words):
    docs_df = frame(spark, generate_corpus(Random(4)), DOCUMENT_SCHEMA)
    mixture = mixing.mix(
        docs_df,
        mixing.assign_cyclic_weights(docs_df, [1, 3]),
        block_words=block_words,
        shard_blocks=40,
    )
    word_counts, texts = Counter(), {}
    for chunk in mixture.shards().orderBy("shard").collect():
        word_counts[chunk.shard, chunk.source] += len(split_on_whitespace(chunk.text))
        texts[chunk.doc_id, chunk.epoch] = (
            texts.get((chunk.doc_id, chunk.epoch), "") + chunk.text
        )
    assert_same_rows(
        mixture.quotas().drop("blocks"),
        [(*key, count) for key, count in word_counts.items()],
    )
    assert_same_rows(
        mixture.documents().select("doc_id", "text"),
        [(doc_id, text) for (doc_id, _), text in texts.items()],
    )


def test_source_mixture_query_counts_words_from_shards(spark, tmp_path, monkeypatch):
    rows = [(doc_id, "a " * 20_000, "en", "ab"[doc_id % 2]) for doc_id in range(5)]
    frame(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    original_shards = mixing.Mixture.shards
    monkeypatch.setattr(
        mixing.Mixture,
        "shards",
        lambda mixture: original_shards(mixture).where("shard = 0"),
    )
    assert (
        sum(row.taken for row in queries.source_mixture(spark, str(tmp_path)).collect())
        == 2**16
    )
