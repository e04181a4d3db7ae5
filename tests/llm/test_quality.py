"""Test quality signals against a pure-Python reference, and check per-group adaptive thresholds."""

import math
from collections import Counter
from random import Random

import pytest

from smeltery.llm import quality, queries
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_documents,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.making import frame


def counted(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def generate_text_with_symbols(rng, symbol_rate):
    return " ".join(
        word + "#" * (rng.random() < symbol_rate)
        for word in generate_text(rng, 200).split()
    )


def test_signals_match_reference_for_edge_case_rows(spark):
    rng = Random(1)
    fragments = [
        "a",
        "A",
        "é",
        "a\0",
        "longer-than-8",
        "<|",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\xa0",
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        generate_text(rng, 100_000, "ab"),
        *("".join(rng.choices(fragments, k=90)) for _ in range(300)),
    ]
    assessed_df = quality.assess_quality(
        with_conflicting_columns(
            frame(spark, [(None, text) for text in texts], DOCUMENT_SCHEMA)
        )
    )
    assert_same_rows(
        assessed_df.select(*quality.SIGNALS, "base_failed"), map(counted, texts)
    )
    assert assessed_df.where("kept IS NULL OR kept AND base_failed").isEmpty()
    assert quality.assess_quality(frame(spark, [], DOCUMENT_SCHEMA)).collect() == []


def test_same_text_passes_in_one_group_and_fails_in_another(spark, either_size):
    rng = Random(2)
    symbol_rates = {("en", "books"): 0.0, ("en", "code"): 0.5, (None, None): 0.0}
    rows = [
        (0, generate_text_with_symbols(rng, rate), *group)
        for group, rate in symbol_rates.items()
        for _ in range(40)
    ]
    symbol_heavy_text = generate_text_with_symbols(rng, 0.5)
    rows += [
        (1, symbol_heavy_text, *group)
        for group in [*symbol_rates, (None, "too small to tell")]
    ]
    assessed_df = quality.assess_quality(frame(spark, rows, DOCUMENT_SCHEMA))
    rejected_df = assessed_df.where("NOT kept").selectExpr(
        "doc_id", "source", "array_join(broken_rules, ',')"
    )
    assert_same_rows(
        rejected_df,
        [(1, source, "symbols") for source in ("books", None, "too small to tell")],
    )


def test_duplicate_line_ratio_is_compared_to_group_distribution_tail(spark):
    rng = Random(4)

    def generate_page(n_duplicates):
        return "\n".join(
            [
                *(generate_text(rng, 40) for _ in range(19 - n_duplicates)),
                *["Menu"] * (n_duplicates + 1),
            ]
        )

    rows = [(0, generate_page(0), "en", "books") for _ in range(40)]
    rows += [(0, generate_page(4 * (i < 6)), "en", "forum") for i in range(40)]
    rows += [
        (1, generate_page(10), "en", "books"),
        (2, generate_page(10), "en", "forum"),
        (3, generate_page(14), "en", "forum"),
    ]
    rejected_df = quality.assess_quality(frame(spark, rows, DOCUMENT_SCHEMA)).where(
        "NOT kept"
    )
    expected = [(1, "duplicate_lines"), (3, "duplicate_lines")]
    assert_same_rows(
        rejected_df.selectExpr("doc_id", "array_join(broken_rules, ',')"), expected
    )


def test_sketches_merge_exactly_and_estimate_quartiles_within_one_percent(spark):
    rng = Random(3)
    texts = [generate_text_with_symbols(rng, rng.random() ** 2) for _ in range(201)]
    signals_df = quality.compute_signals(documents(spark, texts))
    merged_df = quality.merge(
        [
            quality.build_quantile_sketches(signals_df.where(predicate))
            for predicate in ("doc_id < 70", "doc_id >= 70")
        ]
    )
    assert_same_rows(merged_df, quality.build_quantile_sketches(signals_df))
    symbol_rates = sorted(text.count("#") / 200 for text in texts)
    estimated = quality.compute_quartiles(merged_df).where("rule = 'symbols'").first()
    exact = [
        symbol_rates[math.ceil(len(symbol_rates) * quartile / 4) - 1]
        for quartile in (1, 3)
    ]
    assert [estimated.lower, estimated.upper] == pytest.approx(exact, rel=0.01)


def test_quality_verdicts_query_matches_reference(spark, larger_sample_dir):
    verdicts_df = queries.quality_verdicts(spark, larger_sample_dir)
    expected = [
        (row["doc_id"], *counted(row["text"]))
        for row in read_sample_documents(larger_sample_dir)
    ]
    assert_same_rows(verdicts_df.drop("kept", "broken_rules"), expected)
    high_quality_df = verdicts_df.where(
        "NOT base_failed AND n_symbols + n_dup_lines = 0 AND n_repeat_words < n_words / 10"
    )
    assert high_quality_df.selectExpr("avg(int(kept))").first()[0] > 0.99
    assert verdicts_df.where("kept AND n_symbols > n_words / 2").isEmpty()
