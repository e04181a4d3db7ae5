"""Quality rules with adaptive thresholds per language and source.

Typical word lengths and symbol ratios differ between German and English, or between a forum and a journal. Each
metric is therefore summarised per language and source in a mergeable quantile sketch, and each document is evaluated
against the quartiles of its own group.

A sketch counts values in logarithmic bins (Masson, Rim and Lee, "DDSketch", 2019). It is a plain, deterministic
table, and sketches from different corpora or days can be merged by summing their counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    run_start_mask,
    window_hashes,
)
from smeltery.llm.execution import Columns, map_texts, materialize_step
from smeltery.llm.words import WORD_PATTERN, split_words
from smeltery.operators.joins import join_lookup, join_null_safe

GROUP_COLUMNS = ["lang", "source"]
SIGNALS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# The characters that count as symbols.
_SYMBOLS = b"#*$%&|<>"

# Quantiles have at most 1% relative error; values at or below the floor are treated as zero.
_BIN_RATIO = 1.02
_FLOOR = 1e-6

_TAIL_PERCENT = 95


@dataclass(frozen=True)
class QualityRule:
    """Limits the ratio `signal` / `per` to its group's upper quartile plus a multiple of the interquartile range (IQR).

    `least_spread` is a floor on the IQR, so low-variance groups do not reject minor deviations. A `two_sided` rule
    applies the same margin below the lower quartile. If the IQR is zero, a `by_tail` rule uses the distance from the
    upper quartile to the 95th percentile instead. This is unsuitable for metrics whose tail consists of the
    low-quality documents themselves.
    """

    name: str
    signal: str
    least_spread: float
    two_sided: bool = False
    per: str = "n_words"
    by_tail: bool = False

    def measure(self) -> Column:
        return F.try_divide(self.signal, self.per)


RULES = (
    QualityRule("word_length", "word_chars", 0.5, two_sided=True),
    QualityRule("symbols", "n_symbols", 0.03),
    QualityRule("duplicate_lines", "n_dup_lines", 0.12, per="n_lines", by_tail=True),
    QualityRule("repeated_words", "n_repeat_words", 0.12, by_tail=True),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    spreads: float = 3.0,
    min_documents: int = 30,
) -> DataFrame:
    """Return each row's signals (see `compute_signals`), the names of its `broken_rules`, and a `kept` flag.

    `kept` is true if the row passes the base check and every rule. `spreads` is the IQR multiplier. A null language
    or source forms a regular group. Thresholds are inclusive.
    """
    signals = materialize_step(compute_signals(docs)).frame
    return judge(
        signals,
        compute_thresholds(
            build_quantile_sketches(signals, rules), rules, spreads, min_documents
        ),
        rules,
    )


def compute_signals(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `lang`, `source`, the `SIGNALS` counts, `n_lines` and `base_failed` for each document.

    `base_failed` is true if the text has fewer than 50 words or more than half of them are repeated. `n_lines` counts
    lines containing at least one word, and such a line is a duplicate if it equals an earlier one. A word is repeated
    if it is part of a trigram that occurs more than once in the text. A null text has no words.
    """
    schema = ", ".join(f"{name} bigint" for name in [*SIGNALS, "n_lines"])
    signals = map_texts(docs, _count_signals, schema, keep=["doc_id", *GROUP_COLUMNS])
    return signals.withColumn(
        "base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    )


def build_quantile_sketches(
    signals: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Count the documents that pass the base check per group, `rule` and `bin`.

    A group has fewer than 2,000 bins regardless of its size.
    """

    def assign_bin(rule: QualityRule) -> Column:
        log_value = F.log(F.greatest(rule.measure() / _FLOOR, F.lit(1.0))) / math.log(
            _BIN_RATIO
        )
        return F.struct(F.lit(rule.name).alias("rule"), F.ceil(log_value).alias("bin"))

    binned = signals.where("NOT base_failed").select(
        *GROUP_COLUMNS, F.inline(F.array(*map(assign_bin, rules)))
    )
    return binned.groupBy(*GROUP_COLUMNS, "rule", "bin").count()


def merge(
    sketches: Sequence[DataFrame], group_columns: Sequence[str] = tuple(GROUP_COLUMNS)
) -> DataFrame:
    """Merge sketches by summing their bin counts, grouped by `group_columns`."""
    return (
        reduce(DataFrame.unionByName, sketches)
        .groupBy(*group_columns, "rule", "bin")
        .agg(F.sum("count").alias("count"))
    )


def compute_quartiles(
    sketches: DataFrame, group_columns: Sequence[str] = tuple(GROUP_COLUMNS)
) -> DataFrame:
    """Return the `documents` count, `lower` and `upper` quartiles, and `tail` quantile per group and `rule`."""
    window = Window.partitionBy(*group_columns, "rule")
    totals = {
        "reached": F.sum("count").over(window.orderBy("bin")),
        "documents": F.sum("count").over(window),
    }
    bin_value = F.when(
        F.col("bin") > 0,
        _FLOOR * 2 * F.pow(F.lit(_BIN_RATIO), "bin") / (1 + _BIN_RATIO),
    ).otherwise(0.0)

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(100 * F.col("reached") >= percent * F.col("documents"), bin_value)
        )

    grouped = (
        merge([sketches], group_columns)
        .withColumns(totals)
        .groupBy(*group_columns, "rule")
    )
    quantiles = (
        percentile(25).alias("lower"),
        percentile(75).alias("upper"),
        percentile(_TAIL_PERCENT).alias("tail"),
    )
    return grouped.agg(F.max("documents").alias("documents"), *quantiles)


def compute_thresholds(
    sketches: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    spreads: float = 3.0,
    min_documents: int = 30,
) -> DataFrame:
    """Compute `<rule>_min` and `<rule>_max` for each group.

    Groups with fewer than `min_documents` documents fall back to language-level quantiles.
    """
    sketches = materialize_step(sketches).frame
    quantiles = F.struct("lower", "upper", "tail")
    language_quantiles = compute_quartiles(sketches, ["lang"]).select(
        "lang", "rule", quantiles.alias("of_language")
    )
    effective_quantiles = F.when(
        F.col("documents") >= min_documents, quantiles
    ).otherwise(F.col("of_language"))
    thresholds = []
    for rule in rules:
        rule_quantiles = F.max(F.when(F.col("rule") == rule.name, effective_quantiles))
        spread = rule_quantiles["upper"] - rule_quantiles["lower"]
        if rule.by_tail:
            spread = F.when(spread > 0, spread).otherwise(
                rule_quantiles["tail"] - rule_quantiles["upper"]
            )
        margin = spreads * F.greatest(spread, F.lit(rule.least_spread))
        lower_bound = rule_quantiles["lower"] - margin if rule.two_sided else F.lit(0.0)
        thresholds += [
            lower_bound.alias(f"{rule.name}_min"),
            (rule_quantiles["upper"] + margin).alias(f"{rule.name}_max"),
        ]
    return (
        join_null_safe(
            compute_quartiles(sketches), language_quantiles, ["lang", "rule"]
        )
        .groupBy(*GROUP_COLUMNS)
        .agg(*thresholds)
    )


def judge(
    signals: DataFrame, thresholds: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Evaluate each row's signals against its group's thresholds. A group without thresholds passes every rule."""

    def name_if_violated(rule: QualityRule) -> Column:
        return F.when(
            ~rule.measure().between(
                F.col(f"{rule.name}_min"), F.col(f"{rule.name}_max")
            ),
            rule.name,
        )

    violations = F.array_compact(F.array(*map(name_if_violated, rules)))
    passes_checks = ~F.col("base_failed") & (F.size(violations) == 0)
    joined = join_lookup(signals, materialize_step(thresholds), GROUP_COLUMNS, "left")
    return joined.select(
        *signals.columns, passes_checks.alias("kept"), violations.alias("broken_rules")
    )


def _count_signals(texts: RaggedArray) -> Columns:
    words = split_words(texts)
    word_bytes = np.diff(
        np.append(0, np.cumsum(words.ends - words.starts))[words.hashes.offsets]
    )
    line_counts, duplicate_counts = _count_lines_and_duplicates(texts)
    return {
        "n_lines": line_counts,
        "n_words": words.hashes.lengths,
        "word_chars": word_bytes - texts.count((texts.values & 0xC0) == 0x80),
        "n_symbols": texts.count(
            reduce(np.logical_or, (texts.values == symbol for symbol in _SYMBOLS))
        ),
        "n_dup_lines": duplicate_counts,
        "n_repeat_words": _count_repeated_words(words.hashes),
    }


def _count_lines_and_duplicates(texts: RaggedArray) -> list[np.ndarray]:
    lines = pc.split_pattern(texts.to_binary(), "\n")
    encoded = lines.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    has_words = pc.match_substring_regex(encoded.dictionary, WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )[codes]
    keys = np.sort((lines.value_parent_indices().to_numpy() << 32 | codes)[has_words])
    return [
        np.bincount(line_keys >> 32, minlength=len(texts))
        for line_keys in (keys, keys[~run_start_mask(keys)])
    ]


def _count_repeated_words(words: RaggedArray) -> np.ndarray:
    # Salt each word hash with its row index so trigrams match only within one text, never across text boundaries.
    trigrams = pa.array(
        window_hashes(
            words.values + words.owners().view(np.uint64) * GOLDEN_RATIO_64, 3
        )
    ).dictionary_encode()
    codes = trigrams.indices.to_numpy()
    starts = np.flatnonzero(np.bincount(codes)[codes] > 1)
    is_repeated = np.zeros(len(words.values), bool)
    is_repeated[starts] = is_repeated[starts + 1] = is_repeated[starts + 2] = True
    return words.count(is_repeated)
