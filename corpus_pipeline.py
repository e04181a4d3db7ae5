"""Five-stage pipeline from raw documents to training tokens. Each stage processes the previous stage's full output.

A stage takes a session, documents and the input table directory. Its result is written as Parquet to shared
scratch space, so losing an executor recomputes at most the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.llm import bpe, language, minhash, mixing, substrings
from smeltery.llm.execution import materialize_step, spread
from smeltery.llm.queries import BYTE_TOKENIZER, PASSAGE_WORDS, SOURCE_WEIGHTS
from smeltery.llm.vocabularies import resolve_tokenizer_path
from smeltery.sources.tables import Tables

DOCUMENT = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on labelled documents, and drop documents with no letters or no clear language.

    Labels are unchanged, including nulls. If no document is labelled, nothing is identified and the result is empty.
    """
    docs = spread(docs.select(DOCUMENT))
    return language.fit(docs).keep_identified(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster. Documents without words are never duplicates."""
    return minhash.drop_near_duplicates(spread(docs.select(DOCUMENT)))


def remove_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated spans of at least 400 bytes or 50 words, and drop documents this empties. Null texts are kept."""
    cleaned = substrings.remove_repeats(
        spread(docs.select(DOCUMENT)), min_words=PASSAGE_WORDS
    )
    return _recompute_n_chars(cleaned.where("n_removed = 0 OR text != ''"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Documents without words are never sampled."""
    docs = spread(docs.select(DOCUMENT))
    return _recompute_n_chars(
        mixing.mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)).documents()
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, and flag whether it round-trips. Null text is treated as empty."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    checksum = F.xxhash64(F.coalesce("text", F.lit("")))
    encoded = bpe.encode(
        spread(docs.select(DOCUMENT)).withColumn("checksum", checksum), tokenizer_path
    )
    round_trip = (checksum == F.col("checksum")).alias("round_trip")
    return bpe.decode(encoded, tokenizer_path).select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", round_trip
    )


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(DOCUMENT)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_strings),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's `documents.parquet`, and return the last one's table."""
    docs = Tables(spark, sf_dir).as_delivered("documents")
    previous_output = None
    for _, stage in STAGES:
        output = materialize_step(stage(spark, docs, sf_dir))
        if previous_output:
            previous_output.discard()
        docs, previous_output = output.frame, output
    return docs
