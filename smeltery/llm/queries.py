"""The corpus operators as named queries on a folder that holds `documents.parquet` and `embeddings.parquet`.

Each returns one row per document or vector, with digests in place of long texts and token lists.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.llm import (
    bpe,
    embeddings,
    language,
    minhash,
    mixing,
    paragraphs,
    quality,
    substrings,
    token_files,
)
from smeltery.llm.arrays import RaggedArray
from smeltery.llm.execution import Columns, batch_to_columns, map_batches, spread
from smeltery.llm.vocabularies import resolve_tokenizer_path
from smeltery.sources.tables import Tables
from smeltery.storage.scratch import scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SOURCE_WEIGHTS = (5, 2, 1)
PASSAGE_WORDS = 50


def _read_documents(spark: SparkSession, sf_dir: str, *extra_columns: str) -> DataFrame:
    return spread(
        Tables(spark, sf_dir)
        .as_delivered("documents")
        .select("doc_id", "text", *extra_columns)
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each text, returning its token count and digests of the token ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    decoded = bpe.decode(
        bpe.encode(_read_documents(spark, sf_dir), tokenizer_path, packed=True),
        tokenizer_path,
    )
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias(
        "decoded_sha256"
    )
    return decoded.select("doc_id", "n_tokens", *digests)


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = _read_documents(spark, sf_dir, "lang").withColumn(
        "held_out", F.expr("crc32(string(doc_id)) % 4 <=> 2")
    )
    return language.fit(docs.where("NOT held_out")).predict(docs.drop("lang"))


def deduplicated_paragraphs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove paragraphs and passages that occur earlier in the corpus, returning each text with removal statistics."""
    cleaned = paragraphs.remove_repeated_paragraphs(_read_documents(spark, sf_dir))
    removal_stats = (
        "n_spans > 0 AS has_repeats",
        "n_bytes",
        "n_removed",
        "n_spans",
        "removed_spans",
    )
    return cleaned.selectExpr("doc_id", *removal_stats, "text")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it meets the thresholds for its language and source."""
    assessed = quality.assess_quality(
        _read_documents(spark, sf_dir, *quality.GROUP_COLUMNS)
    )
    return assessed.select(
        "doc_id", *quality.SIGNALS, "base_failed", "kept", "broken_rules"
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's number of neighbours with cosine similarity >= 0.9, and its near-duplicate cluster."""
    return embeddings.find_near_duplicate_clusters(
        Tables(spark, sf_dir).as_delivered("embeddings")
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's cluster of near-duplicates, which share at least 75% of their five-word shingles."""
    return minhash.near_duplicate_classes(_read_documents(spark, sf_dir))


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings, returning removal statistics and a digest of each remaining text.

    Repeated 50-word passages are often too short to be removed, so they are reported: `n_passage_bytes` is the number
    of input bytes they cover, and `has_repeats` indicates whether the text contains either kind of repeat.
    """
    docs = _read_documents(spark, sf_dir)
    cleaned = substrings.remove_repeats(
        docs, raw=True, min_words=PASSAGE_WORDS, cut_passages=False
    )
    passage_stats = (
        "aggregate(marked_spans, 0L, (total, span) -> total + span.end - span.start) AS n_passage_bytes",
        "n_spans + size(marked_spans) > 0 AS has_repeats",
    )
    return cleaned.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "sha2(text, 256) AS kept_sha256",
        *passage_stats,
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix sources into shards with the cyclic weights 5, 2, 1, and report the words sampled from each document."""
    docs = _read_documents(spark, sf_dir, "source")
    return mixing.mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)).report()


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all texts to token files, then read them back to return each document's offset, length and checksum."""
    output_dir = scratch_folder(spark, "tokens").path
    docs = Tables(spark, sf_dir).as_delivered("documents")
    token_files.write_tokens(
        docs,
        output_dir,
        resolve_tokenizer_path(WORD_TOKENIZER),
        END_OF_DOCUMENT,
        by_word=True,
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return map_batches(
        token_files.read_tokens(spark, output_dir), _with_checksums, schema
    )


def _with_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        checksums = [
            zlib.crc32(ids.astype("<u4"))
            for ids in RaggedArray.of_lists(batch["token_ids"])
        ]
        yield {**batch_to_columns(batch), "ids_crc32": checksums}
