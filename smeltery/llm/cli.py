"""CLI jobs for the corpus operators. Each reads a Parquet table and writes a new directory, never overwriting data."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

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
    urls,
)
from smeltery.llm.similarity import SimilarityConfig
from smeltery.session import build_session
from smeltery.settings import MissingSettingError
from smeltery.storage.scratch import scratch_scope

# A job returns the DataFrame to write, or None if it writes the target itself.
Job = Callable[[DataFrame, Namespace], DataFrame | None]

_JOBS: dict[str, tuple[Job, Sequence[str]]] = {}
_OPTIONS = {
    "--labelled": {"help": "a table of text and lang to learn from, if not the source"},
    "--min-score": {
        "type": float,
        "default": 0.4,
        "help": "the least score of a document that stays",
    },
    "--percent": {
        "type": int,
        "default": 75,
        "help": "the least overlap of shingles that makes a near copy",
    },
    "--min-bytes": {
        "type": int,
        "default": 400,
        "help": "the shortest string that counts as a repeat",
    },
    "--spreads": {
        "type": float,
        "default": 3.0,
        "help": "how far beyond the quartiles a threshold lies",
    },
    "--entries": {"required": True, "help": "a table of pattern, action and listed_at"},
    "--min-cosine": {
        "type": float,
        "default": 0.9,
        "help": "the least cosine that links two vectors",
    },
    "--weights": {"required": True, "help": "a table of source and weight"},
    "--share": {
        "type": float,
        "default": 1.0,
        "help": "the size of the mix, as a share of all words",
    },
    "--max-epochs": {
        "type": int,
        "default": 3,
        "help": "how often a document may be taken",
    },
    "--seed": {"type": int, "default": 0, "help": "decides which documents are taken"},
    "--tokenizer": {"required": True, "help": "the JSON file of a tokenizer"},
    "--end-id": {
        "type": int,
        "required": True,
        "help": "the token that closes each document",
    },
}


def _job(name: str, *options: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _JOBS[name] = job, options
        return job

    return register


@_job("keep-languages", "--labelled", "--min-score")
def _keep_languages(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep documents confidently classified as one of the labelled languages."""
    labelled = docs.sparkSession.read.parquet(args.labelled) if args.labelled else docs
    return language.fit(labelled).keep_identified(docs, args.min_score)


@_job("drop-near-duplicates")
def _drop_near_duplicates(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document per near-duplicate cluster."""
    return minhash.drop_near_duplicates(docs)


@_job("remove-paragraphs", "--percent")
def _deduplicate_paragraphs(docs: DataFrame, args: Namespace) -> DataFrame:
    """Deduplicate similar paragraphs and identical passages, keeping the first occurrence."""
    return paragraphs.remove_repeated_paragraphs(
        docs, SimilarityConfig(percent=args.percent)
    )


@_job("remove-repeats", "--min-bytes")
def _remove_repeats(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove every long substring that occurs more than once."""
    return substrings.remove_repeats(docs, args.min_bytes)


@_job("assess-quality", "--spreads")
def _assess_quality(docs: DataFrame, args: Namespace) -> DataFrame:
    """Check each document against the quality thresholds for its language and source."""
    return quality.assess_quality(docs, spreads=args.spreads)


@_job("judge-urls", "--entries")
def _check_urls(captures: DataFrame, args: Namespace) -> DataFrame:
    """Check each URL against the rules in effect at its fetched_at time."""
    return urls.apply_url_rules(
        captures, captures.sparkSession.read.parquet(args.entries)
    )


@_job("link-embeddings", "--min-cosine")
def _cluster_embeddings(vectors: DataFrame, args: Namespace) -> DataFrame:
    """Find clusters of near-duplicate embeddings."""
    return embeddings.find_near_duplicate_clusters(vectors, args.min_cosine)


@_job("mix", "--weights", "--share", "--max-epochs", "--seed")
def _mix(docs: DataFrame, args: Namespace) -> DataFrame:
    """Downsample or upsample documents to match the given source weights."""
    weights = docs.sparkSession.read.parquet(args.weights)
    return mixing.mix(
        docs, weights, args.share, args.max_epochs, seed=args.seed
    ).documents()


@_job("encode", "--tokenizer")
def _encode(docs: DataFrame, args: Namespace) -> DataFrame:
    """Replace each text with its byte-level BPE token ids."""
    return bpe.encode(docs, args.tokenizer)


@_job("decode", "--tokenizer")
def _decode(rows: DataFrame, args: Namespace) -> DataFrame:
    """Add the text decoded from each row's byte-level BPE token ids."""
    return bpe.decode(rows, args.tokenizer)


@_job("write-tokens", "--tokenizer", "--end-id")
def _write_tokens(docs: DataFrame, args: Namespace) -> None:
    """Write token files for training, ordered by doc_id."""
    token_files.write_tokens(docs, args.target, args.tokenizer, args.end_id)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="smeltery.llm", description="Turn a raw text corpus into training data."
    )
    commands = parser.add_subparsers(metavar="command", required=True)
    for name, (job, options) in _JOBS.items():
        command = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        command.add_argument("source", help="the Parquet table to read")
        command.add_argument("target", help="the folder to write, which must not exist")
        for option in options:
            command.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, remove its intermediate tables, and return the exit status."""
    args = _build_parser().parse_args(argv)
    try:
        with scratch_scope():
            result = args.job(build_session().read.parquet(args.source), args)
            if result is not None:
                result.write.parquet(args.target)
    except (AnalysisException, FileNotFoundError, MissingSettingError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0
