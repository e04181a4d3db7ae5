"""Byte-level BPE encoding and decoding, with merges vectorized across words in NumPy.

Results match the `tokenizers` library without truncation, padding or added start and end tokens.
Neither encoding nor decoding requires a shuffle, and only the vocabulary is broadcast.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StructType
from tokenizers import Regex, normalizers

from smeltery.llm.arrays import RaggedArray, run_start_mask, distance_since_last_flag
from smeltery.llm.execution import (
    Columns,
    PerWorker,
    iter_chunks,
    batch_to_columns,
    map_batches,
    map_texts,
    other_columns,
)
from smeltery.llm.vocabularies import read_tokenizer

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)

# Contraction suffixes that form a separate word together with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Bytes that map to themselves in a vocabulary file; all other bytes map to code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_NO_MERGE = np.iinfo(np.int32).max

# Words are deduplicated within chunks of this size, so each distinct word is merged once per chunk.
_CHUNK_BYTES = 2**21


def encode(docs_df: DataFrame, tokenizer_path: str, packed: bool = False) -> DataFrame:
    """Tokenize `text`, replacing it with `token_ids` and `n_tokens`. Null text produces no tokens.

    The ids are an array or, with `packed`, a binary value of little-endian unsigned 32-bit integers. A special
    token that appears literally in the text is encoded as its own id.
    """
    tokenizer = _broadcast_tokenizer(docs_df.sparkSession, tokenizer_path)

    def encode_batch(texts: RaggedArray) -> Columns:
        ids = tokenizer.get().encode(texts)
        return {
            "n_tokens": ids.lengths,
            "token_ids": ids.to_binary() if packed else ids.to_lists(),
        }

    schema = f"n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"
    return map_texts(docs_df, encode_batch, schema, budget=_CHUNK_BYTES)


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode `token_ids`, in either format produced by `encode`, into a `text` column.

    Null and unknown ids are skipped, and a null list decodes to empty text. Invalid UTF-8 bytes become
    the Unicode replacement character.
    """
    tokenizer = _broadcast_tokenizer(df.sparkSession, tokenizer_path)
    df = df.select(*other_columns(df, ["text"]))
    packed = df.schema["token_ids"].dataType == BinaryType()

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, "token_ids"):
            ids = (
                _unpack_token_ids(chunk["token_ids"])
                if packed
                else RaggedArray.of_lists(chunk["token_ids"])
            )
            yield {**batch_to_columns(chunk), "text": tokenizer.get().decode(ids)}

    return map_batches(
        df, decode_batches, StructType(list(df.schema)).add("text", "string")
    )


def _unpack_token_ids(column: pa.Array) -> RaggedArray:
    data = RaggedArray.of_bytes(column)
    return RaggedArray(data.values.view("<i4"), data.offsets // 4)


def _broadcast_tokenizer(
    spark: SparkSession, tokenizer_path: str
) -> PerWorker[ByteBpe]:
    return PerWorker(
        spark, ByteBpe, *parse_tokenizer(read_tokenizer(spark, tokenizer_path))
    )


@cache
def parse_tokenizer(definition: str) -> tuple:
    """Parse tokenizer JSON into `ByteBpe` arguments. Raises `ValueError` unless it is plain byte-level BPE."""
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only byte-level BPE without normalizer, prefixes, suffixes or dropout is supported"
        )

    unprintable = sorted(set(range(256)) - set(_PRINTABLE))
    byte_to_char = {byte: chr(byte) for byte in _PRINTABLE} | {
        byte: chr(256 + i) for i, byte in enumerate(unprintable)
    }
    code_point_to_byte = {
        ord(character): byte for byte, character in byte_to_char.items()
    }
    vocab = model["vocab"]
    special_tokens = {token["content"].encode(): token["id"] for token in added_tokens}
    token_bytes = {
        token_id: token.translate(code_point_to_byte).encode("latin-1")
        for token, token_id in vocab.items()
    }
    token_bytes |= {token_id: content for content, token_id in special_tokens.items()}
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = np.array(
        [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
        np.int32,
    ).reshape(-1, 3)
    byte_ids = np.array([vocab[byte_to_char[byte]] for byte in range(256)], np.int32)
    return (
        [token_bytes.get(token_id, b"") for token_id in range(max(token_bytes) + 1)],
        byte_ids,
        merges,
        special_tokens,
        _build_char_class_table(),
    )


def _build_char_class_table() -> np.ndarray:
    """Classify every code point, using the Unicode tables of the `tokenizers` library rather than Python's."""
    characters = (
        np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}\p{N}\s"),
        (_NUMBER, r"\p{N}\s"),
        (_SPACE, r"\s"),
    ):
        characters = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            characters
        )
        char_classes[np.frombuffer(characters.encode("utf-32-le"), "<u4")] = char_class
    return char_classes


class ByteBpe:
    """Executor-side tokenizer for batches of texts. `merges` holds the left, right and merged id for each rank."""

    def __init__(
        self,
        token_bytes: list[bytes],
        byte_ids: np.ndarray,
        merges: np.ndarray,
        special_tokens: dict,
        char_classes: np.ndarray,
    ) -> None:
        self._contents = pa.array([*token_bytes, b""], pa.large_binary())
        self._byte_ids = byte_ids
        self._merged = merges[:, 2]
        self._specials = special_tokens
        self._kinds = char_classes
        keys = _pack_pair_keys(merges[:, 0], merges[:, 1])
        key_order = np.argsort(keys)
        self._keys = np.append(keys[key_order], np.iinfo(np.int64).max)
        self._ranks = np.append(key_order, _NO_MERGE).astype(np.int32)
        vocab_bytes = RaggedArray.of_bytes(self._contents)
        non_initial_indices = np.flatnonzero(~run_start_mask(vocab_bytes.owners()))
        self._joinable = np.zeros((256, 256), bool)
        self._joinable[
            vocab_bytes.values[non_initial_indices - 1],
            vocab_bytes.values[non_initial_indices],
        ] = True
        self._special = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or b"(?!)"
        )

    def encode(self, texts: RaggedArray) -> RaggedArray:
        starts = self._word_starts(texts)
        words = (
            RaggedArray(texts.values, np.append(starts, len(texts.values)))
            .to_binary()
            .dictionary_encode()
        )
        ids = self._merge(*self._symbols(words.dictionary)).take(
            words.indices.to_numpy()
        )
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(starts, texts.offsets)]
        )

    def decode(self, ids: RaggedArray) -> pa.Array:
        unknown_id = len(self._contents) - 1
        tokens = RaggedArray.of_bytes(
            self._contents.take(
                np.where(ids.values < 0, unknown_id, ids.values.clip(max=unknown_id))
            )
        )
        texts = RaggedArray(tokens.values, tokens.offsets[ids.offsets])
        return pa.array(
            [data.tobytes().decode(errors="replace") for data in texts], pa.string()
        )

    def _word_starts(self, texts: RaggedArray) -> np.ndarray:
        """Return byte offsets of the runs of letters, digits, symbols or whitespace, including one leading space."""
        data = texts.values.tobytes()
        code_points = np.frombuffer(
            (data + b"\0\0").decode().encode("utf-32-le"), "<u4"
        )
        byte_offsets = np.flatnonzero(np.append((texts.values & 0xC0) != 0x80, True))
        special_spans = np.searchsorted(
            byte_offsets, self._special_spans(data, texts.offsets)
        )
        is_boundary = np.zeros(len(code_points), bool)
        is_boundary[np.searchsorted(byte_offsets, texts.offsets)] = is_boundary[
            special_spans
        ] = True

        char_classes = self._kinds.take(code_points)
        is_word_start = run_start_mask(char_classes) | is_boundary
        last_spaces = np.flatnonzero(
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~is_boundary[1:]
        )
        is_word_start[last_spaces] = True
        is_word_start[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False
        apostrophes = np.flatnonzero(is_word_start & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for step, letter in enumerate(suffix, 1):
                matches = matches[
                    (code_points[matches + step] == ord(letter))
                    & ~is_boundary[matches + step]
                ]
            is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        for start, end in special_spans:
            is_word_start[start + 1 : end] = False
        return byte_offsets[np.flatnonzero(is_word_start[:-2])]

    def _special_spans(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        text_bounds = pairwise(offsets.tolist()) if self._special.search(data) else ()
        spans = [
            match.span()
            for start, end in text_bounds
            for match in self._special.finditer(data, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _symbols(self, words: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """Return the initial symbols (one per byte, or one per special token) and a word-end mask.

        A byte also ends a word if no token contains it followed by the next byte, which splits very long words.
        """
        word_bytes = RaggedArray.of_bytes(words)
        is_word_end = ~self._joinable[word_bytes.values, np.roll(word_bytes.values, -1)]
        symbols = self._byte_ids[word_bytes.values]
        for content, special_id in self._specials.items():
            if (word_index := words.index(content).as_py()) >= 0:
                symbols[
                    word_bytes.offsets[word_index] : word_bytes.offsets[word_index + 1]
                ] = [special_id] + [-1] * (len(content) - 1)
        unmerged = RaggedArray(symbols, word_bytes.offsets).where(symbols >= 0)
        is_word_end = is_word_end[symbols >= 0]
        is_word_end[unmerged.offsets[1:] - 1] = True
        return unmerged, is_word_end

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each pair. The binary search runs once per distinct pair."""
        pairs = pa.array(_pack_pair_keys(left, right)).dictionary_encode()
        keys = pairs.dictionary.to_numpy()
        key_indices = np.searchsorted(self._keys, keys)
        return np.where(
            self._keys[key_indices] == keys, self._ranks[key_indices], _NO_MERGE
        ).take(pairs.indices.to_numpy())

    def _merge(self, words: RaggedArray, is_word_end: np.ndarray) -> RaggedArray:
        """Repeatedly merge all occurrences of each word's lowest-ranked pair, emitting words with no merges left."""
        symbols = words.values.copy()
        positions = np.arange(len(words.values), dtype=np.int32)
        result = np.full(len(symbols), -1, "<i4")
        ranks = np.empty(len(symbols), np.int32)
        stale_indices = positions
        while len(symbols):
            new_ranks = self._rank(
                symbols[stale_indices], symbols.take(stale_indices + 1, mode="clip")
            )
            ranks[stale_indices] = np.where(
                is_word_end[stale_indices], _NO_MERGE, new_ranks
            )
            offsets = np.append(0, np.flatnonzero(is_word_end) + 1)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
            )
            is_active = min_ranks != _NO_MERGE
            result[positions[~is_active]] = symbols[~is_active]

            pair_starts = np.flatnonzero((ranks == min_ranks) & is_active)
            # When occurrences overlap, as in "aaa", merge every other one.
            pair_starts = pair_starts[
                distance_since_last_flag(
                    run_start_mask(pair_starts - np.arange(len(pair_starts))),
                    pair_starts,
                )
                % 2
                == 0
            ]
            (
                symbols[pair_starts],
                is_word_end[pair_starts],
                is_active[pair_starts + 1],
            ) = (self._merged[ranks[pair_starts]], is_word_end[pair_starts + 1], False)
            ranks[pair_starts] = ranks[pair_starts - 1] = -1
            remaining = np.flatnonzero(is_active)
            symbols = symbols[remaining]
            positions = positions[remaining]
            is_word_end = is_word_end[remaining]
            ranks = ranks[remaining]
            stale_indices = np.flatnonzero(ranks < 0)
        return RaggedArray(result, words.offsets).where(result >= 0)


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
