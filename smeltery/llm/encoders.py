"""Batch encoders built on the `tokenizers` library, tokenizing either whole texts or each distinct word once."""

from __future__ import annotations

import os
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from smeltery.llm.arrays import RaggedArray, lengths_to_offsets
from smeltery.llm.words import is_space, split_words, find_word_boundaries

_TEXTS_PER_CALL = 256

# Byte lookup table of punctuation to split from a preceding letter, so that "word," is not treated as a new word.
_IS_PUNCTUATION = bytes(byte in b'!"#$%&()*,./:;?' for byte in range(256))

# Latin, Greek and Cyrillic letters. Unicode normalization never composes any two of them.
_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]


class TextEncoder:
    """Encodes whole texts with a tokenizer loaded from its JSON definition."""

    def __init__(self, definition: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: RaggedArray) -> RaggedArray:
        return _encode(self._tokenizer, [data.tobytes().decode() for data in texts])


class WordEncoder(TextEncoder):
    """Encodes word by word, calling the tokenizer only for words missing from this worker's cache.

    The ids match whole-text encoding if the tokenizer drops whitespace and ends words at punctuation just as it does
    at whitespace.
    """

    def __init__(self, definition: str, cache_bytes: int = 2**25) -> None:
        super().__init__(definition)
        self._memory = _WordCache(cache_bytes)
        self._plain = _PlainWordEncoder(self._tokenizer)

    def encode(self, texts: RaggedArray) -> RaggedArray:
        data = texts.values
        punct_indices = (
            np.flatnonzero(
                np.frombuffer(data[1:].tobytes().translate(_IS_PUNCTUATION), bool)
            )
            + 1
        )
        starts, ends = find_word_boundaries(
            texts,
            breaks=punct_indices[(data[punct_indices - 1] | 0x20) - ord("a") < 26],
        )
        words = (
            RaggedArray(data[~is_space(data)], lengths_to_offsets(ends - starts))
            .to_binary()
            .dictionary_encode()
        )
        packed = RaggedArray.of_bytes(
            self._packed_ids(words.dictionary).take(words.indices)
        )
        return RaggedArray(
            packed.values.view(np.int32),
            packed.offsets[np.searchsorted(starts, texts.offsets)] // 4,
        )

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        cached_ids = self._memory.look_up(words)
        cache_misses = words.filter(cached_ids.is_null())
        strings = cache_misses.cast(pa.large_string())
        is_plain = self._plain.accepts(strings)
        ids = pa.nulls(len(cache_misses), pa.large_binary())
        for mask, encode in (
            (is_plain, self._plain.encode),
            (pc.invert(is_plain), partial(_encode, self._tokenizer)),
        ):
            ids = pc.replace_with_mask(
                ids, mask, encode(strings.filter(mask).to_pylist()).to_binary()
            )
        self._memory.add(cache_misses, ids)
        return pc.replace_with_mask(cached_ids, cached_ids.is_null(), ids)


class _WordCache:
    """Caches packed token ids for the first words that fit in `budget` bytes, as frequent words tend to appear early.

    Each word hashes to one slot. Occupied slots are never evicted.
    """

    def __init__(self, budget: int) -> None:
        self._budget = budget
        self._entry_in_slot = np.zeros(budget // 8, np.int32)
        self._words = self._ids = pa.nulls(1, pa.large_binary())

    def look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's packed token ids, or null on a cache miss."""
        entries = self._entry_in_slot[self._slots(words)]
        return self._ids.take(
            pc.if_else(pc.equal(self._words.take(entries), words), entries, 0)
        )

    def add(self, words: pa.Array, ids: pa.Array) -> None:
        if (
            sum(column.nbytes for column in (self._words, self._ids, words, ids))
            > self._budget
        ):
            return
        slots = self._slots(words)
        insert_indices = np.flatnonzero(self._entry_in_slot[slots] == 0)
        self._entry_in_slot[slots[insert_indices]] = len(self._words) + np.arange(
            len(insert_indices)
        )
        self._words = pa.concat_arrays([self._words, words.take(insert_indices)])
        self._ids = pa.concat_arrays([self._ids, ids.take(insert_indices)])

    def _slots(self, words: pa.Array) -> np.ndarray:
        return split_words(RaggedArray.of_bytes(words)).hashes.values % len(
            self._entry_in_slot
        )


class _PlainWordEncoder:
    """Fast path that encodes words of plain letters using only the tokenizer's model, at less than half the cost.

    A letter is plain if the normalizer and pre-tokenizer never split it from adjacent letters and normalize it the
    same way in every position. No letter qualifies if the model has no end-of-word suffix, or if any added token is
    purely alphabetic.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._model_alone = Tokenizer(tokenizer.model)
        self._model_alone.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        vocabulary = tokenizer.get_vocab()
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._spellings: dict[int, str] = {}
        if not suffix or any(
            token.content.isalpha()
            for token in tokenizer.get_added_tokens_decoder().values()
        ):
            return
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        for letter in _LETTERS:
            normalized = "".join(_pre_tokenize(tokenizer, letter))
            is_plain = _pre_tokenize(tokenizer, "a".join([letter] * 3)) == [
                "a".join([normalized] * 3)
            ]
            if normalized and is_plain and normalized[-1] + suffix in vocabulary:
                self._spellings[ord(letter)] = normalized

    def accepts(self, words: pa.Array) -> pa.Array:
        return pc.equal(pc.utf8_ltrim(words, "".join(map(chr, self._spellings))), "")

    def encode(self, words: list[str]) -> RaggedArray:
        chunks = (
            " ".join(words[start : start + _TEXTS_PER_CALL])
            for start in range(0, len(words), _TEXTS_PER_CALL)
        )
        encoded = (
            _encode(self._model_alone, [chunk.translate(self._spellings)]).values
            for chunk in chunks
        )
        ids = np.concatenate([np.zeros(0, np.int32), *encoded])
        return RaggedArray(ids, np.append(0, np.flatnonzero(self._ends_word[ids]) + 1))


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    """Normalize and pre-tokenize a text into the pieces passed to the tokenizer's model."""
    text = (
        tokenizer.normalizer.normalize_str(text)
        if tokenizer.normalizer is not None
        else text
    )
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        if pre_tokenizer is not None
        else [text]
    )


def _encode(tokenizer: Tokenizer, strings: list[str]) -> RaggedArray:
    values, lengths = [np.zeros(0, np.int32)], []
    for start in range(0, len(strings), _TEXTS_PER_CALL):
        batch = strings[start : start + _TEXTS_PER_CALL]
        ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]
        values.append(np.fromiter(chain.from_iterable(ids), np.int32))
        lengths += map(len, ids)
    return RaggedArray(
        np.concatenate(values), lengths_to_offsets(np.array(lengths, np.int64))
    )
