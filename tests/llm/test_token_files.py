"""Test that token files round-trip exactly and that their Parquet layout supports data skipping."""

import struct
import zlib
from itertools import accumulate
from random import Random

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from smeltery.llm import queries, token_files
from smeltery.llm.vocabularies import resolve_tokenizer_path
from tests.comparing import assert_same_rows, physical_plan
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_documents,
    with_conflicting_columns,
)
from tests.making import frame

FRAGMENTS = [
    *"a The ' 's . , #$ ?) 12 ΑΣ İ e ́ <|endoftext|> <|ENDOFTEXT|>".split(),
    *" \n\x0b\x1c\x85\xa0 ",
]


@pytest.fixture(scope="module")
def vocabulary():
    return resolve_tokenizer_path(queries.WORD_TOKENIZER)


def encode_with_offsets(tokenizer_path, texts):
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    sequences = [[*encoding.ids, 2] for encoding in encodings]
    return list(
        zip(accumulate(map(len, sequences), initial=0), map(len, sequences), sequences)
    )


@pytest.mark.parametrize("by_word", [False, True])
def test_token_ids_round_trip_in_document_order(
    spark, tmp_path, vocabulary, uncoalesced, by_word
):
    rng = Random(1)
    texts = [*EDGE_CASE_TEXTS, "a`b `", generate_text(rng, 20_000)]
    texts += ("".join(rng.choices(FRAGMENTS, k=8)) for _ in range(1500))
    rows = [
        *((i - 5, text) for i, text in enumerate(texts)),
        (2**62, "twice"),
        (2**62, "twice"),
        (None, "no id"),
    ]
    docs_df = with_conflicting_columns(
        frame(spark, rng.sample(rows, len(rows)), DOCUMENT_SCHEMA)
    )
    token_files.write_tokens(
        docs_df, str(tmp_path), vocabulary, end_id=2, by_word=by_word
    )
    expected = [
        (row[0], *encoded)
        for row, encoded in zip(
            rows, encode_with_offsets(vocabulary, [text for _, text in rows])
        )
    ]
    assert_same_rows(
        token_files.read_tokens(spark, str(tmp_path)).orderBy("start"),
        expected,
        ordered=True,
    )
    doc_ids_by_file = [
        pq.read_table(path)["doc_id"].to_pylist()
        for path in sorted((tmp_path / "tokens").glob("*.parquet"))
    ]
    assert len(doc_ids_by_file) > 1
    assert sum(doc_ids_by_file, []) == [doc_id for doc_id, _ in rows]


@pytest.mark.parametrize(
    ("dictionary", "encoding"),
    [(True, "RLE_DICTIONARY"), (False, "DELTA_BINARY_PACKED")],
)
def test_parquet_layout_supports_predicate_pushdown_and_column_pruning(
    spark, tmp_path, vocabulary, dictionary, encoding
):
    rng = Random(2)
    layout = token_files.ParquetLayout(
        row_group_bytes=2**15, page_bytes=2**12, page_rows=16, dictionary=dictionary
    )
    docs_df = documents(spark, [generate_text(rng, 150, "abc") for _ in range(900)])
    token_files.write_tokens(
        docs_df, str(tmp_path), vocabulary, 2, by_word=True, layout=layout
    )
    footer = pq.read_metadata(next((tmp_path / "tokens").glob("*.parquet")))
    doc_id_column = footer.row_group(0).column(0)
    token_column = footer.row_group(0).column(4)
    assert footer.num_row_groups > 1
    assert "DELTA_BINARY_PACKED" in doc_id_column.encodings
    assert encoding in token_column.encodings
    assert doc_id_column.has_column_index and token_column.has_offset_index

    plan = physical_plan(
        token_files.read_tokens(spark, str(tmp_path))
        .where("doc_id = 7")
        .select("start")
    )
    assert "EqualTo(doc_id,7)" in plan
    assert "token_ids" not in plan


def test_writes_empty_input_and_rejects_overwrite(spark, tmp_path, vocabulary):
    token_files.write_tokens(
        frame(spark, [], DOCUMENT_SCHEMA), str(tmp_path), vocabulary, 2
    )
    assert token_files.read_tokens(spark, str(tmp_path)).isEmpty()
    with pytest.raises(Exception, match="already exists"):
        token_files.write_tokens(
            documents(spark, ["more"]), str(tmp_path), vocabulary, 2
        )


def test_token_file_index_query_matches_reference(spark, vocabulary, sample_dir):
    doc_ids, texts = zip(
        *sorted(
            (row["doc_id"], row["text"]) for row in read_sample_documents(sample_dir)
        )
    )
    expected = [
        (doc_id, start, count, zlib.crc32(struct.pack(f"<{count}I", *tokens)))
        for doc_id, (start, count, tokens) in zip(
            doc_ids, encode_with_offsets(vocabulary, texts)
        )
    ]
    assert_same_rows(queries.token_file_index(spark, sample_dir), expected)
