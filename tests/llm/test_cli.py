"""End-to-end tests for the corpus CLI jobs, which read a Parquet table and write to a new directory."""

from datetime import UTC, datetime
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from smeltery.llm import cli, queries, token_files
from smeltery.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpus import generate_text

ONE, OTHER = (generate_text(Random(seed), 120) for seed in (1, 2))


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that reads `rows` and writes to `out` by default.

    In `rows`, the second document duplicates the first, and the last contains no letters.
    """
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    tables = {
        "rows": {
            "doc_id": [1, 2, 3, 4],
            "text": [ONE, ONE, OTHER, "12"],
            "lang": ["en"] * 4,
            "source": [*"aabc"],
            "url": [f"https://{host}.example/" for host in "aabc"],
            "fetched_at": [
                datetime(2024, month, 1, tzinfo=UTC) for month in (1, 3, 3, 3)
            ],
            "vec_id": [1, 2, 3, 4],
            "embedding": [[1.0, 0.0], [1.0, 0.1], [0.0, 1.0], None],
        },
        "weights": {"source": ["b"], "weight": [1.0]},
        "entries": {
            "pattern": ["a.example"],
            "action": ["block"],
            "listed_at": [datetime(2024, 2, 1, tzinfo=UTC)],
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / name)

    def run_command(line, source="rows", target="out"):
        paths = {
            "folder": tmp_path,
            "bpe": resolve_tokenizer_path(queries.BYTE_TOKENIZER),
        }
        subcommand, *options = (arg.format(**paths) for arg in line.split())
        return cli.main(
            [subcommand, str(tmp_path / source), str(tmp_path / target), *options]
        )

    return run_command


@pytest.mark.parametrize(
    ("line", "condition", "ids"),
    [
        ("keep-languages --labelled {folder}/rows", "true", [1, 2, 3]),
        ("drop-near-duplicates", "true", [1, 3, 4]),
        ("remove-paragraphs --percent 80", "n_removed > 0", [2]),
        ("remove-repeats --min-bytes 200", "n_removed > 0", [1, 2]),
        ("assess-quality", "kept", [1, 2, 3]),
        ("judge-urls --entries {folder}/entries", "kept", [1, 3, 4]),
        ("link-embeddings", "kept", [1, 3, 4]),
        ("mix --weights {folder}/weights --max-epochs 2", "true", [3, 3]),
    ],
)
def test_job_writes_expected_rows(spark, tmp_path, run, line, condition, ids):
    assert run(line) == 0
    assert (
        sorted(
            row[0]
            for row in spark.read.parquet(str(tmp_path / "out"))
            .where(condition)
            .collect()
        )
        == ids
    )


def test_tokens_are_written_and_decoded(spark, tmp_path, run):
    assert run("encode --tokenizer {bpe}", target="ids") == 0
    assert run("decode --tokenizer {bpe}", source="ids") == 0
    assert run("write-tokens --tokenizer {bpe} --end-id 7", target="files") == 0
    decoded = spark.read.parquet(str(tmp_path / "out")).orderBy("doc_id").collect()
    stored = (
        token_files.read_tokens(spark, str(tmp_path / "files"))
        .orderBy("start")
        .collect()
    )
    assert [row.text for row in decoded] == [ONE, ONE, OTHER, "12"]
    assert [row.token_ids for row in stored] == [[*row.token_ids, 7] for row in decoded]


def test_fails_if_target_exists(run, capsys):
    assert run("encode --tokenizer {bpe}", target="weights") == 1
    assert "already exists" in capsys.readouterr().err
