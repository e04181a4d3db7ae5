"""End-to-end CLI tests on real directories, from landing files to reports. The corrupt files are synthetic."""

import signal
import threading

import pyarrow as pa
import pytest

from smeltery import catalog, cli
from smeltery.layers import silver
from smeltery.schema import COLUMNS
from smeltery.sources.landing import file_name
from tests.comparing import assert_same_rows
from tests.making import make_corrupt_page_parquet, write_landing_file, make_txn


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a function that runs a command in the test Spark session, checks its exit status and returns stdout."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run_command(*args, status=0):
        assert cli.main([str(arg) for arg in args]) == status
        return capsys.readouterr().out

    return run_command


def parse_counts(output):
    return {
        name: int(count)
        for name, count in map(str.split, output.splitlines())
        if count.isdigit()
    }


def keys(warehouse):
    return sorted(row.transaction_id for row in silver.read(warehouse).collect())


def test_each_layer_runs_independently(run, landing, warehouse):
    run("gold", warehouse.root, status=1)
    run("bronze", warehouse.root)
    assert warehouse.read("bronze").columns == ["file_id", *COLUMNS, "loaded_at"]
    for name in ("one", "two"):
        write_landing_file(landing / f"{name}.parquet", [make_txn("a"), make_txn("a")])
    assert parse_counts(run("stage", landing, warehouse.root)) == {"bronze": 2}
    assert parse_counts(run("audit", landing, warehouse.root)) == {"loaded": 2}
    expected_counts = {
        "rows_read": 4,
        "rows_loaded": 2,
        "rows_upserted": 1,
        "silver": 1,
    }
    assert parse_counts(run("silver", landing, warehouse.root)) == expected_counts
    assert len(parse_counts(run("gold", warehouse.root))) == 6


def test_standalone_run(run, landing, warehouse):
    run("standalone", landing, warehouse.root, status=1)
    write_landing_file(
        landing / "a.parquet",
        [make_txn(f"t{day}", f"2024-01-0{day}") for day in range(1, 8)],
    )
    output = run("standalone", landing, warehouse.root, "--samples")
    assert output.count("2024-01-0") == 5
    assert "pct_of_total" in output
    assert warehouse.row_counts()["compact_daily"] == 7


def test_csv_run(run, landing, warehouse):
    write_landing_file(
        landing / "sample.csv",
        f"{','.join(COLUMNS)}\na,a1,2024-01-01,1,POS,5,DEBIT,c1\nbroken line\n".encode(),
    )
    run("csv", landing, warehouse.root)
    assert keys(warehouse) == ["a"]
    assert warehouse.row_counts()["rejected_lines"] == 1


def test_incremental_loads_and_stray_file_rollback(run, landing, warehouse):
    write_landing_file(landing / "part_0001.parquet", [make_txn("a")], at="2024-07-01")
    assert parse_counts(run("load", landing, warehouse.root)) == {
        "files_loaded": 1,
        "rows_read": 1,
    }
    stray_file = write_landing_file(
        landing / "export.parquet",
        [make_txn("a", "2024-05-01"), make_txn("stray")],
        at="2024-07-01",
    )
    assert parse_counts(run("load", landing, warehouse.root)) == {
        "files_loaded": 1,
        "rows_read": 2,
    }
    stray_file.unlink()
    assert parse_counts(run("withdraw-strays", landing, warehouse.root)) == {
        "restore": 1,
        "delete": 1,
    }
    assert_same_rows(silver.read(warehouse), [make_txn("a").values])


def test_watch_skips_backlog_but_loads_files_added_while_stopped(
    run, landing, warehouse
):
    write_landing_file(
        landing / "backlog.parquet", [make_txn("backlog")], at="2024-01-01"
    )
    run("watch", landing, warehouse.root, "--time-limit", 0.5, "--poll-interval", 0.1)
    assert keys(warehouse) == []

    write_landing_file(landing / "région nord/100% new.parquet", [make_txn("new")])
    write_landing_file(
        landing / "older layout.parquet",
        pa.table({"transaction_id": [7], "transaction_timestamp": ["2024/01/01"]}),
    )
    write_landing_file(
        landing / "damaged.parquet", make_corrupt_page_parquet([make_txn("lost")])
    )
    write_landing_file(landing / "ignored.parquet.tmp", [make_txn("ignored")])
    run("watch", landing, warehouse.root, "--once", "--gold")
    assert keys(warehouse) == ["7", "new"]
    assert warehouse.read("gold_daily").first().txn_count == 2
    assert_same_rows(
        warehouse.read("ingest_manifest").select(file_name(), "status"),
        [
            ("100% new.parquet", "loaded"),
            ("older layout.parquet", "loaded"),
            ("damaged.parquet", "unreadable"),
        ],
    )


def test_watch_after_rebuild_skips_loaded_files_and_keeps_existing_row_on_tie(
    run, landing, warehouse
):
    write_landing_file(
        landing / "b é.parquet",
        [make_txn("tied", amount=2.0)],
        at="2024-07-01 00:00:00.123456",
    )
    write_landing_file(
        landing / "a.parquet", [make_txn("tied", amount=1.0)], at="2024-08-01"
    )
    run("run", landing, warehouse.root)
    rebuilt_tables = warehouse.current().tables
    run("watch", landing, warehouse.root, "--once", "--backlog")
    assert warehouse.current().tables == rebuilt_tables

    write_landing_file(
        landing / "0 moved in.parquet",
        [make_txn("tied", amount=3.0), make_txn("new")],
        at="2020-01-01",
    )
    run("watch", landing, warehouse.root, "--once", "--backlog")
    assert parse_counts(run("load", landing, warehouse.root))["files_loaded"] == 0
    assert_same_rows(
        silver.read(warehouse),
        [make_txn("tied", amount=1.0).values, make_txn("new").values],
    )
    assert warehouse.row_counts()["loaded_files"] == 3


def test_new_files_with_old_mtimes_load_in_path_order_across_batches(
    run, landing, warehouse
):
    write_landing_file(
        landing / "100% backlog é.parquet", [make_txn("backlog")], at="2030-01-01"
    )
    run("watch", landing, warehouse.root, "--once")
    for name in "cadb":
        write_landing_file(
            landing / name / "moved.parquet",
            [make_txn("tied", channel=name)],
            at="2020-01-01",
        )
    run("watch", landing, warehouse.root, "--once", "--files-per-batch", 2)
    assert_same_rows(silver.read(warehouse), [make_txn("tied", channel="a").values])
    assert warehouse.row_counts()["ingest_batches"] == 2
    run("watch", landing, warehouse.root, "--once", "--backlog")
    assert keys(warehouse) == ["backlog", "tied"]


def test_stream_runs_watcher_and_worker_as_one_job(run, landing, warehouse):
    write_landing_file(landing / "a.parquet", [make_txn("a")])
    write_landing_file(
        landing / "damaged.parquet", make_corrupt_page_parquet([make_txn("lost")])
    )
    timing_args = "--time-limit", 2, "--poll-interval", 0.1
    assert parse_counts(
        run("stream", landing, warehouse.root, "--backlog", *timing_args)
    ) == {"processed": 1, "errors": 1}
    write_landing_file(
        landing / "b.parquet", [make_txn("a", "2024-02-01"), make_txn("b")]
    )
    assert parse_counts(
        run("stream", landing, warehouse.root, "--backlog", "--once")
    ) == {"processed": 2, "errors": 1}
    assert warehouse.row_counts()["gold_daily"] == 2
    [error_row] = warehouse.read("message_results").where("status = 'error'").collect()
    assert error_row.file_path.endswith("damaged.parquet") and error_row.error_text


def test_as_of_shows_silver_snapshot_after_given_file(run, landing, warehouse):
    write_landing_file(
        landing / "first.parquet", [make_txn("a", channel="EARLIER")], at="2024-07-01"
    )
    write_landing_file(
        landing / "second.parquet",
        [make_txn("a", "2024-02-01", channel="LATER")],
        at="2024-08-01",
    )
    assert parse_counts(run("history", landing, warehouse.root)) == {
        "silver_history": 2
    }
    for version in warehouse.read("silver_history").collect():
        output = run("as-of", warehouse.root, version.from_file_id)
        assert [channel for channel in ("EARLIER", "LATER") if channel in output] == [
            version.channel
        ]


def test_sigterm_stops_stream_gracefully(spark, run, landing, tmp_path):
    original_handler = signal.getsignal(signal.SIGTERM)

    def terminate_once_running():
        while not spark.streams.active:
            threading.Event().wait(0.1)
        signal.raise_signal(signal.SIGTERM)

    threading.Thread(target=terminate_once_running, daemon=True).start()
    run("announce", landing, tmp_path / "queue", "--time-limit", 0)
    assert not spark.streams.active
    assert signal.getsignal(signal.SIGTERM) == original_handler


def test_queue_based_ingestion(run, landing, warehouse, tmp_path):
    queue_dir = tmp_path / "queue"
    assert parse_counts(run("work", queue_dir, warehouse.root, "--once")) == {
        "processed": 0,
        "errors": 0,
    }
    write_landing_file(
        landing / "z first.parquet", [make_txn("a", amount=1.0)], at="2024-07-01"
    )
    write_landing_file(
        landing / "a second.parquet",
        [make_txn("a", amount=2.0), make_txn("b")],
        at="2024-08-01",
    )
    write_landing_file(landing / "junk.parquet", b"not Parquet", at="2024-09-01")
    missing_file = write_landing_file(
        landing / "gone.parquet", [make_txn("gone")], at="2024-10-01"
    )
    run("announce", landing, queue_dir, "--backlog", "--once")
    missing_file.unlink()

    output = run(
        "work", queue_dir, warehouse.root, "--once", "--gold", "--files-per-batch", 3
    )
    assert parse_counts(output) == {"processed": 2, "errors": 2}
    assert warehouse.read("gold_daily").first().txn_count == 2
    results_df = warehouse.read("message_results").orderBy("message_id")
    expected = [
        (None, 1, 1),
        (None, 2, 1),
        ("unreadable", None, None),
        ("missing_file", None, None),
    ]
    assert_same_rows(
        results_df.select("error_kind", "rows_loaded", "rows_upserted"),
        expected,
        ordered=True,
    )
    assert (
        "magic bytes"
        in results_df.where("error_kind = 'unreadable'").first().error_text
    )
    assert_same_rows(
        silver.read(warehouse), [make_txn("a", amount=1.0).values, make_txn("b").values]
    )


def test_named_queries(spark, run, odd_dir, tmp_path):
    assert [line.split()[0] for line in run("list").splitlines()] == list(
        catalog.QUERIES
    )
    run("query", "gold_totals", odd_dir, "--output", tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).columns == [
        "txn_count",
        "total_amount",
    ]
    with pytest.raises(SystemExit):
        run("query", "no_such_query", odd_dir)
