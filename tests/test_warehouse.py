"""Test atomic multi-table commits, upserts, and cleanup limited to data written by the current run."""

from pathlib import Path
from random import Random
from unittest.mock import Mock

import pytest

from smeltery.storage.scratch import materialize, scratch_scope, get_scratch_root
from smeltery.warehouse import (
    MAX_PARTS,
    REMOVED,
    ConcurrentModificationError,
    TableNotFoundError,
    Warehouse,
)
from tests.comparing import assert_same_rows
from tests.making import frame, write_landing_file

KEY_VALUE_SCHEMA = "key long, value long"


def to_local_path(path):
    return Path(path.removeprefix("file:"))


def test_transaction_commits_tables_atomically(spark, warehouse):
    reader = Warehouse(spark, warehouse.root)
    with warehouse.change() as change:
        change.replace("one", spark.range(1))
        change.replace("two", change.read("one").union(spark.range(1)))
        with pytest.raises(TableNotFoundError):
            reader.read("one")
    assert reader.row_counts() == {"one": 1, "two": 2}


def test_failed_transaction_rolls_back_without_orphan_files(spark, warehouse):
    warehouse.save("one", spark.range(1))
    with pytest.raises(Exception, match="out of luck"), warehouse.change() as change:
        change.replace("one", spark.range(5))
        change.replace(
            "two",
            spark.range(1, numPartitions=1).selectExpr(
                "int(raise_error('out of luck')) AS id"
            ),
        )
    assert Warehouse(spark, warehouse.root).row_counts() == {"one": 1}
    assert warehouse.unused_folders() == []


def test_concurrent_writes_conflict_only_on_same_table(spark, warehouse):
    concurrent_writer = Warehouse(spark, warehouse.root)
    with warehouse.change() as change:
        change.replace("mine", spark.range(1))
        concurrent_writer.save("theirs", spark.range(2))
    with pytest.raises(ConcurrentModificationError), warehouse.change() as change:
        change.replace("theirs", spark.range(3))
        concurrent_writer.save("theirs", spark.range(4))
    assert warehouse.row_counts() == {"mine": 1, "theirs": 4}


@pytest.mark.parametrize("bucketed", [False, True])
def test_repeated_upserts_match_reference_and_respect_max_parts(
    spark, warehouse, bucketed
):
    rng, expected = Random(6), dict.fromkeys(range(200), 0)
    keys = [*range(195, 205), *([] if bucketed else [None])]
    with warehouse.change() as change:
        change.replace(
            "table",
            frame(spark, expected.items(), KEY_VALUE_SCHEMA).repartition("key"),
            ["key"],
            bucketed,
        )
        for step in range(1, MAX_PARTS + 4):
            batch_keys = range(100) if step == MAX_PARTS + 2 else rng.sample(keys, 3)
            batch = [(key, step, rng.random() < 0.3) for key in batch_keys]
            change.upsert(
                "table",
                frame(spark, batch, f"{KEY_VALUE_SCHEMA}, {REMOVED} boolean"),
                ["key"],
            )
            expected = {
                key: value for key, value in expected.items() if key not in batch_keys
            }
            expected |= {
                key: value for key, value, is_deleted in batch if not is_deleted
            }
            assert len(change.folders("table")) <= MAX_PARTS
            if step % 4 == 1:
                assert_same_rows(change.read("table"), expected.items())
    assert_same_rows(Warehouse(spark, warehouse.root).read("table"), expected.items())
    assert warehouse.row_counts() == {"table": len(expected)}


def test_cleanup_removes_only_superseded_directories_from_current_run(
    spark, warehouse, tmp_path
):
    external_file = write_landing_file(
        tmp_path / "given.parquet", spark.range(3).toArrow()
    )
    warehouse.save("table", spark.range(1))
    [earlier_run_dir] = warehouse.current().folders("table")

    later_run = Warehouse(spark, warehouse.root, retention_seconds=0)
    with later_run.change() as change:
        change.adopt("given", str(external_file), spark.range(0).schema, ["id"])
    later_run.save("table", spark.range(2))
    [later_run_dir] = later_run.current().folders("table")
    later_run.save("table", spark.range(3))
    later_run.save("given", spark.range(4))

    assert not to_local_path(later_run_dir).exists()
    assert external_file.exists()
    assert later_run.unused_folders() == [earlier_run_dir]


def test_warehouse_path_supports_special_characters(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's [é] 100%"))
    with warehouse.change() as change:
        change.replace("plain", spark.range(2))
        change.replace(
            "bucketed", spark.range(3).repartition("id"), ["id"], bucketed=True
        )
    reopened = Warehouse(spark, warehouse.root)
    assert (reopened.read("plain").count(), reopened.read("bucketed").count()) == (2, 3)


def test_sql_with_parameters(spark, warehouse):
    warehouse.save("numbers", spark.range(5))
    assert_same_rows(
        warehouse.sql("SELECT id FROM numbers WHERE id > :floor", {"floor": 3}), [(4,)]
    )


def test_scratch_tables_use_checkpoint_dir_and_preserve_unrelated_files(
    spark, tmp_path, configure
):
    unrelated_file = write_landing_file(tmp_path / "shared/other job", b"")
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": False,
            "spark.checkpoint.dir": unrelated_file.parent,
        }
    )
    with scratch_scope():
        table = materialize(spark.range(3))
        assert to_local_path(table.folder.path).parent == unrelated_file.parent
        assert table.rows == table.frame.count() == 3
    assert list(unrelated_file.parent.iterdir()) == [unrelated_file]


def test_scratch_root_requires_shared_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(mock_spark)
    mock_spark.sparkContext.setCheckpointDir.assert_not_called()
