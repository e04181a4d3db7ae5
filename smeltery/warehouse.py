"""A directory of Parquet tables with atomic multi-table commits.

Spark cannot safely overwrite a Parquet table that it is reading, nor replace several tables atomically.
Every write therefore goes to a new folder, and a versioned JSON manifest records which folders make up
each table. Until that manifest exists, readers see the previous snapshot, even if the job fails.

    <root>/<table>/<folder>/      immutable Parquet data
    <root>/_versions/<n>.json     manifest: each table's folders, plus metadata such as streaming progress

Keyed tables also support merge-on-read upserts. Each upsert writes a delta folder that overrides older
folders at read time, so the write cost depends on the batch size rather than the table size. If the table
is bucketed, its base folder, which holds most rows, is joined by key without a shuffle. If it has a sort
order, small key lookups and filters on the sort columns read only the relevant row groups.
"""

from __future__ import annotations

import json
import threading
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from smeltery.operators.joins import (
    can_prefilter,
    join_null_safe,
    prefilter_by_key_hash,
)
from smeltery.operators.latest import first_per_key
from smeltery.session import create_literal_df, shuffle_partitions
from smeltery.storage import files, parquet
from smeltery.storage.scratch import scratch_folder
from smeltery.storage.sizes import SizedFrame, size_metrics

# Optional boolean tombstone column in an upsert: true deletes the row's key.
REMOVED = "_removed"

# Deltas are compacted into the base folder once they exceed this fraction of its rows, which bounds
# both read amplification and write amplification.
COMPACTION_RATIO = 0.25
MAX_PARTS = 12

# Maximum number of lookup keys pushed down to the Parquet scan. More would match nearly every row group anyway.
_MAX_PUSHDOWN_KEYS = 2048

# Target number of row groups per file for sorted tables, and the bounds on rows per row group.
_ROW_GROUPS_PER_FILE = 32
_LEAST_GROUP_ROWS, _MOST_GROUP_ROWS = 2**10, 2**18

# Used unless the session sets a codec. Snappy, Spark's default, compresses keys, timestamps and amounts poorly.
_CODEC = "zstd"

_PART_NO = "_part_no"
_publish_lock = threading.RLock()


class TableNotFoundError(LookupError):
    """The requested table does not exist in the warehouse."""


class ConcurrentModificationError(RuntimeError):
    """Another job committed a conflicting change first. Nothing was changed, so the job is safe to retry."""


@dataclass(frozen=True)
class Part:
    """One Parquet folder of a table. The path is relative to the warehouse unless the data is external (`adopted`)."""

    path: str
    rows: int
    key_bytes: int = 0
    buckets: int = 0
    adopted: bool = False


@dataclass(frozen=True)
class Table:
    """Table metadata, with `parts` ordered oldest first. Null is a valid key value unless the table is `bucketed`."""

    schema: dict[str, Any]
    key: list[str]
    bucketed: bool
    parts: list[Part]
    order: list[str] = field(default_factory=list)


class Snapshot:
    """The tables and metadata (`notes`) of a warehouse at a given version."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        version: int,
        tables: dict[str, Table],
        notes: dict,
    ) -> None:
        self.spark = spark
        self.root = root
        self.version = version
        self.tables = tables
        self.notes = notes

    def has(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str) -> DataFrame:
        return self._current_rows(self._table(name), lambda rows: rows)

    def lookup(
        self,
        name: str,
        keys_df: DataFrame,
        max_keys: int,
        on: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return a superset of the rows in a keyed table that match `keys_df`, which has at most `max_keys` rows.

        `on` is a prefix of the key columns and defaults to the full key. Rows are filtered without a shuffle, using
        predicate pushdown, a broadcast or a bucketed semi join, so a downstream join shuffles only those that remain.
        """
        table = self._table(name)
        on = list(on or table.key)
        if can_prefilter(self.spark, max_keys):
            if (
                max_keys <= _MAX_PUSHDOWN_KEYS
                and (predicate := _build_pushdown_filter(keys_df, on[0])) is not None
            ):
                return self._current_rows(table, lambda rows: rows.where(predicate))
            # Ignore bucketing: too few rows remain to justify a task, and later an output file, per bucket.
            unbucketed = replace(
                table, parts=[replace(part, buckets=0) for part in table.parts]
            )
            return self._current_rows(
                unbucketed,
                lambda rows: prefilter_by_key_hash(rows, keys_df, on, max_keys),
            )
        if table.parts[0].buckets and on == table.key:
            keys = keys_df.select(*table.key).distinct()
            return self._current_rows(
                table,
                lambda rows: rows.join(keys, table.key, "left_semi").select(
                    rows.columns
                ),
            )
        return self.read(name)

    def upserts(self, name: str, start_part: int) -> DataFrame:
        """Return the latest row or tombstone (see `REMOVED`) per key, reading parts from index `start_part` onward."""
        table = self._table(name)
        delta_dfs = [self._scan(table, part) for part in table.parts[start_part:]]
        return _merge_parts(
            delta_dfs or [self._scan(table, table.parts[-1]).limit(0)], table.key
        )

    def row_bound(self, name: str) -> int:
        """Return an upper bound on the table's row count: the total number of rows across its parts."""
        return _total_rows(self._table(name).parts)

    def row_count(self, name: str) -> int:
        """Return the exact row count, scanning the table only if upserts may have overridden rows."""
        table = self._table(name)
        return (
            self.read(name).count()
            if table.key and len(table.parts) > 1
            else _total_rows(table.parts)
        )

    def folders(self, name: str) -> list[str]:
        """Return the table's folders, oldest first. A single-folder table can be read by any Parquet reader."""
        return [self._location(part) for part in self._table(name).parts]

    def _table(self, name: str) -> Table:
        if name not in self.tables:
            raise TableNotFoundError(f"no table {name!r} in {self.root}")
        return self.tables[name]

    def _location(self, part: Part) -> str:
        return part.path if part.adopted else f"{self.root}/{part.path}"

    def _scan(self, table: Table, part: Part) -> DataFrame:
        schema = StructType.fromJson(table.schema).add(REMOVED, BooleanType())
        if part.buckets:
            return parquet.read_bucketed(
                self.spark, self._location(part), schema, part.buckets, table.key
            )
        return parquet.read(self.spark, self._location(part), schema)

    def _current_rows(
        self, table: Table, prefilter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        base_df, *delta_dfs = (
            prefilter(self._scan(table, part)) for part in table.parts
        )
        if not (table.key and delta_dfs):
            return reduce(DataFrame.unionByName, delta_dfs, base_df).drop(REMOVED)
        changed_keys = SizedFrame(
            reduce(DataFrame.unionByName, delta_dfs).select(*table.key),
            _total_rows(table.parts[1:]),
            sum(part.key_bytes for part in table.parts[1:]),
        )
        join = DataFrame.join if table.bucketed else join_null_safe
        unchanged_df = join(base_df, changed_keys.join_side(), table.key, "left_anti")
        upserted_df = _drop_tombstones(_merge_parts(delta_dfs, table.key))
        return unchanged_df.select(*upserted_df.columns).unionByName(upserted_df)


def _total_rows(parts: Sequence[Part]) -> int:
    return sum(part.rows for part in parts)


def _build_pushdown_filter(keys_df: DataFrame, column: str) -> Column | None:
    """Build an IN predicate for a small key set. Return None if a key may be invalid UTF-8, which it cannot match."""
    values = {value for (value,) in keys_df.select(column).collect()}
    if any(
        isinstance(value, str) and "\N{REPLACEMENT CHARACTER}" in value
        for value in values
    ):
        return None
    predicate = F.col(column).isin(list(values - {None}))
    return predicate | F.isnull(column) if None in values else predicate


def _merge_parts(part_dfs: Sequence[DataFrame], key: Sequence[str]) -> DataFrame:
    """Union the parts and deduplicate by key, if there is one, keeping the row from the latest part."""
    if not key or len(part_dfs) == 1:
        return reduce(DataFrame.unionByName, part_dfs)
    indexed_dfs = (
        df.withColumn(_PART_NO, F.lit(index)) for index, df in enumerate(part_dfs)
    )
    return first_per_key(
        reduce(DataFrame.unionByName, indexed_dfs), key, [F.desc(_PART_NO)]
    ).drop(_PART_NO)


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return (
        rows.where(~F.col(REMOVED).eqNullSafe(True)).drop(REMOVED)
        if REMOVED in rows.columns
        else rows
    )


class WarehouseTransaction(Snapshot):
    """An uncommitted version of the warehouse. It reads its own writes, which others cannot see until commit."""

    def __init__(self, base: Snapshot) -> None:
        super().__init__(
            base.spark, base.root, base.version + 1, dict(base.tables), dict(base.notes)
        )
        self.base = base
        self.written: list[files.ManagedFolder] = []

    def replace(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str] = (),
        bucketed: bool = False,
        order: Sequence[str] = (),
        size: int | None = None,
    ) -> int:
        """Create or replace a table and return its row count.

        A bucketed table gets one bucket per shuffle partition. Its rows should already be partitioned by key, as
        after a deduplication or merge, so that each task holds whole buckets and writes one file per bucket.
        For a keyed table, `order` sorts rows within files; `size` is a row count estimate used to size row groups.
        """
        table = Table(rows.schema.jsonValue(), list(key), bucketed, [], list(order))
        buckets = shuffle_partitions(rows.sparkSession) if bucketed else 0
        if (
            buckets
            and self.has(name)
            and self.tables[name].parts[0].buckets not in (0, buckets)
        ):
            rows = rows.repartition(buckets, *key)
        part = self._write(name, table, rows, size, buckets)
        self.tables[name] = replace(table, parts=[part])
        return part.rows

    def adopt(
        self,
        name: str,
        path: str,
        schema: StructType,
        key: Sequence[str],
        bucketed: bool = False,
        order: Sequence[str] = (),
    ) -> None:
        """Register external Parquet data as a table without modifying it. Bucketing and sorting apply on rewrite."""
        part = Part(
            files.qualify_path(self.spark, path),
            parquet.read(self.spark, path, schema).count(),
            adopted=True,
        )
        self.tables[name] = Table(
            schema.jsonValue(), list(key), bucketed, [part], list(order)
        )

    def keep_as(self, name: str, clone_name: str) -> None:
        """Create a shallow clone of the table's current state, without copying its files."""
        self.tables[clone_name] = self._table(name)

    def create_if_missing(
        self,
        name: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        bucketed: bool = False,
        order: Sequence[str] = (),
    ) -> None:
        if not self.has(name):
            self.replace(
                name,
                create_literal_df(self.spark, [], schema),
                key,
                bucketed,
                order,
                size=0,
            )

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to an unkeyed table, creating it if needed. Returns the rows as written."""
        return self.upsert(name, rows, key=())

    def upsert(
        self, name: str, rows: DataFrame, key: Sequence[str], size: int | None = None
    ) -> DataFrame:
        """Insert, replace or delete (see `REMOVED`) one row per key, creating the table if needed.

        Returns the rows as written, including any columns that are not in the existing table's schema.
        """
        if self.has(name):
            return self._add(name, rows, size)
        self.replace(name, _drop_tombstones(rows), key)
        return self.read(name)

    def drop(self, name: str) -> None:
        """Drop a table from the new version. Its files are retained for readers of earlier versions."""
        self.tables.pop(name, None)

    def compact(self, name: str) -> None:
        """Rewrite a table as a single folder."""
        table = self._table(name)
        if len(table.parts) > 1:
            rows = self.read(name)
            if table.bucketed and not table.parts[0].buckets:
                rows = rows.repartition(*table.key)
            self.replace(
                name,
                rows,
                table.key,
                table.bucketed,
                table.order,
                _total_rows(table.parts),
            )

    def due_for_rewrite(self, name: str, incoming_rows: int = 0) -> bool:
        """Return whether the table needs compaction.

        External data qualifies as soon as it has a delta, because every upsert requires a full scan until the rewrite.
        """
        base, *deltas = self._table(name).parts
        return _total_rows(deltas) + incoming_rows > COMPACTION_RATIO * base.rows or (
            base.adopted and bool(deltas)
        )

    def _add(self, name: str, rows: DataFrame, size: int | None) -> DataFrame:
        part = self._write(name, self.tables[name], rows, size)
        if part.rows:
            self._make_room(name)
            table = self.tables[name]
            self.tables[name] = replace(table, parts=[*table.parts, part])
        return parquet.read(self.spark, self._location(part), rows.schema)

    def _make_room(self, name: str) -> None:
        table = self.tables[name]
        at_part_limit = len(table.parts) >= MAX_PARTS
        if (table.key or at_part_limit) and self.due_for_rewrite(name):
            self.compact(name)
        elif at_part_limit:
            base, *deltas = table.parts
            merged_df = _merge_parts(
                [self._scan(table, part) for part in deltas], table.key
            )
            self.tables[name] = replace(
                table,
                parts=[base, self._write(name, table, merged_df, _total_rows(deltas))],
            )

    def _write(
        self,
        name: str,
        table: Table,
        rows: DataFrame,
        size: int | None,
        buckets: int = 0,
    ) -> Part:
        folder = files.ManagedFolder(
            self.spark, f"{self.root}/{name}", f"v{self.version}"
        )
        self.written.append(folder)
        target = (
            _MOST_GROUP_ROWS
            if size is None
            else size // shuffle_partitions(self.spark) // _ROW_GROUPS_PER_FILE
        )
        rows_per_group = min(max(target, _LEAST_GROUP_ROWS), _MOST_GROUP_ROWS)
        codec = (
            self.spark.conf.get("spark.sql.parquet.compression.codec", None) or _CODEC
        )
        layout = parquet.Layout(table.key, buckets, table.order, rows_per_group, codec)
        metrics = parquet.write(
            rows, folder.path, size_metrics(rows, table.key), layout
        )
        return Part(
            folder.path.removeprefix(f"{self.root}/"),
            metrics["rows"],
            metrics["bytes"],
            buckets,
        )


class Warehouse:
    """A collection of versioned tables under one root directory.

    Folders written by this instance are deleted once they have been unreferenced for `retention_seconds`,
    which gives active readers time to finish. Folders from earlier runs are never deleted automatically;
    `unused_folders` and `replaced_folders` list them for manual cleanup.
    """

    def __init__(
        self, spark: SparkSession, root: str, retention_seconds: float = 6 * 3600
    ) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self._retention_seconds = retention_seconds
        self._last_used: dict[files.ManagedFolder, float] = {}
        self._known = Snapshot(spark, self.root, 0, {}, {})
        if latest_manifest := files.last_glob_match(
            spark, f"{files.escape_glob(self.root)}/_versions/[0-9]*.json"
        ):
            self._known = self._read_version(latest_manifest)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch space."""
        return cls(spark, scratch_folder(spark, "warehouse").path)

    def current(self) -> Snapshot:
        """Return the latest committed snapshot. Reads from one snapshot are consistent across tables."""
        with _publish_lock:
            while files.exists(
                self.spark, next_manifest := self._version_file(self._known.version + 1)
            ):
                self._known = self._read_version(next_manifest)
            return self._known

    def read(self, name: str) -> DataFrame:
        return self.current().read(name)

    def row_counts(self) -> dict[str, int]:
        snapshot = self.current()
        return {name: snapshot.row_count(name) for name in sorted(snapshot.tables)}

    def sql(self, query: str, parameters: Mapping[str, Any] | None = None) -> DataFrame:
        """Register the current tables as temporary views and run a query, binding `parameters` to `:name` markers."""
        snapshot = self.current()
        for name in snapshot.tables:
            snapshot.read(name).createOrReplaceTempView(name)
        return self.spark.sql(query, dict(parameters or {}))

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Create or replace a single table, and return it as written."""
        with self.change() as txn:
            txn.replace(name, rows)
        return txn.read(name)

    @contextmanager
    def change(self) -> Iterator[WarehouseTransaction]:
        """Open a transaction that commits when the block exits, or rolls back if it raises.

        Rollback deletes the transaction's folders. A task that is still being cancelled may leave an orphaned one.
        """
        txn = WarehouseTransaction(self.current())
        try:
            yield txn
        except Exception:
            for folder in txn.written:
                folder.remove()
            raise
        with _publish_lock:
            previous = self.current()
            self._publish(txn, previous)
            self._retire(txn, previous)

    def unused_folders(self) -> list[str]:
        """List table folders not referenced by the current version. Delete them only when no job is running."""
        referenced = _folders_in_use(self.current())
        all_folders = files.matches(
            self.spark, f"{files.escape_glob(self.root)}/[!_]*/v[0-9]*-*"
        )
        return [path for path in all_folders if path not in referenced]

    def replaced_folders(self, retention_seconds: float = 0) -> dict[str, int]:
        """Return the size in bytes of each superseded folder that has been unreferenced for `retention_seconds`.

        Unlike `unused_folders`, these are safe to delete while jobs run, provided no read outlasts the retention
        period. External (adopted) data is never included.
        """
        live: set[str] = set()
        replaced_at: dict[str, float] = {}
        for version in range(1, self.current().version + 1):
            path = self._version_file(version)
            tables = self._read_version(path).tables.values()
            referenced = {
                f"{self.root}/{part.path}"
                for table in tables
                for part in table.parts
                if not part.adopted
            }
            replaced_at |= dict.fromkeys(
                live - referenced, files.modified_at(self.spark, path)
            )
            live = referenced
        stale = (
            path
            for path, ts in replaced_at.items()
            if path not in live and time.time() - ts >= retention_seconds
        )
        return {
            path: files.total_bytes(self.spark, path)
            for path in sorted(stale)
            if files.exists(self.spark, path)
        }

    def _version_file(self, version: int) -> str:
        return f"{self.root}/_versions/{version:012d}.json"

    def _read_version(self, path: str) -> Snapshot:
        manifest = json.loads(files.read_text(self.spark, path))
        tables = {
            name: Table(**{**table, "parts": [Part(**part) for part in table["parts"]]})
            for name, table in manifest["tables"].items()
        }
        return Snapshot(
            self.spark, self.root, manifest["version"], tables, manifest["notes"]
        )

    def _publish(self, txn: WarehouseTransaction, latest: Snapshot) -> None:
        tables = _three_way_merge(txn.base.tables, txn.tables, latest.tables)
        notes = _three_way_merge(txn.base.notes, txn.notes, latest.notes)
        if (tables, notes) == (latest.tables, latest.notes):
            return
        version = latest.version + 1
        manifest = {
            "version": version,
            "tables": {name: asdict(tables[name]) for name in tables},
            "notes": notes,
        }
        try:
            files.create_text_atomically(
                self.spark, self._version_file(version), json.dumps(manifest)
            )
        except FileExistsError as error:
            raise ConcurrentModificationError(
                f"another job published version {version} of {self.root}"
            ) from error
        self._known = Snapshot(self.spark, self.root, version, tables, notes)

    def _retire(self, txn: WarehouseTransaction, previous: Snapshot) -> None:
        now = time.monotonic()
        self._last_used.update(dict.fromkeys(txn.written, now))
        referenced = _folders_in_use(self._known)
        previously_referenced = _folders_in_use(previous)
        for folder in list(self._last_used):
            if folder.path in previously_referenced:
                self._last_used[folder] = now
            if (
                folder.path not in referenced
                and now - self._last_used[folder] >= self._retention_seconds
            ):
                folder.remove()
                del self._last_used[folder]


def _folders_in_use(snapshot: Snapshot) -> set[str]:
    return {path for name in snapshot.tables for path in snapshot.folders(name)}


def _three_way_merge(base: dict, staged: dict, latest: dict) -> dict:
    """Apply the changes between `base` and `staged` to a copy of `latest`, raising on a write conflict."""
    merged = dict(latest)
    for name in sorted(base.keys() | staged.keys()):
        if staged.get(name) == base.get(name):
            continue
        if latest.get(name) != base.get(name):
            raise ConcurrentModificationError(
                f"another job changed {name!r} in the meantime"
            )
        if name in staged:
            merged[name] = staged[name]
        else:
            del merged[name]
    return merged
