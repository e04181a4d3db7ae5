"""Pure-Python reference implementation of the silver upsert. Merges files sequentially to verify the Spark jobs."""

from __future__ import annotations

import math
from collections.abc import Iterable

from smeltery.layers.silver import MergeCounts
from tests.making import Txn


class ReferenceSilver:
    def __init__(self, *files: Iterable[Txn]) -> None:
        self._held: dict[str, Txn] = {}
        for rows in files:
            self.merge(rows)

    def merge(self, rows: Iterable[Txn]) -> MergeCounts:
        latest_by_id: dict[str, Txn] = {}
        for row in rows:
            latest = latest_by_id.get(row.transaction_id)
            if row.transaction_id and (latest is None or _is_later(row, latest)):
                latest_by_id[row.transaction_id] = row
        inserted = updated = 0
        for key, incoming in latest_by_id.items():
            existing = self._held.get(key)
            if (
                existing is None
                or existing.transaction_timestamp is None
                or _is_later(incoming, existing)
            ):
                self._held[key] = (
                    incoming._replace(amount=None)
                    if math.isnan(incoming.amount or 0)
                    else incoming
                )
                inserted = inserted + (existing is None)
                updated = updated + (existing is not None)
        return MergeCounts(len(latest_by_id), inserted, updated)

    def rows(self) -> list[tuple]:
        return [row.values for row in self._held.values()]


def _is_later(txn: Txn, other: Txn) -> bool:
    timestamp = txn.transaction_timestamp
    other_timestamp = other.transaction_timestamp
    return timestamp is not None and (
        other_timestamp is None or timestamp > other_timestamp
    )
