"""Gold layer: build the reports from silver, either in full or incrementally after a merge.

Totals are never updated by subtraction, which would accumulate floating-point error. After a merge, the affected
days are re-aggregated from silver, and the affected groups from their daily subtotals.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.dates import in_date_range, utc_day
from smeltery.layers import reports, silver
from smeltery.layers.reports import (
    CATEGORIES,
    COUNTERPARTY,
    DAILY,
    GOLD_REPORTS,
    Report,
)
from smeltery.operators.joins import join_lookup, join_null_safe
from smeltery.schema import TIME
from smeltery.session import run_concurrently
from smeltery.storage.scratch import materialize
from smeltery.storage.sizes import SizedFrame
from smeltery.warehouse import REMOVED, WarehouseTransaction, Snapshot, Warehouse

log = logging.getLogger(__name__)

# Pre-aggregated tables from which the reports of each grain are derived.
SUBTOTALS = {
    CATEGORIES: "subtotals_by_category",
    COUNTERPARTY: "subtotals_by_counterparty",
}

# Daily subtotal tables. Created lazily by the first merge that needs them, so a full rebuild avoids the cost.
DAILY_SUBTOTALS = {grain: f"daily_{name}" for grain, name in SUBTOTALS.items()}

# Columns needed from a replaced row, besides its timestamp, to identify the groups it belonged to.
GROUPING_COLUMNS = (*CATEGORIES, *COUNTERPARTY)

# Maximum number of affected days to push down to the Parquet scan as range predicates.
_MAX_PUSHDOWN_DAYS = 64

_BUILT_FROM_KEY = "gold.built_from"


def rebuild(
    change: WarehouseTransaction, report_defs: Sequence[Report] = GOLD_REPORTS
) -> dict[str, int]:
    """Rebuild the reports from silver with one column-pruned scan per grain, and return their row counts."""
    facts_df = reports.to_facts(silver.read(change))
    for name in DAILY_SUBTOTALS.values():
        change.drop(name)

    def rebuild_grain(grain: tuple[str, ...] | None) -> None:
        if grain:
            change.replace(
                SUBTOTALS[grain], reports.sum_facts(facts_df, *grain), key=grain
            )
        _write_reports(
            change,
            report_defs,
            grain,
            change.read(SUBTOTALS[grain]) if grain else facts_df,
        )

    run_concurrently(
        change.spark,
        [
            partial(rebuild_grain, grain)
            for grain in dict.fromkeys(report.grain for report in report_defs)
        ],
    )
    change.notes[_BUILT_FROM_KEY] = (
        change.folders(silver.SILVER) if set(GOLD_REPORTS) <= set(report_defs) else None
    )
    row_counts = {report.name: change.row_count(report.name) for report in report_defs}
    for name, count in row_counts.items():
        log.info("%s: %d rows", name, count)
    return row_counts


def _write_reports(
    change: WarehouseTransaction,
    report_defs: Sequence[Report],
    grain: tuple[str, ...] | None,
    facts_df: DataFrame,
) -> None:
    def write_report(report: Report) -> None:
        change.replace(report.name, report.from_facts(facts_df))

    run_concurrently(
        change.spark,
        [
            partial(write_report, report)
            for report in report_defs
            if report.grain == grain
        ],
    )


def is_current(snapshot: Snapshot) -> bool:
    """Return whether the six gold tables are up to date with silver."""
    return snapshot.has(silver.SILVER) and snapshot.notes.get(
        _BUILT_FROM_KEY
    ) == snapshot.folders(silver.SILVER)


def merge_and_refresh(
    change: WarehouseTransaction,
    incoming: DataFrame,
    size: int | None = None,
    arrival: Column | str = "file_id",
    any_order: bool = False,
    held: DataFrame | None = None,
) -> silver.MergeCounts:
    """Merge incoming rows as `silver.merge` does, and refresh all six gold tables.

    Only the affected days and groups are recomputed, regardless of batch size. Missing or stale gold tables are
    rebuilt in full. If the existing row versions are passed as `held`, they must include `GROUPING_COLUMNS`.
    """
    size = incoming.count() if size is None else size
    if not is_current(change):
        merge_counts = silver.merge(change, incoming, size, arrival, any_order, held)
        rebuild(change)
        return merge_counts
    held = (
        silver.read_existing_versions(change, incoming, size, GROUPING_COLUMNS)
        if held is None
        else held
    )
    merge_counts, row_images_df = silver.merge_with_images(
        change, incoming, size, held, arrival, any_order
    )
    if merge_counts.upserted:
        affected_groups = _get_affected_groups(row_images_df, GROUPING_COLUMNS)
        affected_df = _read_affected_days(change, affected_groups)
        subtotal_tasks = [
            partial(_refresh_subtotals, change, grain, affected_groups, affected_df)
            for grain in SUBTOTALS
        ]
        run_concurrently(
            change.spark,
            [
                *subtotal_tasks,
                partial(_refresh_daily, change, affected_groups, affected_df),
            ],
        )
        change.notes[_BUILT_FROM_KEY] = change.folders(silver.SILVER)
    return merge_counts


def rebuild_if_stale(change: WarehouseTransaction) -> None:
    """Rebuild gold unless it is already up to date with silver."""
    if not is_current(change):
        rebuild(change)


def refresh_days(change: WarehouseTransaction, row_images_df: DataFrame) -> DataFrame:
    """Recompute the daily table for the days in a merge's before and after images.

    Return one row per affected day. A day with no remaining transactions is deleted from the table and
    returned with counts of 0.
    """
    affected_days = _get_affected_groups(row_images_df, ())
    _refresh_daily(change, affected_days, _read_affected_days(change, affected_days))
    refreshed_df = join_null_safe(
        affected_days.frame, change.read(DAILY.name), ["day"], "left"
    )
    return refreshed_df.fillna(0, ["txn_count", "unique_accounts"])


def _get_affected_groups(
    row_images_df: DataFrame, group_cols: Sequence[str]
) -> SizedFrame:
    """Return the distinct combinations of `day` and `group_cols` across the before and after images."""
    new_key, old_key = (
        F.struct(
            utc_day(f"{prefix}{TIME}").alias("day"),
            *(F.col(f"{prefix}{name}") for name in group_cols),
        )
        for prefix in ("", "old.")
    )
    return materialize(
        row_images_df.select(
            F.inline(
                F.array(new_key, F.when(F.isnull("old"), new_key).otherwise(old_key))
            )
        ).distinct()
    )


def _read_affected_days(snapshot: Snapshot, touched: SizedFrame) -> DataFrame:
    """Read the silver rows for the affected days and add a `day` column.

    Silver is sorted by time, so the scan can skip the other days.
    """
    silver_df = silver.read(snapshot).withColumn("day", utc_day(TIME))
    days_df = touched.frame.select("day").distinct()
    epoch_days = [
        epoch_day
        for (epoch_day,) in days_df.select(F.unix_date("day"))
        .orderBy("day")
        .take(_MAX_PUSHDOWN_DAYS + 1)
    ]
    if len(epoch_days) <= _MAX_PUSHDOWN_DAYS:
        return silver_df.where(_build_day_filter(epoch_days))
    return join_lookup(silver_df, touched.bounding(days_df), ["day"], "left_semi")


def _refresh_daily(
    change: WarehouseTransaction, touched: SizedFrame, rows: DataFrame
) -> None:
    affected_days = touched.bounding(touched.frame.select("day").distinct())
    unchanged_df = join_lookup(
        change.read(DAILY.name), affected_days, ["day"], "left_anti"
    )
    change.replace(
        DAILY.name, unchanged_df.unionByName(reports.daily(rows)).hint("rebalance")
    )


def _refresh_subtotals(
    change: WarehouseTransaction,
    grain: tuple[str, ...],
    touched: SizedFrame,
    rows: DataFrame,
) -> None:
    # Put the most selective column first, since lookups use it for row group pruning.
    group_cols = list(reversed(grain))
    daily_table = DAILY_SUBTOTALS[grain]
    daily_key_cols = [*group_cols, "day"]
    if change.has(daily_table):
        change.upsert(
            daily_table,
            _recompute_group_totals(touched, reports.to_facts(rows), daily_key_cols),
            daily_key_cols,
            touched.rows,
        )
    else:
        backfill_df = reports.sum_facts(
            reports.to_facts(silver.read(change)),
            *group_cols,
            utc_day(TIME).alias("day"),
        )
        change.replace(
            daily_table,
            backfill_df,
            daily_key_cols,
            order=group_cols,
            size=change.row_bound(silver.SILVER),
        )
    daily_totals_df = change.lookup(
        daily_table, touched.frame, touched.rows, on=group_cols
    )
    change.upsert(
        SUBTOTALS[grain],
        _recompute_group_totals(touched, daily_totals_df, grain),
        grain,
    )
    _write_reports(change, GOLD_REPORTS, grain, change.read(SUBTOTALS[grain]))


def _recompute_group_totals(
    touched: SizedFrame, facts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the totals to upsert for the affected groups, marking groups with no facts for deletion."""
    affected_groups = touched.bounding(touched.frame.select(*group_cols))
    matched_df = join_lookup(facts_df, affected_groups, group_cols, "left_semi").select(
        *group_cols, *reports.MEASURES
    )
    totals_df = reports.sum_facts(
        matched_df.unionByName(affected_groups.frame, allowMissingColumns=True),
        *group_cols,
    )
    return totals_df.withColumn(REMOVED, F.isnull("txn_count"))


def _build_day_filter(epoch_days: Sequence[int | None]) -> Column:
    predicates = (
        F.isnull(TIME) if day is None else in_date_range(TIME, day, day + 1)
        for day in epoch_days
    )
    return reduce(or_, predicates, F.lit(False))


def read_all(snapshot: Snapshot) -> dict[str, DataFrame]:
    return {report.name: snapshot.read(report.name) for report in GOLD_REPORTS}


def build_overview(
    read_table: Callable[[str], DataFrame], report_defs: Sequence[Report] = GOLD_REPORTS
) -> DataFrame:
    """Union the stored reports into a common schema: `table_name`, `group_key`, `txn_count`, `total_amount`."""
    report_dfs = (
        read_table(report.name).selectExpr(
            f"'{report.name}' AS table_name",
            f"CAST({report.group} AS string) AS group_key",
            "txn_count",
            f"{report.amount} AS total_amount",
        )
        for report in report_defs
    )
    return reduce(DataFrame.unionByName, report_dfs)


def preview(warehouse: Warehouse, name: str, rows: int = 5) -> DataFrame:
    """Return the first rows of a stored report in its sort order."""
    return reports.get(name).in_order(warehouse.read(name)).limit(rows)
