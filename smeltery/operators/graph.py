"""Iterative graph algorithms implemented with joins and aggregations.

Edges have the non-null columns `source` and `target`. Each iteration is materialized to shared scratch storage,
which keeps query plans short and limits recomputation after an executor loss to that iteration.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.values import null_to_zero
from smeltery.operators.joins import PartitionedRows, join_lookup, partitioned_for_joins
from smeltery.operators.running import OrderedGroups, agg_preceding
from smeltery.storage.scratch import Materialized, materialize
from smeltery.storage.sizes import SizedFrame

# Reusing the vertex ranking for a few contractions lets a hub inherit its neighbours' minimum rank and then
# merge all the others in one step. Reseeding periodically keeps long chains shrinking geometrically.
_CONTRACTIONS_PER_RANKING = 4

# Most searches converge within this many iterations and so avoid the cost of path doubling.
_ITERATIONS_PER_DOUBLING = 8


def connected_components(edges: DataFrame, may_broadcast: bool = True) -> DataFrame:
    """Return `vertex` and `component` (a representative vertex) for every bigint vertex connected to another.

    Each vertex is relabelled to the minimum-rank vertex among itself and its neighbours under a random ranking,
    which contracts the graph by a constant factor. The number of iterations is thus logarithmic in component
    size, regardless of diameter (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). With `may_broadcast`, label mappings are broadcast when their measured size allows it.
    Otherwise their joins are left to adaptive query execution, which splits skewed partitions.
    """
    relabel = partial(_relabel_vertices, may_broadcast=may_broadcast)
    remaining_edges = materialize(_deduplicate_edges(edges))
    mappings: list[Materialized] = []
    while remaining_edges.rows:
        mapping = materialize(
            _min_rank_neighbours(
                remaining_edges.frame, seed=len(mappings) // _CONTRACTIONS_PER_RANKING
            )
        )
        mappings.append(mapping)
        contracted = materialize(
            _deduplicate_edges(
                relabel(
                    relabel(remaining_edges.frame, "source", mapping), "target", mapping
                )
            )
        )
        remaining_edges.discard()
        remaining_edges = contracted
    if not mappings:
        return remaining_edges.frame.toDF("vertex", "component")
    components: SizedFrame = mappings.pop()
    for previous in reversed(mappings):
        components = previous.bounding(relabel(previous.frame, "component", components))
    return components.frame


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("source", "target").alias("source"), F.greatest(
        "source", "target"
    ).alias("target")
    return edges.where("source != target").select(*endpoints).distinct()


def _min_rank_neighbours(links: DataFrame, seed: int) -> DataFrame:
    def rank(vertex: str):
        return F.xxhash64(F.lit(seed), vertex)

    min_rank_endpoint = F.when(
        rank("source") <= rank("target"), F.col("source")
    ).otherwise(F.col("target"))
    candidates = links.select(
        F.explode(F.array("source", "target")).alias("vertex"),
        min_rank_endpoint.alias("offered"),
    )
    return candidates.groupBy("vertex").agg(
        F.min_by("offered", rank("offered")).alias("component")
    )


def _relabel_vertices(
    rows: DataFrame, column: str, renaming: SizedFrame, may_broadcast: bool
) -> DataFrame:
    new_labels = renaming.bounding(renaming.frame.toDF(column, "_renamed"))
    if may_broadcast:
        joined = join_lookup(rows, new_labels, [column], "left", null_keys=False)
    else:
        joined = rows.join(new_labels.frame, column, "left")
    return joined.withColumn(column, F.coalesce("_renamed", column)).select(
        rows.columns
    )


def page_rank(
    vertices: SizedFrame, edges: SizedFrame, iterations: int, damping: float
) -> DataFrame:
    """Add a PageRank `score` to each vertex. An edge's `share` is the fraction of its source's score it propagates.

    A score is the contribution `received` along incoming edges plus a uniform base score, which redistributes
    the teleport mass and the scores of dangling vertices.
    """
    vertex_count = max(vertices.rows, 1)
    received = vertices.frame.select("vertex", F.lit(0.0).alias("received"))
    base_score = 1 / vertex_count
    totals = [null_to_zero(F.sum(name)).alias(name) for name in ("relayed", "shares")]
    sums = None
    with partitioned_for_joins(edges, ["source"]) as by_source:
        for _ in range(iterations):
            # Apply the base score outside the edge aggregation so every iteration reuses the same generated code.
            incoming = (
                by_source.join(received.withColumnRenamed("vertex", "source"), "left")
                .groupBy(F.col("target").alias("vertex"))
                .agg(
                    F.sum(null_to_zero("received") * F.col("share")).alias("relayed"),
                    F.sum("share").alias("shares"),
                )
            )
            previous, sums = sums, materialize(incoming, *totals)
            if previous:
                previous.discard()
            contribution = damping * (F.col("relayed") + base_score * F.col("shares"))
            received = sums.frame.select("vertex", contribution.alias("received"))
            base_score = (
                1
                - damping
                * (sums.metrics["relayed"] + base_score * sums.metrics["shares"])
            ) / vertex_count
    scored = vertices.frame.join(received, "vertex", "left")
    return scored.withColumn("score", null_to_zero("received") + base_score).drop(
        "received"
    )


def earliest_arrivals(start_vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return `vertex` and earliest `reached_at` for all vertices reachable from `start_vertices` (same two columns).

    An edge can be traversed at its time `at` if its source was reached by then. Only vertices whose arrival time
    just improved form the next frontier, and the search ends when it is empty. Long searches periodically add
    shortcuts of twice the previous length (path doubling), so a long chain takes logarithmically many iterations.
    """
    reached = materialize(
        start_vertices.select("vertex", "reached_at", F.lit(True).alias("improved")),
        _improved_count(),
    )
    longest = materialize(
        edges.selectExpr("source", "target", "at AS departs", "at AS arrives")
    )
    paths: SizedFrame = longest
    while True:
        with partitioned_for_joins(paths, ["source"]) as by_source:
            for _ in range(_ITERATIONS_PER_DOUBLING):
                previous, reached = reached, materialize(
                    _relax_paths(reached.frame, by_source), _improved_count()
                )
                previous.discard()
                if not reached.metrics["improved"]:
                    return reached.frame.drop("improved")
        longest = materialize(_double_paths(longest))
        paths = SizedFrame(
            paths.frame.unionByName(longest.frame),
            paths.rows + longest.rows,
            paths.bytes + longest.bytes,
        )


def _improved_count() -> Column:
    return F.count_if("improved").alias("improved")


def _relax_paths(reached: DataFrame, paths: PartitionedRows) -> DataFrame:
    frontier = reached.where("improved").select(
        F.col("vertex").alias("source"), "reached_at"
    )
    candidates = (
        paths.join(frontier)
        .where("departs >= reached_at")
        .select(F.col("target").alias("vertex"), "arrives")
    )
    return (
        reached.unionByName(candidates, allowMissingColumns=True)
        .groupBy("vertex")
        .agg(F.min("reached_at").alias("known"), F.min("arrives").alias("offered"))
        .withColumn("improved", F.expr("known IS NULL OR offered < known"))
        .select("vertex", F.least("known", "offered").alias("reached_at"), "improved")
    )


def _double_paths(paths: SizedFrame) -> DataFrame:
    """Prepend to each path only the latest one reaching its source by departure, so the path count cannot grow."""
    arrivals = paths.frame.selectExpr(
        "target AS stop",
        "arrives AS time",
        "struct(arrives, departs, source) AS feeder",
    )
    departures = paths.frame.selectExpr(
        "source AS stop", "departs AS time", "target", "arrives"
    )
    # Arrivals have a null target, so they sort before departures with the same timestamp.
    events = arrivals.unionByName(departures, allowMissingColumns=True)
    timeline = OrderedGroups(
        events, ["stop"], ["time", "target", "feeder"], 2 * paths.rows
    )
    linked = timeline.add(
        timeline.shrink_large(events, DataFrame.distinct),
        last=agg_preceding(F.max, "feeder"),
    )
    return linked.where("last.source != target").select(
        "last.source", "target", "last.departs", "arrives"
    )
