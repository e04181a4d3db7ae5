"""Near-duplicate embedding detection using an exact range join.

On the unit sphere, a minimum cosine similarity is equivalent to a maximum distance. Pivots partition the sphere into
Voronoi cells, with each vector assigned to its nearest pivot. A vector also probes other cells whose boundaries lie
within that distance; by the triangle inequality, no other cell can contain a match. Each cell is then joined
independently using matrix multiplication.

The number of cells probed depends on the data. Clustered embeddings probe few cells. Uniformly distributed
high-dimensional vectors probe nearly all of them, in which case any exact join does quadratic work.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.values import finite, null_to_zero
from smeltery.llm.arrays import (
    RaggedArray,
    union_components,
    lengths_to_offsets,
    concat_ranges,
)
from smeltery.llm.execution import (
    Columns,
    batch_to_columns,
    map_batches,
    materialize_step,
)
from smeltery.operators.graph import connected_components

_MATMUL_BATCH_ROWS = 256

# Widens the search to allow for rounding error. This can add cell probes, but never false matches.
_TOLERANCE = 1e-7


def find_near_duplicate_clusters(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    cell_rows: int = 8192,
    max_pivots: int = 8192,
) -> DataFrame:
    """Return each row's `vec_id`, `n_links`, `component_id` (the minimum id in its cluster) and `kept` flag.

    Two rows are linked if the double-precision cosine similarity of their `embedding`s is at least `min_cosine`.
    Vectors that are null, zero or contain a null or non-finite element are never linked, nor are vectors of different
    dimensions. Duplicate rows are linked to each other, and null ids sort last.

    One pivot is chosen per `cell_rows` distinct vectors, up to `max_pivots`. Oversized cells are split into blocks,
    each compared with every vector that probes the cell, so neither parameter affects the result.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be between -1 and 1")
    is_valid = F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)
    digest = F.when(
        is_valid, F.struct(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding"))
    )
    hashed_df = vectors.select("vec_id", "embedding", digest.alias("digest"))
    valid_df = hashed_df.where("digest IS NOT NULL")
    aggs = (
        F.first("embedding").alias("embedding"),
        F.count("*").alias("copies"),
        F.min("vec_id").alias("least_id"),
    )
    points = materialize_step(
        valid_df.groupBy("digest")
        .agg(*aggs)
        .withColumn("node", F.monotonically_increasing_id())
    )

    pivot_count = min(math.ceil(points.rows / cell_rows), max_pivots)
    pivots = [
        row["embedding"]
        for row in points.frame.orderBy("digest").limit(pivot_count).collect()
    ]
    assigned_df = materialize_step(
        _place(points.frame.select("node", "copies", "embedding"), pivots, min_cosine)
    ).frame
    tiles = _build_tiles(assigned_df, cell_rows).groupBy("cell", "block", "party")
    matches = tiles.applyInArrow(
        lambda tile: _join_tile(tile, min_cosine),
        "node bigint, links bigint, root bigint",
    )

    clusters = valid_df.join(
        _assign_clusters(points.frame, materialize_step(matches).frame), "digest"
    )
    invalid_df = hashed_df.where("digest IS NULL").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return (
        clusters.select(invalid_df.columns)
        .unionByName(invalid_df)
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def _assign_clusters(points: DataFrame, matches: DataFrame) -> DataFrame:
    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
    edges = matches.selectExpr("node AS source", "root AS target")
    components = connected_components(edges, may_broadcast=False).toDF(
        "node", "component"
    )
    joined_df = points.join(degrees, "node", "left").join(components, "node", "left")
    n_links = null_to_zero("links") + F.col("copies") - 1
    component = F.coalesce("component", "node")
    labelled_df = materialize_step(
        joined_df.select(
            "digest", "least_id", n_links.alias("n_links"), component.alias("component")
        )
    ).frame
    min_ids = materialize_step(
        labelled_df.groupBy("component").agg(F.min("least_id").alias("component_id"))
    ).frame
    return labelled_df.join(min_ids, "component")


def _normalize_vectors(vectors: RaggedArray, width: int = 0) -> np.ndarray:
    """Return a matrix of L2-normalized row vectors, zero-padded to the same width."""
    matrix = np.zeros((len(vectors), vectors.lengths.max(initial=width)))
    matrix.ravel()[
        concat_ranges(np.arange(len(vectors)) * matrix.shape[1], vectors.lengths)
    ] = vectors.values
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    matrix = np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))[1]
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _place(
    points: DataFrame, pivots: list[list[float]], min_cosine: float
) -> DataFrame:
    """Add each vector's nearest cell (`home`) and the cells it probes (`visits`), including its own."""
    pivots = _normalize_vectors(
        RaggedArray.of_lists(pa.array(pivots, pa.list_(pa.float64())))
    )
    radius = math.sqrt(2 - 2 * min_cosine)

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        cells = np.arange(len(pivots))
        width = pivots.shape[1]
        for batch in batches:
            for start in range(0, len(batch), _MATMUL_BATCH_ROWS):
                chunk = batch.slice(start, _MATMUL_BATCH_ROWS)
                cosines = (
                    _normalize_vectors(RaggedArray.of_lists(chunk["embedding"]), width)[
                        :, :width
                    ]
                    @ pivots.T
                )
                home_cells = cosines.argmax(axis=1)
                # The distance to a cell boundary is the cosine difference divided by the distance between the pivots.
                pivot_distances = np.sqrt(
                    (2 - 2 * pivots[home_cells] @ pivots.T).clip(min=0)
                )
                probe_mask = (
                    cosines.max(axis=1, keepdims=True) - cosines
                    <= radius * pivot_distances + _TOLERANCE
                )
                # Probe each pair of cells in one direction only; alternate the direction to balance the load.
                probe_mask &= ((home_cells[:, None] + cells) % 2 == 1) == (
                    home_cells[:, None] < cells
                )
                probe_cells = RaggedArray(
                    np.nonzero(probe_mask)[1],
                    lengths_to_offsets(probe_mask.sum(axis=1)),
                ).to_lists()
                yield {
                    **batch_to_columns(chunk),
                    "home": home_cells,
                    "visits": probe_cells,
                }

    return map_batches(
        points, assign_batches, f"{points.schema.toDDL()}, home int, visits array<int>"
    )


def _build_tiles(assigned_df: DataFrame, cell_rows: int) -> DataFrame:
    """Salt each cell into bounded tiles, pairing every build-side `block` with every probe-side `party`."""
    probe_df = assigned_df.withColumn("cell", F.explode("visits"))
    build_buckets = F.count_if(F.col("cell") == F.col("home")) / (2 * cell_rows)
    probe_buckets = F.count("*") / (2 * cell_rows)
    counts = probe_df.groupBy("cell").agg(
        F.ceil(build_buckets).alias("blocks"), F.ceil(probe_buckets).alias("parties")
    )
    counts = materialize_step(counts.where("blocks > 0")).join_side()

    def hash_salt(count_col: str) -> Column:
        return F.pmod(F.xxhash64("node"), count_col)

    def explode_salts(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    def assign_tiles(
        df: DataFrame, is_build_side: bool, build_salt: Column, probe_salt: Column
    ) -> DataFrame:
        tile_cols = (
            build_salt.alias("block"),
            probe_salt.alias("party"),
            F.lit(is_build_side).alias("resident"),
        )
        return df.join(counts, "cell").select(
            "cell", *tile_cols, "node", "copies", "embedding", "home"
        )

    build_df = assign_tiles(
        assigned_df.withColumn("cell", F.col("home")),
        True,
        hash_salt("blocks"),
        explode_salts("parties"),
    )
    return build_df.unionByName(
        assign_tiles(probe_df, False, explode_salts("blocks"), hash_salt("parties"))
    )


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return the match count (`links`) and component `root` of each vector with a match in this tile."""
    is_build_side, cells, home_cells, nodes, copies = (
        tile[name].to_numpy() for name in ("resident", "cell", "home", "node", "copies")
    )
    vectors = RaggedArray.of_lists(tile["embedding"].combine_chunks())
    unit_vectors = _normalize_vectors(vectors)
    lengths = vectors.lengths
    build_indices = np.flatnonzero(is_build_side)
    probe_indices = np.flatnonzero(~is_build_side)
    build_vectors = np.ascontiguousarray(unit_vectors[build_indices].T)
    link_counts = np.zeros(len(tile), np.int64)
    labels = np.arange(len(tile))
    for start in range(0, len(probe_indices), _MATMUL_BATCH_ROWS):
        probe_batch = probe_indices[start : start + _MATMUL_BATCH_ROWS]
        is_similar = unit_vectors[probe_batch] @ build_vectors >= min_cosine
        row_mask = is_similar.any(axis=1)
        col_mask = is_similar.any(axis=0)
        left = probe_batch[row_mask]
        right = build_indices[col_mask]
        adjacency = is_similar[row_mask].compress(col_mask, axis=1)
        # Vectors also probe their own cell, so same-cell pairs appear twice. Count each pair once.
        adjacency &= (home_cells[left, None] != cells[0]) | (
            nodes[left, None] < nodes[right]
        )
        adjacency &= lengths[left, None] == lengths[right]
        link_counts[left] += np.einsum("ij,j->i", adjacency, copies[right])
        link_counts[right] += np.einsum("ij,i->j", adjacency, copies[left])
        labels = _merge_linked_components(labels, left, right, adjacency)
    return pa.table(
        {"node": nodes, "links": link_counts, "root": nodes[labels]}
    ).filter(link_counts > 0)


def _merge_linked_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> np.ndarray:
    """Merge components connected by an adjacency matrix without enumerating every pair in a dense cluster.

    In each iteration, every vector follows one edge out of its component, at least halving the number left to merge.
    """
    while (adjacency := adjacency & (labels[left, None] != labels[right])).any():
        row_mask = adjacency.any(axis=1)
        col_mask = adjacency.any(axis=0)
        labels = union_components(
            labels, left[row_mask], right[adjacency.argmax(axis=1)[row_mask]]
        )
        labels = union_components(
            labels, left[adjacency.argmax(axis=0)[col_mask]], right[col_mask]
        )
    return labels
