"""Cluster MinHash LSH candidates into connected components using an exact Jaccard similarity threshold.

Candidate pairs are never materialized as rows. Each bucket is assigned to its most central member (the pivot), and
a task compares the texts in a pivot's group with one matrix multiplication, emitting a single link per text.

Large groups are split into blocks that each include the pivot, which takes linear work and connects most
near-duplicates. Only unmatched texts (those not connected to the pivot) can still be missing a link. Texts that
share a shingle that is rare within the group are then compared in small subgroups. This resolves every unmatched
text whose frequent shingles alone cannot meet the threshold. The rest are compared with progressively more blocks
until they connect to the pivot or all blocks are exhausted, so no link between texts that share a bucket is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm import spans
from smeltery.llm.arrays import (
    RaggedArray,
    run_start_mask,
    union_components,
    mix64,
    rows_as_lists,
)
from smeltery.llm.execution import (
    ROW_KEY,
    TRUSTED_ESTIMATE_BYTES,
    Columns,
    iter_chunks,
    batch_to_columns,
    map_batches,
    materialize_step,
    iter_group_chunks,
    find_duplicate_key_candidates,
)
from smeltery.llm.words import lower_ascii, build_shingle_sets, split_words
from smeltery.operators.graph import connected_components
from smeltery.session import broadcasts_up_to
from smeltery.storage.scratch import Materialized

# Per-text signature: byte span, size and digest of the shingle set, and one LSH bucket per band.
SIGNATURE_SCHEMA = (
    "start int, end int, size bigint, digest binary, buckets array<bigint>"
)

# When sizing blocks, this many shingles count as one additional text.
_SHINGLES_PER_MEMBER = 2048
_MATRIX_COLUMNS = 4096

# Each pass multiplies the number of blocks that unmatched texts have been compared with by this factor.
_PASS_GROWTH_FACTOR = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their ASCII-lowercased `shingle_words`-word shingles have a Jaccard similarity of `percent` or more.

    `block_members` is the approximate maximum number of texts compared at once; it does not affect results.
    """

    shingle_words: int = 5
    percent: int = 75
    block_members: int = 256

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.block_members < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(f"impossible {self}")

    def shingles(self, texts: RaggedArray) -> RaggedArray:
        return build_shingle_sets(
            split_words(lower_ascii(texts)).hashes, self.shingle_words
        )


@dataclass(frozen=True)
class Banding:
    """LSH banding for a signature of `bands` * `rows` values. Texts that agree in all rows of a band share a bucket."""

    bands: int
    rows: int

    @property
    def coordinates(self) -> int:
        return self.bands * self.rows

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with the given similarity share a bucket."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    @classmethod
    def tuned(cls, similarity: float, recall: float, max_coordinates: int) -> Banding:
        """Return the banding that meets the target recall with the most rows per band (fewest false positives)."""
        for rows in range(max_coordinates, 0, -1):
            for bands in range(1, max_coordinates // rows + 1):
                if cls(bands, rows).recall(similarity) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_coordinates} coordinates cannot reach a recall of {recall} at {similarity}"
        )

    def describe(self, shingle_sets: RaggedArray, signatures: np.ndarray) -> Columns:
        """Compute the `size`, `digest` and `buckets` columns for shingle sets, given one signature per row."""
        buckets = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.rows):
            buckets = mix64(buckets + signatures[:, row :: self.rows])
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
        return {
            "size": shingle_sets.lengths,
            "digest": digests,
            "buckets": rows_as_lists(buckets.view(np.int64)),
        }


def find_similar_components(
    signatures: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return every text that is similar to another, with the `first` member of its component in document order.

    `signatures` is a materialized table of `ROW_KEY`, the `SIGNATURE_SCHEMA` columns and a unique `node` id. `texts`
    provides the `text` for each `ROW_KEY`. Texts without shingles never match.
    """
    signatures = signatures.where("size > 0")
    links = _link_exact_duplicates(signatures)
    groups = _build_candidate_groups(signatures, links)
    members = materialize_step(
        signatures.join(groups, "node", "left_semi").drop("digest", "buckets")
    )
    if members.rows:
        contents = spans.fetch_span_bytes(
            texts, members.frame, members.rows
        ).frame.select("node", "size", "data")
        links = links.unionByName(
            _verify_candidate_links(groups, contents, config, rare=config.block_members)
        )
    with broadcasts_up_to(signatures.sparkSession, TRUSTED_ESTIMATE_BYTES):
        components = connected_components(
            links.toDF("source", "target"), may_broadcast=False
        )
    components = components.toDF("node", "component")
    linked = materialize_step(
        signatures.select("node", *ROW_KEY, "start", "end").join(components, "node")
    ).frame
    representatives = materialize_step(
        linked.groupBy("component").agg(
            F.min(F.struct(*ROW_KEY, "start", "node")).alias("first")
        )
    ).frame
    return linked.join(representatives, "component").drop("component")


def _link_exact_duplicates(signatures: DataFrame) -> DataFrame:
    """Link each duplicate `node` to the `root` that represents all texts with an identical shingle set."""
    digest_counts = signatures.groupBy("digest").agg(
        F.min("node").alias("root"), F.count("*").alias("copies")
    )
    roots = materialize_step(digest_counts.where("copies > 1")).frame
    return materialize_step(
        signatures.join(roots, "digest").where("node != root").select("node", "root")
    ).frame


def _build_candidate_groups(
    signatures: DataFrame, exact_duplicates: DataFrame
) -> DataFrame:
    """Return (`pivot`, `node`) rows that place all members of a bucket in one pivot's group, including the pivot.

    Centrality is the total size of a text's shared buckets. Each bucket is assigned to the most central text that
    shares any bucket with its most central member, so near-duplicates usually form one group instead of one per band.
    """
    node_buckets = signatures.select("node", F.explode("buckets").alias("bucket"))
    members = materialize_step(
        find_duplicate_key_candidates(node_buckets, "bucket").join(
            exact_duplicates, "node", "left_anti"
        )
    ).frame
    bucket_sizes = materialize_step(
        members.groupBy("bucket").count().where("count > 1")
    ).frame
    centrality_aggs = F.sum("count").alias("company"), F.collect_list("bucket").alias(
        "buckets"
    )
    centrality = materialize_step(
        members.join(bucket_sizes, "bucket").groupBy("node").agg(*centrality_aggs)
    ).frame
    members = centrality.select("node", "company", F.explode("buckets").alias("bucket"))
    bucket_heads = materialize_step(
        members.groupBy("bucket").agg(F.max(F.struct("company", "node")).alias("head"))
    ).frame
    head_aggs = F.max("head").node.alias("pivot"), F.collect_set("head.node").alias(
        "heads"
    )
    node_heads = materialize_step(
        members.join(bucket_heads, "bucket").groupBy("node").agg(*head_aggs)
    ).frame
    pivots = node_heads.selectExpr("node AS head", "pivot")
    assignments = node_heads.select("node", F.explode("heads").alias("head")).join(
        pivots, "head"
    )
    return materialize_step(
        assignments.select(
            "pivot", F.explode(F.array("node", "pivot")).alias("node")
        ).distinct()
    ).frame


def _verify_candidate_links(
    groups: DataFrame, contents: DataFrame, config: SimilarityConfig, rare: int
) -> DataFrame:
    """Return (`node`, `root`) links connecting each group's similar texts. Rare shingles occur in at most `rare` texts."""
    by_pivot = groups.join(contents.drop("data"), "node").groupBy("pivot")
    group_stats = materialize_step(
        by_pivot.agg(
            _block_count(config).alias("blocks"), F.min("size").alias("least_size")
        )
    ).frame
    members = groups.join(group_stats, "pivot").withColumn(
        "anchored", F.col("node") == F.col("pivot")
    )
    block_ids = F.when(F.col("anchored"), F.expr("sequence(0, blocks - 1)")).otherwise(
        F.array(_block_id("blocks"))
    )
    cells = members.withColumn("block", F.explode(block_ids)).withColumn(
        "cell", F.xxhash64("pivot", "block")
    )
    compared = _compare_within_cells(cells.join(contents, "node"), config, blocks_met=1)
    link_dfs = [compared.frame]
    if compared.metrics["strays"]:
        multi_block_members = compared.frame.where(
            "blocks > 1 AND node != pivot"
        ).withColumn("anchored", F.expr("root = pivot"))
        enriched = multi_block_members.join(group_stats.drop("blocks"), "pivot").join(
            contents.drop("size"), "node"
        )
        link_dfs += _link_unmatched_members(
            materialize_step(enriched).frame, config, rare
        )
    return reduce(
        DataFrame.unionByName, (links.select("node", "root") for links in link_dfs)
    ).where("node != root")


def _link_unmatched_members(
    members: DataFrame, config: SimilarityConfig, rare: int
) -> Iterator[DataFrame]:
    contents = members.select("node", "size", "data").dropDuplicates(["node"])
    rare_counts = _count_rare_shingles(members, config, rare)
    if rare_counts.metrics["shared"]:
        subgroups = (
            rare_counts.frame.selectExpr("first_holder AS pivot", "node")
            .dropna()
            .distinct()
        )
        yield _verify_candidate_links(
            materialize_step(subgroups).frame, contents, config, rare=1
        )
    rare_totals = rare_counts.frame.groupBy("pivot", "node").agg(
        F.sum("count").alias("apart")
    )
    member_stats = (
        members.drop("data").join(rare_totals, ["pivot", "node"], "left").fillna(0)
    )
    # Jaccard upper bound: assume the other text has all of this text's frequent shingles and the group's minimum size.
    can_match = F.expr(
        f"100 * (size - apart) >= {config.percent} * greatest(size, least_size + apart)"
    )
    yield from _compare_unmatched_blocks(
        materialize_step(member_stats.where(F.col("anchored") | can_match)).frame,
        contents,
        config,
    )


def _block_count(config: SimilarityConfig) -> Column:
    return F.ceil(
        F.sum(F.col("size") + _SHINGLES_PER_MEMBER)
        / (_SHINGLES_PER_MEMBER * config.block_members)
    )


def _block_id(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), block_count_col)


def _compare_unmatched_blocks(
    candidates: DataFrame, contents: DataFrame, config: SimilarityConfig
) -> Iterator[DataFrame]:
    """Compare each block of a group's unmatched texts with blocks of its `candidates`, covering more on each pass."""
    unmatched = candidates.where("NOT anchored")
    blocks_compared = 0
    while (
        block_counts := materialize_step(
            unmatched.groupBy("pivot").agg(_block_count(config).alias("parties"))
        )
    ).rows:
        block_limit = max(blocks_compared, 1) * _PASS_GROWTH_FACTOR
        pending_blocks = F.expr(
            f"explode(sequence({blocks_compared}, least(blocks, {block_limit}) - 1))"
        )
        probes = unmatched.join(block_counts.frame, "pivot").withColumns(
            {"block": pending_blocks, "party": _block_id("parties")}
        )
        targets = candidates.withColumn("block", _block_id("blocks")).where(
            F.col("block").between(blocks_compared, block_limit - 1)
        )
        targets = targets.join(block_counts.frame, "pivot").withColumn(
            "party", F.expr("explode(sequence(0, parties - 1))")
        )
        cells = probes.unionByName(targets).withColumn(
            "cell", F.xxhash64("pivot", "block", "party")
        )
        compared = _compare_within_cells(
            cells.join(contents, "node"), config, blocks_met=block_limit
        )
        yield compared.frame.where("NOT anchored")
        if not compared.metrics["strays"]:
            return
        newly_matched = compared.frame.where("root = pivot AND NOT anchored")
        unmatched = materialize_step(
            unmatched.where(F.col("blocks") > block_limit).join(
                newly_matched, ["pivot", "node"], "left_anti"
            )
        ).frame
        blocks_compared = block_limit


def _count_rare_shingles(
    members: DataFrame, config: SimilarityConfig, rare: int
) -> Materialized:
    """Count rare shingles that occur in unmatched texts, per `pivot`, `node` and `first_holder` (null if unshared)."""

    def build_inverted_index(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, "data"):
            shingle_sets = config.shingles(RaggedArray.of_bytes(chunk["data"]))
            pivots, nodes, anchored = map(
                np.asarray,
                chunk.drop_columns("data").take(shingle_sets.owners()).columns,
            )
            keys = (shingle_sets.values ^ mix64(pivots.view(np.uint64))).view(np.int64)
            order = np.argsort(keys)
            run_starts = np.flatnonzero(run_start_mask(keys[order]))
            yield {
                "pivot": pivots[order[run_starts]],
                "shingle": keys[order[run_starts]],
                "nodes": RaggedArray(
                    nodes[order], np.append(run_starts, len(order))
                ).to_lists(),
                "anchored": np.logical_and.reduceat(anchored[order], run_starts),
            }

    texts = members.select("pivot", "node", "anchored", "data")
    postings = map_batches(
        texts,
        build_inverted_index,
        "pivot bigint, shingle bigint, nodes array<bigint>, anchored boolean",
    )
    frequency_aggs = F.min(F.array_min("nodes")).alias("first_holder"), F.sum(
        F.size("nodes")
    ).alias("holders")
    shingle_stats = postings.groupBy("pivot", "shingle").agg(
        *frequency_aggs, F.every("anchored").alias("anchored")
    )
    shingle_stats = materialize_step(
        shingle_stats.where(f"holders <= {rare} AND NOT anchored")
    ).frame
    unshared = shingle_stats.where("holders = 1").selectExpr(
        "pivot", "first_holder AS node", "NULL AS first_holder"
    )
    # Force a sort-merge join: Spark sizes the shingles below their compressed source texts and would broadcast them.
    shared = postings.join(
        shingle_stats.where("holders > 1").hint("merge"), ["pivot", "shingle"]
    )
    shared = shared.withColumn("node", F.explode("nodes"))
    rare_counts = (
        unshared.unionByName(shared.select(unshared.columns))
        .groupBy(unshared.columns)
        .count()
    )
    return materialize_step(rare_counts, F.count("first_holder").alias("shared"))


def _compare_within_cells(
    cells: DataFrame, config: SimilarityConfig, blocks_met: int
) -> Materialized:
    """Label each text with the `root` of its connected component within each cell.

    The root is the pivot if any component member is `anchored`, i.e. known to be connected to the pivot. The
    `strays` metric counts the remaining texts whose groups have more than `blocks_met` blocks.
    """

    def assign_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_group_chunks(batches, "cell", "data"):
            shingle_sets = config.shingles(RaggedArray.of_bytes(chunk["data"]))
            pivots = chunk["pivot"].to_numpy()
            nodes = chunk["node"].to_numpy()
            bounds = pairwise(
                [
                    *np.flatnonzero(run_start_mask(chunk["cell"].to_numpy())).tolist(),
                    len(chunk),
                ]
            )
            pairs = [
                start
                + _find_similar_pairs(shingle_sets.between(start, end), config.percent)
                for start, end in bounds
            ]
            labels = union_components(np.arange(len(chunk)), *np.concatenate(pairs).T)
            roots = nodes.copy()
            anchored = chunk["anchored"].to_numpy(zero_copy_only=False)
            roots[labels[anchored]] = pivots[anchored]
            yield {
                **batch_to_columns(chunk),
                "size": shingle_sets.lengths,
                "root": roots[labels],
            }

    partitioned = cells.select(
        "cell", "pivot", "node", "blocks", "anchored", "data"
    ).repartition("cell")
    schema = "pivot bigint, node bigint, blocks bigint, anchored boolean, size bigint, root bigint"
    unmatched_count = F.count_if(
        (F.col("root") != F.col("pivot")) & (F.col("blocks") > blocks_met)
    ).alias("strays")
    return materialize_step(
        map_batches(partitioned.sortWithinPartitions("cell"), assign_roots, schema),
        unmatched_count,
    )


def _find_similar_pairs(sets: RaggedArray, threshold_percent: int) -> np.ndarray:
    """Return the pairs of sets that meet the Jaccard threshold, by multiplying the incidence matrix by its transpose."""
    order = np.argsort(sets.values)
    is_run_start = run_start_mask(sets.values[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    rows = sets.owners()[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    intersection_sizes = np.zeros((len(sets), len(sets)))
    for start, end in pairwise(
        [
            *np.flatnonzero(run_start_mask(columns // _MATRIX_COLUMNS)).tolist(),
            len(columns),
        ]
    ):
        incidence = np.zeros(
            (len(sets), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        intersection_sizes += incidence @ incidence.T
    sizes = sets.lengths
    return np.argwhere(
        100 * intersection_sizes
        >= threshold_percent * (sizes[:, None] + sizes - intersection_sizes)
    )
