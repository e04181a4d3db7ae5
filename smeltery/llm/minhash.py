"""Near-duplicate document detection using circulant MinHash (Li and Li, "C-MinHash", 2022).

C-MinHash uses two permutations instead of one per signature coordinate. The first maps a document's shingles to
positions on a hash ring. The second ranks those positions and is circularly shifted by one for each coordinate.
A shingle's values for all coordinates therefore form one contiguous slice of a lookup table.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.llm.arrays import RaggedArray
from smeltery.llm.execution import (
    ROW_KEY,
    Columns,
    PerWorker,
    map_texts,
    row_key,
    materialize_step,
    valid_text,
)
from smeltery.llm.similarity import (
    SIGNATURE_SCHEMA,
    Banding,
    SimilarityConfig,
    find_similar_components,
)

# The false negative rate per pair is 5e-6 at a similarity of exactly 0.75, and 5e-8 at 0.8.
DEFAULT_BANDING = Banding(bands=32, rows=4)

_HASH_RING_SIZE = 2**22
_SHINGLES_AT_ONCE = 2048


class CirculantMinHash:
    def __init__(
        self, coordinates: int, seed: int, ring: int = _HASH_RING_SIZE
    ) -> None:
        rng = np.random.default_rng(seed)
        self.scatter, self.ranks = (
            rng.permutation(np.arange(ring, dtype=np.uint32)) for _ in range(2)
        )
        self._shifted_ranks = sliding_window_view(
            np.resize(self.ranks, ring + coordinates - 1), coordinates
        )

    def signatures(self, shingle_sets: RaggedArray) -> np.ndarray:
        """Compute each set's MinHash signature: the minimum shingle rank for each circular shift."""
        ring, coordinates = self._shifted_ranks.shape
        signatures = np.full((len(shingle_sets), coordinates), ring, np.uint32)
        for signature, positions in zip(
            signatures,
            RaggedArray(self.scatter[shingle_sets.values % ring], shingle_sets.offsets),
        ):
            for start in range(0, len(positions), _SHINGLES_AT_ONCE):
                ranks = self._shifted_ranks[
                    positions[start : start + _SHINGLES_AT_ONCE]
                ]
                np.minimum(signature, ranks.min(axis=0), out=signature)
        return signatures


def near_duplicate_classes(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    banding: Banding = DEFAULT_BANDING,
    seed: int = 0,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (the minimum id in its cluster) and `kept` flag.

    Every match is verified against the full shingle sets. Documents without words never match. Null ids sort last,
    and duplicate rows get the same result.
    """
    signatures, components = _sign_and_cluster(docs, likeness, banding, seed)
    canonical_ids = signatures.selectExpr("node AS first_node", "doc_id AS first_id")
    clusters = materialize_step(
        components.selectExpr("node", "first.node AS first_node")
    ).frame.join(canonical_ids, "first_node")
    component_id = F.when(F.isnull("first_node"), F.col("doc_id")).otherwise(
        F.col("first_id")
    )
    return signatures.join(clusters, "node", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    banding: Banding = DEFAULT_BANDING,
    seed: int = 0,
) -> DataFrame:
    """Keep one row with the minimum id from each near-duplicate cluster, preserving all columns."""
    _, components = _sign_and_cluster(docs, likeness, banding, seed)
    has_canonical_key = F.expr(
        "doc_key = first.doc_key AND text_key = first.text_key"
    ).alias("repeats_first")
    duplicates = (
        components.where("node != first.node")
        .select(*ROW_KEY, has_canonical_key)
        .distinct()
    )
    duplicates = materialize_step(
        duplicates, F.count_if("repeats_first").alias("repeated")
    )
    keyed_df = docs.select(*row_key(), F.struct("*").alias("row"))
    deduplicated_df = keyed_df.join(
        duplicates.frame.hint("shuffle_hash"), ROW_KEY, "left_anti"
    )
    if duplicates.metrics["repeated"]:
        repeated_canonical_keys = duplicates.frame.where("repeats_first").hint(
            "shuffle_hash"
        )
        canonical_df = keyed_df.join(
            repeated_canonical_keys, ROW_KEY, "left_semi"
        ).dropDuplicates(ROW_KEY)
        deduplicated_df = deduplicated_df.unionByName(canonical_df)
    return deduplicated_df.select("row.*")


def _sign_and_cluster(
    docs: DataFrame, likeness: SimilarityConfig, banding: Banding, seed: int
) -> tuple[DataFrame, DataFrame]:
    minhash = PerWorker(docs.sparkSession, CirculantMinHash, banding.coordinates, seed)

    def compute_signatures(texts: RaggedArray) -> Columns:
        shingle_sets = likeness.shingles(texts)
        full_spans = {"start": np.zeros(len(texts), np.int32), "end": texts.lengths}
        return full_spans | banding.describe(
            shingle_sets, minhash.get().signatures(shingle_sets)
        )

    signatures = map_texts(
        docs, compute_signatures, SIGNATURE_SCHEMA, keep=["doc_id", *row_key()]
    )
    signatures = materialize_step(
        signatures.withColumn("node", F.monotonically_increasing_id())
    ).frame
    return signatures, find_similar_components(
        signatures.drop("doc_id"), docs.select(*row_key(), valid_text()), likeness
    )
