"""Mix sources to target weights using Sainte-Lague (Webster) apportionment of fixed-size word blocks.

Each source's documents are concatenated in a seeded order, once per epoch, and that stream is split into blocks.
Block j of a source has the quotient target / (2j + 1). The mixture consists of the blocks with the highest quotients,
and each shard is a consecutive range of them. Every shard therefore holds a whole number of blocks from each source,
and any prefix of the shards is itself an apportionment of the targets.

A common divisor allocates all but a few seats (block slots) per source, and only the candidates for the remaining
seats are ranked, so the cost is independent of the block size.

A source's blocks are contiguous, so only the document in which they end can be truncated.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.values import finite, null_to_zero
from smeltery.llm.execution import ROW_KEY, row_key, materialize_step
from smeltery.llm.words import SPACE_PATTERN, WORD_PATTERN
from smeltery.operators.joins import join_lookup, join_null_safe
from smeltery.operators.running import (
    OrderedGroups,
    agg_following,
    agg_preceding,
    row_number,
    agg_cumulative,
)
from smeltery.storage.scratch import Materialized


@dataclass(frozen=True)
class BlockBudget:
    """The budget of blocks (seats) to apportion among `sources` sources whose targets sum to `words`."""

    words: float
    sources: int
    block_words: int
    shard_blocks: int

    @property
    def seats(self) -> int:
        return round(self.words / self.block_words)

    @property
    def slack(self) -> float:
        """Strict upper bound on the difference between the seat count and the sum of `rounded` over all sources."""
        return self.sources / 2 + 1

    def rounded(self, seats: Column | float) -> Column:
        """Return a source's proportional share of `seats`, rounded to a non-negative number of blocks."""
        return F.greatest(
            F.floor(F.col("target") * seats / (self.words or 1) + 0.5), F.lit(0)
        )


@dataclass(frozen=True)
class Mixture:
    """A weighted sample of documents from several sources.

    `sized` has one `row` per document. `uses` has the `start` and `end` offsets, within the source's word stream,
    of the words sampled from each document in each `epoch`.
    """

    docs: DataFrame
    sized: DataFrame
    targets: Materialized
    uses: DataFrame
    house: BlockBudget

    @cached_property
    def pieces(self) -> DataFrame:
        """Word ranges (`first_word`, `words`) by `row`, `epoch` and `shard`, and how many `blocks` start in each."""
        pieces = materialize_step(_split_at_shard_boundaries(self.uses, self.house))
        ranking = OrderedGroups(
            pieces.frame, [], ["priority", "source", "position"], pieces.rows
        )
        ranked = ranking.add(pieces.frame, seat=agg_cumulative(F.sum, "blocks")).drop(
            "priority", "position"
        )
        shard = F.expr(f"(seat - 1) div {self.house.shard_blocks}")
        return materialize_step(ranked.withColumn("shard", shard).drop("seat")).frame

    def shards(self) -> DataFrame:
        """Return the sampled `text`, starting at `first_word`, for each document, `epoch` and `shard`."""
        range_aggs = F.min("first_word").alias("first_word"), F.sum("words").alias(
            "words"
        )
        runs = self.pieces.groupBy("row", "epoch", "shard").agg(*range_aggs)
        runs = runs.groupBy("row").agg(
            F.collect_list(F.struct("shard", "epoch", "first_word", "words")).alias(
                "runs"
            )
        )
        text = F.col("document.text")

        def is_full_document(run: Column) -> Column:
            return run.words == F.col("size")

        def slice_runs(words: Column) -> Column:
            def with_text(run: Column) -> Column:
                part = F.array_join(
                    F.slice(
                        words, (run.first_word + 1).cast("int"), run.words.cast("int")
                    ),
                    "",
                )
                return run.withField(
                    "text", F.when(is_full_document(run), text).otherwise(part)
                ).dropFields("words")

            return F.transform("runs", with_text)

        word_array = F.regexp_extract_all(
            text, F.lit(rf"\G{SPACE_PATTERN}*+{WORD_PATTERN}"), 0
        )
        # Bind the word array to a lambda argument so each text is split only once, however many shards it spans.
        parts = F.transform(
            F.array(F.when(~F.forall("runs", is_full_document), word_array)), slice_runs
        )[0]
        return self._with_documents(runs).select(
            "row", "doc_id", "source", F.inline_outer(parts)
        )

    def report(self) -> DataFrame:
        """Return each document's `size`, words `taken` across shards, and its source's `source_size` and `target`."""
        sampled_counts = materialize_step(
            self.shards().groupBy("row").agg(F.sum(_word_count()).alias("taken"))
        ).frame
        rows = join_lookup(self.sized, self.targets, ["source"]).join(
            sampled_counts.hint("shuffle_hash"), "row", "left"
        )
        return rows.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            null_to_zero("taken").alias("taken"),
            "source",
        )

    def quotas(self) -> DataFrame:
        """Return the total `blocks` and `words` per `shard` and `source`."""
        totals = F.sum("blocks").alias("blocks"), F.sum("words").alias("words")
        return self.pieces.groupBy("shard", "source").agg(*totals)

    def documents(self) -> DataFrame:
        """Return one row per sampled document and epoch, with the text truncated after the last sampled word."""
        rows = self._with_documents(self.uses.select("row", "words"))
        prefix_pattern = F.concat(
            F.lit(rf"\A(?:{SPACE_PATTERN}*+{WORD_PATTERN}+){{"), "words", F.lit("}+")
        )
        is_full_document = F.col("words") == F.col("size")
        text = F.col("document.text")
        sampled_doc = F.col("document").withField(
            "text",
            F.when(is_full_document, text).otherwise(
                F.regexp_substr(text, prefix_pattern)
            ),
        )
        return rows.select(sampled_doc.alias("document")).select("document.*")

    def _with_documents(self, selected: DataFrame) -> DataFrame:
        """Join each selected `row` to its `sized` columns and to the full input row, as the struct `document`."""
        selected = selected.join(self.sized.hint("shuffle_hash"), "row")
        rows = self.docs.select(*row_key("source"), F.struct("*").alias("document"))
        if not self.sized.groupBy(*ROW_KEY).count().where("count > 1").isEmpty():
            rows = rows.dropDuplicates(ROW_KEY)
        return rows.join(selected.hint("shuffle_hash"), ROW_KEY)


def mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1,
    shard_blocks: int = 2**16,
    seed: int = 0,
) -> Mixture:
    """Sample `share` of all words, allocated in proportion to the `weight` of each `source` in `weights`.

    Each source is capped at `max_epochs` times its size, and any shortfall is redistributed among the others. Null is
    treated as a regular source. Sources without a positive weight and documents without words contribute nothing.
    Ties between quotients go to the source that sorts first. The result is deterministic for a given seed, regardless
    of partitioning.

    A source's word count deviates from its target by about half of `block_words`. The default block size is one word,
    so a small source gets its share regardless of corpus size.
    """
    if share < 0 or min(max_epochs, shard_blocks, block_words) < 1:
        raise ValueError(
            "share must not be negative, and epochs, blocks and shards must be positive"
        )
    size = _word_count().alias("size")
    doc_sizes = docs.select(
        "doc_id",
        *row_key("source"),
        "source",
        size,
        F.monotonically_increasing_id().alias("row"),
    )
    doc_sizes = materialize_step(
        doc_sizes.withColumn("draw", F.xxhash64(F.lit(seed), *ROW_KEY)),
        null_to_zero(F.sum("size")).alias("words"),
    )
    targets = _compute_source_targets(
        doc_sizes.frame, weights, share * doc_sizes.metrics["words"], max_epochs
    )
    budget = BlockBudget(
        targets.metrics["words"], targets.rows, block_words, shard_blocks
    )
    allocations = _allocate_blocks(targets.frame, budget, max_epochs)

    streams = OrderedGroups(
        doc_sizes.frame, ["source"], ["draw", "doc_key", "row"], doc_sizes.rows
    )
    doc_offsets = streams.add(
        join_lookup(doc_sizes.frame.where("size > 0"), allocations, ["source"]),
        offset=agg_preceding(F.sum, "size"),
    )
    samples = doc_offsets.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
    )
    samples = samples.withColumn(
        "start", F.col("epoch") * F.col("source_size") + null_to_zero("offset")
    )
    samples = samples.withColumn(
        "end", F.least(F.col("start") + F.col("size"), F.col("blocks") * block_words)
    )
    samples = samples.selectExpr(
        "row", "source", "target", "epoch", "start", "end", "end - start AS words"
    )
    return Mixture(
        docs,
        doc_sizes.frame,
        targets,
        materialize_step(samples.where("words > 0")).frame,
        budget,
    )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in source name order with nulls last."""
    sources = materialize_step(
        docs.select(F.isnull("source").alias("unnamed"), "source").distinct()
    )
    ranked = OrderedGroups(sources.frame, [], ["unnamed", "source"], sources.rows).add(
        sources.frame, no=row_number()
    )
    weight = F.get(
        F.lit([float(value) for value in cycle]),
        ((F.col("no") - 1) % len(cycle)).cast("int"),
    )
    return ranked.select("source", weight.alias("weight"))


def _word_count() -> Column:
    return null_to_zero(F.regexp_count("text", F.lit(WORD_PATTERN))).cast("long")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, total_words: float, max_epochs: int
) -> Materialized:
    """Compute each source's `source_size` and `target`: its weight times a common scale factor, up to its capacity.

    Sources are exhausted in order of capacity per unit weight. For each source, assuming that all preceding sources
    are exhausted gives a lower bound on the scale factor. The scale factor is the largest of these bounds.
    """
    valid_weights = weights.where(finite("weight") & (F.col("weight") > 0))
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = join_null_safe(
        source_sizes,
        valid_weights.groupBy("source").agg(F.sum("weight").alias("weight")),
        ["source"],
        "left",
    )
    capacity = F.col("source_size") * max_epochs
    sources = materialize_step(sources.withColumn("dry_at", capacity / F.col("weight")))
    ranking = OrderedGroups(sources.frame, [], ["dry_at", "source"], sources.rows)
    ranked = ranking.add(
        sources.frame.where("weight > 0"),
        given=agg_preceding(F.sum, capacity),
        later=agg_following(F.sum, "weight"),
    )
    scale = (
        ranked.agg(
            F.max(
                (total_words - null_to_zero("given"))
                / (F.col("weight") + null_to_zero("later"))
            )
        ).first()[0]
        or 0.0
    )
    target = (
        F.least(capacity, null_to_zero("weight") * scale).cast("double").alias("target")
    )
    return materialize_step(
        sources.frame.select("source", "source_size", target),
        null_to_zero(F.sum("target")).alias("words"),
    )


def _priority() -> Column:
    return (-F.col("target") / (2 * F.col("block") + 1)).alias("priority")


def _allocate_blocks(
    targets: DataFrame, budget: BlockBudget, max_epochs: int
) -> Materialized:
    """Allocate `blocks` per source: a minimum from an overestimated divisor, then the remaining seats by priority."""
    sources = targets.where("target > 0")
    capacity = F.ceil(F.col("source_size") * max_epochs / budget.block_words)
    min_blocks = F.least(capacity, budget.rounded(budget.seats - budget.slack))
    margin = budget.slack
    # Exhausted sources leave seats for the others, and filling them may require an even lower divisor.
    while True:
        max_blocks = F.least(capacity, budget.rounded(budget.seats + margin))
        min_total, max_total = sources.agg(
            null_to_zero(F.sum(min_blocks)), null_to_zero(F.sum(max_blocks))
        ).first()
        if max_total >= budget.seats:
            break
        margin *= 2
    candidates = sources.where(min_blocks < max_blocks).withColumn(
        "block", F.explode(F.sequence(min_blocks, max_blocks - 1))
    )
    candidates = candidates.select("source", _priority())
    ranked = OrderedGroups(
        candidates, [], ["priority", "source"], max_total - min_total
    ).add(candidates, no=row_number())
    extra_blocks = (
        ranked.where(F.col("no") <= budget.seats - min_total).groupBy("source").count()
    )
    allocations = join_null_safe(sources, extra_blocks, ["source"], "left")
    return materialize_step(
        allocations.select(
            *sources.columns, (min_blocks + null_to_zero("count")).alias("blocks")
        )
    )


def _split_at_shard_boundaries(samples: DataFrame, budget: BlockBudget) -> DataFrame:
    """Split sampled ranges so that no piece spans two shards, using single blocks only near shard boundaries."""
    block_words = budget.block_words
    shard_blocks = budget.shard_blocks
    start_block = F.expr(f"start div {block_words}")
    end_block = F.expr(f"(end - 1) div {block_words} + 1")

    def split_points_near(boundary: Column) -> Column:
        bounds = (
            budget.rounded(boundary * shard_blocks + slack)
            for slack in (-budget.slack, budget.slack)
        )
        return F.sequence(
            *(F.least(F.greatest(bound, start_block), end_block) for bound in bounds)
        )

    min_boundary = F.floor(
        (start_block * budget.words / F.col("target") - budget.slack) / shard_blocks
    )
    max_boundary = F.ceil(
        (end_block * budget.words / F.col("target") + budget.slack) / shard_blocks
    )
    split_points = F.array_union(
        F.array(start_block, end_block),
        F.flatten(
            F.transform(F.sequence(min_boundary, max_boundary), split_points_near)
        ),
    )
    split_every_block = (
        end_block - start_block <= max_boundary - min_boundary
    ) | F.lit(2 * budget.slack >= shard_blocks)
    with_splits = samples.withColumn(
        "cuts",
        F.when(split_every_block, F.sequence(start_block, end_block)).otherwise(
            F.sort_array(split_points)
        ),
    )
    ranges_sql = "transform(slice(cuts, 2, size(cuts) - 1), (cut, no) -> struct(cuts[no] AS block, cut AS next_block))"
    position = F.greatest("start", F.col("block") * block_words)
    end = F.least("end", F.col("next_block") * block_words)
    return with_splits.select(*samples.columns, F.inline(F.expr(ranges_sql))).select(
        "row",
        "source",
        "epoch",
        "block",
        _priority(),
        position.alias("position"),
        (position - F.col("start")).alias("first_word"),
        (end - position).alias("words"),
        (
            F.col("next_block")
            - F.col("block")
            - (position % block_words != 0).cast("int")
        ).alias("blocks"),
    )
