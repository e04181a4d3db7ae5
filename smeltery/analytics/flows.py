"""Graph analytics on transactions between accounts and counterparties."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.dates import utc_midnight
from smeltery.functions.values import finite, present
from smeltery.operators import graph
from smeltery.operators.joins import join_lookup
from smeltery.schema import CREDIT, DEBIT, TIME
from smeltery.storage.scratch import materialize
from smeltery.storage.sizes import SizedFrame


def payments(silver: DataFrame) -> DataFrame:
    """Return positive debits and credits between distinct parties as `sender`, `receiver`, `amount` and `at`."""
    is_debit = F.col("txn_type") == DEBIT
    account = F.col("account_id")
    counterparty = F.col("counterparty_id")
    has_distinct_parties = (
        present(account) & present(counterparty) & (account != counterparty)
    )
    is_payment = (
        F.col("txn_type").isin(DEBIT, CREDIT) & (F.col("amount") > 0) & finite("amount")
    )
    return silver.where(has_distinct_parties & is_payment).select(
        F.when(is_debit, account).otherwise(counterparty).alias("sender"),
        F.when(is_debit, counterparty).otherwise(account).alias("receiver"),
        "amount",
        F.col(TIME).alias("at"),
    )


def _assign_vertex_ids(parties: DataFrame) -> SizedFrame:
    """Assign numeric `vertex` ids, which are far cheaper to iterate on than strings. Materializing keeps ids stable."""
    return materialize(parties.withColumn("vertex", F.monotonically_increasing_id()))


def _join_parties(
    df: DataFrame, parties: SizedFrame, join_key: str, **aliases: str
) -> DataFrame:
    """Inner join `df` to `parties` on `join_key`, adding the party columns given as `new_name="old_name"`."""
    lookup_cols = (
        F.col(old).alias(new) for new, old in {join_key: "party", **aliases}.items()
    )
    return join_lookup(
        df,
        parties.bounding(parties.frame.select(*lookup_cols)),
        [join_key],
        null_keys=False,
    )


def _build_account_vertices(silver: DataFrame) -> SizedFrame:
    return _assign_vertex_ids(
        silver.where(present("account_id"))
        .groupBy(F.col("account_id").alias("party"))
        .count()
    )


def linked_groups(silver: DataFrame) -> DataFrame:
    """Assign each account to its connected component in the graph of account-to-account transactions."""
    accounts = _build_account_vertices(silver)
    with_target = _join_parties(
        silver.where(present("counterparty_id")),
        accounts,
        "counterparty_id",
        target="vertex",
    )
    components = graph.connected_components(
        _join_parties(with_target, accounts, "account_id", source="vertex")
    )
    members = materialize(
        accounts.frame.join(components, "vertex", "left").selectExpr(
            "party AS account_id", "coalesce(component, vertex) AS component"
        )
    ).frame
    groups = members.groupBy("component").agg(
        F.min("account_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return join_lookup(members, accounts.bounding(groups), ["component"]).drop(
        "component"
    )


def money_flow_rank(
    silver: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for all parties, weighting each edge by its share of the sender's total amount sent."""
    flows = materialize(
        payments(silver)
        .groupBy("sender", "receiver")
        .agg(F.sum("amount").alias("amount"))
    ).frame
    endpoints = flows.select(
        F.expr("stack(2, sender, amount, receiver, 0D)").alias("party", "sent")
    )
    parties = _assign_vertex_ids(
        endpoints.groupBy("party").agg(F.sum("sent").alias("sent"))
    )

    with_source = _join_parties(flows, parties, "sender", source="vertex", sent="sent")
    edges = _join_parties(with_source, parties, "receiver", target="vertex")
    edge_weights = materialize(
        edges.selectExpr("source", "target", "amount / sent AS share")
    )
    return graph.page_rank(parties, edge_weights, iterations, damping).select(
        F.col("party").alias("party_id"), "score"
    )


def trace_funds(
    silver: DataFrame, since: date, account_id: str | None = None
) -> DataFrame:
    """Return the earliest time funds could have reached each account through time-ordered transfers.

    Tracing starts at UTC midnight on `since` from `account_id`, defaulting to the account with the most transactions.
    """
    accounts = _build_account_vertices(silver)
    transfers = payments(silver).where(F.col("at") >= utc_midnight(since))
    with_target = _join_parties(transfers, accounts, "receiver", target="vertex")
    edges = _join_parties(with_target, accounts, "sender", source="vertex")

    candidates = (
        accounts.frame
        if account_id is None
        else accounts.frame.where(F.col("party") == account_id)
    )
    start_vertex = (
        candidates.orderBy(F.desc("count"), "party")
        .limit(1)
        .withColumn("reached_at", utc_midnight(since))
    )
    arrivals = graph.earliest_arrivals(start_vertex, edges)
    return arrivals.join(accounts.frame, "vertex").select(
        F.col("party").alias("account_id"), "reached_at"
    )
