"""Tests comparing graph queries with brute-force reference implementations."""

from collections import Counter, defaultdict
from datetime import date
from random import Random
from unittest.mock import Mock

from smeltery.analytics import flows, queries
from smeltery.operators import graph
from tests.comparing import assert_same_rows, is_finite, read_input
from tests.making import frame, make_txn, utc


def extract_payments(rows):
    for row in rows:
        parties = (row.account_id, row.counterparty_id)
        if (
            all(parties)
            and is_finite(row.amount)
            and row.amount > 0
            and row.txn_type in ("DEBIT", "CREDIT")
        ):
            sender, receiver = parties if row.txn_type == "DEBIT" else reversed(parties)
            if sender != receiver:
                yield sender, receiver, row.amount, row.transaction_timestamp


def compute_arrival_times(start_times, edges):
    arrivals = dict(start_times)
    previous_arrivals = None
    while arrivals != previous_arrivals:
        previous_arrivals = dict(arrivals)
        for source, target, timestamp in edges:
            if source in arrivals and arrivals[source] <= timestamp:
                arrivals[target] = min(timestamp, arrivals.get(target, timestamp))
    return arrivals


def test_linked_account_groups(spark, tables_dir):
    rows = read_input(tables_dir)
    groups = {row.account_id: {row.account_id} for row in rows if row.account_id}
    for row in rows:
        if row.account_id in groups and row.counterparty_id in groups:
            merged_group = groups[row.account_id] | groups[row.counterparty_id]
            groups.update(dict.fromkeys(merged_group, merged_group))
    expected = [(account, min(group), len(group)) for account, group in groups.items()]
    assert_same_rows(queries.linked_account_groups(spark, tables_dir), expected)


def test_connected_components_of_long_chain_and_star(spark):
    chain = Random(1).sample(range(1000), 1000)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(2000, 2500)),
        (9999, 9999),
    ]
    members = defaultdict(set)
    for vertex, component in graph.connected_components(
        frame(spark, edges, "source long, target long")
    ).collect():
        members[component].add(vertex)
    assert sorted(members.values(), key=min) == [
        set(range(1000)),
        set(range(2000, 2500)),
    ]


def test_money_flow_rank(spark, tables_dir):
    payments = list(extract_payments(read_input(tables_dir)))
    parties = {party for payment in payments for party in payment[:2]}
    total_sent = Counter()
    for sender, _, amount, _ in payments:
        total_sent[sender] += amount
    scores = {party: 1 / len(parties) for party in parties}
    for _ in range(20):
        dangling_mass = sum(
            score for party, score in scores.items() if party not in total_sent
        )
        contributions = {party: dangling_mass / len(parties) for party in parties}
        for sender, receiver, amount, _ in payments:
            contributions[receiver] += scores[sender] * amount / total_sent[sender]
        scores = {
            party: 0.15 / len(parties) + 0.85 * contributions[party]
            for party in parties
        }
    assert_same_rows(queries.money_flow_rank(spark, tables_dir), scores.items())


def test_fund_tracing(spark, tables_dir):
    rows = read_input(tables_dir)
    account_counts = Counter(row.account_id for row in rows if row.account_id)
    start_times = dict.fromkeys(
        sorted(account_counts, key=lambda account: (-account_counts[account], account))[
            :1
        ],
        utc("2024-01-01"),
    )
    transfers = [
        payment
        for payment in extract_payments(rows)
        if payment[3] and payment[0] in account_counts and payment[1] in account_counts
    ]
    expected = compute_arrival_times(
        start_times,
        [(sender, receiver, timestamp) for sender, receiver, _, timestamp in transfers],
    )
    assert_same_rows(queries.fund_tracing(spark, tables_dir), expected.items())


def test_earliest_arrivals_converges_in_far_fewer_iterations_than_hops(
    spark, as_if_large, monkeypatch
):
    rng, hops = Random(4), 150
    chain = [(hop, hop + 1, 10 * (hop // 2)) for hop in range(hops)]
    random_edges = [
        (hop, hop + rng.randint(-2, 3), 5 * hop + rng.randint(-30, 30))
        for hop in range(2, hops, 9)
    ]
    edges = [*chain, *random_edges, *[(hops, -1, 0)] * 80]
    materialize_spy = Mock(wraps=graph.materialize)
    monkeypatch.setattr(graph, "materialize", materialize_spy)
    start_df = frame(spark, [(0, 0)], "vertex long, reached_at long")
    arrivals_df = graph.earliest_arrivals(
        start_df, frame(spark, edges, "source long, target long, at long")
    )
    assert_same_rows(arrivals_df, compute_arrival_times({0: 0}, edges).items())
    assert materialize_spy.call_count < hops / 3


def test_fund_tracing_follows_simultaneous_but_not_earlier_transfers(spark):
    rows = [
        make_txn("1", "2024-03-01", account_id="a", counterparty_id="b"),
        make_txn(
            "2", "2024-03-01", account_id="c", counterparty_id="b", txn_type="CREDIT"
        ),
        make_txn("3", "2024-02-01", account_id="c", counterparty_id="too early"),
        make_txn("4", "2024-04-01", account_id="a", counterparty_id="c"),
        make_txn("5", account_id="b"),
        make_txn("6", account_id="too early"),
    ]
    arrivals_df = flows.trace_funds(frame(spark, rows), date(2024, 1, 1), "a")
    assert_same_rows(
        arrivals_df,
        [("a", utc("2024-01-01")), ("b", utc("2024-03-01")), ("c", utc("2024-03-01"))],
    )
