"""Test point-in-time URL filtering against a replay of the rule history for each capture. All URLs are fictitious."""

from datetime import timedelta
from random import Random

from smeltery.llm import urls
from tests.comparing import assert_same_rows
from tests.llm.corpus import with_conflicting_columns
from tests.making import frame, utc

ENTRY_SCHEMA = "pattern string, action string, listed_at timestamp"
CAPTURE_SCHEMA = "url string, fetched_at timestamp"


def day(offset):
    return utc("2024-01-01") + timedelta(days=offset)


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("A.example.", "block", day(1)),
        ("https://a.example/", "allow", day(1)),
        ("a.example", "remove", day(3)),
        *[("a.example", "allow", day(5))] * 2,
        ("a.example", "shrug", day(6)),
        ("a.example", None, day(6)),
        ("a.example", "block", None),
        ("b.example", "remove", day(1)),
        *((pattern, "block", day(1)) for pattern in (None, "", "/path")),
    ]
    expected = [
        ("a.example", "block", day(1), day(3)),
        ("a.example", "allow", day(5), None),
    ]
    assert_same_rows(
        urls.build_validity_intervals(frame(spark, entries, ENTRY_SCHEMA)), expected
    )


def test_normalizes_urls_and_handles_edge_case_rows(spark):
    entries_df = frame(
        spark,
        [
            (pattern, "block", day(0))
            for pattern in ("bad.example", "ok.example/ads", "[::1]")
        ],
        ENTRY_SCHEMA,
    )
    blocked = [
        "HTTP://user:x@WWW.Bad.Example.:80/a?b#c",
        " bad.example ",
        "//bad.example?next=ok.example",
        "https://ok.example//ads/" + "x/" * 20_000,
        "http://[::1]:8080/",
    ]
    allowed = [
        None,
        "",
        "://",
        "notbad.example",
        "http://bad.example@ok.example/adsl",
        "ok.example/?u=@bad.example",
    ]
    expected = [
        *((url, day(1), url in allowed) for url in [*blocked, *allowed] * 2),
        ("bad.example", None, True),
    ]
    captures_df = with_conflicting_columns(frame(spark, expected, CAPTURE_SCHEMA))
    assert_same_rows(
        urls.apply_url_rules(captures_df, entries_df).select(
            "url", "fetched_at", "kept"
        ),
        expected,
    )
    assert urls.apply_url_rules(captures_df, entries_df.limit(0)).where(
        "kept"
    ).count() == len(expected)
    assert urls.apply_url_rules(captures_df.limit(0), entries_df).collect() == []


def test_applies_rules_in_effect_at_fetch_time(spark, either_size):
    rng = Random(1)
    hosts = ["a.b.hot.example", "b.hot.example", "hot.example", "cold.example"]
    paths = ["/x/y", "/x", "/z", ""]
    actions = ["remove", "allow", "block"]
    entries = [
        (
            rng.choice(hosts) + rng.choice(paths),
            rng.choice(actions),
            day(rng.randrange(30)),
        )
        for _ in range(150)
    ]
    expected = []
    for _ in range(1500):
        host, path, fetched_at = (
            rng.choice(hosts),
            rng.choice(paths),
            day(rng.randrange(-2, 33)),
        )
        candidate_rules = []
        for listed_host in filter(host.endswith, hosts):
            for pattern in (
                listed_host + prefix for prefix in paths if path.startswith(prefix)
            ):
                history = [
                    (listed_at, actions.index(entry_action))
                    for entry_pattern, entry_action, listed_at in entries
                    if entry_pattern == pattern and listed_at <= fetched_at
                ]
                candidate_rules.append(
                    (pattern, actions[max(history, default=(fetched_at, 0))[1]])
                )
        pattern, action = next(
            (rule for rule in candidate_rules if rule[1] != "remove"), (None, None)
        )
        expected.append(
            (f"https://{host}{path}", fetched_at, pattern, action, action != "block")
        )
    result_df = urls.apply_url_rules(
        frame(spark, expected, CAPTURE_SCHEMA), frame(spark, entries, ENTRY_SCHEMA)
    )
    assert_same_rows(result_df.drop("valid_from", "valid_to"), expected)
