"""Point-in-time URL filtering: each capture is matched against the rules in effect when it was fetched.

A rule list is a table of timestamped entries: `pattern`, `action` and `listed_at`. A pattern is a host, which also
matches its subdomains, with an optional path prefix. An entry blocks or allows its pattern until the next entry
for that pattern; the 'remove' action only expires the previous entry.

Host matching ignores case, port, userinfo and any trailing dot. Paths match on whole segments. Scheme, query and
fragment are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.values import null_to_zero
from smeltery.llm.execution import other_columns, materialize_step
from smeltery.operators.running import OrderedGroups, lead, agg_cumulative

BLOCK, ALLOW, REMOVE = "block", "allow", "remove"

# Tie-break order for entries with the same pattern and timestamp, highest priority first.
_PRECEDENCE = (BLOCK, ALLOW, REMOVE)

# Captures the host and path of a URL. The scheme is optional.
_URL = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?(\[[^\]/]*+\]|[^/?#:\s]*+)[^/?#]*+([^?#]*+)"

_MATCH_COLUMNS = ["matched_pattern", "action", "valid_from", "valid_to"]


def build_validity_intervals(rules: DataFrame) -> DataFrame:
    """Return each rule's `pattern`, `action`, `valid_from` and exclusive `valid_to` (null while still active).

    Rules without a host, a timestamp or a known action are ignored.
    """
    actions = F.array(*map(F.lit, _PRECEDENCE))
    normalized = rules.where(F.size(_host_labels("pattern")) > 0).select(
        _build_pattern(_host_labels("pattern"), _path_segments("pattern")).alias(
            "pattern"
        ),
        F.col("listed_at").cast("timestamp").alias("valid_from"),
        F.array_position(actions, F.col("action")).cast("int").alias("precedence"),
    )
    grouped = normalized.where("valid_from IS NOT NULL AND precedence > 0").groupBy(
        "pattern", "valid_from"
    )
    changes = materialize_step(
        grouped.agg(F.element_at(actions, F.min("precedence")).alias("action"))
    )
    history = OrderedGroups(changes.frame, ["pattern"], ["valid_from"], changes.rows)
    intervals = history.add(changes.frame, valid_to=lead("valid_from"))
    return intervals.where(F.col("action") != REMOVE).select(
        "pattern", "action", "valid_from", "valid_to"
    )


def apply_url_rules(captures: DataFrame, rules: DataFrame) -> DataFrame:
    """Annotate each capture with the rule matching its `url` as of `fetched_at`, and a `kept` flag.

    The active rule with the longest host wins, then the longest path. It is reported in `matched_pattern`, `action`,
    `valid_from` and `valid_to`. Captures with no matching rule, no URL or no timestamp are kept.
    """
    host_depth, path_depth = (
        null_to_zero(F.max(F.size(split_fn("pattern"))))
        for split_fn in (_host_labels, _path_segments)
    )
    intervals = materialize_step(
        build_validity_intervals(rules),
        host_depth.alias("host"),
        path_depth.alias("path"),
    )
    fetch_key = F.struct(
        F.col("url").cast("string").alias("url"),
        F.col("fetched_at").cast("timestamp").alias("at"),
    )
    fetches = (
        captures.select(fetch_key.alias("fetch")).select("fetch.*").dropna().distinct()
    )
    patterns = _candidate_patterns(intervals.metrics["host"], intervals.metrics["path"])
    candidates = fetches.withColumns(
        {"labels": _host_labels("url"), "segments": _path_segments("url")}
    )
    candidates = candidates.select("url", "at", F.explode(patterns).alias("pattern"))
    candidates = materialize_step(
        candidates.join(intervals.frame, "pattern", "left_semi")
    )

    active_matches = _as_of_join(
        candidates.frame, intervals.frame, candidates.rows + intervals.rows
    )
    specificity = F.size(_host_labels("matched_pattern")).alias("host"), F.length(
        "matched_pattern"
    ).alias("path")
    best_matches = active_matches.groupBy("url", "at").agg(
        F.max(F.struct(*specificity, *_MATCH_COLUMNS)).alias("verdict")
    )
    verdicts = materialize_step(
        best_matches.select(F.struct("url", "at").alias("fetch"), "verdict")
    ).frame
    keyed = captures.select(
        fetch_key.alias("fetch"),
        F.struct(*other_columns(captures, [*_MATCH_COLUMNS, "kept"])).alias("row"),
    )
    is_kept = (~F.col("verdict.action").eqNullSafe(BLOCK)).alias("kept")
    return keyed.join(verdicts, "fetch", "left").select(
        "row.*", *(f"verdict.{name}" for name in _MATCH_COLUMNS), is_kept
    )


def _as_of_join(
    candidates: DataFrame, intervals: DataFrame, row_count: int
) -> DataFrame:
    """Join each candidate to the interval of its pattern that was active at fetch time.

    Both inputs are unioned into one timeline per pattern. This avoids joining a candidate to every interval of its
    pattern, and lets the timeline of a hot host be range-partitioned by time.
    """
    interval_starts = intervals.selectExpr(
        "pattern", "valid_from AS at", "struct(valid_from, valid_to, action) AS opened"
    )
    # Intervals have a null URL, so they sort before candidates with the same timestamp.
    events = interval_starts.unionByName(candidates, allowMissingColumns=True)
    timeline = OrderedGroups(events, ["pattern"], ["at", "url"], row_count).add(
        events, last=agg_cumulative(F.max, "opened")
    )
    matched = timeline.where(
        "url IS NOT NULL AND last IS NOT NULL AND (last.valid_to IS NULL OR at < last.valid_to)"
    )
    return matched.select(
        "url", "at", F.col("pattern").alias("matched_pattern"), "last.*"
    )


def _host_labels(url: str) -> Column:
    return F.array_remove(F.split(F.lower(F.regexp_extract(url, _URL, 1)), r"\."), "")


def _path_segments(url: str) -> Column:
    return F.array_remove(F.split(F.rtrim(F.regexp_extract(url, _URL, 2)), "/"), "")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _candidate_patterns(max_labels: int, max_segments: int) -> Column:
    """Build all patterns that could match a URL's `labels` and `segments`, up to the maximum depth of any rule."""
    host_depths = F.sequence(F.lit(0), F.least(F.size("labels"), F.lit(max_labels)))
    hosts = F.transform(
        F.array_remove(host_depths, 0), lambda depth: F.slice("labels", -depth, depth)
    )
    path_depths = F.sequence(F.lit(0), F.least(F.size("segments"), F.lit(max_segments)))
    paths = F.transform(path_depths, lambda depth: F.slice("segments", 1, depth))
    return F.flatten(
        F.transform(
            hosts,
            lambda host: F.transform(paths, lambda path: _build_pattern(host, path)),
        )
    )
