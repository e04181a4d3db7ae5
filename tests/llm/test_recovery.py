"""Test that results are unchanged when shuffle files are lost mid-run, as happens on executor loss."""

import threading
from contextlib import contextmanager, suppress

import pytest
from py4j.protocol import Py4JJavaError

from smeltery.llm import queries
from tests.comparing import assert_same_rows, rows_of


@contextmanager
def losing_shuffle_files(spark):
    """Unregister each new shuffle's map outputs once, as soon as they are all written."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    statuses = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        tracker.shuffleStatuses()
    )
    excluded_ids = set(statuses.keySet().toArray())
    lost_ids = []
    stop_event = threading.Event()

    def unregister_completed_shuffles():
        while not stop_event.wait(0.002):
            for shuffle_id in set(statuses.keySet().toArray()) - excluded_ids:
                if (
                    status := statuses.get(shuffle_id)
                ) and status.findMissingPartitions().isEmpty():
                    excluded_ids.add(shuffle_id)
                    # The step that owns this shuffle may have finished and cleaned it up since the check.
                    with suppress(Py4JJavaError):
                        tracker.unregisterAllMapAndMergeOutput(shuffle_id)
                        lost_ids.append(shuffle_id)

    thread = threading.Thread(target=unregister_completed_shuffles)
    thread.start()
    try:
        yield lost_ids
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_documents,
        queries.repeated_substrings,
        queries.source_mixture,
        queries.token_file_index,
    ],
)
def test_results_are_unchanged_after_shuffle_file_loss(
    spark, sample_dir, uncoalesced, query
):
    expected = rows_of(query(spark, sample_dir))
    with losing_shuffle_files(spark) as lost_ids:
        assert_same_rows(query(spark, sample_dir), expected)
    assert lost_ids
