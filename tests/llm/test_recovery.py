"""Test recovery from executor loss, where Spark reruns tasks to recompute the lost shuffle output."""

from contextlib import contextmanager
from threading import Event, Thread

import pytest

from lakedock.llm import queries
from tests.helpers import assert_same_rows, collect_dicts


@contextmanager
def losing_shuffles(spark):
    """Unregister all shuffle output once per job. Yield a set that is filled with the retried stage IDs on exit."""
    tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    stop_event = Event()
    affected_jobs = set()
    retried_stages = set()

    def inject_shuffle_loss():
        while not stop_event.wait(0.005):
            if new_jobs := set(tracker.getActiveJobsIds()) - affected_jobs:
                affected_jobs.update(new_jobs)
                map_output_tracker.removeOutputsOnExecutor(
                    spark.conf.get("spark.executor.id")
                )

    thread = Thread(target=inject_shuffle_loss)
    thread.start()
    try:
        yield retried_stages
    finally:
        stop_event.set()
        thread.join()
    stages = (
        tracker.getStageInfo(stage_id)
        for job_id in affected_jobs
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    retried_stages.update(
        stage.stageId for stage in stages if stage and stage.currentAttemptId
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicates,
        queries.repeated_passages,
        queries.source_mix,
        queries.packed_tokens,
    ],
)
def test_results_are_unchanged_after_shuffle_loss(
    spark, small_data_dir, spread_out, configure, query
):
    expected = collect_dicts(query(spark, small_data_dir))
    # Use more tasks than cores so some read the original shuffle output and the rest read the recomputed output.
    configure(
        {
            "spark.sql.shuffle.partitions": str(
                2 * spark.sparkContext.defaultParallelism + 1
            )
        }
    )
    with losing_shuffles(spark) as retried_stages:
        actual = collect_dicts(query(spark, small_data_dir))
    assert_same_rows(actual, expected)
    if not retried_stages:
        pytest.skip("every loss came too late to matter")
