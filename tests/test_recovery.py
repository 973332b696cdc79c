"""Tests that jobs produce the same results when shuffle output and cached blocks are lost mid-run."""

import time
from concurrent.futures import ThreadPoolExecutor

from tallyhouse.jobs import JOBS
from tests.support import assert_matches_reference_sql

# These jobs iterate, number rows by position within a partition, sample range boundaries, or write multiple tables.
FAULT_INJECTION_JOBS = (
    "debt_loops",
    "settlement_plan",
    "entry_history",
    "quarantine_entries",
    "incremental_monthly_spending",
)
EXECUTOR_LOSS_INTERVAL_SECONDS = 0.7


def simulate_executor_loss(spark) -> None:
    """Discard all shuffle output and cached blocks, as Spark does when an executor is lost."""
    jsc = spark.sparkContext._jsc
    jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        spark.conf.get("spark.executor.id")
    )
    for rdd in jsc.getPersistentRDDs().values():
        jsc.sc().env().blockManager().master().removeRdd(rdd.id(), False)


def test_lost_shuffle_output_is_recomputed_to_the_same_result(
    spark, dirty, as_if_large
):
    def run_and_verify_job(name: str) -> None:
        spark.sparkContext.setJobGroup("recovery", name)
        assert_matches_reference_sql(JOBS[name](spark, dirty), name, dirty)

    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(run_and_verify_job, name) for name in FAULT_INJECTION_JOBS
        ]
        interval_seconds = EXECUTOR_LOSS_INTERVAL_SECONDS
        while not all(future.done() for future in futures):
            simulate_executor_loss(spark)
            time.sleep(interval_seconds)
            # Back off exponentially so the jobs can finish on slow machines too.
            interval_seconds *= 1.02
    for future in futures:
        future.result()

    tracker = spark.sparkContext.statusTracker()
    jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup("recovery")))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    assert any(stage and stage.currentAttemptId > 0 for stage in stages)
