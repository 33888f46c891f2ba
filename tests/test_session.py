"""Tests for concurrent job execution."""

import time

import pytest

from salesloom.session import CONCURRENT_JOBS, run_concurrently


def test_preserves_result_order_and_propagates_local_properties(spark):
    def run_job(job_id: int) -> tuple:
        time.sleep(0.01 * (job_id % 3))
        return job_id, spark.sparkContext.getLocalProperty("owner")

    spark.sparkContext.setLocalProperty("owner", "finance")
    try:
        assert run_concurrently(spark, run_job, range(20)) == [
            (n, "finance") for n in range(20)
        ]
    finally:
        spark.sparkContext.setLocalProperty("owner", None)


def test_failure_propagates_and_cancels_pending_jobs(spark):
    started = []

    def run_job(job_id: int) -> None:
        started.append(job_id)
        if job_id == 0:
            raise KeyError(job_id)
        time.sleep(1)

    with pytest.raises(KeyError):
        run_concurrently(spark, run_job, range(10 * CONCURRENT_JOBS))
    assert len(started) < 10 * CONCURRENT_JOBS
