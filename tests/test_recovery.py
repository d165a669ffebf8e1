"""Test that results stay correct when shuffle output is lost mid-job and recomputed."""

import threading
from contextlib import contextmanager

import pytest

from mealgrid.loads.activity_table import activity_table_load
from mealgrid.plans.clickstream.journeys import page_transitions
from mealgrid.plans.reports.recipe_suggestion import recipe_suggestion_report
from tests.support import LARGE_SCALE_CONFIG, assert_matches_sql, settings


@contextmanager
def losing_shuffle_output(spark, times: int, seconds_apart: float):
    """Simulate executor loss by repeatedly unregistering all shuffle map output."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def remove_map_outputs():
        for _ in range(times):
            if not stop_event.wait(seconds_apart):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    thread = threading.Thread(target=remove_map_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "job", [recipe_suggestion_report, page_transitions, activity_table_load]
)
def test_salted_joins_and_split_windows_recover_from_shuffle_loss(spark, odd_dir, job):
    with settings(spark, LARGE_SCALE_CONFIG), losing_shuffle_output(
        spark, times=12, seconds_apart=0.5
    ):
        assert_matches_sql(job(spark, odd_dir), job, odd_dir)
