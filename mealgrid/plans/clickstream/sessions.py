"""Event log flattening and session metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mealgrid.functions.clock import time_bucket_index
from mealgrid.plans.reports.daily_sessions import (
    daily_means,
    contribution_sums,
    with_session_contributions,
)
from mealgrid.sources.tables import Tables
from mealgrid.staging.activity import (
    event_counts,
    parsed_events,
    session_bounds,
    session_spans,
    with_date_and_length,
    with_search_ratio,
)

_SWEEP_SLOT_SECONDS = 10


def parse_events(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Parse every log row into date, event, page and recipe columns, and flag malformed payloads.

    With ``strict``, a payload that is not valid JSON fails the job.
    """
    activity = Tables(spark, data_dir)["website_activity"]
    return parsed_events(activity, strict=strict).drop("event_details", "loaded_at")


def _aggregate_sessions(activity: DataFrame) -> DataFrame:
    return (
        parsed_events(activity, ["event_type"])
        .groupBy("session_id")
        .agg(*session_bounds(), *event_counts())
    )


def session_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's start, end, duration, counts and searches per recipe view. Null ids form one session."""
    sessions = _aggregate_sessions(Tables(spark, data_dir)["website_activity"])
    return with_search_ratio(with_date_and_length(sessions)).select(
        "session_id",
        "session_start",
        "session_end",
        "session_date",
        "length_in_sec",
        "events",
        "searches",
        "recipe_views",
        "searches_per_recipe_view",
    )


def daily_session_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily report's session metrics for every day, including days it drops for having no recipe."""
    sessions = _aggregate_sessions(Tables(spark, data_dir)["website_activity"])
    daily_totals = (
        with_session_contributions(sessions)
        .where("session_date IS NOT NULL")
        .groupBy("session_date")
        .agg(*contribution_sums())
    )
    return daily_totals.select("session_date", *daily_means())


def _merge_concurrency_intervals(
    intervals: DataFrame, group_cols: list[str], order_by: str
) -> DataFrame:
    """Merge consecutive time intervals into one interval per group.

    Each interval has a net ``change`` in open sessions, a ``peak`` relative to its starting count,
    and the timestamp of that peak, ``peak_at``. The merged interval has the same columns.
    """
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_intervals = intervals.withColumn(
        "peak",
        F.col("peak") + F.coalesce(F.sum("change").over(preceding_window), F.lit(0)),
    )
    return offset_intervals.groupBy(*group_cols).agg(
        F.expr("sum(change) AS change"),
        F.expr("max(peak) AS peak"),
        F.expr("min(struct(-peak AS lowest, peak_at)).peak_at AS peak_at"),
    )


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak session concurrency and when it was first reached, for each day on which a session starts or ends.

    A session is open from its first to its last event, inclusive, and produces two rows regardless of
    duration. The sweep line runs over short time buckets first, so no task sorts a whole day's sessions.
    Sessions still open at midnight are then carried over using a running sum over one row per day.
    """
    sessions = session_spans(Tables(spark, data_dir)["website_activity"])
    deltas = (
        sessions.selectExpr(
            "stack(2, session_start, 1, session_end, -1) AS (peak_at, change)"
        )
        .groupBy("peak_at")
        .agg(F.expr("sum(change) AS change"), F.expr("count_if(change > 0) AS peak"))
        .withColumns(
            {
                "activity_date": F.to_date("peak_at"),
                "slot": time_bucket_index("peak_at", _SWEEP_SLOT_SECONDS),
            }
        )
    )
    daily_peaks = _merge_concurrency_intervals(
        _merge_concurrency_intervals(deltas, ["activity_date", "slot"], "peak_at"),
        ["activity_date"],
        "slot",
    )
    return daily_peaks.selectExpr(
        "activity_date",
        "sum(change) OVER (ORDER BY activity_date) - change + peak AS peak_sessions",
        "IF(peak > 0, peak_at, CAST(activity_date AS timestamp_ntz)) AS peak_at",
    )
