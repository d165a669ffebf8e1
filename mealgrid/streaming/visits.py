"""Sessionize each user's events into visits."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mealgrid.functions.clock import time_bucket_index
from mealgrid.loads.incremental import IncrementalJob
from mealgrid.loads.store import Batch, StoredTable
from mealgrid.sources.scratch import WorkTable
from mealgrid.sources.tables import Tables
from mealgrid.staging.activity import filter_signed_in_events

_INACTIVITY_TIMEOUT = timedelta(minutes=30)

EVENTS = StoredTable(
    "events",
    "user_id bigint, event_id bigint, event_timestamp timestamp_ntz, event_date date",
    dated_by="event_date",
)
# Stored visits are split at midnight so that an event only affects its own date. A visit merged
# into an earlier one is kept as a tombstone, flagged with is_absorbed.
VISITS = StoredTable(
    "visits",
    "user_id bigint, visit_start timestamp_ntz, visit_end timestamp_ntz, events bigint, is_absorbed boolean",
    key=["user_id", "visit_start"],
    dated_by="to_date(visit_start)",
)


def _merge_spans(spans: DataFrame, keys: list[str], *extra_aggs: str) -> DataFrame:
    """Merge each key's spans where the gap between them is at most the inactivity timeout.

    Return the keys, ``joint_start``, ``visit_end``, ``events`` and any ``extra_aggs``.
    """
    window = Window.partitionBy(*keys).orderBy("visit_start")
    previous_max_end = F.max("visit_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_timeout = F.col("visit_start") <= previous_max_end + F.lit(
        _INACTIVITY_TIMEOUT
    )
    return (
        spans.withColumn(
            "opens_at", F.when(within_timeout, None).otherwise(F.col("visit_start"))
        )
        .withColumn("joint_start", F.max("opens_at").over(window))
        .groupBy(*keys, "joint_start")
        .agg(
            *map(
                F.expr,
                ("max(visit_end) AS visit_end", "sum(events) AS events", *extra_aggs),
            )
        )
    )


def _changed_visits(spans: DataFrame) -> DataFrame:
    """Merge stored and new spans per user and date, and return the rows to upsert, including tombstones."""
    spans_with_date = spans.withColumn("visit_date", F.to_date("visit_start"))
    starts_agg = "collect_set(IF(is_new, joint_start, visit_start)) AS starts"
    return (
        _merge_spans(
            spans_with_date,
            ["user_id", "visit_date"],
            "any(is_new) AS is_changed",
            starts_agg,
        )
        .where("is_changed")
        .withColumn("visit_start", F.explode("starts"))
        .withColumn("is_absorbed", F.expr("visit_start > joint_start"))
    )


class UserVisits(IncrementalJob):
    """Incremental job that sessionizes events into visits.

    A user's events in the same 30-minute bucket always belong to one visit, so they are pre-aggregated into
    one span. This caps the window function's input at about 100 rows per user per day, regardless of event volume.
    """

    tables = (EVENTS, VISITS)

    def merge(self, batch_df: DataFrame, batch: Batch) -> None:
        events = filter_signed_in_events(batch_df).selectExpr(
            "user_id",
            "event_id",
            "event_timestamp",
            "to_date(event_timestamp) AS event_date",
        )
        staged = WorkTable(events.distinct(), dates="collect_set(event_date)")
        new_events, dates = batch.write(
            EVENTS, self.store.unseen(EVENTS, staged.rows, staged.measured["dates"])
        )
        new_spans = new_events.groupBy(
            "user_id", time_bucket_index("event_timestamp", _INACTIVITY_TIMEOUT.seconds)
        ).agg(
            F.expr("min(event_timestamp) AS visit_start"),
            F.expr("max(event_timestamp) AS visit_end"),
            F.expr("count(*) AS events"),
        )
        stored_spans = self.store.read(
            VISITS, dates=dates, like=new_events.select("user_id").distinct()
        ).where("NOT is_absorbed")
        span_cols = ["user_id", "visit_start", "visit_end", "events"]
        spans = new_spans.selectExpr(*span_cols, "true AS is_new").union(
            stored_spans.selectExpr(*span_cols, "false")
        )
        batch.write(VISITS, _changed_visits(spans))

    def result(self) -> DataFrame:
        merged_across_dates = _merge_spans(
            self.store.read(VISITS).where("NOT is_absorbed"), ["user_id"]
        )
        return merged_across_dates.withColumnRenamed("joint_start", "visit_start")


def stream_user_visits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None
) -> DataFrame:
    """Maintain a table of visits by sessionizing each user's events with a 30-minute inactivity timeout.

    The site's own sessions can stay open for weeks, so they are ignored. A late-arriving event may merge two visits.
    """
    return UserVisits(spark, output_dir).catch_up(
        Tables(spark, data_dir).stream("website_activity"), every
    )
