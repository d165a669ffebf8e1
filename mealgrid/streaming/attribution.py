"""Attribute recipe views to the searches that led to them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.functions.clock import time_bucket_index
from mealgrid.loads.incremental import IncrementalJob, expand_to_adjacent_dates
from mealgrid.loads.store import Batch, StoredTable
from mealgrid.operators.sequences import with_previous
from mealgrid.operators.skew import detect_hot_keys
from mealgrid.sources.tables import Tables
from mealgrid.staging.activity import VIEW, filter_session_events, searches_and_views

_LOOKBACK_SECONDS = 10 * 60

# Search and view events. A slot is a time bucket as long as the lookback, so an attribution spans at most two slots.
STEPS = StoredTable(
    "steps",
    "session_id string, event_timestamp timestamp_ntz, is_view boolean, event_id bigint, event_date date, slot bigint",
    dated_by="event_date",
)
# An attribution can only be superseded by a later search, so the search columns also serve as the row version.
LINKS = StoredTable(
    "links",
    """session_id string, view_event_id bigint, view_time timestamp_ntz,
       search_event_id bigint, search_time timestamp_ntz""",
    key=["session_id", "view_event_id", "view_time"],
    version=["search_time", "search_event_id"],
    dated_by="to_date(view_time)",
)


class SearchAttribution(IncrementalJob):
    """Incremental job that upserts attributions for new views and for stored views attributed to a new search."""

    tables = (STEPS, LINKS)

    def merge(self, batch_df: DataFrame, batch: Batch) -> None:
        order_cols = ["event_timestamp", "is_view", "event_id"]
        events = (
            searches_and_views(filter_session_events(batch_df))
            .withColumn("is_view", F.expr(f"event_type = '{VIEW}'"))
            .select("session_id", *order_cols, "event_date")
            .distinct()
            .withColumn("slot", time_bucket_index("event_timestamp", _LOOKBACK_SECONDS))
        )
        batch_events, dates = batch.write(STEPS, events)
        nearby_slots = batch_events.selectExpr(
            "session_id", "explode(sequence(slot - 1, slot + 1)) AS slot"
        ).distinct()
        stored_events = self.store.read(
            STEPS, dates=expand_to_adjacent_dates(dates), like=nearby_slots
        )
        timeline = batch_events.selectExpr(
            "session_id", *order_cols, "true AS is_new"
        ).union(stored_events.selectExpr("session_id", *order_cols, "false"))
        search = F.expr("IF(is_view, NULL, struct(event_timestamp, event_id, is_new))")
        within_lookback = f"event_timestamp <= search.event_timestamp + INTERVAL {_LOOKBACK_SECONDS} SECONDS"
        attributions = (
            with_previous(
                timeline,
                ["session_id"],
                order_cols,
                search,
                "search",
                detect_hot_keys(timeline, ["session_id"]),
            )
            .withColumn("search", F.expr(f"IF({within_lookback}, search, NULL)"))
            .where("is_view AND (is_new OR search.is_new)")
            .selectExpr(
                "session_id",
                "event_id AS view_event_id",
                "event_timestamp AS view_time",
                "search.event_id AS search_event_id",
                "search.event_timestamp AS search_time",
            )
        )
        batch.write(LINKS, attributions.distinct())

    def result(self) -> DataFrame:
        return self.store.read(LINKS).drop("batch_number")


def stream_search_attribution(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Attribute each recipe view to its session's latest search within a ten-minute lookback, or null if there is none.

    Views are written immediately, and their attribution is updated if a more recent qualifying search arrives late.
    """
    return SearchAttribution(spark, output_dir).catch_up(
        Tables(spark, data_dir).stream("website_activity"), every
    )
