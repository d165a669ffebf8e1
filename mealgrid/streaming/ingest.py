"""Parse, validate and deduplicate incoming events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.loads.incremental import IncrementalJob
from mealgrid.loads.store import Batch, StoredTable
from mealgrid.sources.scratch import WorkTable
from mealgrid.sources.tables import SCHEMAS, Tables
from mealgrid.staging.activity import parsed_events

EVENTS = StoredTable(
    "events",
    """event_id bigint, session_id string, user_id bigint, event_timestamp timestamp_ntz, event_date date,
       event_type string, page_type string, recipe_id string""",
    dated_by="event_date",
)
QUARANTINE = StoredTable(
    "quarantine", SCHEMAS["website_activity"], dated_by="to_date(loaded_at)"
)

_QUARANTINE_FILTER = "(event_timestamp IS NULL OR is_malformed)"


class ActivityIngest(IncrementalJob):
    """Incremental job that deduplicates valid events and quarantines invalid rows.

    Duplicates share an event date, so deduplication only scans the dates present in the batch.
    """

    tables = (EVENTS, QUARANTINE)

    def merge(self, batch_df: DataFrame, batch: Batch) -> None:
        # Only quarantined rows need the raw payload after parsing.
        events = parsed_events(batch_df).withColumn(
            "event_details", F.expr(f"IF({_QUARANTINE_FILTER}, event_details, NULL)")
        )
        staged = WorkTable(events, dates="collect_set(event_date)")
        batch.write(QUARANTINE, staged.rows.where(_QUARANTINE_FILTER))
        valid_events = (
            staged.rows.where(f"NOT {_QUARANTINE_FILTER}")
            .drop("event_details", "loaded_at", "is_malformed")
            .distinct()
        )
        batch.write(
            EVENTS, self.store.unseen(EVENTS, valid_events, staged.measured["dates"])
        )

    def result(self) -> DataFrame:
        return self.store.read(EVENTS).drop("batch_number")

    def quarantine(self) -> DataFrame:
        """Return the quarantined rows in their raw form."""
        return self.store.read(QUARANTINE).drop("batch_number")


def stream_activity_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Parse incoming events into a deduplicated table, dropping duplicates no matter how late they arrive.

    Rows with a null timestamp or a malformed payload are quarantined.
    """
    return ActivityIngest(spark, output_dir).catch_up(
        Tables(spark, data_dir).stream("website_activity"), every
    )
