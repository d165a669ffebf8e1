"""Audit of late-arriving and duplicate events in the activity log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.functions.clock import whole_seconds_between
from mealgrid.sources.tables import Tables


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate rows, arrivals after midnight, future-dated events and the maximum ingestion delay per day.

    An event is identified by its ID and timestamp, and its arrival time is its earliest ``loaded_at``.
    The metrics show how long late data keeps changing a daily report.
    """
    events = (
        Tables(spark, data_dir)["website_activity"]
        .where("event_timestamp IS NOT NULL")
        .groupBy("event_id", "event_timestamp")
        .agg(F.expr("min(loaded_at) AS arrived_at"), F.expr("count(*) AS deliveries"))
        .withColumn("event_date", F.to_date("event_timestamp"))
    )
    return events.groupBy("event_date").agg(
        F.expr("count(*) AS events"),
        F.expr("sum(deliveries - 1) AS repeated_rows"),
        F.expr("count_if(to_date(arrived_at) > event_date) AS after_midnight"),
        F.expr("count_if(event_timestamp > arrived_at) AS ahead_of_clock"),
        F.max(whole_seconds_between("event_timestamp", "arrived_at")).alias(
            "max_delay_seconds"
        ),
    )
