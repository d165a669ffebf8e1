"""Profiling of JSON event payloads without a predefined schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.operators.json_objects import explode_members
from mealgrid.sources.tables import Tables


def select_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw payload strings, including malformed and null ones."""
    return (
        Tables(spark, data_dir)["website_activity"].select("event_details").distinct()
    )


def flatten_json_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten payloads to one row per event row and top-level key, with the value's type, text and JSON."""
    activity = Tables(spark, data_dir)["website_activity"]
    members = explode_members(activity, "event_details")
    return members.select(
        "event_id", "json_key", "value_type", "string_value", "value_json"
    )


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per day, payload key and value type to detect schema drift in the event tracker.

    ``share`` is relative to all of the day's rows, so it also reveals a rise in malformed payloads.
    """
    activity = Tables(spark, data_dir)["website_activity"]
    events = activity.where("event_timestamp IS NOT NULL").withColumn(
        "event_date", F.to_date("event_timestamp")
    )
    daily_counts = events.groupBy("event_date").agg(F.expr("count(*) AS day_rows"))
    return (
        explode_members(events, "event_details")
        .groupBy("event_date", "json_key", "value_type")
        .agg(F.expr("count(*) AS row_count"))
        .join(daily_counts, "event_date")
        .selectExpr(
            "event_date",
            "json_key",
            "value_type",
            "row_count",
            "row_count / day_rows AS share",
        )
    )
