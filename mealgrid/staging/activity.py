"""Payload parsing and session aggregation for the web event log.

A *session* is all rows with the same ``session_id``. The site assigns that id, so inactivity never splits a session.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealgrid.functions.clock import whole_seconds_between
from mealgrid.functions.numbers import rounded_ratio
from mealgrid.operators.json_objects import extract_fields, may_mention
from mealgrid.operators.sequences import with_previous
from mealgrid.operators.skew import detect_hot_keys

# The event types that the jobs count, and the JSON payload key for each parsed column.
SEARCH = "search"
VIEW = "view_recipe"
SAVE = "save_recipe"
PAYLOAD_KEYS = {
    "event_type": "event",
    "page_type": "page",
    "recipe_id": "recipe_id",
    "search_text": "query",
}
DEFAULT_PAYLOAD_FIELDS = ("event_type", "page_type", "recipe_id")


def parsed_events(
    activity: DataFrame,
    fields: Sequence[str] = DEFAULT_PAYLOAD_FIELDS,
    *,
    strict: bool = False,
) -> DataFrame:
    """Add ``event_date``, the requested payload fields and ``is_malformed`` to every row.

    The tracker wraps some values in asterisks, which are stripped. With ``strict``, an invalid JSON
    payload fails the job instead of producing null fields.
    """
    events = activity.withColumn("event_date", F.to_date("event_timestamp"))
    json_keys = {field: PAYLOAD_KEYS[field] for field in fields}
    return extract_fields(events, "event_details", json_keys, strip="*", strict=strict)


def recipe_events(activity: DataFrame, *fields: str) -> DataFrame:
    """Return events of any type that have a ``recipe_id``, with any additional payload ``fields``."""
    candidates = activity.where(may_mention("event_details", PAYLOAD_KEYS["recipe_id"]))
    return parsed_events(candidates, ["recipe_id", *fields]).where(
        "recipe_id IS NOT NULL"
    )


def view_events(activity: DataFrame, *fields: str) -> DataFrame:
    """Return view events, with any additional payload ``fields``."""
    parsed = parsed_events(
        activity.where(may_mention("event_details", VIEW)), ["event_type", *fields]
    )
    return parsed.where(f"event_type = '{VIEW}'")


def recipe_views(activity: DataFrame) -> DataFrame:
    """Return view events that have a ``recipe_id``."""
    return view_events(activity, "recipe_id").where("recipe_id IS NOT NULL")


def searches_and_views(activity: DataFrame, *fields: str) -> DataFrame:
    """Return search and view events, with their ``event_type`` and any additional payload ``fields``."""
    parsed = parsed_events(
        activity.where(may_mention("event_details", SEARCH, VIEW)),
        ["event_type", *fields],
    )
    return parsed.where(f"event_type IN ('{SEARCH}', '{VIEW}')")


def last_arrival_date(activity: DataFrame) -> date | None:
    """Return the latest ingestion date, or None for an empty log. Used as "today" since device clocks can run ahead."""
    return activity.selectExpr("to_date(max(loaded_at))").first()[0]


def lookback_start_date(activity: DataFrame, days: int) -> Column:
    """Return the start date of the log's last ``days`` days, as a constant to allow predicate pushdown."""
    end_date = last_arrival_date(activity)
    return F.date_sub(F.lit(end_date and end_date.isoformat()).cast("date"), days - 1)


def filter_session_events(activity: DataFrame) -> DataFrame:
    """Keep events with a non-null session id and timestamp."""
    return activity.where("session_id IS NOT NULL AND event_timestamp IS NOT NULL")


def filter_signed_in_events(activity: DataFrame) -> DataFrame:
    """Keep events with a non-null user id and timestamp."""
    return activity.where("user_id IS NOT NULL AND event_timestamp IS NOT NULL")


def with_next_in_session(
    events: DataFrame,
    order_by: Sequence[str],
    value: Column,
    output_col: str,
    activity: DataFrame,
) -> DataFrame:
    """Add the next non-null ``value`` in the session. Hot session keys are detected on the unparsed ``activity``."""
    desc_order = [F.desc(column) for column in order_by]
    return with_previous(
        events,
        ["session_id"],
        desc_order,
        value,
        output_col,
        detect_hot_keys(activity, ["session_id"]),
    )


def get_user_active_dates(activity: DataFrame) -> DataFrame:
    """Return the distinct dates on which each signed-in user has an event."""
    return (
        filter_signed_in_events(activity)
        .selectExpr("user_id", "to_date(event_timestamp) AS activity_date")
        .distinct()
    )


def session_bounds() -> list[Column]:
    """Return aggregate expressions for the first and last timestamps of a session."""
    return [
        F.expr("min(event_timestamp) AS session_start"),
        F.expr("max(event_timestamp) AS session_end"),
    ]


def event_counts() -> list[Column]:
    """Return aggregate expressions that count all parsed events, searches and recipe views."""
    return [
        F.expr("count(*) AS events"),
        F.expr(f"count_if(event_type = '{SEARCH}') AS searches"),
        F.expr(f"count_if(event_type = '{VIEW}') AS recipe_views"),
    ]


def with_date_and_length(sessions: DataFrame) -> DataFrame:
    """Add ``session_date`` (the start date, even if the session crosses midnight) and ``length_in_sec``."""
    return sessions.withColumns(
        {
            "session_date": F.to_date("session_start"),
            "length_in_sec": whole_seconds_between("session_start", "session_end"),
        }
    )


def with_search_ratio(sessions: DataFrame) -> DataFrame:
    """Add each session's searches per recipe view, rounded to an integer, or null if it has no views."""
    return sessions.withColumn(
        "searches_per_recipe_view", rounded_ratio("searches", "recipe_views")
    )


def session_spans(activity: DataFrame) -> DataFrame:
    """Return the start, end, date and length of each session with a non-null id, without reading payloads."""
    return with_date_and_length(
        filter_session_events(activity).groupBy("session_id").agg(*session_bounds())
    )
