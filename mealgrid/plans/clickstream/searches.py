"""Conversion from searches to recipe views. Duplicate events are counted once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.functions.clock import exact_seconds_between
from mealgrid.functions.text import lower_trimmed
from mealgrid.operators.quantiles import exact_median
from mealgrid.sources.scratch import materialize
from mealgrid.sources.tables import Tables
from mealgrid.staging.activity import (
    SEARCH,
    VIEW,
    filter_session_events,
    parsed_events,
    searches_and_views,
    with_next_in_session,
)


def searches_before_recipe_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the searches between each recipe view and the previous view in its session, aggregated by day.

    Unlike the daily report, which divides a session's searches by its views, this accounts for event order.
    """
    activity = filter_session_events(Tables(spark, data_dir)["website_activity"])
    order_cols = ["event_timestamp", "event_id", "event_type"]
    events = searches_and_views(activity).select("session_id", *order_cols).distinct()
    current_view = F.expr(
        f"IF(event_type = '{VIEW}', struct(event_timestamp, event_id), NULL)"
    )
    views = (
        with_next_in_session(events, order_cols, current_view, "next_view", activity)
        .groupBy("session_id", F.coalesce(current_view, "next_view").alias("view"))
        .agg(F.expr("count(*) - 1 AS searches"))
        .where("view IS NOT NULL")
    )
    return views.groupBy(F.expr("to_date(view.event_timestamp) AS view_date")).agg(
        F.expr("count(*) AS recipe_views"),
        F.expr("count_if(searches = 0) AS direct_views"),
        F.expr("max(searches) AS max_searches"),
        F.expr("avg(searches) AS avg_searches"),
    )


def search_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily funnel: all sessions, those with a search, and those with a recipe view after the first search.

    ``median_seconds`` is the exact median time from the first search to the first view that is strictly later.
    """
    activity = filter_session_events(Tables(spark, data_dir)["website_activity"])
    events = parsed_events(activity, ["event_type"]).selectExpr(
        "session_id",
        "event_timestamp",
        f"event_type <=> '{SEARCH}' AS is_search",
        f"event_type <=> '{VIEW}' AS is_view",
    )
    # On timestamp ties, searches sort last so that their next view is always strictly later.
    view_time = F.expr("IF(is_view, event_timestamp, NULL)")
    sessions = (
        with_next_in_session(
            events, ["event_timestamp", "is_search"], view_time, "next_view", activity
        )
        .groupBy("session_id")
        .agg(
            F.expr("to_date(min(event_timestamp)) AS session_date"),
            F.expr("min(event_timestamp) FILTER (WHERE is_search) AS first_search"),
            F.expr("min(next_view) FILTER (WHERE is_search) AS first_view"),
        )
    )
    latency_histogram = materialize(
        sessions.groupBy(
            "session_date",
            exact_seconds_between("first_search", "first_view").alias("wait"),
        ).agg(F.expr("count(*) AS sessions"), F.expr("count(first_search) AS searched"))
    )
    daily_counts = latency_histogram.groupBy("session_date").agg(
        F.expr("sum(sessions) AS sessions"),
        F.expr("sum(searched) AS searched"),
        F.expr("sum(IF(wait IS NULL, 0, sessions)) AS converted"),
    )
    return daily_counts.join(
        exact_median(latency_histogram, "session_date", "wait", "sessions"),
        "session_date",
        "left",
    ).selectExpr(
        *daily_counts.columns,
        "try_divide(converted, searched) AS conversion_rate",
        "median AS median_seconds",
    )


def search_term_outcomes(
    spark: SparkSession, data_dir: str, *, pause_minutes: int = 30
) -> DataFrame:
    """Count each search term's outcomes: a recipe view, another search or abandonment.

    Frequent terms with a low ``view_rate`` indicate unmet demand. Terms are trimmed and lower-cased;
    searches without a term are grouped under null. A search is abandoned if no search or view
    follows within ``pause_minutes``.
    """
    activity = filter_session_events(Tables(spark, data_dir)["website_activity"])
    order_cols = ["event_timestamp", "event_id", "event_type", "term"]
    events = searches_and_views(activity, "search_text").withColumn(
        "term", lower_trimmed("search_text")
    )
    within_timeout = (
        f"next.event_timestamp <= event_timestamp + INTERVAL {pause_minutes} MINUTES"
    )
    return (
        with_next_in_session(
            events.select("session_id", *order_cols),
            order_cols,
            F.struct(*order_cols),
            "next",
            activity,
        )
        # Duplicate events are adjacent in sort order; keep only the last one.
        .where(
            f"event_type = '{SEARCH}' AND NOT next <=> struct({', '.join(order_cols)})"
        )
        .withColumn("next", F.expr(f"IF({within_timeout}, next, NULL)"))
        .groupBy("term")
        .agg(
            F.expr("count(*) AS searches"),
            F.expr(f"count_if(next.event_type = '{VIEW}') AS led_to_view"),
            F.expr(f"count_if(next.event_type = '{SEARCH}') AS searched_again"),
            F.expr("count_if(next IS NULL) AS abandoned"),
        )
        .withColumn("view_rate", F.expr("led_to_view / searches"))
    )
