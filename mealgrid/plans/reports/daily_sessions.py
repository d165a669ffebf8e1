"""Daily website usage report.

The report is built from additive aggregation steps, so the batch, incremental and streaming
versions can share them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.functions.numbers import rounded_ratio
from mealgrid.operators.ranking import mode_from_counts
from mealgrid.sources.tables import Tables
from mealgrid.staging.activity import (
    event_counts,
    parsed_events,
    session_bounds,
    with_date_and_length,
    with_search_ratio,
)

# SQL expressions for one session's contribution to the daily totals.
SESSION_CONTRIBUTIONS = {
    "sessions": "1L",
    "identified_sessions": "IF(session_id IS NULL, 0L, 1L)",
    "seconds": "length_in_sec",
    "viewing_sessions": "IF(recipe_views > 0, 1L, 0L)",
    "ratios": "coalesce(searches_per_recipe_view, 0)",
}
REPORT_FILTER = "sessions > 0 AND most_viewed_recipe_id IS NOT NULL"


def aggregate_events(activity: DataFrame, *, strict: bool = False) -> DataFrame:
    """Aggregate events by session and by (date, recipe), scanning and parsing the log only once.

    Rows with a ``recipe_id`` are recipe aggregates; the rest are session aggregates.
    """
    events = parsed_events(activity, ["event_type", "recipe_id"], strict=strict)
    return (
        events.groupingSets(
            [["session_id"], ["event_date", "recipe_id"]],
            "session_id",
            "event_date",
            "recipe_id",
        )
        .agg(
            F.expr("grouping(session_id) = 0 AS is_session"),
            *session_bounds(),
            *event_counts(),
        )
        .where("is_session OR (event_date IS NOT NULL AND recipe_id IS NOT NULL)")
        .drop("is_session")
    )


def with_session_contributions(sessions: DataFrame, weight: str = "1") -> DataFrame:
    """Add ``session_date`` and each session's contributions to the daily totals, multiplied by ``weight``."""
    metrics = with_search_ratio(with_date_and_length(sessions))
    return metrics.selectExpr(
        "*",
        *(
            f"{weight} * {expr} AS {name}"
            for name, expr in SESSION_CONTRIBUTIONS.items()
        ),
    )


def contribution_sums() -> list[Column]:
    """Return aggregate expressions that sum session contributions or their partial sums."""
    return [F.expr(f"sum({name}) AS {name}") for name in SESSION_CONTRIBUTIONS]


def daily_means() -> list[Column]:
    """Return expressions that derive the report's session metrics from the daily totals."""
    return [
        F.expr("identified_sessions AS total_unique_sessions"),
        rounded_ratio("seconds", "sessions").alias("avg_session_length_in_sec"),
        rounded_ratio("ratios", "viewing_sessions").alias(
            "avg_searches_per_recipe_view"
        ),
    ]


def compute_daily_totals(aggregates: DataFrame, weight: str = "1") -> DataFrame:
    """Sum the session contributions and find the ``most_viewed_recipe_id`` for each ``session_date``."""
    # A recipe aggregate starts on its event date, so it is grouped with that date's sessions, with zero weight.
    weighted = with_session_contributions(
        aggregates, f"IF(recipe_id IS NULL, {weight}, 0)"
    ).where("session_date IS NOT NULL")
    return weighted.groupBy("session_date").agg(
        *contribution_sums(),
        mode_from_counts("recipe_id", "events").alias("most_viewed_recipe_id"),
    )


def build_daily_session_report(
    activity: DataFrame, *, strict: bool = False
) -> DataFrame:
    """See :func:`daily_session_report`."""
    daily_totals = compute_daily_totals(
        aggregate_events(activity, strict=strict)
    ).where(REPORT_FILTER)
    return daily_totals.select(
        "session_date", *daily_means(), "most_viewed_recipe_id"
    ).orderBy("session_date")


def daily_session_report(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Return each day's session count, mean session length, mean searches per recipe view and top recipe.

    Sessions are attributed to their start date, and events with a recipe id to their event date. Days
    with no such event are excluded. Rows with a null session id form a single session that is included
    in the means but not the count. Ratios are rounded per session and again per day. With ``strict``,
    an invalid JSON payload fails the job.
    """
    return build_daily_session_report(
        Tables(spark, data_dir)["website_activity"], strict=strict
    )
