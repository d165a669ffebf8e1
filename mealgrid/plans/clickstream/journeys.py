"""Navigation path analysis within sessions. Duplicate events are counted once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.functions.clock import exact_seconds_between
from mealgrid.operators.pagerank import pagerank
from mealgrid.operators.ranking import with_order_code
from mealgrid.operators.skew import lookup_join
from mealgrid.sources.scratch import materialize
from mealgrid.sources.tables import Tables
from mealgrid.staging.activity import (
    filter_session_events,
    parsed_events,
    recipe_views,
    with_next_in_session,
)


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, share and average duration of each page transition. A null ``to_page`` marks an exit."""
    activity = filter_session_events(Tables(spark, data_dir)["website_activity"])
    order_cols = ["event_timestamp", "event_id", "page_type"]
    page_events = (
        parsed_events(activity, ["page_type"])
        .where("page_type IS NOT NULL")
        .select("session_id", *order_cols)
    )
    transitions = materialize(
        with_next_in_session(
            page_events, order_cols, F.struct(*order_cols), "next", activity
        )
        # Duplicate events are adjacent in sort order; keep only the last one.
        .where(f"NOT next <=> struct({', '.join(order_cols)})")
        .withColumn(
            "seconds", exact_seconds_between("event_timestamp", "next.event_timestamp")
        )
        .groupBy(F.expr("page_type AS from_page"), F.expr("next.page_type AS to_page"))
        .agg(
            F.expr("count(*) AS transitions"),
            F.expr("double(sum(seconds)) / count(*) AS avg_seconds"),
        )
    )
    page_totals = transitions.groupBy("from_page").agg(
        F.expr("sum(transitions) AS steps")
    )
    return lookup_join(transitions, page_totals, ["from_page"]).selectExpr(
        "from_page",
        "to_page",
        "transitions",
        "transitions / steps AS share",
        "avg_seconds",
    )


def recipe_pagerank(
    spark: SparkSession,
    data_dir: str,
    *,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Compute the PageRank of each viewed recipe in the recipe-to-recipe transition graph.

    Each edge is weighted by the number of distinct sessions that contain the transition.
    """
    activity = filter_session_events(Tables(spark, data_dir)["website_activity"])
    order_cols = ["event_timestamp", "event_id", "recipe_id"]
    views = recipe_views(activity).select("session_id", *order_cols)
    transitions = materialize(
        with_next_in_session(views, order_cols, F.col("recipe_id"), "next_id", activity)
        .groupBy("recipe_id", "next_id")
        .agg(F.expr("count(DISTINCT session_id) AS weight"))
    )
    recipes = with_order_code(
        transitions.select("recipe_id").distinct(), ["recipe_id"], "node"
    )
    outgoing = lookup_join(
        transitions.where("recipe_id <> next_id"),
        recipes.toDF("recipe_id", "source"),
        ["recipe_id"],
    )
    edges = lookup_join(
        outgoing,
        recipes.toDF("next_id", "target"),
        ["next_id"],
        skewed_like=transitions,
    )
    return recipes.join(
        pagerank(recipes.select("node"), edges, damping, tolerance), "node"
    ).drop("node")


def anonymous_event_owners(
    spark: SparkSession, data_dir: str, *, minutes: int = 30
) -> DataFrame:
    """Attribute each anonymous event to the next signed-in user in its session, within ``minutes`` minutes.

    The per-user jobs ignore anonymous events. The attribution window prevents one person's browsing on a
    shared device from being attributed to the next user; unattributed events keep a null ``user_id``.
    """
    activity = filter_session_events(Tables(spark, data_dir)["website_activity"])
    # On timestamp ties, anonymous rows sort first because their user_id is null.
    order_cols = ["event_timestamp", "user_id", "event_id"]
    signed_in_event = F.expr(
        "IF(user_id IS NULL, NULL, struct(user_id, event_timestamp))"
    )
    return (
        with_next_in_session(
            activity.select("session_id", *order_cols),
            order_cols,
            signed_in_event,
            "owner",
            activity,
        )
        .where("user_id IS NULL")
        .withColumn(
            "owner",
            F.expr(
                f"IF(owner.event_timestamp <= event_timestamp + INTERVAL {minutes} MINUTES, owner, NULL)"
            ),
        )
        .selectExpr(
            "session_id",
            "event_id",
            "event_timestamp",
            "owner.user_id",
            "owner.event_timestamp AS seen_at",
        )
        .distinct()
    )
