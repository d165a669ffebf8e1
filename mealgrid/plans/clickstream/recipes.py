"""Recipe engagement metrics. Recipe ids come from the event log and are not validated against the catalogue."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mealgrid.operators.cooccurrence import top_cooccurring_items
from mealgrid.operators.ranking import most_frequent, top_per_group
from mealgrid.sources.tables import Tables
from mealgrid.staging.activity import (
    SAVE,
    VIEW,
    filter_session_events,
    recipe_events,
    recipe_views,
)

# Z-score for a two-sided 95% confidence interval.
_Z_SCORE = 1.96


def most_frequent_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each signed-in user's most visited recipe, its row count, and the user's row count across all recipes."""
    events = recipe_events(
        Tables(spark, data_dir)["website_activity"].where("user_id IS NOT NULL")
    )
    return most_frequent(events, ["user_id"], "recipe_id").toDF(
        "user_id", "recipe_id", "total_views", "recipe_events"
    )


def recipes_viewed_together(
    spark: SparkSession, data_dir: str, *, top: int = 5
) -> DataFrame:
    """Return each recipe's ``top`` co-viewed recipes by shared session count. Sessions of any length are included."""
    views = recipe_views(
        Tables(spark, data_dir)["website_activity"].where("session_id IS NOT NULL")
    )
    cooccurrences = top_cooccurring_items(
        views.selectExpr("session_id AS basket", "recipe_id AS item"), top
    )
    return cooccurrences.toDF("recipe_id", "pair_rank", "other_recipe_id", "sessions")


def trending_recipes(
    spark: SparkSession, data_dir: str, *, top: int = 10, days: int = 7
) -> DataFrame:
    """Return each day's ``top`` recipes by increase in viewing sessions over their mean for the prior ``days`` days."""
    views = recipe_views(
        filter_session_events(Tables(spark, data_dir)["website_activity"])
    )
    lookback_window = (
        Window.partitionBy("recipe_id")
        .orderBy(F.unix_date("view_date"))
        .rangeBetween(-days, -1)
    )
    trending = (
        views.groupBy(F.expr("event_date AS view_date"), "recipe_id")
        .agg(F.expr("count(DISTINCT session_id) AS sessions"))
        .withColumn(
            "prior_sessions",
            F.coalesce(F.sum("sessions").over(lookback_window), F.lit(0)),
        )
        .withColumn("whole_rise", F.expr(f"{days} * sessions - prior_sessions"))
        .where("whole_rise > 0")
    )
    return top_per_group(
        trending, ["view_date"], [F.desc("whole_rise"), "recipe_id"], top, "trend_rank"
    ).selectExpr(
        "view_date",
        "trend_rank",
        "recipe_id",
        "sessions",
        "prior_sessions",
        f"whole_rise / {days} AS rise",
    )


def recipe_save_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each viewed recipe's save rate: the share of its viewing sessions that also saved it.

    Views mostly reflect site promotion, while saves reflect user preference. Rank by ``least_save_rate``,
    the lower bound of the 95% Wilson interval, so that a recipe with one view and one save does not rank first.
    """
    events = recipe_events(
        Tables(spark, data_dir)["website_activity"].where("session_id IS NOT NULL"),
        "event_type",
    )
    margin = f"{_Z_SCORE}D * sqrt(saves * (1 - save_rate) + {_Z_SCORE**2 / 4}D)"
    return (
        events.groupBy("recipe_id", "session_id")
        .agg(
            F.expr(f"any(event_type = '{VIEW}') AS viewed"),
            F.expr(f"any(event_type = '{SAVE}') AS saved"),
        )
        .where("viewed")
        .groupBy("recipe_id")
        .agg(F.expr("count(*) AS sessions"), F.expr("count_if(saved) AS saves"))
        .withColumn("save_rate", F.expr("saves / sessions"))
        .withColumn(
            "least_save_rate",
            F.expr(
                f"round((saves + {_Z_SCORE**2 / 2}D - {margin}) / (sessions + {_Z_SCORE**2}D), 6)"
            ),
        )
    )
