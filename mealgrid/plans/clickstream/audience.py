"""Active user and retention metrics for signed-in users.

Activity is first deduplicated by user and date, so a per-user window has at most one row per calendar day.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mealgrid.functions.clock import start_of_week
from mealgrid.sources.tables import Tables
from mealgrid.staging.activity import filter_signed_in_events, get_user_active_dates


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly active users and retention for each cohort of users first seen in the same week."""
    activity = filter_signed_in_events(Tables(spark, data_dir)["website_activity"])
    return (
        activity.select("user_id", start_of_week("event_timestamp").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy(
            "cohort_week",
            F.expr("int(datediff(week, cohort_week) div 7) AS weeks_later"),
        )
        .agg(F.expr("count(*) AS active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", F.expr("active_users / cohort_users"))
    )


def rolling_active_users(
    spark: SparkSession, data_dir: str, *, spans: tuple[int, ...] = (1, 7, 28)
) -> DataFrame:
    """Compute exact distinct user counts over trailing windows of ``spans`` days, for each day with activity.

    Each user is counted only through their latest active day in the window. This turns the distinct counts
    into sums over a small table keyed by (date, days until the user's next active date).
    """
    next_active_date = F.lead("activity_date").over(
        Window.partitionBy("user_id").orderBy("activity_date")
    )
    return (
        get_user_active_dates(Tables(spark, data_dir)["website_activity"])
        .withColumn(
            "lasts",
            F.least(F.datediff(next_active_date, "activity_date"), F.lit(max(spans))),
        )
        .groupBy("activity_date", "lasts")
        .count()
        .selectExpr("*", "explode(sequence(0, lasts - 1)) AS age")
        .groupBy(F.expr("date_add(activity_date, age) AS activity_date"))
        .agg(
            F.expr("min(age) AS youngest"),
            *(F.expr(f"sum(IF(age < {n}, count, 0)) AS users_{n}d") for n in spans),
        )
        .where("youngest = 0")
        .drop("youngest")
    )
