"""Approximate session length quantiles and most-viewed recipes."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.functions.clock import start_of_week
from mealgrid.sources.tables import Tables
from mealgrid.staging.activity import recipe_events, session_spans

_PERCENTILES = (50, 90, 99)
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# A frequent-items sketch with n counters overcounts by less than this factor times total / n.
_FREQUENT_ITEMS_ERROR = 3.5


def approx_session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's median, 90th and 99th percentile session lengths, which are robust to outliers."""
    quantiles = [percentile / 100 for percentile in _PERCENTILES]
    daily_stats = (
        session_spans(Tables(spark, data_dir)["website_activity"])
        .groupBy("session_date")
        .agg(
            F.expr("count(*) AS sessions"),
            F.percentile_approx("length_in_sec", quantiles, _QUANTILE_ACCURACY).alias(
                "lengths"
            ),
        )
    )
    percentile_exprs = (
        f"lengths[{index}] AS p{percentile}_sec"
        for index, percentile in enumerate(_PERCENTILES)
    )
    return daily_stats.selectExpr("session_date", "sessions", *percentile_exprs)


def approx_top_recipes(
    spark: SparkSession, data_dir: str, *, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return the recipes with at least ``share`` (0.5% by default) of a week's views, with estimated counts.

    As in the daily report, any event with a recipe id counts as a view. Recipes that reach ``share``
    are always included, and those below ``share - error`` never are. Counts are accurate to within
    ``error`` times the week's views.
    """
    events = recipe_events(
        Tables(spark, data_dir)["website_activity"].where("event_timestamp IS NOT NULL")
    )
    top_k = ceil(1 / (share - error))
    num_counters = ceil(2 * _FREQUENT_ITEMS_ERROR / error)
    return (
        events.groupBy(start_of_week("event_date").alias("week_start"))
        .agg(
            F.expr(f"approx_top_k(recipe_id, {top_k}, {num_counters}) AS top"),
            F.expr("count(*) AS week_views"),
        )
        .selectExpr("week_start", "inline(top) AS (recipe_id, est_views)", "week_views")
        .where(f"est_views >= {share - error / 2} * week_views")
    )
