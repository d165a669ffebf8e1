"""Demand forecasting per tag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.operators.skew import lookup_join
from mealgrid.sources.scratch import materialize
from mealgrid.sources.tables import Tables
from mealgrid.staging.activity import lookback_start_date, recipe_views
from mealgrid.staging.tags import recipe_tag_sets

_DAYS_PER_WEEK = 7
# Exponential decay with a 14-day half-life. The lower bound keeps very old weights from underflowing to zero.
_DECAY_WEIGHT_EXPR = "greatest(pow(0.5, age / 14), 1e-100)"


def count_daily_tag_views(activity: DataFrame, recipes: DataFrame) -> DataFrame:
    """Count distinct recipe view events per ``view_date`` and recipe ``tag``.

    Nearly every event references a single recipe, so these are pre-aggregated per recipe before tags are
    exploded. Only events whose duplicates reference different recipes keep their id, as ``shared_id``.
    """
    event_keys = ["event_date", "event_id"]
    views = materialize(
        recipe_views(activity.where("event_timestamp IS NOT NULL"))
        .select(*event_keys, "recipe_id")
        .distinct()
    )
    multi_recipe_events = (
        views.groupBy(*event_keys)
        .count()
        .where("count > 1")
        .selectExpr(*event_keys, "event_id AS shared_id")
    )
    return (
        lookup_join(views, multi_recipe_events, event_keys, "left")
        .groupBy("event_date", "shared_id", "recipe_id")
        .count()
        .join(recipe_tag_sets(recipes), "recipe_id")
        .selectExpr(
            "event_date AS view_date", "explode(tags) AS tag", "shared_id", "count"
        )
        .groupBy("view_date", "tag")
        .agg(
            F.expr(
                "sum(IF(shared_id IS NULL, count, 0)) + count(DISTINCT shared_id) AS views"
            )
        )
    )


def tag_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each tag's daily recipe views for the log's last week from earlier days, alongside the actuals.

    Individual tags are too noisy to estimate weekly seasonality, so the forecast is the recent volume of
    all tags on that weekday, multiplied by the tag's recent share. Days with no views are treated as
    outages and excluded.
    """
    tables = Tables(spark, data_dir)
    week_start = lookback_start_date(tables["website_activity"], _DAYS_PER_WEEK)
    daily_views = materialize(
        count_daily_tag_views(tables["website_activity"], tables["recipe"])
    )
    history = daily_views.withColumn("age", F.datediff(week_start, "view_date")).where(
        "age > 0"
    )

    def build_weighted_mean_expr(condition: str) -> str:
        return f"sum(views * {_DECAY_WEIGHT_EXPR}) FILTER (WHERE {condition}) / sum({_DECAY_WEIGHT_EXPR}) FILTER (WHERE {condition})"

    factor_exprs = (
        f"coalesce({build_weighted_mean_expr(f'pmod(-age, {_DAYS_PER_WEEK}) = {day}')}, {build_weighted_mean_expr('true')}) / sum(views * {_DECAY_WEIGHT_EXPR})"
        for day in range(_DAYS_PER_WEEK)
    )
    seasonality = (
        history.groupBy("age")
        .agg(F.expr("sum(views) AS views"))
        .selectExpr(f"array({', '.join(factor_exprs)})")
    )
    forecasts = (
        history.groupBy("tag")
        .agg(F.expr(f"sum(views * {_DECAY_WEIGHT_EXPR}) AS level"))
        .withColumns({"rhythm": seasonality.scalar(), "week_start": week_start})
        .selectExpr("*", "posexplode(rhythm) AS (day, factor)")
        .selectExpr(
            "tag",
            "week_start + day AS view_date",
            "round(level * factor, 6) AS forecast_views",
        )
    )
    return forecasts.join(daily_views, ["tag", "view_date"], "left").selectExpr(
        *forecasts.columns, "coalesce(views, 0) AS actual_views"
    )
