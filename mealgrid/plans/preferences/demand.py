"""Customer tag preferences: supply and demand, association rules and view share."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mealgrid.operators.skew import lookup_join
from mealgrid.sources.scratch import materialize
from mealgrid.sources.tables import Tables
from mealgrid.staging.activity import recipe_views
from mealgrid.staging.tags import (
    chosen_tags,
    customer_tag_sets,
    offered_tags,
    recipe_tag_sets,
)


def tag_supply_and_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tag's customer count with its recipe count to find gaps in the menu."""
    tables = Tables(spark, data_dir)
    customer_tags = chosen_tags(tables["customer_survey"], tables["recipe_tags"])
    demand = customer_tags.groupBy("tag").agg(
        F.expr("count(DISTINCT customer_id) AS customers")
    )
    catalogue_tags = recipe_tag_sets(tables["recipe"]).selectExpr(
        "explode(tags) AS tag"
    )
    supply = catalogue_tags.groupBy("tag").agg(F.expr("count(*) AS recipes"))
    return (
        offered_tags(tables["recipe_tags"])
        .join(demand, "tag", "left")
        .join(supply, "tag", "full")
        .fillna({"customers": 0, "recipes": 0})
        .selectExpr(
            "tag",
            "tag_id IS NOT NULL AS in_survey",
            "customers",
            "recipes",
            "try_divide(customers, recipes) AS customers_per_recipe",
        )
    )


def preference_tag_rules(
    spark: SparkSession, data_dir: str, *, min_customers: int = 2
) -> DataFrame:
    """Compute pairwise association rules between preference tags, with confidence and lift.

    Customers with identical tag sets are collapsed into one weighted row. The fixed list of survey tags
    bounds both the pairs generated per row and the partial aggregates that each task shuffles.
    """
    tables = Tables(spark, data_dir)
    customers = customer_tag_sets(tables["customer_survey"], tables["recipe_tags"])
    # Self-pairs hold each tag's own count, which is the maximum in its row and column of the co-occurrence matrix.
    pair_counts = (
        customers.groupBy("tags")
        .count()
        .selectExpr("count", "tags", "posexplode(tags) AS (position, a)")
        .selectExpr("count", "a", "explode(slice(tags, position + 1, size(tags))) AS b")
        .groupBy("a", "b")
        .agg(F.expr("sum(count) AS customers"))
        .where(f"customers >= {min_customers}")
        .selectExpr("stack(2, a, b, b, a) AS (if_tag, then_tag)", "customers")
    )
    tag_counts = {
        f"with_{tag}": F.max("customers").over(Window.partitionBy(tag))
        for tag in ("if_tag", "then_tag")
    }
    return (
        pair_counts.withColumns(tag_counts)
        .withColumn("everyone", customers.selectExpr("count(*)").scalar())
        .where("if_tag <> then_tag")
        .selectExpr(
            "if_tag",
            "then_tag",
            "customers",
            "customers / with_if_tag AS confidence",
            "customers / with_if_tag * everyone / with_then_tag AS lift",
        )
    )


def preference_view_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tag's share of recipe views among customers who prefer it with its overall share.

    Views are deduplicated by user and recipe, and limited to signed-in users and catalogue recipes.
    """
    tables = Tables(spark, data_dir)
    views = recipe_views(tables["website_activity"].where("user_id IS NOT NULL"))
    unique_views = materialize(
        views.selectExpr("user_id AS customer_id", "recipe_id").distinct()
    )
    recipes = recipe_tag_sets(tables["recipe"]).selectExpr(
        "recipe_id", "tags AS carried"
    )

    view_counts = unique_views.groupBy("recipe_id").count().join(recipes, "recipe_id")
    tag_totals = (
        view_counts.selectExpr("explode(carried) AS tag", "count")
        .groupBy("tag")
        .agg(F.expr("sum(count) AS overall"))
    )
    preferences = customer_tag_sets(tables["customer_survey"], tables["recipe_tags"])
    views_with_prefs = lookup_join(
        unique_views, preferences, ["customer_id"], bounded_by=tables["customer_survey"]
    )
    return (
        lookup_join(views_with_prefs, recipes, ["recipe_id"], skewed_like=unique_views)
        .selectExpr("explode(tags) AS tag", "carried")
        .groupBy("tag")
        .agg(
            F.expr("count(*) AS fan_viewings"),
            F.expr("count_if(array_contains(carried, tag)) AS matching_viewings"),
        )
        .join(tag_totals, "tag", "left")
        .withColumn("all_viewings", view_counts.selectExpr("sum(count)").scalar())
        .selectExpr(
            "tag",
            "fan_viewings",
            "matching_viewings",
            "matching_viewings / fan_viewings AS fan_share",
            "coalesce(overall, 0) / all_viewings AS overall_share",
        )
    )
