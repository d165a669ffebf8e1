"""Recipe catalogue analysis: tag index, recipe similarity and frequent tag sets."""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.operators.itemsets import frequent_itemsets
from mealgrid.operators.set_similarity import similar_pairs
from mealgrid.operators.sizing import repartition_for_fanout
from mealgrid.operators.skew import lookup_join
from mealgrid.sources.scratch import WorkTable, materialize
from mealgrid.sources.tables import Tables
from mealgrid.staging.tags import (
    explode_recipe_tags,
    recipe_tag_sets,
    suggested_recipes,
)


def tag_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each recipe's tag list to one row per element and flag the suggested recipes for each tag."""
    recipes = Tables(spark, data_dir)["recipe"]
    return lookup_join(
        explode_recipe_tags(recipes),
        materialize(suggested_recipes(recipes)),
        ["tag"],
        "left",
    ).selectExpr(
        "recipe_id",
        "recipe_name",
        "tag AS recipe_tag",
        "coalesce(recipe_name = suggested_recipe, false) AS is_suggested",
    )


def similar_recipes(
    spark: SparkSession, data_dir: str, *, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find substitutes or likely duplicates: recipe pairs with a tag Jaccard similarity of at least ``threshold``."""
    tagged_recipes = recipe_tag_sets(Tables(spark, data_dir)["recipe"]).where(
        "size(tags) > 0"
    )
    pairs = similar_pairs(
        tagged_recipes.selectExpr("recipe_id AS owner", "tags AS items"), threshold
    )
    return pairs.toDF("recipe_id_a", "recipe_id_b", "shared_tags", "jaccard")


def frequent_tag_sets(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: Fraction = Fraction(1, 200),
    min_recipes: int = 5,
) -> DataFrame:
    """Find itemsets of two or more tags that meet both ``min_support`` and ``min_recipes`` among tagged recipes."""
    tagged_recipes = recipe_tag_sets(Tables(spark, data_dir)["recipe"]).where(
        "size(tags) > 0"
    )
    weighted_tag_sets = tagged_recipes.groupBy(F.expr("tags AS items")).agg(
        F.expr("count(*) AS weight")
    )
    baskets = WorkTable(
        repartition_for_fanout(weighted_tag_sets), recipes="coalesce(sum(weight), 0)"
    )
    num_recipes = baskets.measured["recipes"]
    return (
        frequent_itemsets(
            baskets.rows, max(min_recipes, ceil(min_support * num_recipes))
        )
        .where("size(items) > 1")
        .selectExpr(
            "items AS tags",
            "size(items) AS size",
            "count AS recipes",
            f"try_divide(count, {num_recipes}) AS support",
        )
    )
