"""Staging transforms for customer food preference tags and recipe tags.

Tags are trimmed and lower-cased before comparison. A *valid* tag is neither null nor empty. The
set of available tags is fixed, which bounds the number of distinct tags per customer.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealgrid.functions.text import lower_trimmed, unquoted_tag
from mealgrid.operators.skew import lookup_join


def tag_names(recipe_tags: DataFrame) -> DataFrame:
    """Return the normalized ``tag`` for every ``tag_id``, including invalid tags."""
    return recipe_tags.select("tag_id", lower_trimmed("tag_property").alias("tag"))


def offered_tags(recipe_tags: DataFrame) -> DataFrame:
    """Return the distinct valid tags available to customers, each with its lowest id."""
    return (
        tag_names(recipe_tags)
        .where("tag <> ''")
        .groupBy("tag")
        .agg(F.expr("min(tag_id) AS tag_id"))
    )


def active_answers(answers: DataFrame) -> DataFrame:
    """Return active answers with a non-null ``customer_id``, including duplicates and unknown customers."""
    return answers.where("is_active AND customer_id IS NOT NULL").select(
        "customer_id", "tag_id"
    )


def preference_counts(answers: DataFrame) -> DataFrame:
    """Count active answers per customer as ``food_pref_count``, omitting customers with none."""
    return (
        active_answers(answers)
        .groupBy("customer_id")
        .agg(F.expr("count(*) AS food_pref_count"))
    )


def chosen_tags(answers: DataFrame, recipe_tags: DataFrame) -> DataFrame:
    """Return ``customer_id`` and ``tag`` for each active answer with a valid tag, including duplicates."""
    valid_tags = tag_names(recipe_tags).where("tag <> ''")
    return lookup_join(active_answers(answers), valid_tags, ["tag_id"]).select(
        "customer_id", "tag"
    )


def customer_tag_sets(answers: DataFrame, recipe_tags: DataFrame) -> DataFrame:
    """Collect each customer's distinct valid ``tags`` in code point order, omitting customers with none."""
    return (
        chosen_tags(answers, recipe_tags)
        .groupBy("customer_id")
        .agg(F.expr("sort_array(collect_set(tag)) AS tags"))
    )


def explode_recipe_tags(recipes: DataFrame) -> DataFrame:
    """Explode each recipe's tag list into one row per normalized tag, keeping duplicate and invalid tags."""
    exploded = recipes.selectExpr(
        "recipe_id", "recipe_name", "explode(tag_list) AS tag"
    )
    return exploded.withColumn("tag", unquoted_tag("tag"))


def recipe_tag_sets(recipes: DataFrame) -> DataFrame:
    """Return every recipe with its distinct valid ``tags`` in code point order, or an empty array if it has none."""
    normalized_tags = F.transform(
        F.expr("array_compact(coalesce(tag_list, array()))"), unquoted_tag
    )
    tags = F.sort_array(F.array_distinct(F.array_remove(normalized_tags, "")))
    # The explode blocks predicate pushdown, so downstream filters on the tags do not repeat the normalization.
    return recipes.select(
        "recipe_id", "recipe_name", F.explode(F.array(tags)).alias("tags")
    )


def suggested_recipes(recipes: DataFrame) -> DataFrame:
    """Return the first recipe name, in code point order, for each non-null tag."""
    tagged_recipes = explode_recipe_tags(recipes).where("tag IS NOT NULL")
    return tagged_recipes.groupBy("tag").agg(
        F.expr("min(recipe_name) AS suggested_recipe")
    )
