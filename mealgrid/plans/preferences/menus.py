"""Recipe recommendations based on each customer's leading preferences (their first tags in code point order)."""

import itertools
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.operators.coverage import greedy_cover
from mealgrid.operators.ranking import first_per_group, with_order_code
from mealgrid.operators.sizing import repartition_for_fanout
from mealgrid.operators.skew import detect_hot_keys, lookup_join, salted_join
from mealgrid.plans.reports.recipe_suggestion import with_suggestion
from mealgrid.sources.scratch import materialize
from mealgrid.sources.tables import Tables
from mealgrid.staging.tags import (
    chosen_tags,
    customer_tag_sets,
    offered_tags,
    recipe_tag_sets,
)


def recommend_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a recipe for every tag a customer chose, or null if no recipe has that tag."""
    tables = Tables(spark, data_dir)
    customer_tags = chosen_tags(
        tables["customer_survey"], tables["recipe_tags"]
    ).distinct()
    suggestions = with_suggestion(
        customer_tags, "tag", tables["recipe_tags"], tables["recipe"]
    )
    return suggestions.select("customer_id", "tag", "suggested_recipe")


def _tag_slot_columns(prefix: str, longest: int) -> list[str]:
    """Return the names of the columns that store a tag set as tag indices, rarest first and zero-padded."""
    return [f"{prefix}_{slot}" for slot in range(longest)]


def _index_tags_by_frequency(recipes: DataFrame, recipe_tags: DataFrame) -> DataFrame:
    """Assign an index (``number``) to each offered ``tag`` used by a recipe, starting at 1 for the most frequent."""
    tag_counts = recipes.selectExpr("explode(items) AS tag").groupBy("tag").count()
    offered_counts = tag_counts.join(offered_tags(recipe_tags), "tag", "left_semi")
    # The list of offered tags is fixed, so it is safe to collect into a single row.
    sorted_tags = offered_counts.agg(
        F.expr("sort_array(collect_list(struct(count, tag)), false).tag AS tags")
    )
    return sorted_tags.selectExpr("posexplode(tags) AS (position, tag)").selectExpr(
        "tag", "position + 1 AS number"
    )


def _encode_tags(df: DataFrame, tags: str, tag_index: DataFrame) -> DataFrame:
    """Encode the ``tags`` array as indices, rarest first, dropping unindexed tags. Groups by all other columns."""
    exploded = lookup_join(
        df.withColumn("tag", F.explode(tags)).drop(tags), tag_index, ["tag"], "left"
    )
    return exploded.groupBy(*df.drop(tags).columns).agg(
        F.expr(f"sort_array(collect_list(number), false) AS {tags}")
    )


def _explode_tag_subsets(preference_sets: DataFrame, longest: int) -> DataFrame:
    """Explode each preference set into one row per non-empty tag subset; ``matched`` is the subset size."""
    subset_exprs = [
        ", ".join([*tags, *["0"] * (longest - size), str(size), f"{tags[-1]} > 0"])
        for size in range(1, longest + 1)
        for tags in itertools.combinations(_tag_slot_columns("wish", longest), size)
    ]
    columns = ", ".join([*_tag_slot_columns("part", longest), "matched", "is_filled"])
    subsets = preference_sets.selectExpr(
        "*", f"stack({len(subset_exprs)}, {', '.join(subset_exprs)}) AS ({columns})"
    )
    return subsets.where("is_filled").drop("is_filled")


def _build_successor_maps(wanted: DataFrame, longest: int) -> DataFrame:
    """Group the ``wanted`` subsets by first tag and, within each group, map every tag to its successors."""
    subsets = wanted.select(
        "part_0",
        F.array_remove(F.array(*_tag_slot_columns("part", longest)), 0).alias("tags"),
    )
    by_tag = subsets.where("size(tags) > 1").groupBy(
        "part_0", F.expr("element_at(tags, -2) AS tag")
    )
    successors = by_tag.agg(F.expr("collect_set(element_at(tags, -1)) AS next_tags"))
    return successors.groupBy("part_0").agg(
        F.expr("map_from_entries(collect_list(struct(tag, next_tags))) AS sequels")
    )


def _carried_parts(wanted: DataFrame, recipes: DataFrame, longest: int) -> DataFrame:
    """Pair each tag subset in ``wanted`` with the ``code`` of every recipe that contains it.

    A subset is extended only with successor tags found in ``wanted``. A single join on the first tag covers
    all steps, so a recipe is shuffled once per tag rather than once per combination. Subsets start with
    their rarest tag, which minimizes the fan-out of very frequent tags.
    """
    prefixes = repartition_for_fanout(recipes, "code").selectExpr(
        "code", "items", "posexplode(items) AS (position, part_0)"
    )
    prefixes = prefixes.selectExpr(
        "code", "part_0", "slice(items, position + 2, size(items)) AS later_tags"
    )
    # A shuffle join co-locates recipes that share a subset. With a broadcast join, every task would emit every subset.
    successor_maps = _build_successor_maps(wanted, longest).hint("shuffle_hash")
    hot_keys = detect_hot_keys(
        recipes.selectExpr("explode(items) AS part_0"), ["part_0"]
    )
    expanded = salted_join(prefixes, successor_maps, ["part_0"], "left", hot_keys)
    for prev_col, next_col in itertools.pairwise(_tag_slot_columns("part", longest)):
        next_tags = f"array_intersect(try_element_at(sequels, {prev_col}), later_tags)"
        expanded = expanded.selectExpr(
            "*",
            f"explode(array_append(coalesce({next_tags}, array()), 0)) AS {next_col}",
        )
    return expanded.drop("sequels", "later_tags")


def _find_best_matching_recipes(
    preference_sets: DataFrame, recipes: DataFrame, longest: int
) -> DataFrame:
    """For each distinct preference set, return the lowest ``code`` among the recipes matching the most tags.

    Preference sets are never joined directly to recipes. Each recipe is expanded into the requested tag
    subsets it contains, the lowest code is kept per subset, and each preference set looks up its few subsets.
    """
    subsets = _explode_tag_subsets(preference_sets, longest)
    subset_cols = _tag_slot_columns("part", longest)
    distinct_subsets = materialize(subsets.select(*subset_cols).distinct())
    min_codes = (
        _carried_parts(distinct_subsets, recipes, longest)
        .groupBy(*subset_cols)
        .agg(F.expr("min(code) AS code"))
    )
    matches = lookup_join(subsets, min_codes, subset_cols, bounded_by=distinct_subsets)
    return first_per_group(
        matches.drop(*subset_cols), preference_sets.columns, [F.desc("matched"), "code"]
    )


def best_recipe_match(
    spark: SparkSession, data_dir: str, *, preferences: int = 3
) -> DataFrame:
    """Return the recipe that matches the most of each customer's leading preferences (three by default).

    Ties are broken by recipe name, then by id. If no recipe matches, ``matched`` is 0.
    """
    tables = Tables(spark, data_dir)
    tag_sets = customer_tag_sets(tables["customer_survey"], tables["recipe_tags"])
    leading_tags = tag_sets.selectExpr(
        "customer_id", f"slice(tags, 1, {preferences}) AS wish"
    )
    recipes = with_order_code(
        recipe_tag_sets(tables["recipe"]).withColumnRenamed("tags", "items"),
        [F.asc_nulls_last("recipe_name"), "recipe_id"],
        "code",
    )
    tag_index = materialize(_index_tags_by_frequency(recipes, tables["recipe_tags"]))
    tag_cols = _tag_slot_columns("wish", preferences)
    customers = materialize(
        _encode_tags(
            leading_tags.withColumn("preferences", F.size("wish")), "wish", tag_index
        )
        .withColumns(
            {
                column: F.zeroifnull(F.get("wish", position))
                for position, column in enumerate(tag_cols)
            }
        )
        .drop("wish")
    )
    preference_sets = materialize(customers.select(*tag_cols).distinct())
    encoded_recipes = materialize(
        _encode_tags(recipes.select("code", "items"), "items", tag_index)
    )
    matches = _find_best_matching_recipes(
        preference_sets, encoded_recipes, preferences
    ).join(recipes.drop("items"), "code")
    return lookup_join(
        customers, matches, tag_cols, "left", bounded_by=customers
    ).selectExpr(
        "customer_id",
        "preferences",
        "recipe_id",
        "recipe_name",
        "coalesce(matched, 0) AS matched",
    )


def menu_cover(spark: SparkSession, data_dir: str, *, picks: int = 10) -> DataFrame:
    """Greedily select up to ``picks`` recipes to cover the first preference of as many customers as possible."""
    tables = Tables(spark, data_dir)
    tag_ids = offered_tags(tables["recipe_tags"]).withColumnRenamed("tag_id", "need")
    first_preferences = (
        chosen_tags(tables["customer_survey"], tables["recipe_tags"])
        .groupBy("customer_id")
        .agg(F.expr("min(tag) AS tag"))
        .groupBy("tag")
        .agg(F.expr("count(*) AS weight"))
    )
    candidate_tags = recipe_tag_sets(tables["recipe"]).selectExpr(
        "recipe_id AS candidate", "explode(tags) AS tag"
    )
    coverage, weights = (
        lookup_join(df, tag_ids, ["tag"]).drop("tag")
        for df in (candidate_tags, first_preferences)
    )
    menu = greedy_cover(coverage, weights, picks).toDF(
        "pick", "recipe_id", "newly_served", "still_unserved"
    )
    # The menu has at most ``picks`` rows, so it is safe to broadcast.
    menu_recipes = tables["recipe"].join(F.broadcast(menu), "recipe_id")
    return menu_recipes.select(
        "pick", "recipe_id", "recipe_name", "newly_served", "still_unserved"
    )
