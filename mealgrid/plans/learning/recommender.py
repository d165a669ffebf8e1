"""Collaborative filtering recipe recommender based on tag affinities.

A user has a weighted *affinity* for every tag that they view more often than the global rate.
Users with an affinity for a tag form its *cohort*, which ranks every recipe they viewed, regardless of
its tags, by weighted viewer share. A recipe's score for a user is the maximum product of affinity weight
and share. A user's best recipes are therefore at the top of their cohorts' rankings, so the final list
is exact without comparing users pairwise or scoring most user-recipe pairs.

Every view contributes to each of its user's cohorts, so view-affinity pairs far outnumber views.
They are exploded only inside the task that aggregates them, which outputs only the top-ranked rows.
``recipe`` and ``tag`` are integer-encoded until the final output.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mealgrid.operators.ranking import top_per_group, with_compact_code
from mealgrid.operators.sequences import with_position
from mealgrid.operators.sizing import shuffle_partitions, repartition_for_fanout
from mealgrid.operators.skew import (
    detect_hot_keys,
    lookup_join,
    max_cross_join_rows,
    tiled_join,
)
from mealgrid.sources.scratch import WorkTable, materialize
from mealgrid.sources.tables import Tables
from mealgrid.staging.activity import (
    lookback_start_date,
    recipe_views,
    filter_signed_in_events,
)
from mealgrid.staging.tags import recipe_tag_sets

# Smoothing term added to each cohort's total weight, so that small cohorts do not get overconfident shares.
_BASELINE_WEIGHT = 5_000
# Every user is in this cohort with the minimum weight, so short lists fall back to global popularity.
_GLOBAL_TAG = -1
# Rankings are joined in pages, because a shared device may have viewed most of a ranking's recipes.
_RANKS_PER_PAGE = 64
_BROADCAST_TAGS = 4_096
_PAIRS_PER_TASK = 2_000_000


def _join_by_tag(facts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join a lookup with one row per ``tag``. Broadcast the most viewed tags (lowest codes) and shuffle the rest."""
    is_hot_tag = F.col("tag") < _BROADCAST_TAGS
    broadcast_joined = facts.where(is_hot_tag).join(
        F.broadcast(lookup.where(is_hot_tag)), "tag"
    )
    return broadcast_joined.unionByName(
        facts.where(~is_hot_tag).join(lookup.where(~is_hot_tag), "tag")
    )


def _aggregate_per_user(
    df: DataFrame, aggregate_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run per-user aggregations with a single shuffle. Very long histories stay spread across tasks to avoid skew."""
    is_hot_user = F.col("viewed") > max_cross_join_rows(df)
    return aggregate_fn(
        repartition_for_fanout(df.where(~is_hot_user), "user_id")
    ).unionByName(aggregate_fn(df.where(is_hot_user)))


def _compute_tag_affinities(
    interactions: WorkTable,
    users: DataFrame,
    viewer_counts: DataFrame,
    recipes: DataFrame,
) -> DataFrame:
    """Compute the ``weight`` per user and ``tag``: the squared z-score above the global rate, scaled by 1000.

    Integer weights make sums order-independent, which keeps ties and ranks deterministic.
    """
    tagged_recipes = materialize(
        viewer_counts.join(recipe_tag_sets(recipes), "recipe_id").select(
            "recipe", "viewers", "tags"
        )
    )
    exploded_tags = tagged_recipes.selectExpr(
        "recipe", "viewers", "explode(tags) AS name"
    )
    global_rates = exploded_tags.groupBy("name").agg(
        F.expr(f"sum(viewers) / {interactions.measured['rows']} AS rate")
    )
    global_rates = with_compact_code(global_rates, [F.desc("rate"), "name"], "tag")
    encoded_tags = materialize(
        lookup_join(exploded_tags, global_rates, ["name"])
        .groupBy("recipe")
        .agg(F.expr("collect_list(tag) AS tags"))
    )

    def count_tags(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("tag", F.explode("tags"))
            .groupBy("user_id", "viewed", "tag")
            .count()
        )

    user_tag_counts = _aggregate_per_user(
        lookup_join(interactions.rows, encoded_tags, ["recipe"]), count_tags
    )
    counts_with_rates = _join_by_tag(user_tag_counts, global_rates)
    affinities = counts_with_rates.where("count > viewed * rate").selectExpr(
        "user_id",
        "viewed",
        "tag",
        "ceil(1000 * pow(count - viewed * rate, 2) / (viewed * rate + 1)) AS weight",
    )
    return affinities.union(
        users.select("user_id", "viewed", F.lit(_GLOBAL_TAG), F.lit(1))
    )


def _sum_recipe_weights(
    interactions: DataFrame, affinities: DataFrame, cohorts: WorkTable
) -> DataFrame:
    """Sum the viewers' affinity weights per cohort and ``recipe``, partitioned by ``tag`` and ``slice``.

    Each member's recipes are shuffled as arrays. A cohort with too many pairs for one task is split
    into slices by recipe, so every sum is computed entirely within one partition.
    """
    num_pairs = cohorts.measured["pairs"] or 1
    num_partitions = max(
        shuffle_partitions(interactions), math.ceil(num_pairs / _PAIRS_PER_TASK)
    )
    slice_counts = cohorts.rows.selectExpr(
        "tag",
        "depth",
        f"int(ceil(pairs / {math.ceil(num_pairs / num_partitions)})) AS slices",
    )
    hash_bucket = F.expr(
        f"pmod(xxhash64(recipe), ceil(viewed / {max_cross_join_rows(interactions)})) AS bundle"
    )
    histories = (
        interactions.groupBy("user_id", hash_bucket)
        .agg(F.expr("collect_list(recipe) AS recipes"))
        .drop("bundle")
    )
    members = _join_by_tag(
        tiled_join(affinities.drop("viewed"), materialize(histories), "user_id"),
        slice_counts,
    )

    slice_ids_expr = "IF(slices = 1, array(0), array_distinct(transform(recipes, recipe -> recipe % slices)))"
    slice_recipes_expr = (
        "IF(slices = 1, recipes, filter(recipes, recipe -> recipe % slices = slice))"
    )
    return (
        members.selectExpr("*", f"explode({slice_ids_expr}) AS slice")
        .selectExpr(
            "tag", "depth", "slice", "weight", f"{slice_recipes_expr} AS recipes"
        )
        .repartition(num_partitions, "tag", "slice")
        # The arrays are never empty, but a plain explode would recompute each one for an inferred non-empty filter.
        .withColumn("recipe", F.explode_outer("recipes"))
        .groupBy("tag", "depth", "slice", "recipe")
        .agg(F.expr("sum(weight) AS backing"))
    )


def _rank_recipes_by_tag(
    interactions: DataFrame, affinities: DataFrame, count: int
) -> DataFrame:
    """Rank each ``tag`` cohort's recipes by ``share``, with a zero-based ``place``, to the depth its members need.

    The top ``viewed + count`` entries contain ``count`` recipes that a user has not seen, so the rest can be dropped.
    """
    cohorts = affinities.groupBy("tag").agg(
        F.expr(f"sum(weight) + {_BASELINE_WEIGHT} AS circle"),
        F.expr(f"max(viewed) + {count} AS depth"),
        F.expr("sum(viewed) AS pairs"),
    )
    cohorts = WorkTable(cohorts, pairs="sum(pairs)")
    rank = F.row_number().over(
        Window.partitionBy("tag", "slice").orderBy(F.desc("backing"), "recipe")
    )
    top_per_slice = (
        _sum_recipe_weights(interactions, affinities, cohorts)
        .withColumn("rank", rank)
        .where("rank <= depth")
    )
    top_per_slice = materialize(top_per_slice.select("tag", "recipe", "backing"))
    ranked = with_position(
        top_per_slice,
        ["tag"],
        [F.desc("backing"), "recipe"],
        "place",
        detect_hot_keys(top_per_slice, ["tag"]),
    )
    top_per_tag = _join_by_tag(ranked, cohorts.rows).where("place < depth")
    return top_per_tag.selectExpr("tag", "place", "recipe", "backing / circle AS share")


def _prune_affinities(
    affinities: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """Keep affinities whose best score reaches ``floor``, a lower bound for the user's top ``count`` unseen recipes.

    Each ranking is summarized by the minimum share per rank bucket, with bucket sizes growing geometrically.
    That minimum is a lower bound on the share of every entry in the same or an earlier bucket.
    """

    def build_bucket_expr(rank_expr: str) -> str:
        return f"int(4 * log2({rank_expr} + 1))"

    rank_buckets = rankings.groupBy(
        "tag", F.expr(f"{build_bucket_expr('place')} AS rung")
    ).agg(
        F.expr("min(share) AS low"),
        F.expr("max(share) AS high"),
        F.expr("count(*) AS places"),
    )
    share_bounds = rank_buckets.groupBy("tag").agg(
        F.expr("map_from_entries(sort_array(collect_list(struct(rung, low)))) AS lows"),
        F.expr("max(high) AS best"),
        F.expr("sum(places) AS places"),
    )
    share_bounds = materialize(share_bounds)
    max_rank_expr = f"viewed + {count - 1}"
    full_depth_affinities = _join_by_tag(affinities, share_bounds).where(
        f"places > {max_rank_expr}"
    )
    thresholds = materialize(
        full_depth_affinities.groupBy("user_id").agg(
            F.expr(f"max(weight * lows[{build_bucket_expr(max_rank_expr)}]) AS floor")
        )
    )
    affinities_with_thresholds = affinities.join(thresholds, "user_id", "left").fillna(
        {"floor": 0}
    )
    pruned_affinities = _join_by_tag(affinities_with_thresholds, share_bounds).where(
        "weight * best >= floor"
    )
    return pruned_affinities.selectExpr(
        *affinities.columns,
        "floor",
        f"least({max_rank_expr}, places - 1) AS last_place",
    )


def _generate_candidates(
    pruned_affinities: DataFrame, rankings: DataFrame
) -> DataFrame:
    """Return ``user_id``, ``viewed``, ``recipe`` and ``score`` for each ranking entry that could be in a user's top N."""
    pages = rankings.groupBy("tag", F.expr(f"place div {_RANKS_PER_PAGE} AS page")).agg(
        F.expr("collect_list(struct(place, recipe, share)) AS entries")
    )
    user_pages = pruned_affinities.selectExpr(
        "*", f"explode(sequence(0L, last_place div {_RANKS_PER_PAGE})) AS page"
    )
    repartitioned = repartition_for_fanout(user_pages, "user_id", "page")
    return (
        lookup_join(
            repartitioned, materialize(pages), ["tag", "page"], skewed_like=user_pages
        )
        .selectExpr("*", "inline(entries)")
        .where("place <= last_place AND weight * share >= floor")
        .selectExpr("user_id", "viewed", "recipe", "weight * share AS score")
    )


def recipe_recommender(
    spark: SparkSession, data_dir: str, *, count: int = 10, held_out_days: int = 14
) -> DataFrame:
    """Recommend the top ``count`` unseen recipes for each user, based on other users' views.

    The log's last ``held_out_days`` days are excluded from training. Pass ``held_out_days=0`` to use all views.
    """
    tables = Tables(spark, data_dir)
    activity = tables["website_activity"]
    recipes = tables["recipe"]
    training_events = filter_signed_in_events(activity).where(
        F.col("event_timestamp") < lookback_start_date(activity, held_out_days)
    )
    distinct_views = materialize(
        recipe_views(training_events).select("user_id", "recipe_id").distinct()
    )
    viewer_counts = (
        distinct_views.groupBy("recipe_id")
        .agg(F.expr("count(*) AS viewers"))
        .join(recipes, "recipe_id", "left_semi")
    )
    viewer_counts = with_compact_code(viewer_counts, ["recipe_id"], "recipe")
    recipe_codes = viewer_counts.select("recipe_id", "recipe")
    encoded_views = materialize(
        lookup_join(distinct_views, recipe_codes, ["recipe_id"]).select(
            "user_id", "recipe"
        )
    )
    users = materialize(
        encoded_views.groupBy("user_id").agg(F.expr("count(*) AS viewed"))
    )
    interactions = WorkTable(
        lookup_join(encoded_views, users, ["user_id"]), rows="count(*)"
    )

    affinities = materialize(
        _compute_tag_affinities(interactions, users, viewer_counts, recipes)
    )
    rankings = materialize(_rank_recipes_by_tag(interactions.rows, affinities, count))
    candidates = _generate_candidates(
        materialize(_prune_affinities(affinities, rankings, count)), rankings
    )

    def select_top_unseen(df: DataFrame) -> DataFrame:
        scored = df.groupBy("user_id", "recipe").agg(
            F.expr("max(score) AS score"), F.expr("count(score) = count(*) AS is_new")
        )
        return top_per_group(
            scored.where("is_new"),
            ["user_id"],
            [F.desc("score"), "recipe"],
            count,
            "recipe_rank",
        )

    # Already viewed recipes are unioned in with a null score, which excludes them from the results.
    ranked = materialize(
        _aggregate_per_user(
            candidates.unionByName(interactions.rows, allowMissingColumns=True),
            select_top_unseen,
        )
    )
    return lookup_join(ranked, recipe_codes, ["recipe"]).select(
        "user_id", "recipe_rank", "recipe_id", "score"
    )
