"""Audience overlap between tags, estimated with HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.operators.sizing import repartition_for_fanout
from mealgrid.sources.scratch import materialize
from mealgrid.sources.tables import Tables
from mealgrid.staging.activity import recipe_views
from mealgrid.staging.tags import offered_tags, recipe_tag_sets

# 2 ** 13 registers: at most 8 KB per sketch, and a standard error of 1.2%.
_REGISTER_BITS = 13


def approx_tag_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the union and intersection sizes of the recipe viewers for each pair of offered tags.

    User sketches are built per recipe and merged per tag, so the self-join runs on one row per tag
    in the fixed tag list, regardless of the number of users.
    """
    tables = Tables(spark, data_dir)
    recipe_sketches = (
        recipe_views(tables["website_activity"].where("user_id IS NOT NULL"))
        .groupBy("recipe_id")
        .agg(F.hll_sketch_agg("user_id", _REGISTER_BITS).alias("sketch"))
    )
    tag_sketches = materialize(
        recipe_sketches.join(recipe_tag_sets(tables["recipe"]), "recipe_id")
        .selectExpr("explode(tags) AS tag", "sketch")
        .join(offered_tags(tables["recipe_tags"]), "tag", "left_semi")
        .groupBy("tag")
        .agg(F.expr("hll_union_agg(sketch) AS sketch"))
        .selectExpr("tag", "sketch", "hll_sketch_estimate(sketch) AS users")
    )
    return (
        repartition_for_fanout(tag_sketches, "tag")
        .toDF("tag_a", "sketch_a", "users_a")
        .withColumn("tags", tag_sketches.select(F.collect_list("tag")).scalar())
        .withColumn("tag_b", F.expr("explode(filter(tags, tag -> tag > tag_a))"))
        .join(tag_sketches.toDF("tag_b", "sketch_b", "users_b"), "tag_b")
        .withColumn(
            "merged", F.expr("hll_sketch_estimate(hll_union(sketch_a, sketch_b))")
        )
        .withColumn(
            "users_either",
            F.expr("greatest(users_a, users_b, least(merged, users_a + users_b))"),
        )
        .selectExpr(
            "tag_a",
            "tag_b",
            "users_either",
            "users_a + users_b - users_either AS users_both",
        )
    )
