"""Tag prediction from recipe names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.operators.ranking import top_per_group
from mealgrid.operators.sizing import repartition_for_fanout
from mealgrid.operators.skew import lookup_join
from mealgrid.sources.scratch import materialize
from mealgrid.sources.tables import Tables
from mealgrid.staging.tags import recipe_tag_sets

# Add an empty token to every name. It captures the tag priors, so every recipe has candidate tags.
_NAME_TOKENS_EXPR = (
    r"array_union(split(lower(recipe_name), r'[^\p{L}\p{N}]+'), array(''))"
)
# Added to each word's recipe count to prevent overconfident scores for rare words.
_SMOOTHING_PSEUDOCOUNT = 2


def score_tags_by_word(training: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` tags for each word in the recipe names, scored by smoothed P(tag | word)."""
    words = repartition_for_fanout(training, "recipe_id").selectExpr(
        f"explode({_NAME_TOKENS_EXPR}) AS word", "tags"
    )
    word_tag_counts = (
        words.selectExpr("word", "explode(tags) AS tag").groupBy("word", "tag").count()
    )
    top_tags = top_per_group(word_tag_counts, ["word"], [F.desc("count"), "tag"], count)
    word_counts = words.groupBy("word").agg(F.expr("count(*) AS recipes"))
    return top_tags.join(word_counts, "word").selectExpr(
        "word", "tag", f"count / (recipes + {_SMOOTHING_PSEUDOCOUNT}) AS score"
    )


def recipe_tag_prediction(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Predict the top ``count`` tags for each named recipe that is untagged or held out for evaluation.

    A tagged recipe is held out if its id ends in 0, 1 or 2. A tag's score is its maximum over the words
    in the name, so the model only needs to store the top ``count`` tags per word.
    """
    named_recipes = recipe_tag_sets(
        Tables(spark, data_dir)["recipe"].where("recipe_name IS NOT NULL")
    )
    is_training = "size(tags) > 0 AND right(recipe_id, 1) NOT IN ('0', '1', '2')"
    word_tag_scores = materialize(
        score_tags_by_word(named_recipes.where(is_training), count)
    )
    inference_words = named_recipes.where(f"NOT ({is_training})").selectExpr(
        "recipe_id",
        "size(tags) > 0 AS held_out",
        f"explode({_NAME_TOKENS_EXPR}) AS word",
    )
    scored = (
        lookup_join(inference_words, word_tag_scores, ["word"])
        .groupBy("recipe_id", "held_out", "tag")
        .agg(F.expr("max(score) AS score"))
    )
    ranked = top_per_group(
        scored, ["recipe_id"], [F.desc("score"), "tag"], count, "tag_rank"
    )
    return ranked.select("recipe_id", "tag_rank", "tag", "score", "held_out")
