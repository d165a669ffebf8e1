"""Food preferences and a suggested recipe for each customer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.operators.ranking import pivot_top
from mealgrid.operators.skew import lookup_join
from mealgrid.sources.tables import Tables
from mealgrid.staging.places import CityLookup
from mealgrid.staging.tags import active_answers, suggested_recipes, tag_names

_PREFERENCE_COLUMN_TEMPLATE = "customer_food_preference_{}"


def pivot_first_preferences(
    answers: DataFrame, recipe_tags: DataFrame, count: int
) -> DataFrame:
    """Pivot each survey respondent's first ``count`` tags, in code point order, into columns.

    Tags are not deduplicated, so a repeated tag fills several columns. An unknown tag sorts last as null.
    """
    tags = lookup_join(
        active_answers(answers), tag_names(recipe_tags), ["tag_id"], "left"
    )
    return pivot_top(
        tags,
        ["customer_id"],
        [F.asc_nulls_last("tag")],
        {_PREFERENCE_COLUMN_TEMPLATE: "tag"},
        count,
    )


def with_suggestion(
    customers: DataFrame, tag_col: str, recipe_tags: DataFrame, recipes: DataFrame
) -> DataFrame:
    """Add the ``suggested_recipe`` for the offered tag in ``tag_col``, or null if no recipe has that tag."""
    suggestions = suggested_recipes(recipes).join(
        tag_names(recipe_tags), "tag", "left_semi"
    )
    return lookup_join(
        customers,
        suggestions.withColumnRenamed("tag", tag_col),
        [tag_col],
        "left",
        bounded_by=recipe_tags,
    )


def build_recipe_suggestion_report(
    us_cities: DataFrame,
    customers: DataFrame,
    addresses: DataFrame,
    answers: DataFrame,
    recipe_tags: DataFrame,
    recipes: DataFrame,
    *,
    preferences: int = 3,
) -> DataFrame:
    """See :func:`recipe_suggestion_report`."""
    customer_prefs = customers.join(
        pivot_first_preferences(answers, recipe_tags, preferences), "customer_id"
    )
    address_keys = (
        CityLookup(us_cities)
        .matched_addresses(addresses)
        .select("customer_id", "address_id")
    )
    joined = lookup_join(
        address_keys,
        customer_prefs,
        ["customer_id"],
        bounded_by=customers,
        skewed_like=addresses,
    )
    return (
        with_suggestion(
            joined, _PREFERENCE_COLUMN_TEMPLATE.format(1), recipe_tags, recipes
        )
        # Sorting by address id too avoids skew: a customer with many addresses can span partitions.
        .orderBy(F.asc_nulls_last("email"), "customer_id", "address_id").selectExpr(
            "customer_id",
            "email AS customer_email",
            "first_name AS customer_first_name",
            *(
                _PREFERENCE_COLUMN_TEMPLATE.format(rank)
                for rank in range(1, preferences + 1)
            ),
            "suggested_recipe",
        )
    )


def recipe_suggestion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three food preferences and one recipe for every matched address of a customer with an active answer.

    Preferences are ordered alphabetically, not by how much the customer likes them. The recipe is
    matched on the first preference only. Rows are sorted by email.
    """
    tables = Tables(spark, data_dir)
    return build_recipe_suggestion_report(
        tables["us_cities"],
        tables["customer_data"],
        tables["customer_address"],
        tables["customer_survey"],
        tables["recipe_tags"],
        tables["recipe"],
    )
