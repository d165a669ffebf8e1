"""Customer entity resolution and food preference similarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.functions.text import lower_trimmed
from mealgrid.operators.components import connected_components
from mealgrid.operators.lookalikes import find_lookalikes
from mealgrid.operators.skew import lookup_join
from mealgrid.sources.scratch import materialize
from mealgrid.sources.tables import Tables
from mealgrid.staging.tags import customer_tag_sets


def _normalize_match_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Select the customer id and the trimmed, lower-cased ``columns``, dropping rows where any of those is blank."""
    normalized = df.select(
        "customer_id", *(lower_trimmed(column).alias(column) for column in columns)
    )
    return normalized.where(" AND ".join(f"{column} <> ''" for column in columns))


def _build_identity_edges(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Link customers who share a match key (email, or name and city) to the lowest customer id with that key.

    This needs only one edge per customer and key, even when many signed up with the same placeholder value.
    """
    email_keys = _normalize_match_columns(customers, "email").selectExpr(
        "customer_id AS a", "array(email) AS trait"
    )
    name_city_keys = lookup_join(
        _normalize_match_columns(addresses, "customer_city", "customer_state"),
        _normalize_match_columns(customers, "first_name", "last_name"),
        ["customer_id"],
        skewed_like=addresses,
    ).selectExpr(
        "customer_id AS a",
        "array(first_name, last_name, customer_city, customer_state) AS trait",
    )
    match_keys = materialize(email_keys.unionByName(name_city_keys))
    shared_keys = (
        match_keys.groupBy("trait")
        .agg(F.expr("min(a) AS b"), F.expr("max(a) AS highest"))
        .where("b < highest")
    )
    return lookup_join(match_keys, shared_keys, ["trait"]).select("a", "b")


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer records that match, directly or transitively, on email or on name and city.

    ``group_id`` is the lowest customer id in the group; an unmatched customer forms a group of one.
    """
    tables = Tables(spark, data_dir)
    customers = tables["customer_data"]
    components = connected_components(
        _build_identity_edges(customers, tables["customer_address"])
    )
    groups = components.groupBy("component").agg(
        F.expr("min(node) AS group_id"), F.expr("count(*) AS group_size")
    )
    members = lookup_join(components, groups, ["component"]).withColumnRenamed(
        "node", "customer_id"
    )
    return customers.join(members, "customer_id", "left").selectExpr(
        "customer_id",
        "coalesce(group_id, customer_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def approx_similar_customers(
    spark: SparkSession, data_dir: str, *, partners: int = 5
) -> DataFrame:
    """For each customer, find up to ``partners`` others whose food preferences have Jaccard similarity >= 0.5.

    Reported similarities are exact, and fewer matches are returned only if no more customers meet the
    threshold. The matches are not guaranteed to be the nearest neighbours.
    """
    tables = Tables(spark, data_dir)
    tag_sets = customer_tag_sets(tables["customer_survey"], tables["recipe_tags"]).toDF(
        "owner", "items"
    )
    return find_lookalikes(tag_sets, partners).toDF(
        "customer_id", "similar_customer_id", "jaccard"
    )
