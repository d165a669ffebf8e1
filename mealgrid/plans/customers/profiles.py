"""Customer profiles built from addresses, survey responses and web activity, with one row per customer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.sources.tables import Tables
from mealgrid.staging.activity import recipe_views
from mealgrid.staging.places import PLACE_KEYS, CityLookup, with_normalized_place
from mealgrid.staging.tags import preference_counts


def enrich_with_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's email and active survey response count, which is null for those yet to be surveyed."""
    tables = Tables(spark, data_dir)
    customers = tables["customer_data"].select("customer_id", "email")
    return customers.join(
        preference_counts(tables["customer_survey"]), "customer_id", "left"
    )


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's addresses, delivery eligibility, preferences, sessions, recipes viewed and last visit.

    Each source is aggregated to one row per customer before the join.
    """
    tables = Tables(spark, data_dir)
    city_lookup = CityLookup(tables["us_cities"])
    address_stats = (
        city_lookup.attach(
            with_normalized_place(tables["customer_address"]),
            city_lookup.cities.select(*PLACE_KEYS, "city_id"),
            "left",
        )
        .groupBy("customer_id")
        .agg(F.expr("count(*) AS addresses"), F.expr("count(city_id) > 0 AS can_order"))
    )
    activity = (
        tables["website_activity"]
        .where("user_id IS NOT NULL")
        .withColumnRenamed("user_id", "customer_id")
    )
    session_stats = activity.groupBy("customer_id").agg(
        F.expr("count(DISTINCT session_id) AS sessions"),
        F.expr("max(event_timestamp) AS last_seen"),
    )
    view_stats = (
        recipe_views(activity)
        .groupBy("customer_id")
        .agg(F.expr("count(DISTINCT recipe_id) AS recipes_viewed"))
    )
    return (
        enrich_with_count(spark, data_dir)
        .join(address_stats, "customer_id", "left")
        .join(session_stats, "customer_id", "left")
        .join(view_stats, "customer_id", "left")
        .fillna(
            {"addresses": 0, "can_order": False, "sessions": 0, "recipes_viewed": 0}
        )
        .select(
            "customer_id",
            "email",
            "addresses",
            "can_order",
            "food_pref_count",
            "sessions",
            "recipes_viewed",
            "last_seen",
        )
    )
