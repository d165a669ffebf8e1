"""Join key audits that find rows dropped or duplicated by the reports' joins."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.functions.geo import tenths_to_miles
from mealgrid.operators.spatial import compute_diameters
from mealgrid.sources.tables import Tables
from mealgrid.staging.activity import parsed_events
from mealgrid.staging.places import PLACE_KEYS, CityLookup, with_normalized_place


def stage_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each stage of matching customers and suppliers to cities.

    ``matched_customers`` is the number of customers who can place an order.
    """
    tables = Tables(spark, data_dir)
    customers = tables["customer_data"]
    addresses = tables["customer_address"]
    suppliers = tables["supplier_info"]
    city_lookup = CityLookup(tables["us_cities"])
    places = city_lookup.listings.select(*PLACE_KEYS)
    stages = {
        "cities": places,
        "distinct_cities": places.distinct(),
        "customers": customers,
        "addresses": addresses,
        "suppliers": suppliers,
        "matched_suppliers": city_lookup.attach(
            with_normalized_place(suppliers, "supplier_city", "supplier_state"),
            places,
            "left_semi",
        ),
    }
    stage_counts = [
        df.selectExpr(f"'{stage}' AS stage", "count(*) AS row_count")
        for stage, df in stages.items()
    ]
    matched_counts = (
        city_lookup.matched_addresses(addresses)
        .groupBy("customer_id")
        .count()
        .join(customers, "customer_id", "left_semi")
        .selectExpr(
            "coalesce(sum(count), 0) AS matched_addresses",
            "count(*) AS matched_customers",
        )
        .unpivot([], ["matched_addresses", "matched_customers"], "stage", "row_count")
    )
    return reduce(DataFrame.unionByName, [*stage_counts, matched_counts])


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate place keys in the city table, with the maximum distance between each key's rows."""
    listings = CityLookup(Tables(spark, data_dir)["us_cities"]).listings.withColumn(
        "place", F.struct(*PLACE_KEYS)
    )
    duplicates = (
        listings.groupBy("place")
        .agg(
            F.expr("count(*) AS listings"),
            F.expr("sort_array(collect_list(city_id)) AS city_ids"),
            F.expr("IF(count(point) > 1, collect_set(point), NULL) AS points"),
        )
        .where("listings > 1")
    )
    max_distances = compute_diameters(
        duplicates.selectExpr("place", "explode(points) AS point"), "place"
    )
    return duplicates.join(max_distances, "place", "left").select(
        "place.*",
        "listings",
        "city_ids",
        tenths_to_miles("tenths").alias("max_miles_apart"),
    )


def audit_foreign_key(
    name: str, child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return one row counting null and orphaned foreign key values. ``parent_key`` must be unique in ``parent``."""
    key_counts = child.groupBy(F.col(foreign_key).alias("key")).count()
    joined = key_counts.join(
        parent.selectExpr(f"{parent_key} AS key", "true AS is_known"), "key", "left"
    )
    is_orphan = "key IS NOT NULL AND is_known IS NULL"
    return joined.selectExpr(
        "coalesce(sum(count), 0) AS total_rows",
        "coalesce(sum(count) FILTER (WHERE key IS NULL), 0) AS null_rows",
        f"coalesce(sum(count) FILTER (WHERE {is_orphan}), 0) AS orphan_rows",
        f"count_if({is_orphan}) AS orphan_keys",
    ).select(F.lit(name).alias("link"), "*")


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the referential integrity of five foreign keys, counting rows with null or orphaned values."""
    tables = Tables(spark, data_dir)
    customers = tables["customer_data"]
    answers = tables["customer_survey"]
    activity = tables["website_activity"]
    events = parsed_events(activity, ["recipe_id"])
    audits = [
        audit_foreign_key(
            "address_customer",
            tables["customer_address"],
            "customer_id",
            customers,
            "customer_id",
        ),
        audit_foreign_key(
            "survey_customer", answers, "customer_id", customers, "customer_id"
        ),
        audit_foreign_key(
            "activity_user", activity, "user_id", customers, "customer_id"
        ),
        audit_foreign_key(
            "survey_tag", answers, "tag_id", tables["recipe_tags"], "tag_id"
        ),
        audit_foreign_key(
            "activity_recipe", events, "recipe_id", tables["recipe"], "recipe_id"
        ),
    ]
    return reduce(DataFrame.unionByName, audits)
