"""Nearest-supplier assignment and per-supplier load, reach and demand.

Each address is assigned to the nearest geocoded supplier by rounded distance, with ties broken by lowest id.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mealgrid.functions.geo import tenths_to_miles
from mealgrid.operators.ranking import top_per_group
from mealgrid.operators.skew import lookup_join
from mealgrid.operators.spatial import distance_join
from mealgrid.sources.scratch import materialize
from mealgrid.sources.tables import Tables
from mealgrid.staging.places import PLACE_KEYS, CityLookup, with_normalized_place
from mealgrid.staging.tags import customer_tag_sets


def _assign_nearest_suppliers(tables: Tables, count: int = 1) -> DataFrame:
    """Join each geocoded address to its ``count`` nearest suppliers."""
    city_lookup = CityLookup(tables["us_cities"])
    nearest = city_lookup.nearest_suppliers(tables["supplier_info"], count)
    return city_lookup.attach(
        with_normalized_place(tables["customer_address"]), nearest
    )


def nearest_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table from every city, with or without customers, to its nearest supplier.

    A city without coordinates gets the lowest supplier id and a null distance. With no suppliers, the result is empty.
    """
    tables = Tables(spark, data_dir)
    return (
        CityLookup(tables["us_cities"])
        .supplier_of_every_city(tables["supplier_info"])
        .where("supplier_id IS NOT NULL")
        .select(
            "city_id",
            *PLACE_KEYS,
            "supplier_id",
            tenths_to_miles("tenths").alias("distance_to_supplier_miles"),
        )
    )


def backup_suppliers(
    spark: SparkSession, data_dir: str, *, count: int = 3
) -> DataFrame:
    """Return the ``count`` nearest suppliers for each geocoded address, ranked in fallback order."""
    return _assign_nearest_suppliers(Tables(spark, data_dir), count).select(
        "address_id",
        F.expr("rank AS supplier_rank"),
        "supplier_id",
        tenths_to_miles("tenths").alias("miles"),
    )


def supplier_service_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's assigned address and customer counts, with mean and maximum distance."""
    tables = Tables(spark, data_dir)
    supplier_load = (
        _assign_nearest_suppliers(tables)
        .groupBy("supplier_id")
        .agg(
            F.expr("count(*) AS addresses"),
            F.expr("count(DISTINCT customer_id) AS customers"),
            tenths_to_miles("sum(tenths) / count(*)").alias("avg_miles"),
            tenths_to_miles("max(tenths)").alias("max_miles"),
        )
    )
    suppliers = tables["supplier_info"].select("supplier_id", "supplier_name")
    return suppliers.join(supplier_load, "supplier_id", "left").fillna(
        {"addresses": 0, "customers": 0}
    )


def supplier_outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fallback suppliers, affected address counts and extra miles if all suppliers in a city fail."""
    tables = Tables(spark, data_dir)
    city_lookup = CityLookup(tables["us_cities"])
    fallbacks = (
        city_lookup.nearest_suppliers(tables["supplier_info"], 2, one_per_site=True)
        .groupBy("city_id", *PLACE_KEYS)
        .agg(
            F.expr("min_by(site_id, rank) AS failed_city_id"),
            F.expr("max(IF(rank = 2, supplier_id, NULL)) AS fallback_supplier_id"),
            F.expr("max(IF(rank = 2, tenths, NULL)) - min(tenths) AS extra"),
        )
    )
    return (
        city_lookup.attach(with_normalized_place(tables["customer_address"]), fallbacks)
        .groupBy("failed_city_id", "fallback_supplier_id")
        .agg(
            F.expr("count(*) AS addresses"),
            tenths_to_miles("sum(extra)").alias("total_extra_miles"),
            tenths_to_miles("max(extra)").alias("max_extra_miles"),
        )
    )


def supplier_radius_reach(
    spark: SparkSession, data_dir: str, *, miles: float = 50.0
) -> DataFrame:
    """Count the addresses, distinct customers and other suppliers within ``miles`` of each geocoded supplier."""
    tables = Tables(spark, data_dir)
    city_lookup = CityLookup(tables["us_cities"])
    suppliers = materialize(
        city_lookup.located_suppliers(tables["supplier_info"]).drop("supplier_name")
    )
    sites = suppliers.groupBy("site_id", "point").agg(F.expr("count(*) AS suppliers"))
    city_site_pairs = materialize(
        distance_join(city_lookup.located_cities, sites, miles).select(
            "city_id", "site_id"
        )
    )

    # Single-city customers cannot be double-counted, so pre-aggregate them to one count per city.
    # Only multi-city customers keep their id (as ``roamer``) for deduplication.
    customer_counts = (
        city_lookup.located_addresses(tables["customer_address"])
        .groupBy("customer_id", "city_id")
        .count()
        .withColumn("cities", F.count("*").over(Window.partitionBy("customer_id")))
        .groupBy("city_id", F.expr("IF(cities > 1, customer_id, NULL) AS roamer"))
        .agg(
            F.expr("sum(count) AS addresses"), F.expr("count(customer_id) AS customers")
        )
    )
    city_counts = customer_counts.unionByName(
        sites.selectExpr("site_id AS city_id", "suppliers"), allowMissingColumns=True
    )
    site_reach = (
        lookup_join(city_counts, city_site_pairs, ["city_id"])
        .groupBy("site_id", "roamer")
        .agg(
            *(
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in ("addresses", "customers", "suppliers")
            )
        )
        .groupBy("site_id")
        .agg(
            F.expr("sum(addresses) AS addresses"),
            F.expr("sum(IF(roamer IS NULL, customers, 1)) AS customers"),
            F.expr("sum(suppliers) - 1 AS other_suppliers"),
        )
    )
    return city_lookup.attach(suppliers, site_reach, on=["site_id"]).drop(
        "site_id", "point"
    )


def supplier_tag_demand(
    spark: SparkSession, data_dir: str, *, top: int = 5
) -> DataFrame:
    """Return the ``top`` most common preference tags among each supplier's customers."""
    tables = Tables(spark, data_dir)
    # After deduplication a customer has at most one row per supplier city, so the join has no hot key.
    assignments = (
        _assign_nearest_suppliers(tables)
        .where("customer_id IS NOT NULL")
        .select("supplier_id", "customer_id")
        .distinct()
    )
    demand = (
        assignments.join(
            customer_tag_sets(tables["customer_survey"], tables["recipe_tags"]),
            "customer_id",
        )
        .selectExpr("supplier_id", "explode(tags) AS tag")
        .groupBy("supplier_id", "tag")
        .agg(F.expr("count(*) AS customers"))
    )
    ranked = top_per_group(
        demand, ["supplier_id"], [F.desc("customers"), "tag"], top, "tag_rank"
    )
    return ranked.select("supplier_id", "tag_rank", "tag", "customers")
