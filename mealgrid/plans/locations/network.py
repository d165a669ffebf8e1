"""Delivery network planning on the city proximity graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.functions.geo import tenths_to_miles
from mealgrid.operators.components import connected_components
from mealgrid.operators.coverage import greedy_cover
from mealgrid.operators.paths import shortest_routes
from mealgrid.operators.spatial import grid_cell_id, distance_join
from mealgrid.sources.scratch import materialize
from mealgrid.sources.tables import Tables
from mealgrid.staging.places import CityLookup


def delivery_zones(
    spark: SparkSession, data_dir: str, *, miles: float = 15.0
) -> DataFrame:
    """Group cities with addresses into zones: connected components with edges of at most ``miles``.

    Each zone is identified by its lowest city id.
    """
    tables = Tables(spark, data_dir)
    city_lookup = CityLookup(tables["us_cities"])
    # All cities in a grid cell are within range of each other, so each cell collapses to a single node.
    cities = materialize(
        city_lookup.inhabited_cities(tables["customer_address"]).withColumn(
            "node", grid_cell_id(miles)
        )
    )
    node_points = cities.select("node", "point").distinct()
    edges = distance_join(
        node_points.toDF("a", "point"), node_points.toDF("b", "point"), miles
    ).where("a < b")
    city_components = materialize(
        city_lookup.attach(
            cities, connected_components(edges), "left", on=["node"]
        ).selectExpr("city_id", "addresses", "coalesce(component, node) AS component")
    )
    zones = city_components.groupBy("component").agg(
        F.expr("min(city_id) AS zone_id"),
        F.expr("count(*) AS zone_cities"),
        F.expr("sum(addresses) AS zone_addresses"),
    )
    return city_lookup.attach(city_components, zones, on=["component"]).drop(
        "component"
    )


def relay_routes(
    spark: SparkSession, data_dir: str, *, leg_miles: float = 25.0, max_legs: int = 8
) -> DataFrame:
    """Find the shortest route from any supplier to each city, using up to ``max_legs`` legs of at most ``leg_miles``.

    Ties are broken by fewest legs, then lowest supplier id. Unreachable cities are omitted.
    """
    tables = Tables(spark, data_dir)
    city_lookup = CityLookup(tables["us_cities"])
    origins = (
        city_lookup.located_suppliers(tables["supplier_info"])
        .groupBy(F.expr("site_id AS city_id"))
        .agg(F.expr("min(supplier_id) AS own_supplier"))
    )
    # Co-located cities have the same edges, so they share a node: one for those with a supplier, one for the rest.
    nodes = materialize(
        city_lookup.attach(city_lookup.located_cities, origins, "left", on=["city_id"])
        .groupBy("point", F.expr("own_supplier IS NOT NULL AS is_origin"))
        .agg(
            F.expr("min(city_id) AS node"),
            F.expr("min(own_supplier) AS origin"),
            F.expr("collect_list(struct(city_id, own_supplier)) AS cities"),
        )
    )
    edges = distance_join(
        nodes.select("node", "point"),
        nodes.selectExpr("node AS next_node", "point"),
        leg_miles,
    )
    routes = shortest_routes(
        nodes.where("is_origin"), edges.withColumnRenamed("tenths", "length"), max_legs
    )
    return (
        routes.join(nodes.selectExpr("node", "inline(cities)"), "node")
        .withColumn("route_miles", tenths_to_miles("length"))
        .selectExpr(
            "city_id",
            "coalesce(own_supplier, origin) AS supplier_id",
            "route_miles",
            "legs",
        )
    )


def new_supplier_sites(
    spark: SparkSession, data_dir: str, *, miles: float = 50.0, num_sites: int = 5
) -> DataFrame:
    """Greedily select ``num_sites`` new supplier cities, each covering the most uncovered addresses within ``miles``.

    Any city with a geocoded address is a candidate. Ties are broken by lowest city id.
    """
    tables = Tables(spark, data_dir)
    city_lookup = CityLookup(tables["us_cities"])
    # Co-located cities are equivalent as both candidates and demand points, so merge them under the lowest id.
    cities = materialize(
        city_lookup.located_addresses(tables["customer_address"])
        .groupBy("point")
        .agg(F.expr("min(city_id) AS need"), F.expr("count(*) AS weight"))
    )
    existing_sites = materialize(
        city_lookup.located_suppliers(tables["supplier_info"])
        .select("point")
        .distinct()
    )
    covered = distance_join(cities, existing_sites, miles).select("need").distinct()
    uncovered = materialize(cities.join(covered, "need", "left_anti"))
    coverage = distance_join(
        cities.selectExpr("need AS candidate", "point"), uncovered, miles
    )
    selected_sites = greedy_cover(
        coverage.select("candidate", "need"), uncovered.drop("point"), num_sites
    )
    return selected_sites.toDF("pick", "city_id", "newly_covered", "still_uncovered")
