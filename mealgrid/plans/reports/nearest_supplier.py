"""Nearest supplier and shipping distance for each customer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.functions.geo import tenths_to_miles
from mealgrid.operators.skew import lookup_join
from mealgrid.sources.tables import Tables
from mealgrid.staging.places import CityLookup, with_normalized_place


def build_nearest_supplier_report(
    us_cities: DataFrame,
    customers: DataFrame,
    addresses: DataFrame,
    suppliers: DataFrame,
) -> DataFrame:
    """See :func:`nearest_supplier_report`. Suppliers are selected once per city, then joined to the addresses."""
    city_lookup = CityLookup(us_cities)
    customer_addresses = lookup_join(addresses, customers, ["customer_id"])
    return (
        city_lookup.attach(
            with_normalized_place(customer_addresses),
            city_lookup.supplier_of_every_city(suppliers),
        )
        .withColumn("distance_to_supplier_miles", tenths_to_miles("tenths"))
        # Sorting by address id too avoids skew: a customer with many addresses can span partitions.
        .orderBy(
            F.asc_nulls_last("last_name"),
            F.asc_nulls_last("first_name"),
            "customer_id",
            "address_id",
        )
        .selectExpr(
            "customer_id",
            "first_name AS customer_first_name",
            "last_name AS customer_last_name",
            "email AS customer_email",
            "supplier_id",
            "supplier_name",
            "distance_to_supplier_miles",
        )
    )


def nearest_supplier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest supplier and its distance for every matched address of a current customer.

    A customer appears once per address. If the city has no coordinates, the lowest supplier id is
    returned with a null distance. Rows are sorted by last name and first name.
    """
    tables = Tables(spark, data_dir)
    return build_nearest_supplier_report(
        tables["us_cities"],
        tables["customer_data"],
        tables["customer_address"],
        tables["supplier_info"],
    )
