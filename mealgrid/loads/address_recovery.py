"""Apply city and state corrections so that mistyped addresses are included in the location reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.functions.geo import tenths_to_miles
from mealgrid.operators.skew import lookup_join
from mealgrid.plans.locations.geocoding import place_repairs
from mealgrid.sources import files, scratch
from mealgrid.sources.tables import Tables
from mealgrid.staging.places import PLACE_KEYS, CityLookup, with_normalized_place


def _with_corrections(addresses: DataFrame, corrections: DataFrame) -> DataFrame:
    """Add the normalized place keys and a ``correction`` struct holding the matching correction row, if any."""
    corrections_by_place = corrections.select(
        "customer_city", "customer_state", F.struct("*")
    ).toDF(*PLACE_KEYS, "correction")
    return lookup_join(
        with_normalized_place(addresses), corrections_by_place, PLACE_KEYS, "left"
    )


def _write_recovery(
    addresses: DataFrame, corrections: DataFrame, city_lookup: CityLookup, folder: str
) -> None:
    corrections, _ = scratch.write_and_measure(
        corrections, f"{folder}/corrections.parquet"
    )
    joined = _with_corrections(addresses, corrections)
    corrected_columns = {
        raw_column: F.expr(
            f"IF(correction.status = 'repaired', correction.{place_key}, {raw_column})"
        )
        for raw_column, place_key in zip(
            ("customer_city", "customer_state"), PLACE_KEYS
        )
    }
    joined.withColumns(corrected_columns).select(*addresses.columns).write.parquet(
        f"{folder}/customer_address.parquet"
    )

    unmatched = city_lookup.attach(
        joined, city_lookup.listings.select(*PLACE_KEYS), "left_anti"
    )
    review = unmatched.selectExpr(
        *addresses.columns, "coalesce(correction.status, 'incomplete') AS status"
    )
    review.where("status <> 'repaired'").write.parquet(f"{folder}/review.parquet")


def address_recovery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Correct mistyped places and return the nearest supplier for each recovered address of a current customer.

    Three tables are written atomically to a new ``recovery`` directory: ``corrections``, the output of
    ``place_repairs``; a full ``customer_address`` with the corrections applied, for downstream reports;
    and ``review``, the addresses that still match no city, with their ``status``. Ambiguous matches are
    never applied. ``newly_reachable`` flags customers with no address that matches without correction.
    """
    tables = Tables(spark, data_dir)
    tables.validate("us_cities", "customer_data", "customer_address", "supplier_info")
    addresses = tables["customer_address"]
    city_lookup = CityLookup(tables["us_cities"])
    output_dir = output_dir or scratch.new_scratch_folder(spark, "addresses").path
    with scratch.temporary(), files.appearing_at_once(
        spark, output_dir, "recovery"
    ) as staging_dir:
        _write_recovery(
            addresses, place_repairs(spark, data_dir), city_lookup, staging_dir
        )

    corrections = spark.read.parquet(f"{output_dir}/recovery/corrections.parquet")
    recovered = _with_corrections(addresses, corrections).where(
        "correction.status = 'repaired'"
    )
    recovered = recovered.select(
        "address_id", "customer_id", "correction.city_id", "correction.repair"
    )
    match_counts = (
        city_lookup.matched_addresses(addresses).groupBy("customer_id").count()
    )
    customers = tables["customer_data"].join(match_counts, "customer_id", "left")
    customer_addresses = lookup_join(
        recovered,
        customers.selectExpr("customer_id", "count IS NULL AS is_new"),
        ["customer_id"],
    )
    nearest = city_lookup.nearest_suppliers(tables["supplier_info"]).select(
        "city_id", "supplier_id", "tenths"
    )
    return city_lookup.attach(
        customer_addresses, nearest, "left", on=["city_id"]
    ).select(
        *recovered.columns,
        "supplier_id",
        tenths_to_miles("tenths").alias("miles"),
        F.expr("is_new AS newly_reachable"),
    )
