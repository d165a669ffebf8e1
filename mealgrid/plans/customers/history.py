"""Customer address history and point-in-time supplier attribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.functions.clock import start_of_week
from mealgrid.operators.periods import with_min_active_value
from mealgrid.operators.sequences import with_previous
from mealgrid.operators.skew import detect_hot_keys
from mealgrid.sources.tables import Tables
from mealgrid.staging.activity import filter_signed_in_events, view_events
from mealgrid.staging.address_changes import CHANGE_ORDER, to_change_feed
from mealgrid.staging.places import CityLookup


def address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 address history, for point-in-time lookups of past delivery addresses.

    ``valid_from`` is inclusive and ``valid_to`` is exclusive; null means unbounded. Rows with a null
    ``valid_to`` form the current address table. Versions superseded at the same timestamp are dropped.
    """
    tables = Tables(spark, data_dir)
    updates = tables["address_updates"]
    changes = to_change_feed(tables["customer_address"]).unionByName(updates)
    newest_first = [F.desc(column) for column in CHANGE_ORDER]
    hot_keys = detect_hot_keys(updates, ["address_id"])
    return (
        with_previous(
            changes,
            ["address_id"],
            newest_first,
            F.col("updated_at"),
            "valid_to",
            hot_keys,
        )
        .where("NOT is_deleted AND (updated_at = valid_to) IS NOT TRUE")
        .selectExpr(
            *tables["customer_address"].columns, "updated_at AS valid_from", "valid_to"
        )
    )


def supplier_demand_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recipe views per week and supplier, attributing each view to the user's supplier as of the event time.

    This is the supplier nearest to the user's geocoded address at that time (the lowest address id if there
    were several), or null if there was none, so later moves do not change historical demand.
    ``former_address_views`` counts views from expired address versions. Duplicate events are counted once.
    """
    tables = Tables(spark, data_dir)
    city_lookup = CityLookup(tables["us_cities"])
    nearest_suppliers = city_lookup.nearest_suppliers(tables["supplier_info"]).select(
        "city_id", "supplier_id"
    )
    address_versions = city_lookup.located_addresses(address_history(spark, data_dir))
    periods = city_lookup.attach(
        address_versions, nearest_suppliers, "left", on=["city_id"]
    ).selectExpr(
        "customer_id AS user_id",
        "valid_from",
        "valid_to",
        "struct(address_id, valid_to, supplier_id) AS value",
    )
    views = view_events(filter_signed_in_events(tables["website_activity"])).select(
        "user_id", "event_id", "event_timestamp"
    )
    return (
        with_min_active_value(
            views.distinct(),
            periods.where("user_id IS NOT NULL"),
            "user_id",
            "event_timestamp",
        )
        .groupBy(
            start_of_week("event_timestamp").alias("week_start"), "value.supplier_id"
        )
        .agg(
            F.expr("count(*) AS recipe_views"),
            F.expr("count(DISTINCT user_id) AS users"),
            F.expr("count(value.valid_to) AS former_address_views"),
        )
    )
