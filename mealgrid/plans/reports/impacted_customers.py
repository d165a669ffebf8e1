"""Customers in regions affected by delivery failures, and their distances to the fallback hubs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from mealgrid.functions.geo import make_point
from mealgrid.functions.text import full_name, lower_trimmed
from mealgrid.operators.skew import lookup_join
from mealgrid.sources.tables import Tables
from mealgrid.staging.places import PLACE_KEYS, CityLookup, filter_by_regions
from mealgrid.staging.tags import preference_counts

# Affected city name substrings by state, and the hub location for each distance column.
AFFECTED_REGIONS = {
    "KY": ("concord", "georgetown", "ashland"),
    "CA": ("oakland", "pleasant hill"),
    "TX": ("arlington", "brownsville"),
}
HUBS = {
    "chicago_distance_miles": ("CHICAGO", "IL"),
    "gary_distance_miles": ("GARY", "IN"),
}


def find_affected_addresses(
    us_cities: DataFrame,
    customers: DataFrame,
    addresses: DataFrame,
    regions: Mapping[str, Sequence[str]] = AFFECTED_REGIONS,
    *,
    per_listing: bool = False,
) -> DataFrame:
    """Return current customers' addresses in known cities within ``regions``, adding ``customer_name``.

    This report joins on lowercase city and state. With ``per_listing``, an address appears once per
    matching ``us_cities`` row, with that row's ``point``.
    """

    def with_place_keys(df: DataFrame, city_col: str, state_col: str) -> DataFrame:
        return df.withColumns(
            {
                "city_name": lower_trimmed(city_col),
                "state_abbr": lower_trimmed(state_col),
            }
        )

    cities = with_place_keys(us_cities, "city_name", "state_abbr").select(
        *PLACE_KEYS, make_point("geo_location.lat", "geo_location.lon").alias("point")
    )
    regional_addresses = with_place_keys(
        filter_by_regions(addresses, regions), "customer_city", "customer_state"
    )
    matched_addresses = lookup_join(
        regional_addresses, cities, PLACE_KEYS, "inner" if per_listing else "left_semi"
    )
    names = customers.select(
        "customer_id", full_name("first_name", "last_name").alias("customer_name")
    )
    return lookup_join(
        matched_addresses, names, ["customer_id"], skewed_like=regional_addresses
    ).drop(*PLACE_KEYS)


def build_impacted_customers_report(
    us_cities: DataFrame,
    customers: DataFrame,
    addresses: DataFrame,
    answers: DataFrame,
    *,
    regions: Mapping[str, Sequence[str]] = AFFECTED_REGIONS,
    hubs: Mapping[str, tuple[str, str]] = HUBS,
) -> DataFrame:
    """See :func:`impacted_customers_report`."""
    affected = find_affected_addresses(
        us_cities, customers, addresses, regions, per_listing=True
    )
    with_counts = lookup_join(
        affected,
        preference_counts(answers),
        ["customer_id"],
        "left",
        skewed_like=filter_by_regions(addresses, regions),
    )
    with_distances = CityLookup(us_cities).with_hub_distances(with_counts, hubs)
    return with_distances.select(
        "customer_name", "customer_city", "customer_state", "food_pref_count", *hubs
    )


def impacted_customers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers in affected cities, with their active answer count and distance to each hub in whole miles.

    Customers with no answers are kept with a null count. The city table is not deduplicated, so a
    duplicate city or hub produces duplicate rows. A missing hub results in an empty report.
    """
    tables = Tables(spark, data_dir)
    return build_impacted_customers_report(
        tables["us_cities"],
        tables["customer_data"],
        tables["customer_address"],
        tables["customer_survey"],
    )
