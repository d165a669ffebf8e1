"""Geocode free-text city names against the city reference table.

A *place* is the join key: a city name and a state code, trimmed and upper-cased. An address or supplier
is *matched* when its place is in the reference table, and *located* when that city also has coordinates.
Distances are always computed between cities, so their cost does not grow with the number of addresses.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealgrid.functions.geo import make_point, rounded_miles_between
from mealgrid.functions.text import lower_trimmed, upper_trimmed
from mealgrid.operators.ranking import top_per_group
from mealgrid.operators.sizing import broadcast_if_small
from mealgrid.operators.skew import lookup_join
from mealgrid.operators.spatial import knn_join

PLACE_KEYS = ["city_name", "state_abbr"]


def with_normalized_place(
    df: DataFrame, city_col: str = "customer_city", state_col: str = "customer_state"
) -> DataFrame:
    """Add the place join keys by normalizing the free-text city and state columns."""
    return df.withColumns(
        {"city_name": upper_trimmed(city_col), "state_abbr": upper_trimmed(state_col)}
    )


def filter_by_regions(
    addresses: DataFrame, regions: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Filter addresses by ``regions``, a mapping of state to city name substrings.

    The raw state must match exactly. The city must contain one of that state's substrings, ignoring case.
    """
    city = lower_trimmed("customer_city")
    conditions = (
        (F.col("customer_state") == state) & city.contains(substring.lower())
        for state, substrings in regions.items()
        for substring in substrings
    )
    return addresses.where(reduce(or_, conditions, F.lit(False)))


class CityLookup:
    """Lookups against the city reference table.

    ``listings`` holds every reference row with normalized names and a ``point``. ``cities`` is
    deduplicated by place, keeping the row with the lowest id even if it has no coordinates.
    """

    def __init__(self, us_cities: DataFrame):
        self.us_cities = us_cities
        self.listings = us_cities.select(
            "city_id",
            *(
                upper_trimmed(name).alias(name)
                for name in ("city_name", "state_name", "state_abbr")
            ),
            "geo_location.lat",
            "geo_location.lon",
        ).withColumn("point", make_point("lat", "lon"))
        lowest_id_aggs = (
            F.expr(f"min_by({name}, city_id) AS {name}")
            for name in ("state_name", "lat", "lon")
        )
        self.cities = (
            self.listings.groupBy(*PLACE_KEYS)
            .agg(F.expr("min(city_id) AS city_id"), *lowest_id_aggs)
            .withColumn("point", make_point("lat", "lon"))
        )

    @property
    def located_cities(self) -> DataFrame:
        """The id, place keys and ``point`` of each city with coordinates."""
        return self.cities.where("point IS NOT NULL").select(
            "city_id", *PLACE_KEYS, "point"
        )

    def attach(
        self,
        df: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        on: Sequence[str] = PLACE_KEYS,
    ) -> DataFrame:
        """Join a lookup with a few rows per city, using the city reference table as its size bound."""
        return lookup_join(df, lookup, on, how, bounded_by=self.us_cities)

    def matched_addresses(self, addresses: DataFrame) -> DataFrame:
        """Return the matched addresses with their place keys."""
        return self.attach(
            with_normalized_place(addresses),
            self.listings.select(*PLACE_KEYS),
            "left_semi",
        )

    def located_addresses(self, addresses: DataFrame) -> DataFrame:
        """Return the located addresses with their city and its ``point``."""
        return self.attach(with_normalized_place(addresses), self.located_cities)

    def located_suppliers(self, suppliers: DataFrame) -> DataFrame:
        """Return the located suppliers with their city's id (as ``site_id``) and ``point``."""
        located = self.attach(
            with_normalized_place(suppliers, "supplier_city", "supplier_state"),
            self.located_cities,
        )
        return located.selectExpr(
            "supplier_id", "supplier_name", "city_id AS site_id", "point"
        )

    def inhabited_cities(self, addresses: DataFrame) -> DataFrame:
        """Return ``city_id``, ``point`` and the ``addresses`` count for each city with a located address."""
        return (
            self.located_addresses(addresses)
            .groupBy("city_id", "point")
            .agg(F.expr("count(*) AS addresses"))
        )

    def nearest_suppliers(
        self, suppliers: DataFrame, k: int = 1, *, one_per_site: bool = False
    ) -> DataFrame:
        """Return the ``k`` nearest located suppliers for each city with coordinates, with ``rank`` and ``tenths``.

        Ties in rounded distance are broken by lowest supplier id, so only the lowest ids in each
        supplier city can be selected. The rest are pruned before distances are computed.
        """
        candidates = top_per_group(
            self.located_suppliers(suppliers),
            ["site_id"],
            ["supplier_id"],
            1 if one_per_site else k,
        )
        return knn_join(
            self.located_cities, candidates.drop("rank"), "city_id", "supplier_id", k
        )

    def supplier_of_every_city(self, suppliers: DataFrame) -> DataFrame:
        """Return every city with its nearest supplier's id and name.

        If no distance is available, fall back to the lowest supplier id and leave ``tenths`` null.
        """
        supplier_struct = "struct(supplier_id, supplier_name)"
        nearest = self.nearest_suppliers(suppliers).selectExpr(
            "city_id", f"{supplier_struct} AS supplier", "tenths"
        )
        return (
            self.cities.join(
                broadcast_if_small(nearest, self.us_cities), "city_id", "left"
            )
            .withColumn(
                "supplier",
                F.coalesce(
                    "supplier", suppliers.selectExpr(f"min({supplier_struct})").scalar()
                ),
            )
            .select("city_id", *PLACE_KEYS, "supplier.*", "tenths")
        )

    def with_hub_distances(
        self, df: DataFrame, hubs: Mapping[str, tuple[str, str]]
    ) -> DataFrame:
        """Add the distance in whole miles from each row's ``point`` to each hub in ``{column: (city, state)}``.

        Hubs are matched exactly against the raw reference table. A hub with two matches doubles
        the rows, and a hub with no match produces an empty result.
        """
        for column, (city, state) in hubs.items():
            hub_matches = self.us_cities.where(
                (F.col("city_name") == city) & (F.col("state_abbr") == state)
            )
            hub = F.struct(
                make_point("geo_location.lat", "geo_location.lon").alias("point")
            )
            df = (
                df.withColumn("_hubs", hub_matches.select(F.collect_list(hub)).scalar())
                .withColumn("_hub", F.explode("_hubs"))
                .withColumn(column, rounded_miles_between("point", "_hub.point"))
            )
        return df.drop("_hubs", "_hub")
