"""City reference data cleanup, address geocoding and match quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.functions.text import normalize_whitespace
from mealgrid.operators.edit_distance import edit_distance_join
from mealgrid.operators.ranking import mode_from_counts, first_per_group, most_frequent
from mealgrid.plans.reports.impacted_customers import AFFECTED_REGIONS, HUBS
from mealgrid.sources.scratch import materialize
from mealgrid.sources.tables import Tables
from mealgrid.staging.places import (
    PLACE_KEYS,
    CityLookup,
    filter_by_regions,
    with_normalized_place,
)

# Scale the allowed edit distance with name length: short names have too many near matches to assume a typo.
_CHARACTERS_PER_EDIT = 4


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize city names and deduplicate by city and state, keeping the row with the lowest id."""
    cities = CityLookup(Tables(spark, data_dir)["us_cities"]).cities
    return cities.select(
        "city_id", "city_name", "state_name", "state_abbr", "lat", "lon"
    )


def geocode_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every address with its matched city, coordinates and geocoding status.

    ``status`` is ``located``, ``no_point`` (the city has no coordinates), ``incomplete`` (blank city
    or state) or ``unknown_place``.
    """
    tables = Tables(spark, data_dir)
    city_lookup = CityLookup(tables["us_cities"])
    return city_lookup.attach(
        with_normalized_place(tables["customer_address"]), city_lookup.cities, "left"
    ).selectExpr(
        "address_id",
        "customer_id",
        "city_id",
        "IF(point IS NULL, NULL, lat) AS lat",
        "IF(point IS NULL, NULL, lon) AS lon",
        """CASE WHEN point IS NOT NULL THEN 'located'
                WHEN city_id IS NOT NULL THEN 'no_point'
                WHEN city_name <> '' AND state_abbr <> '' THEN 'unknown_place'
                ELSE 'incomplete' END AS status""",
    )


def geocode_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the address match rate and most frequent unmatched city name, per input state and overall."""
    tables = Tables(spark, data_dir)
    city_lookup = CityLookup(tables["us_cities"])
    place_counts = (
        with_normalized_place(tables["customer_address"]).groupBy(*PLACE_KEYS).count()
    )
    known_places = (
        city_lookup.listings.select(*PLACE_KEYS)
        .distinct()
        .withColumn("is_known", F.lit(True))
    )
    city_counts = (
        city_lookup.attach(place_counts, known_places, "left")
        .groupingSets([PLACE_KEYS, ["city_name"]], *PLACE_KEYS)
        .agg(
            F.expr("grouping(state_abbr) = 1 AS is_total"),
            F.expr("sum(count) AS typed"),
            F.expr("sum(IF(is_known, 0, count)) AS unmatched"),
        )
        .selectExpr(
            "*",
            "state_abbr AS state",
            "IF(unmatched > 0, nullif(city_name, ''), NULL) AS unmatched_city",
        )
    )
    return city_counts.groupBy("is_total", "state").agg(
        F.expr("sum(typed) AS addresses"),
        F.expr("sum(typed - unmatched) AS matched"),
        F.expr("sum(typed - unmatched) / sum(typed) AS match_rate"),
        mode_from_counts("unmatched_city", "unmatched").alias("top_unmatched_city"),
    )


def _with_closest_cities(
    places: DataFrame, cities: DataFrame, max_edits: int
) -> DataFrame:
    """Match each ``typed_city`` to the city in its ``state_abbr`` with the smallest edit distance.

    Ties are broken by lowest city id, and ``candidates`` counts the tied cities.
    """
    join_keys = ["typed_city", "state_abbr"]
    cities = cities.where("city_name IS NOT NULL").select("city_id", *PLACE_KEYS)
    matches = edit_distance_join(
        places.select(*join_keys),
        cities,
        "typed_city",
        "city_name",
        "state_abbr",
        max_edits,
    )
    by_distance = matches.groupBy(*join_keys, "edit_distance").agg(
        F.expr("min(city_id) AS city_id"),
        F.expr("min_by(city_name, city_id) AS city_name"),
        F.expr("count(DISTINCT city_id) AS candidates"),
    )
    return places.join(
        first_per_group(by_distance, join_keys, ["edit_distance"]), join_keys, "left"
    )


def _find_unmatched_places(addresses: DataFrame, city_lookup: CityLookup) -> DataFrame:
    """Return the non-blank city-state pairs that match no known city, with their address counts."""
    place_counts = (
        with_normalized_place(addresses)
        .where("city_name <> '' AND state_abbr <> ''")
        .groupBy(*PLACE_KEYS)
        .count()
    )
    unmatched = city_lookup.attach(
        place_counts, city_lookup.listings.select(*PLACE_KEYS), "left_anti"
    )
    return unmatched.toDF("customer_city", "customer_state", "addresses")


def fuzzy_city_match(
    spark: SparkSession, data_dir: str, *, max_edits: int = 2
) -> DataFrame:
    """Suggest a city in the same state for each unmatched place.

    Picks the smallest edit distance, then the lowest id. The suggestion is null if no city is within ``max_edits``.
    """
    tables = Tables(spark, data_dir)
    city_lookup = CityLookup(tables["us_cities"])
    unmatched = _find_unmatched_places(tables["customer_address"], city_lookup)
    input_places = unmatched.selectExpr(
        "*", "customer_city AS typed_city", "customer_state AS state_abbr"
    )
    suggestions = _with_closest_cities(input_places, city_lookup.cities, max_edits)
    return suggestions.select(
        *unmatched.columns, "city_id", "city_name", "edit_distance"
    )


def place_repairs(
    spark: SparkSession, data_dir: str, *, max_edits: int = 2
) -> DataFrame:
    """Build a correction table for unmatched places, with the corrected city and the repairs applied.

    Combines three repairs: collapsing tabs, no-break spaces and repeated spaces to one space; mapping
    state names to codes; and fuzzy matching the city name, allowing one edit per four characters.
    ``status`` is ``repaired`` if exactly one city is closest, ``ambiguous`` if several are, ``incomplete``
    if city or state has no letter or digit, and ``unknown`` otherwise. Only repaired rows have a city and a
    ``repair``, a ``+``-delimited list of the repairs applied (``spacing``, ``state``, ``spelling``).
    """
    tables = Tables(spark, data_dir)
    city_lookup = CityLookup(tables["us_cities"])
    unmatched = materialize(
        _find_unmatched_places(tables["customer_address"], city_lookup)
    )
    normalized = unmatched.withColumns(
        {
            "typed_city": normalize_whitespace("customer_city"),
            "state_name": normalize_whitespace("customer_state"),
        }
    )
    state_codes = most_frequent(
        city_lookup.listings, ["state_name"], "state_abbr"
    ).select("state_name", "state_abbr")
    with_state_code = city_lookup.attach(
        normalized, state_codes, "left", on=["state_name"]
    )
    with_state_code = with_state_code.withColumn(
        "state_abbr", F.coalesce("state_abbr", "state_name")
    )
    status = rf"""CASE WHEN NOT (typed_city RLIKE r'[\pL\pN]' AND state_name RLIKE r'[\pL\pN]') THEN 'incomplete'
                       WHEN edit_distance * {_CHARACTERS_PER_EDIT} <= length(typed_city)
                           THEN IF(candidates = 1, 'repaired', 'ambiguous')
                       ELSE 'unknown' END"""
    repair = """concat_ws('+', IF(typed_city <> customer_city OR state_name <> customer_state, 'spacing', NULL),
                          IF(state_abbr <> state_name, 'state', NULL), IF(edit_distance > 0, 'spelling', NULL))"""
    repair_cols = ("city_id", *PLACE_KEYS, "repair", "edit_distance")
    return (
        _with_closest_cities(with_state_code, city_lookup.cities, max_edits)
        .withColumns({"status": F.expr(status), "repair": F.expr(repair)})
        .selectExpr(
            *unmatched.columns,
            "status",
            *(f"IF(status = 'repaired', {name}, NULL) {name}" for name in repair_cols),
        )
    )


def anchor_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city listing's distance to both hubs in whole miles, and the closer hub."""
    city_lookup = CityLookup(Tables(spark, data_dir)["us_cities"])
    (first_col, (first_city, _)), (second_col, (second_city, _)) = HUBS.items()
    return city_lookup.with_hub_distances(city_lookup.listings, HUBS).selectExpr(
        "city_id",
        *HUBS,
        f"""CASE WHEN {first_col} < {second_col} THEN '{first_city}' WHEN {first_col} > {second_col} THEN '{second_city}'
                 WHEN {first_col} = {second_col} THEN 'EITHER' END AS closer_hub""",
    )


def region_rule_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses matching the affected-region rules, including those with an unknown city."""
    return filter_by_regions(
        Tables(spark, data_dir)["customer_address"], AFFECTED_REGIONS
    )
