"""Tests for column functions against hand-computed values where the closest Spark built-in would differ."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from mealgrid.functions import clock, geo, numbers, text
from tests.support import to_tuples


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates columns on a single row, given as SQL expressions keyed by column name."""

    def evaluate_columns(*columns, **row):
        df = spark.range(1).selectExpr(
            *(f"{sql} AS {name}" for name, sql in row.items())
        )
        if "lat" in row:
            df = df.withColumns(
                {
                    "origin": geo.make_point("0", "0"),
                    "point": geo.make_point("lat", "lon"),
                }
            )
        return to_tuples(df.select(*columns))[0]

    return evaluate_columns


@pytest.mark.parametrize(
    "lon, tenths, whole_miles",
    [
        (1, 691, 69),
        (0.4, 276, 28),
        (0, 0, 0),
        (180, 124395, 12439),
        ("NULL", None, None),
    ],
)
def test_distances_are_rounded_not_truncated(evaluate, lon, tenths, whole_miles):
    distances = geo.mile_tenths_between("origin", "point"), geo.rounded_miles_between(
        "origin", "point"
    )
    assert evaluate(*distances, lat=0, lon=lon) == (tenths, whole_miles)


def test_point_coordinates_round_trip(evaluate):
    degrees = evaluate(
        geo.latitude_of("point"), geo.longitude_of("point"), lat=-52.5, lon=-179.9
    )
    assert degrees == pytest.approx((-52.5, -179.9))


def test_time_arithmetic_in_session_time_zone_dst_gap(evaluate):
    assert evaluate(
        clock.whole_seconds_between("a", "b"),
        clock.exact_seconds_between("a", "b"),
        clock.start_of_week("b"),
        a="TIMESTAMP_NTZ '2025-03-09 02:59:59.9'",
        b="TIMESTAMP_NTZ '2025-03-09 03:00:00.1'",
    ) == (1, Decimal("0.2"), date(2025, 3, 3))


def test_time_buckets_round_down_before_epoch(spark):
    buckets = spark.range(1).select(
        clock.time_bucket_index("TIMESTAMP_NTZ '1969-12-31 23:59:59.5'", 900).alias(
            "slot"
        )
    )
    assert to_tuples(buckets.select(clock.time_bucket_start("slot", 900))) == [
        (datetime(1969, 12, 31, 23, 45),)
    ]


@pytest.mark.parametrize("n, d, ratio", [(5, 2, 3), (1, 2, 1), (1, 3, 0), (4, 0, None)])
def test_ratios_round_half_up(evaluate, n, d, ratio):
    assert evaluate(numbers.rounded_ratio("n", "d"), n=n, d=d) == (ratio,)


@pytest.mark.parametrize(
    "price, cents", [("1.005", Decimal("1.01")), ("NaN", None), ("-Infinity", None)]
)
def test_prices_round_to_cents(evaluate, price, cents):
    assert evaluate(numbers.round_to_cents("price"), price=f"double('{price}')") == (
        cents,
    )


def test_text_cleaning(evaluate):
    assert evaluate(
        text.upper_trimmed("typed"),
        text.normalize_whitespace("typed"),
        text.unquoted_tag("tag"),
        text.full_name("tag", "missing"),
        typed="' \\tsão \u00a0tomé '",
        tag="""' " Low-"Salt" '""",
        missing="string(NULL)",
    ) == ("\tSÃO \u00a0TOMÉ", "são tomé", "low-salt", None)
