"""Test the five reports against hand-computed results. All names, emails and malformed payloads are synthetic."""

import json
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from mealgrid.plans.reports.daily_sessions import daily_session_report
from mealgrid.plans.reports.impacted_customers import impacted_customers_report
from mealgrid.plans.reports.nearest_supplier import nearest_supplier_report
from mealgrid.plans.reports.recipe_suggestion import recipe_suggestion_report
from mealgrid.plans.reports.urgent_orders import (
    build_urgent_orders_report,
    urgent_orders_report,
)
from mealgrid.sources.tables import Tables
from tests.support import (
    LARGE_SCALE_CONFIG,
    assert_same_rows,
    make_city,
    settings,
    to_tuples,
    write_tables,
)


def event(session_id, timestamp, event_type, recipe_id=None):
    return (
        1,
        session_id,
        None,
        datetime.fromisoformat(timestamp),
        json.dumps({"event": event_type, "recipe_id": recipe_id}),
        datetime.max,
    )


class TestNearestSupplier:
    CITIES = [
        make_city(7, " home ", "ky", 500),
        make_city(3, "HOME", "KY"),
        make_city(4, "EAST", "KY", 10.01),
        make_city(5, "WEST", "KY", -10.04),
        make_city(6, "LOST", "KY", None),
    ]

    def run(self, spark, base_dir, suppliers):
        data_dir = write_tables(
            base_dir,
            us_cities=self.CITIES,
            customer_data=[
                (1, "Ann", None, "a"),
                (2, "Bo", "Zed", "b"),
                (3, "Cy", "Abel", "c"),
            ],
            customer_address=[
                (1, 1, "Home ", "ky"),
                (2, 2, "lost", "KY"),
                (3, 3, "home\t", "KY"),
                (4, 9, "HOME", "KY"),
            ],
            supplier_info=suppliers,
        )
        return [
            (row[0], *row[4:])
            for row in to_tuples(nearest_supplier_report(spark, data_dir))
        ]

    def test_breaks_rounded_distance_ties_by_lowest_id_and_sorts_null_names_last(
        self, spark, tmp_path
    ):
        suppliers = [
            (0, "unplaced", "Nowhere", "KY"),
            (2, "nearer", "east", "KY"),
            (1, "lower id", "west", "KY"),
        ]
        assert self.run(spark, tmp_path, suppliers) == [
            (2, 0, "unplaced", None),
            (1, 1, "lower id", 10.0),
        ]

    def test_falls_back_to_lowest_id_when_no_supplier_is_geocoded(
        self, spark, tmp_path
    ):
        suppliers = [(8, "eight", "lost", "KY"), (9, "nine", None, None)]
        assert self.run(spark, tmp_path, suppliers) == [
            (2, 8, "eight", None),
            (1, 8, "eight", None),
        ]

    def test_keeps_customers_when_supplier_table_is_empty(self, spark, tmp_path):
        assert self.run(spark, tmp_path, []) == [
            (2, None, None, None),
            (1, None, None, None),
        ]


def test_recipe_suggestions(spark, tmp_path):
    answers = {1: [1, 2, 3, 4], 2: [4, 99], 3: [4, 4, 1], 5: [99]}
    data_dir = write_tables(
        tmp_path,
        us_cities=[make_city(1, "HOME", "KY"), make_city(2, "home", "KY")],
        customer_data=[
            (1, "A", "", None),
            (2, "B", "", "z"),
            (3, "C", "", "y"),
            (4, "D", "", "x"),
            (5, "E", "", "y"),
        ],
        customer_address=[
            (customer_id, customer_id, "Home", "KY") for customer_id in range(1, 6)
        ],
        recipe_tags=[(1, "vegan"), (2, "Asian"), (3, "quick"), (4, " beef ")],
        customer_survey=[
            (4, 1, False),
            *(
                (customer, tag, True)
                for customer, tags in answers.items()
                for tag in tags
            ),
        ],
        recipe=[
            ("1", "Stew", ["beef"]),
            ("2", "Chili", [' "Beef"']),
            ("3", "Apple", None),
            ("4", None, ["beef", None]),
        ],
    )
    assert [
        (row[0], *row[3:])
        for row in to_tuples(recipe_suggestion_report(spark, data_dir))
    ] == [
        (3, "beef", "beef", "vegan", "Chili"),
        (5, None, None, None, None),
        (2, "beef", None, None, "Chili"),
        (1, "asian", "beef", "quick", None),
    ]


@pytest.mark.parametrize("gary", ["GARY", "Gary"])
def test_impacted_customers(spark, tmp_path, gary):
    data_dir = write_tables(
        tmp_path,
        us_cities=[
            make_city(1, "CHICAGO", "IL", 27.6),
            make_city(2, gary, "IN", -3.4),
            make_city(3, "NEW ASHLAND", "KY"),
            make_city(4, " new ashland", "ky", None),
            make_city(5, "ASHLAND", "TX"),
        ],
        customer_data=[(1, "Ann", "Abel", None), (2, None, "Zed", None)],
        customer_address=[
            (1, 1, "New Ashland", "KY"),
            (2, 1, "New Ashland", "ky"),
            (3, 1, "Ashland", "TX"),
        ]
        + [(4, 2, "new ashland ", "KY")],
        customer_survey=[(1, 1, False), (2, 1, True), (2, 1, True)],
    )
    customers = [
        ("Ann Abel", "New Ashland", "KY", None),
        (None, "new ashland ", "KY", 2),
    ]
    expected = [
        (*customer, *miles)
        for customer in customers
        for miles in [(28, 3), (None, None)]
    ]
    assert_same_rows(
        impacted_customers_report(spark, data_dir), expected if gary == "GARY" else []
    )


class TestDailySessions:
    def run(self, spark, base_dir, events, **options):
        return to_tuples(
            daily_session_report(
                spark, write_tables(base_dir, website_activity=events), **options
            )
        )

    def test_ratios_are_rounded_half_up_twice(self, spark, tmp_path):
        event_types = {
            "a": ["*search*", "view_recipe", "view_recipe"],
            "b": ["view_recipe"],
            "c": ["search"] * 4,
        }
        events = [
            event(session, "2025-01-01", name, "r")
            for session in event_types
            for name in event_types[session]
        ]
        assert self.run(spark, tmp_path, events) == [(date(2025, 1, 1), 3, 0, 1, "r")]

    def test_length_counts_second_boundaries_and_top_recipe_uses_all_event_types(
        self, spark, tmp_path
    ):
        events = [
            event(None, "2025-01-01 00:00:00.9", "view_recipe", "b"),
            event(None, "2025-01-01 00:00:01.1", "x", "a"),
        ]
        assert self.run(spark, tmp_path, events) == [(date(2025, 1, 1), 0, 1, 0, "a")]

    def test_includes_only_days_with_session_start_and_recipe(self, spark, tmp_path):
        events = [
            event("a", "2025-01-01 23:59", "pageview", "early"),
            event("a", "2025-01-02 00:01", "pageview", "late"),
            event("b", "2025-01-03 12:00", "search"),
        ]
        assert self.run(spark, tmp_path, events) == [
            (date(2025, 1, 1), 1, 120, None, "early")
        ]

    @pytest.mark.parametrize("payload", ["{x", "", '{"event":"search"} x'])
    def test_strict_mode_raises_on_invalid_json(self, spark, tmp_path, payload):
        data_dir = write_tables(
            tmp_path, website_activity=[(1, "a", None, None, payload, datetime.max)]
        )
        with pytest.raises(PySparkException, match="is not JSON"):
            daily_session_report(spark, data_dir, strict=True).collect()

    def test_strict_mode_accepts_non_object_json(self, spark, tmp_path):
        events = [
            (1, "a", None, None, payload, datetime.max)
            for payload in (None, "[]", "null")
        ]
        assert self.run(spark, tmp_path, events, strict=True) == []


class TestUrgentOrders:
    def test_line_items_come_from_all_urgent_orders_and_use_order_key(
        self, spark, tmp_path
    ):
        orders = [
            (100, 1, 40.0, 1),
            (9, 1, 30.0, 1),
            (10, 1, 20.0, 1),
            (5, 1, 10.0, 9),
            (6, 2, 0.1, 2),
            (7, 2, 0.2, 2),
        ]
        data_dir = write_tables(
            tmp_path,
            customer=[(key, "AUTOMOBILE") for key in (1, 2, 3)],
            orders=[
                (*order, datetime(1998, 8, day), "1-URGENT")
                for *order, day in [*orders, (8, 3, 1.0, 30)]
            ],
            lineitem=[
                (5, 77, 1, 2.0, 8.0),
                (5, 77, 2, 1.0, 2.0),
                (6, 78, 1, None, float("nan")),
            ],
        )
        assert to_tuples(urgent_orders_report(spark, data_dir)) == [
            (
                1,
                date(1998, 8, 9),
                "9, 10, 100",
                90.0,
                5,
                2.0,
                8.0,
                5,
                1.0,
                2.0,
                None,
                None,
                None,
            ),
            (2, date(1998, 8, 2), "6, 7", 0.3, 6, *[None] * 8),
        ]

    @pytest.mark.parametrize(
        "limit, expected",
        [(2, [30, 31]), (20, list(range(30, 50))), (None, list(range(30, 99)))],
    )
    def test_customers_without_line_items_do_not_count_toward_limit(
        self, spark, tmp_path, limit, expected
    ):
        data_dir = write_tables(
            tmp_path,
            customer=[(key, "AUTOMOBILE") for key in range(99)],
            orders=[
                (key, key, 1.0, datetime(1998, 8, 1), "1-URGENT") for key in range(99)
            ],
            lineitem=[(key, -key, 1, 1.0, 1.0) for key in range(30, 99)],
        )
        inputs = (
            Tables(spark, data_dir)[name] for name in ("customer", "orders", "lineitem")
        )
        with settings(spark, LARGE_SCALE_CONFIG):
            report = build_urgent_orders_report(
                *inputs, customers=limit, line_key="l_partkey"
            )
            assert to_tuples(report.select("c_custkey", "part_1_key")) == [
                (key, -key) for key in expected
            ]
