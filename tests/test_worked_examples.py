"""Hand-calculated expected results for ties, nulls and boundary conditions. All names and payloads are synthetic."""

import json
from datetime import date, datetime, timedelta

import pytest

from mealgrid.catalog import discover_jobs
from tests.support import assert_same_rows, make_city, write_tables

MONDAY = datetime(2025, 3, 3)
SEARCH = '{"event":"search"}'
VIEW = '{"event":"view_recipe"}'


def timestamp_at(minutes: float) -> datetime:
    return MONDAY + timedelta(minutes=minutes)


def log(*events: tuple) -> list[tuple]:
    """Build activity rows for user 1 from (session ID, minutes after MONDAY, payload), with no ingestion delay."""
    return [
        (
            event_id,
            session_id,
            1,
            None if minutes is None else timestamp_at(minutes),
            payload,
            timestamp_at(minutes or 0),
        )
        for event_id, (session_id, minutes, payload) in enumerate(events)
    ]


def make_view_payload(recipe_id: str) -> str:
    return json.dumps({"event": "view_recipe", "recipe_id": recipe_id})


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(job_name: str, expected: list[tuple], **tables) -> None:
        assert_same_rows(
            discover_jobs()[job_name](
                spark, write_tables(tmp_path / job_name, **tables)
            ),
            expected,
        )

    return assert_job_output


class TestPlaces:
    CITIES = [
        make_city(5, "twin ", "ky", 30),
        make_city(2, "TWIN", "KY", None),
        make_city(9, "Twin", "KY", 42.26),
        make_city(3, "HOME", "KY"),
        make_city(7, None, "KY"),
        make_city(8, None, "KY", None),
    ]

    def test_deduplication_keeps_lowest_city_id_even_without_coordinates(self, check):
        deduplicated = [
            (2, "TWIN", None, "KY", None, None),
            (3, "HOME", None, "KY", 0.0, 0.0),
            (7, None, None, "KY", 0.0, 0.0),
        ]
        check("dedupe_by_key", deduplicated, us_cities=self.CITIES)
        duplicates = [("TWIN", "KY", 3, [2, 5, 9], 12.3), (None, "KY", 2, [7, 8], None)]
        check("duplicate_key_audit", duplicates, us_cities=self.CITIES)

    def test_geocoding_reports_failure_reasons_and_stage_counts(self, check):
        places = [
            (" home", "ky"),
            ("twin", "KY"),
            ("home\t", "KY"),
            (None, "KY"),
            ("HOME", " "),
        ]
        tables = {
            "us_cities": self.CITIES,
            "customer_address": [
                *((address_id, 1, *place) for address_id, place in enumerate(places)),
                (5, 9, "HOME", "KY"),
            ],
            "customer_data": [(1, None, None, None), (2, None, None, None)],
            "supplier_info": [(1, "a", "twin", "ky"), (2, "b", None, "KY")],
        }
        unmatched = [(2, "unknown_place"), (3, "incomplete"), (4, "incomplete")]
        matched = [
            (0, 1, 3, 0.0, 0.0, "located"),
            (5, 9, 3, 0.0, 0.0, "located"),
            (1, 1, 2, None, None, "no_point"),
        ]
        check(
            "geocode_join",
            [*matched, *((n, 1, None, None, None, status) for n, status in unmatched)],
            **tables,
        )
        stage_counts = {
            "cities": 6,
            "distinct_cities": 3,
            "customers": 2,
            "addresses": 6,
            "matched_addresses": 2,
        }
        stage_counts |= {"matched_customers": 1, "suppliers": 2, "matched_suppliers": 1}
        check("stage_row_count", list(stage_counts.items()), **tables)

    def test_rounded_distance_ties_resolve_to_lowest_supplier_id(self, check):
        cities = [
            make_city(1, "A", "KY"),
            make_city(2, "E", "KY", 10.01),
            make_city(3, "W", "KY", -10.04),
            make_city(4, "X", "KY", None),
        ]
        suppliers = [
            (9, "e", "E", "KY"),
            (8, "w", "W", "KY"),
            (7, "lost", "NOWHERE", "KY"),
        ]
        nearest = [
            (1, "A", "KY", 8, 10.0),
            (2, "E", "KY", 9, 0.0),
            (3, "W", "KY", 8, 0.0),
            (4, "X", "KY", 7, None),
        ]
        check("nearest_facility", nearest, us_cities=cities, supplier_info=suppliers)

    def test_hub_distances_are_compared_in_whole_miles(self, check):
        cities = [
            make_city(1, "CHICAGO", "IL"),
            make_city(2, "GARY", "IN", 20.6),
            make_city(3, "gary", "IN", 10.2),
        ]
        distances = [
            (1, 0, 21, "CHICAGO"),
            (2, 21, 0, "GARY"),
            (3, 10, 10, "EITHER"),
            (4, None, None, None),
        ]
        check(
            "anchor_distances",
            distances,
            us_cities=[*cities, make_city(4, "X", "IN", None)],
        )

    def test_region_filter_matches_exact_state_and_city_substring(self, check):
        included = [(1, None, "New CONCORDia", "KY"), (2, 1, "pleasant hill", "CA")]
        excluded = [
            (3, 1, "concord", "ky"),
            (4, 1, "concord", "CA"),
            (5, 1, None, "KY"),
            (6, 1, "brownsville", None),
        ]
        check("region_rule_filter", included, customer_address=included + excluded)

    def test_relay_routes_allow_at_most_eight_legs_of_up_to_25_miles(self, check):
        chain_cities = [
            make_city(city_id, f"C{city_id}", "KY", 25.04 * city_id)
            for city_id in range(10)
        ]
        branch_cities = [
            make_city(20, "HALF", "KY", -10),
            make_city(21, "FULL", "KY", -20),
            make_city(22, "BEYOND", "KY", -45.06),
        ]
        routes = [
            *((city_id, 4, 25.0 * city_id, city_id) for city_id in range(9)),
            (20, 4, 10.0, 1),
            (21, 4, 20.0, 1),
        ]
        suppliers = [(5, "a", "C0", "KY"), (4, "b", "c0", "KY")]
        check(
            "relay_routes",
            routes,
            us_cities=chain_cities + branch_cities,
            supplier_info=suppliers,
        )

    def test_address_recovery_applies_only_unambiguous_repairs(
        self, spark, tmp_path, check
    ):
        city_names = ["ASHLAND", "DANE", "DALE", "NA"]
        cities = [
            (n, name, "Kentucky", "KY", make_city(n, name, "KY", 7.0 * n)[4])
            for n, name in enumerate(city_names)
        ]
        places = ["ashlnd", "DAXE", "N/A", "--", "\t", None, "DANE"]
        addresses = [(n, 1, place, "KY") for n, place in enumerate(places)] + [
            (7, 2, "Dale\t", "kentucky")
        ]
        tables = {
            "us_cities": cities,
            "customer_address": addresses,
            "supplier_info": [(6, "s", "DANE", "KY")],
        }
        unresolved = {
            "DAXE": "ambiguous",
            "N/A": "unknown",
            "--": "incomplete",
            "\t": "incomplete",
        }
        repairs = [
            ("ASHLND", "KY", 1, "repaired", 0, "ASHLAND", "KY", "spelling", 1),
            ("DALE\t", "KENTUCKY", 1, "repaired", 2, "DALE", "KY", "spacing+state", 0),
            *(
                (place, "KY", 1, status, *[None] * 5)
                for place, status in unresolved.items()
            ),
        ]
        check("place_repairs", repairs, **tables)

        data_dir = write_tables(
            tmp_path / "data",
            customer_data=[(n, None, None, None) for n in (1, 2)],
            **tables,
        )
        recovered = [
            (0, 1, 0, "spelling", 6, 7.0, False),
            (7, 2, 2, "spacing+state", 6, 7.0, True),
        ]
        assert_same_rows(
            discover_jobs()["address_recovery"](spark, data_dir, str(tmp_path)),
            recovered,
        )
        corrected_df, review_df = (
            spark.read.parquet(f"{tmp_path}/recovery/{n}.parquet")
            for n in ("customer_address", "review")
        )
        assert_same_rows(
            corrected_df,
            [(0, 1, "ASHLAND", "KY"), *addresses[1:7], (7, 2, "DALE", "KY")],
        )
        assert_same_rows(
            review_df.select("customer_city", "status"),
            [*unresolved.items(), (None, "incomplete")],
        )


class TestPreferences:
    TABLES = {
        "customer_data": [
            (1, "Ann", "Lee", "a"),
            (2, "Bo", None, "b"),
            (3, "Cy", "Zed", None),
        ],
        "customer_survey": [
            (1, 1, True),
            (1, 1, True),
            (1, 2, True),
            (1, 9, True),
            (2, 1, False),
            (2, 1, None),
        ],
        "recipe_tags": [(1, " Beef"), (2, "kale")],
        "recipe": [
            ("x", "apple", ['"BEEF" ', None]),
            ("y", "Zest", ["beef", "beef"]),
            ("z", None, [" "]),
        ],
    }

    def test_recommends_first_recipe_name_in_code_point_order(self, check):
        not_recommended = [
            ("x", "apple", "beef", False),
            ("x", "apple", None, False),
            ("z", None, "", False),
        ]
        check(
            "tag_index",
            [*not_recommended, *[("y", "Zest", "beef", True)] * 2],
            **self.TABLES,
        )
        check(
            "recommend_by_tag", [(1, "beef", "Zest"), (1, "kale", None)], **self.TABLES
        )

    def test_reports_customers_without_active_survey_answers(self, check):
        check(
            "enrich_with_count",
            [(1, "a", 4), (2, "b", None), (3, None, None)],
            **self.TABLES,
        )
        dropped = [
            (2, 2, None, "Concord", "KY", "no_active_answer"),
            (3, 3, "Cy Zed", "Concord", "KY", "no_survey"),
        ]
        addresses = [
            (customer_id, customer_id, "Concord", "KY") for customer_id in range(1, 5)
        ]
        cities = [make_city(1, "CONCORD", "KY"), make_city(2, "concord", "KY")]
        check(
            "reconcile_results",
            dropped,
            customer_address=addresses,
            us_cities=cities,
            **self.TABLES,
        )


class TestOrders:
    CUSTOMER = [(1, "AUTOMOBILE")]
    ORDERS = [
        *(
            (key, 1, price, datetime(1998, 8, 1), "1-URGENT")
            for key, price in [(100, 0.2), (9, 0.1), (10, 0.1)]
        ),
        (11, 1, 0.1, datetime(1998, 8, 9), "1-URGENT"),
        (12, 1, float("nan"), None, None),
    ]

    def test_summary_lists_top_three_orders_and_latest_date_across_all_orders(
        self, check
    ):
        urgent_row = (
            1,
            "1-URGENT",
            "AUTOMOBILE",
            4,
            date(1998, 8, 9),
            "9, 10, 100",
            0.4,
        )
        null_priority_row = (1, None, "AUTOMOBILE", 1, None, "12", None)
        check(
            "top_n_summary",
            [urgent_row, null_priority_row],
            customer=self.CUSTOMER,
            orders=self.ORDERS,
        )

    def test_parts_are_aggregated_before_ranking(self, check):
        line_items = [
            (9, 7, 1, 1.0, 2.0),
            (11, 7, 1, 2.0, 3.0),
            (9, 6, 2, None, 5.0),
            (9, None, 3, 1.0, 9.0),
        ]
        tables = {
            "customer": self.CUSTOMER,
            "orders": self.ORDERS,
            "lineitem": [*line_items, (12, 5, 1, 1.0, 99.0)],
        }
        check(
            "top_n_wide", [(1, 6, None, 5.0, 7, 3.0, 5.0, None, None, None)], **tables
        )


class TestPayloads:
    def test_extracts_fields_and_flags_malformed_payloads(self, check):
        cases = {
            '{"page": " Home", "event":"**se*arch*"}': (
                "se*arch",
                " Home",
                None,
                False,
            ),
            '{"Event":"x","page":null,"recipe_id":17,"a":{"event":"y"}}': (
                None,
                None,
                "17",
                False,
            ),
            '{"event":"x"} and more': (None, None, None, True),
            '{"event":"x","a":{"b":1,"b":2}}': (None, None, None, True),
            None: (None, None, None, True),
        }
        rows = log(*(("s", None, payload) for payload in cases)) * 2
        check(
            "parse_events",
            [(*row[:4], None, *cases[row[4]]) for row in rows],
            website_activity=rows,
        )
        check(
            "select_distinct", [(payload,) for payload in cases], website_activity=rows
        )

    @pytest.mark.parametrize(
        ("value", "kind"),
        [
            ("1e400", "number"),
            ("-1" + "23456789" * 5, "number"),
            ("7" * 1100, "number"),
            (
                '[0.12345678901234567890123,true,{"a\\"":1E-400},-2.5," 12345678901234567890,"]',
                "array",
            ),
        ],
        ids=["large exponent", "41 digits", "1100 digits", "nested"],
    )
    def test_extreme_numbers_preserve_full_precision(self, check, value, kind):
        rows = log(
            ("s", None, f'{{"page": {value}, "event":"*a"}}'),
            ("s", None, f'{{{value}: "not a key"}}'),
        )
        parsed = [
            (*rows[0][:4], None, "a", value, None, False),
            (*rows[1][:4], None, None, None, None, True),
        ]
        check("parse_events", parsed, website_activity=rows)
        flattened = [
            (0, "page", kind, None, value),
            (0, "event", "string", "*a", '"*a"'),
        ]
        check("flatten_json_object", flattened, website_activity=rows)


class TestSessions:
    def test_durations_count_second_boundaries_and_ratios_round_up(self, check):
        events = [
            ("s", -0.001, SEARCH),
            ("s", 0.001, VIEW),
            ("s", None, VIEW),
            (None, -5, SEARCH),
            ("t", None, None),
        ]
        sunday, rows = date(2025, 3, 2), log(*events)
        sessions = [
            ("s", timestamp_at(-0.001), timestamp_at(0.001), sunday, 1, 3, 1, 2, 1),
            (None, timestamp_at(-5), timestamp_at(-5), sunday, 0, 1, 1, 0, None),
            ("t", None, None, None, None, 1, 0, 0, None),
        ]
        check("session_metrics", sessions, website_activity=rows)
        check("daily_session_rollup", [(sunday, 1, 1, 1)], website_activity=rows)

    def test_most_viewed_recipe_ties_resolve_to_lowest_recipe_id(self, check):
        rows = log(
            *(
                ("s", None, make_view_payload(recipe_id))
                for recipe_id in ["a", "*B", "a", "B", "A"]
            ),
            ("s", 0, VIEW),
        )
        check("most_frequent_per_group", [(1, "B", 2, 5)], website_activity=rows)

    def test_peak_concurrency_includes_session_endpoints_and_sessions_spanning_midnight(
        self, check
    ):
        epoch_minutes = (datetime(1970, 1, 1) - MONDAY) / timedelta(minutes=1)
        intervals = {
            "a": (10, 20),
            "b": (20, 1500),
            "c": (30, 30),
            "reset": (epoch_minutes, 3000),
            None: (20, 20),
        }
        rows = log(
            *(
                (session_id, minutes, None)
                for session_id, interval in intervals.items()
                for minutes in interval
            )
        )
        peaks = [
            (1, timestamp_at(epoch_minutes)),
            (3, timestamp_at(20)),
            (2, timestamp_at(1440)),
            (1, timestamp_at(2880)),
        ]
        check(
            "peak_concurrent_sessions",
            [(peak_ts.date(), peak, peak_ts) for peak, peak_ts in peaks],
            website_activity=rows,
        )

    def test_conversion_requires_view_strictly_after_search(self, check):
        simultaneous_events = [("tie", 0, SEARCH), ("tie", 0, VIEW)]
        slow_events = [
            ("slow", 0, VIEW),
            ("slow", 1, SEARCH),
            ("slow", 2, SEARCH),
            ("slow", 3, VIEW),
            ("slow", 9, VIEW),
        ]
        rows = log(
            *simultaneous_events,
            *slow_events,
            ("fast", 0, SEARCH),
            ("fast", 0.25, VIEW),
            ("idle", 1440, VIEW),
        )
        daily_funnel = [
            (date(2025, 3, 3), 3, 3, 2, 2 / 3, 67.5),
            (date(2025, 3, 4), 1, 0, 0, None, None),
        ]
        check("search_funnel", daily_funnel, website_activity=rows)

    def test_search_is_abandoned_after_thirty_minutes(self, check):
        soup_search = '{"event":"search","query":" Soup"}'
        rows = log(
            ("a", 0, soup_search),
            ("a", 30, VIEW),
            ("b", 0, soup_search),
            ("b", 1, soup_search),
            ("b", 31.01, VIEW),
        )
        check(
            "search_term_outcomes",
            [("soup", 3, 1, 1, 1, 1 / 3)],
            website_activity=rows * 2,
        )

    def test_view_counts_once_in_four_sliding_windows_unless_over_one_day_late(
        self, check
    ):
        rows = log(
            ("s", 0, make_view_payload("b")),
            ("s", 14.99, make_view_payload("a")),
            ("s", 15, make_view_payload("b")),
        )
        view_at_cutoff = (
            9,
            "s",
            1,
            timestamp_at(0),
            make_view_payload("c"),
            timestamp_at(1440),
        )
        view_after_cutoff = (
            9,
            "s",
            1,
            timestamp_at(0),
            make_view_payload("A"),
            timestamp_at(1440.01),
        )
        first_window = [
            (timestamp_at(-45), 1, "a", 1),
            (timestamp_at(-45), 2, "b", 1),
            (timestamp_at(-45), 3, "c", 1),
        ]
        middle_windows = [
            (timestamp_at(start), *ranking)
            for start in (-30, -15, 0)
            for ranking in [(1, "b", 2), (2, "a", 1), (3, "c", 1)]
        ]
        expected = [*first_window, *middle_windows, (timestamp_at(15), 1, "b", 1)]
        check(
            "stream_top_recipes",
            expected,
            website_activity=[*rows, *rows, view_at_cutoff, view_after_cutoff],
        )

    def test_views_are_attributed_to_supplier_as_of_event_time(self, check):
        tables = {
            "us_cities": [
                make_city(1, "OLD", "KY"),
                make_city(2, "NEW", "KY", 90),
                make_city(3, "LOST", "KY", None),
            ],
            "supplier_info": [(7, "old", "OLD", "KY"), (8, "new", "NEW", "KY")],
            "customer_address": [(1, 1, "LOST", "KY"), (5, 1, "OLD", "KY")],
            "address_updates": [
                (1, 3, 1, "NEW", "KY", False, timestamp_at(10)),
                (2, 3, None, None, None, True, timestamp_at(20)),
                (3, 5, 2, "OLD", "KY", False, timestamp_at(30)),
                (4, 9, 1, "NEW", "KY", False, timestamp_at(40)),
            ],
            "website_activity": log(
                *(("s", minutes, VIEW) for minutes in (-1, 9, 10, 20, 30, 40))
            )
            * 2,
        }
        current_week_rows = [
            (date(2025, 3, 3), *row)
            for row in [(7, 2, 1, 2), (8, 2, 1, 1), (None, 1, 1, 0)]
        ]
        check(
            "supplier_demand_as_of",
            [(date(2025, 2, 24), 7, 1, 1, 1), *current_week_rows],
            **tables,
        )


def test_order_summary_handles_skewed_customer_spanning_all_buckets(spark, tmp_path):
    # The latest order is among the cheapest, and four orders tie for the highest price.
    orders = [
        (key, 1, float(key % 100), timestamp_at(60 * key), None)
        for key in range(1, 401)
    ]
    orders += [(401, 1, None, None, "LOW"), (402, 2, 5.0, MONDAY, "LOW")]
    result_df = discover_jobs()["top_n_summary"](
        spark, write_tables(tmp_path, customer=[(1, "BUILDING")], orders=orders)
    )
    assert_same_rows(
        result_df,
        [
            (1, None, "BUILDING", 400, date(2025, 3, 19), "99, 199, 299", 297.0),
            (1, "LOW", "BUILDING", 1, None, "401", None),
        ],
    )
