"""Test physical plan properties that affect performance at scale but do not change results."""

import re
from datetime import date

import pytest

from mealgrid.catalog import discover_jobs
from mealgrid.loads.daily_report import filter_by_load_date
from mealgrid.plans.clickstream.audience import weekly_retention
from mealgrid.plans.clickstream.recipes import trending_recipes
from mealgrid.plans.locations.geocoding import geocode_join
from mealgrid.plans.locations.suppliers import backup_suppliers
from mealgrid.plans.orders.spending import top_n_summary
from mealgrid.plans.reports import urgent_orders
from mealgrid.plans.reports.daily_sessions import daily_session_report
from mealgrid.sources.tables import Tables
from tests.support import LARGE_SCALE_CONFIG, physical_plan, sample_dir, settings


@pytest.fixture
def plan(spark):
    def explain_job(job) -> str:
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            return physical_plan(job(spark, sample_dir("sf0.001")))

    return explain_job


@pytest.mark.parametrize("size", [{}, LARGE_SCALE_CONFIG], ids=["small", "huge"])
def test_urgent_orders_scans_tables_once_with_predicate_pushdown(
    spark, plan, monkeypatch, size
):
    plans, materialize = [], urgent_orders.materialize
    monkeypatch.setattr(
        urgent_orders,
        "materialize",
        lambda df: plans.append(physical_plan(df)) or materialize(df),
    )
    with settings(spark, size):
        plan_text = plan(urgent_orders.urgent_orders_report) + "".join(plans)
    assert [
        plan_text.count(f"/{table}.parquet")
        for table in ("orders", "customer", "lineitem")
    ] == [1, 1, 1]
    filters = " ".join(re.findall(r"PushedFilters: \[.*?\]", plan_text))
    assert (
        "EqualTo(o_orderpriority,1-URGENT)" in filters
        and "EqualTo(c_mktsegment,AUTOMOBILE)" in filters
    )


def test_order_summary_scans_once_and_joins_without_extra_shuffle(spark, plan):
    with settings(spark, LARGE_SCALE_CONFIG):
        plan_text = plan(top_n_summary)
    assert plan_text.count("/orders.parquet") == 1 and plan_text.count("Exchange") == 3


@pytest.mark.parametrize("job", [daily_session_report, trending_recipes])
def test_activity_log_is_scanned_and_parsed_once(plan, job):
    plan_text = plan(job)
    assert plan_text.count("FileScan") == 1 and plan_text.count("parseJson") == 1


def test_load_date_filter_is_pushed_down(plan):
    def read_day(spark, data_dir):
        return filter_by_load_date(
            Tables(spark, data_dir)["website_activity"],
            date(2025, 3, 8),
            date(2025, 3, 9),
        )

    assert (
        "GreaterThanOrEqual(loaded_at,2025-03-09T00:00), LessThan(loaded_at,2025-03-10T00:00)"
        in plan(read_day)
    )


def test_unused_payload_column_is_pruned(plan):
    assert "event_details" not in plan(weekly_retention)


@pytest.mark.parametrize("job", [geocode_join, backup_suppliers])
def test_city_lookup_is_broadcast_only_when_small(spark, plan, job):
    assert "SortMergeJoin" not in plan(job)
    with settings(spark, LARGE_SCALE_CONFIG):
        assert "Broadcast" not in plan(job)


def test_every_job_has_docstring():
    assert all(job.__doc__ for job in discover_jobs().values())
