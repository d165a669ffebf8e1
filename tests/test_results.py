"""Validate every job against its reference SQL or brute-force check on sample, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.types import StructType

from mealgrid.catalog import discover_jobs
from mealgrid.crosscheck import get_crosscheck_sql
from tests import brute_force
from tests.support import (
    LARGE_SCALE_CONFIG,
    assert_matches_sql,
    physical_plan,
    sample_dir,
    to_tuples,
)

# Output schemas for jobs that have no reference SQL to derive them from.
EXPECTED_SCHEMAS = {
    "approx_session_length_quantiles": """session_date date, sessions bigint, p50_sec bigint, p90_sec bigint,
        p99_sec bigint""",
    "approx_similar_customers": "customer_id bigint, similar_customer_id bigint, jaccard double",
    "approx_tag_audience_overlap": "tag_a string, tag_b string, users_either bigint, users_both bigint",
    "approx_top_recipes": "week_start date, recipe_id string, est_views bigint, week_views bigint",
    "approx_unique_sessions": "period string, period_start date, sessions bigint, users bigint",
    "capacity_supplier_assignment": "address_id bigint, supplier_id bigint, miles double",
    "hub_site_clusters": "city_id bigint, addresses bigint, hub int, hub_lat double, hub_lon double",
    "menu_cover": "pick int, recipe_id string, recipe_name string, newly_served bigint, still_unserved bigint",
    "new_supplier_sites": "pick int, city_id bigint, newly_covered bigint, still_uncovered bigint",
    "ordinary_session_report": """session_date date, total_unique_sessions bigint, avg_session_length_in_sec bigint,
        avg_searches_per_recipe_view bigint, most_viewed_recipe_id string""",
    "recipe_pagerank": "recipe_id string, score double",
    "recipe_recommender": "user_id bigint, recipe_rank int, recipe_id string, score double",
    "recipe_tag_prediction": "recipe_id string, tag_rank int, tag string, score double, held_out boolean",
    "return_visit_model": "user_id bigint, active_days bigint, probability double, returned boolean",
    "session_anomaly_scores": """session_id string, session_date date, events bigint, recipe_views bigint,
        searches bigint, length_in_sec bigint, active_minutes bigint, peak_pace int, anomaly_score double,
        is_anomalous boolean, main_reason string""",
    "tag_demand_forecast": "tag string, view_date date, forecast_views double, actual_views bigint",
    "taste_segments": "customer_id bigint, tag_count int, segment int",
}


def verify(spark, job, data_dir, is_empty):
    result = job(spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython", physical_plan(result)
    )
    if get_crosscheck_sql(job):
        assert_matches_sql(result, job, data_dir)
        return
    assert (
        result.schema.simpleString()
        == StructType.fromDDL(EXPECTED_SCHEMAS[job.__name__]).simpleString()
    )
    if is_empty:
        assert result.collect() == []
    else:
        getattr(brute_force, f"check_{job.__name__}")(to_tuples(result), data_dir)


@pytest.fixture(scope="module")
def outcomes(request, spark, odd_dir, empty_dir):
    """Submit all selected cases to a thread pool, since a single job barely uses one core on small tables."""
    large_scale = spark.newSession()
    for key, value in LARGE_SCALE_CONFIG.items():
        large_scale.conf.set(key, value)
    inputs = {
        "sample": (spark, sample_dir("sf0.01")),
        "odd": (large_scale, odd_dir),
        "empty": (spark, empty_dir),
    }

    def submit_case(tables, job):
        session, data_dir = inputs[tables]
        return pool.submit(verify, session, job, data_dir, tables == "empty")

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {(case["tables"], case["job"]): submit_case(**case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", discover_jobs().values(), ids=list(discover_jobs()))
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_job_matches_reference(outcomes, tables, job):
    outcomes[tables, job].result()
