"""Tests for model accuracy on the larger sample, where all quality thresholds apply, and for holdout data leakage."""

import pytest

from mealgrid.loads.audience_sketches import approx_unique_sessions
from mealgrid.plans.customers.likeness import approx_similar_customers
from mealgrid.plans.learning.anomalies import (
    ordinary_session_report,
    session_anomaly_scores,
)
from mealgrid.plans.learning.forecast import tag_demand_forecast
from mealgrid.plans.learning.recommender import recipe_recommender
from mealgrid.plans.learning.return_visits import return_visit_model
from mealgrid.plans.learning.tagging import recipe_tag_prediction
from mealgrid.plans.reports.daily_sessions import daily_session_report
from mealgrid.plans.sketches.audiences import approx_tag_audience_overlap
from tests import brute_force
from tests.odd_tables import generate_edge_case_rows
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    sample_dir,
    to_tuples,
    write_tables,
)


@pytest.mark.parametrize(
    "job",
    [
        return_visit_model,
        tag_demand_forecast,
        approx_similar_customers,
        approx_unique_sessions,
        approx_tag_audience_overlap,
    ],
)
def test_accuracy(spark, job):
    data_dir = sample_dir("sf0.1")
    getattr(brute_force, f"check_{job.__name__}")(
        to_tuples(job(spark, data_dir)), data_dir
    )


@pytest.mark.parametrize(
    "job, days",
    [(recipe_recommender, 14), (return_visit_model, 14), (tag_demand_forecast, 7)],
)
def test_holdout_events_do_not_leak_into_predictions(
    spark, odd_dir, tmp_path, job, days
):
    rows = generate_edge_case_rows(seed=1)
    as_of_date = max(event[5] for event in rows["website_activity"]).date()
    rows["website_activity"] = [
        (
            (*event[:3], None, *event[4:])
            if event[3] and (as_of_date - event[3].date()).days < days
            else event
        )
        for event in rows["website_activity"]
    ]
    data_dirs = odd_dir, write_tables(tmp_path, **rows)
    with_holdout, without_holdout = (
        to_tuples(job(spark, path).drop("returned", "actual_views"))
        for path in data_dirs
    )
    assert with_holdout
    assert_same_rows(without_holdout, with_holdout)


def test_holdout_recipe_tags_do_not_leak_into_predictions(spark, odd_dir, tmp_path):
    predictions = to_tuples(recipe_tag_prediction(spark, odd_dir))
    holdout_ids = {row[0] for row in predictions if row[4]}
    recipes = [
        (key, name, ["other"] if key in holdout_ids else tags)
        for key, name, tags in generate_edge_case_rows(seed=1)["recipe"]
    ]
    assert holdout_ids
    assert_same_rows(
        recipe_tag_prediction(spark, write_tables(tmp_path, recipe=recipes)),
        predictions,
    )


def test_ordinary_session_report_matches_daily_report_without_anomalies(
    spark, odd_dir, tmp_path
):
    inlier_ids = {
        row.session_id
        for row in session_anomaly_scores(spark, odd_dir)
        .where("NOT is_anomalous")
        .collect()
    }
    assert inlier_ids and "kiosk" not in inlier_ids
    events = [
        event
        for event in generate_edge_case_rows(seed=1)["website_activity"]
        if event[1] in inlier_ids
    ]
    cleaned_dir = write_tables(tmp_path, website_activity=events)
    assert_matches_sql(
        ordinary_session_report(spark, odd_dir), daily_session_report, cleaned_dir
    )
