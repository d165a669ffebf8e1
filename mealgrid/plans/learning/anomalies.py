"""Anomaly detection for bot and other automated sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.functions.clock import time_bucket_index
from mealgrid.operators.skew import lookup_join
from mealgrid.plans.reports.daily_sessions import build_daily_session_report
from mealgrid.sources.scratch import materialize
from mealgrid.sources.tables import Tables
from mealgrid.staging.activity import (
    event_counts,
    parsed_events,
    session_bounds,
    with_date_and_length,
)

_METRICS = (
    "events",
    "recipe_views",
    "searches",
    "length_in_sec",
    "active_minutes",
    "peak_pace",
)
# In a normal distribution, the 95th percentile lies this many standard deviations above the median.
_P95_Z_SCORE = 1.645
# Prevents a metric with near-zero variance from turning small deviations into very large z-scores.
_MIN_SPREAD = 0.25
_ANOMALY_THRESHOLD = 5.0
# Pace is the number of distinct seconds in a minute that have an event, so duplicates do not inflate it.
_ACTIVE_SECONDS_EXPR = "bit_count(bit_or(shiftleft(1L, second(event_timestamp))))"


def _compute_session_metrics(activity: DataFrame) -> DataFrame:
    minute_metrics = (
        parsed_events(activity.where("session_id IS NOT NULL"), ["event_type"])
        .groupBy("session_id", time_bucket_index("event_timestamp", 60).alias("minute"))
        .agg(
            *session_bounds(),
            *event_counts(),
            F.expr(f"{_ACTIVE_SECONDS_EXPR} AS pace"),
        )
    )
    sessions = minute_metrics.groupBy("session_id").agg(
        F.expr("min(session_start) AS session_start"),
        F.expr("max(session_end) AS session_end"),
        F.expr("count(minute) AS active_minutes"),
        F.expr("max(IF(minute IS NULL, 0, pace)) AS peak_pace"),
        *(
            F.expr(f"sum({column}) AS {column}")
            for column in ("events", "recipe_views", "searches")
        ),
    )
    return with_date_and_length(sessions).select(
        "session_id", "session_date", *_METRICS
    )


def session_anomaly_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = _ANOMALY_THRESHOLD
) -> DataFrame:
    """Compute an anomaly score for every session, to detect crawlers and stuck devices.

    Each metric is log-transformed, and its baseline and spread are estimated from the median and
    the 95th percentile, which are robust to outliers. ``anomaly_score`` is the session's highest
    z-score across metrics, clipped at zero. For flagged sessions, ``main_reason`` names the metric
    with that score.
    """
    sessions = materialize(
        _compute_session_metrics(Tables(spark, data_dir)["website_activity"])
    )
    baseline = sessions.select(
        F.struct(
            *(
                F.percentile_approx(F.log1p(metric), [0.5, 0.95]).alias(metric)
                for metric in _METRICS
            )
        )
    )

    def build_z_score_expr(metric: str) -> str:
        median = f"ordinary.{metric}[0]"
        p95 = f"ordinary.{metric}[1]"
        spread = f"greatest(({p95} - {median}) / {_P95_Z_SCORE}, {_MIN_SPREAD})"
        return f"struct(greatest(log1p({metric}) - {median}, 0) / {spread} AS excess, '{metric}' AS measure)"

    return (
        sessions.withColumn("ordinary", baseline.scalar())
        .withColumn(
            "worst", F.expr(f"greatest({', '.join(map(build_z_score_expr, _METRICS))})")
        )
        .selectExpr(
            *sessions.columns,
            "worst.excess AS anomaly_score",
            f"worst.excess > {threshold} AS is_anomalous",
            "IF(is_anomalous, worst.measure, NULL) AS main_reason",
        )
    )


def ordinary_session_report(
    spark: SparkSession, data_dir: str, *, threshold: float = _ANOMALY_THRESHOLD
) -> DataFrame:
    """Build the daily session report, excluding anomalous sessions and rows with a null ``session_id``.

    A single stuck device can greatly inflate a day's mean session duration and determine its top recipe.
    """
    activity = Tables(spark, data_dir)["website_activity"].where(
        "session_id IS NOT NULL"
    )
    anomalous_sessions = (
        session_anomaly_scores(spark, data_dir, threshold=threshold)
        .where("is_anomalous")
        .select("session_id")
    )
    return build_daily_session_report(
        lookup_join(
            activity, materialize(anomalous_sessions), ["session_id"], "left_anti"
        )
    )
