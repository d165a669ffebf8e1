"""Return-visit prediction from website activity."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.sources.scratch import WorkTable
from mealgrid.sources.tables import Tables
from mealgrid.staging.activity import lookback_start_date, get_user_active_dates

_FEATURES = {
    "silence": "ln(days_since_last)",
    "tenure": "ln(days_since_first)",
    "frequency": "ln(active_days)",
    "recent_frequency": "log1p(recent_days)",
    "missed_visits": "sqrt(days_since_last * active_days / days_since_first)",
}


def _fit_probability_expr(examples: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression."""
    # Collapse identical examples into one weighted row to keep each optimizer iteration cheap.
    weighted = examples.groupBy(
        *(column for column in examples.columns if column != "user_id")
    ).count()
    features = array_to_vector(F.expr(f"array({', '.join(_FEATURES.values())})"))
    training = weighted.select(
        features.alias("features"), F.expr("double(returned) AS label"), "count"
    )
    model = LogisticRegression(weightCol="count", regParam=0.01, tol=1e-5).fit(training)
    terms = (
        f"{weight!r}D * {sql}"
        for weight, sql in zip(
            model.coefficients.toArray().tolist(), _FEATURES.values()
        )
    )
    return F.expr(
        f"round(1 / (1 + exp(-({model.intercept!r}D + {' + '.join(terms)}))), 6)"
    )


def _build_user_snapshots(activity: DataFrame, days: int) -> DataFrame:
    """Build per-user features and labels as of the cutoff (scoring) and one period earlier (training)."""
    days_before_cutoff = F.datediff(
        lookback_start_date(activity, days), "activity_date"
    )
    return (
        get_user_active_dates(activity)
        .withColumn("before_cutoff", days_before_cutoff)
        .selectExpr(
            "user_id",
            f"stack(2, false, before_cutoff, true, before_cutoff - {days}) AS (is_training, age)",
        )
        .where(f"NOT is_training OR age > -{days}")
        .groupBy("user_id", "is_training")
        .agg(
            F.expr("count_if(age > 0) AS active_days"),
            F.expr(f"count_if(age BETWEEN 1 AND {days}) AS recent_days"),
            F.expr("min(age) FILTER (WHERE age > 0) AS days_since_last"),
            F.expr("max(age) AS days_since_first"),
            F.expr("min(age) <= 0 AS returned"),
        )
        .where("active_days > 0")
    )


def return_visit_model(
    spark: SparkSession, data_dir: str, *, days: int = 14
) -> DataFrame:
    """Predict each user's ``probability`` of returning in the log's last ``days`` days.

    A logistic regression on recency and frequency features is trained on the preceding period, so
    no data leaks from the prediction period. ``returned`` holds the observed outcome.
    """
    snapshots = WorkTable(
        _build_user_snapshots(Tables(spark, data_dir)["website_activity"], days),
        examples="count_if(is_training)",
        returners="count_if(is_training AND returned)",
    )
    num_examples = snapshots.measured["examples"]
    num_positives = snapshots.measured["returners"]
    if 0 < num_positives < num_examples:
        probability = _fit_probability_expr(snapshots.rows.where("is_training"))
    else:
        probability = F.lit((num_positives + 1) / (num_examples + 2))
    users = snapshots.rows.where("NOT is_training")
    return users.select(
        "user_id", "active_days", probability.alias("probability"), "returned"
    )
