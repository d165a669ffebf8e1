"""Incrementally update the daily session report as events arrive."""

from pyspark.sql import DataFrame, SparkSession

from mealgrid.loads.daily_report import StoredDailyReport
from mealgrid.sources.tables import Tables


def stream_daily_session_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None
) -> DataFrame:
    """Update the stored daily session report with every batch, correcting earlier dates affected by late-arriving rows."""
    return StoredDailyReport(spark, output_dir).catch_up(
        Tables(spark, data_dir).stream("website_activity"), every
    )
