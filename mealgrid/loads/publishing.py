"""Run the five reports and publish each as a table."""

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from mealgrid.plans.reports.daily_sessions import daily_session_report
from mealgrid.plans.reports.impacted_customers import impacted_customers_report
from mealgrid.plans.reports.nearest_supplier import nearest_supplier_report
from mealgrid.plans.reports.recipe_suggestion import recipe_suggestion_report
from mealgrid.plans.reports.urgent_orders import urgent_orders_report
from mealgrid.sources import files, scratch
from mealgrid.sources.tables import REPORT_INPUTS, Tables

REPORTS = {
    "nearest_supplier_report": nearest_supplier_report,
    "recipe_suggestion_report": recipe_suggestion_report,
    "impacted_customers_report": impacted_customers_report,
    "daily_session_report": daily_session_report,
    "urgent_orders_report": urgent_orders_report,
}


def publish_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each report as the Parquet table ``output_dir/NAME`` and return their row and column counts.

    All inputs are validated before anything is written. Each report's directory is committed
    atomically, and later runs skip existing directories. Rerunning therefore resumes an
    interrupted run, and publishing a new version requires a new ``output_dir``.
    """
    Tables(spark, data_dir).validate(*REPORT_INPUTS)
    output_dir = output_dir or scratch.new_scratch_folder(spark, "reports").path

    def publish(name: str) -> DataFrame:
        if not files.exists(spark, f"{output_dir}/{name}"):
            with scratch.temporary(), files.appearing_at_once(
                spark, output_dir, name
            ) as staging_dir:
                REPORTS[name](spark, data_dir).write.parquet(staging_dir)
        report_df = spark.read.parquet(f"{output_dir}/{name}")
        return report_df.selectExpr(
            f"'{name}' AS report",
            "count(*) AS row_count",
            f"{len(report_df.columns)} AS column_count",
        )

    # The reports are independent, so run them concurrently to use the cores that small stages leave idle.
    with ThreadPoolExecutor(len(REPORTS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(publish), name)
            for name in REPORTS
        ]
    return reduce(DataFrame.unionByName, (future.result() for future in futures))
