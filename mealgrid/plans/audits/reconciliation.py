"""Reconciliation queries that find and explain differences between two versions of a report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.functions.numbers import price_desc_nulls_last
from mealgrid.operators.differences import diff_tables
from mealgrid.operators.ranking import top_per_group
from mealgrid.operators.skew import lookup_join
from mealgrid.plans.reports.impacted_customers import (
    AFFECTED_REGIONS,
    find_affected_addresses,
)
from mealgrid.plans.reports.nearest_supplier import build_nearest_supplier_report
from mealgrid.sources.scratch import materialize
from mealgrid.sources.tables import Tables
from mealgrid.staging.address_changes import to_change_feed, get_latest_changes
from mealgrid.staging.orders import (
    AUTOMOBILE,
    URGENT,
    join_order_lines,
    filter_segment_orders,
)
from mealgrid.staging.places import filter_by_regions


def reconcile_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    expected: str | None = None,
    actual: str | None = None,
    keys: tuple[str, ...] = ("customer_id",),
) -> DataFrame:
    """Diff two Parquet tables, returning the keys of removed, added and changed rows and the columns that differ.

    ``expected`` defaults to the nearest supplier report, and ``actual`` to that report with address changes
    applied. See ``operators.differences.diff_tables`` for the output format or to compare arbitrary DataFrames.
    """
    tables = Tables(spark, data_dir)

    def build_report(addresses: DataFrame) -> DataFrame:
        cities = tables["us_cities"]
        customers = tables["customer_data"]
        suppliers = tables["supplier_info"]
        return build_nearest_supplier_report(cities, customers, addresses, suppliers)

    def apply_address_changes() -> DataFrame:
        changes = to_change_feed(tables["customer_address"]).unionByName(
            tables["address_updates"]
        )
        return materialize(get_latest_changes(changes).where("NOT is_deleted"))

    return diff_tables(
        (
            spark.read.parquet(expected)
            if expected
            else build_report(tables["customer_address"])
        ),
        spark.read.parquet(actual) if actual else build_report(apply_address_changes()),
        keys,
    )


def reconcile_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses that the impacted customers report would drop if it required a food preference.

    ``reason`` distinguishes customers with no survey answers from those with no active answers.
    """
    tables = Tables(spark, data_dir)
    addresses = tables["customer_address"]
    affected = find_affected_addresses(
        tables["us_cities"], tables["customer_data"], addresses
    )
    answer_counts = (
        tables["customer_survey"]
        .groupBy("customer_id")
        .agg(F.expr("count_if(is_active) AS active"))
    )
    return (
        lookup_join(
            affected,
            answer_counts,
            ["customer_id"],
            "left",
            skewed_like=filter_by_regions(addresses, AFFECTED_REGIONS),
        )
        .where("active IS NULL OR active = 0")
        .selectExpr(
            "address_id",
            "customer_id",
            "customer_name",
            "customer_city",
            "customer_state",
            "IF(active IS NULL, 'no_survey', 'no_active_answer') AS reason",
        )
    )


def reconcile_urgent_orders(
    spark: SparkSession, data_dir: str, *, top: int = 3
) -> DataFrame:
    """Compare the full urgent orders report with a variant that sums line items instead of orders.

    The variant also drops customers with fewer than ``top`` line items. ``status`` is ``missing`` for
    those, and ``equal`` or ``different`` for the rest.
    """

    def sum_top_prices(df: DataFrame, price_col: str, output_col: str) -> DataFrame:
        top_rows = top_per_group(
            df.select("c_custkey", price_col),
            ["c_custkey"],
            [price_desc_nulls_last(price_col)],
            top,
        )
        return top_rows.groupBy("c_custkey").agg(
            F.expr(f"sum({price_col}) AS {output_col}")
        )

    tables = Tables(spark, data_dir)
    orders = filter_segment_orders(
        tables["customer"], tables["orders"], AUTOMOBILE, URGENT
    )
    line_items = materialize(
        join_order_lines(orders, tables["lineitem"]).select("c_custkey", "line_price")
    )
    return (
        line_items.groupBy("c_custkey")
        .agg(F.expr("count(*) AS line_count"))
        .join(sum_top_prices(line_items, "line_price", "of_lines"), "c_custkey")
        .join(sum_top_prices(orders, "order_price", "of_orders"), "c_custkey")
        .selectExpr(
            "c_custkey",
            "line_count",
            "double(of_orders) AS report_total",
            f"IF(line_count >= {top}, double(of_lines), NULL) AS alternative_total",
            f"""CASE WHEN line_count < {top} THEN 'missing'
                     WHEN of_orders <=> of_lines THEN 'equal' ELSE 'different' END AS status""",
        )
    )
