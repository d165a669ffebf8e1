"""Highest-priced orders and line items of the customers with the most recent urgent orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.functions.numbers import price_desc_nulls_last
from mealgrid.operators.ranking import list_top, pivot_top
from mealgrid.sources.scratch import materialize
from mealgrid.sources.tables import Tables
from mealgrid.staging.orders import (
    AUTOMOBILE,
    URGENT,
    join_order_lines,
    filter_segment_orders,
)

MAX_REPORT_CUSTOMERS = 100
_LINE_TIE_BREAKS = ("l_orderkey", "l_linenumber", "l_partkey", "l_quantity")


def _build_customer_summaries(
    orders: DataFrame, lineitem: DataFrame, top: int, line_key: str
) -> DataFrame:
    """Build the sorted report rows for customers with at least one line item in ``orders``."""
    top_orders = list_top(
        orders, ["c_custkey"], "o_orderkey", "order_price", top
    ).selectExpr("c_custkey", "items AS order_numbers", "double(amount) AS total_spent")
    top_lines = pivot_top(
        join_order_lines(orders, lineitem),
        ["c_custkey"],
        [price_desc_nulls_last("line_price"), *map(F.asc_nulls_last, _LINE_TIE_BREAKS)],
        {
            "part_{}_key": line_key,
            "part_{}_quantity": "l_quantity",
            "part_{}_total_spent": "double(line_price)",
        },
        top,
    )
    last_order_dates = orders.groupBy("c_custkey").agg(
        F.expr("max(order_date) AS last_order_date")
    )
    summaries = last_order_dates.join(top_orders, "c_custkey").join(
        top_lines, "c_custkey"
    )
    return summaries.orderBy(F.desc_nulls_last("last_order_date"), "c_custkey")


def build_urgent_orders_report(
    customer: DataFrame,
    orders: DataFrame,
    lineitem: DataFrame,
    *,
    segment: str = AUTOMOBILE,
    priority: str = URGENT,
    top: int = 3,
    customers: int | None = MAX_REPORT_CUSTOMERS,
    line_key: str = "l_orderkey",
) -> DataFrame:
    """See :func:`urgent_orders_report`.

    Pass ``customers=None`` to remove the row limit, and ``line_key="l_partkey"`` to report actual part keys.
    """
    # Materialize because three aggregations reuse these orders, and their size determines the line item join strategy.
    filtered_orders = materialize(
        filter_segment_orders(customer, orders, segment, priority)
    )
    summaries = _build_customer_summaries(filtered_orders, lineitem, top, line_key)
    return summaries if customers is None else summaries.limit(customers)


def urgent_orders_report(
    spark: SparkSession,
    data_dir: str,
    *,
    segment: str = AUTOMOBILE,
    priority: str = URGENT,
    customers: int | None = MAX_REPORT_CUSTOMERS,
) -> DataFrame:
    """Return the top three urgent orders and line items by price for the 100 automobile customers who ordered last.

    Line items come from all of a customer's urgent orders, not just the top three. Customers with no
    line items are excluded. For backward compatibility, ``part_N_key`` holds the line item's *order*
    key; ``top_n_wide`` ranks actual parts.
    """
    tables = Tables(spark, data_dir)
    inputs = tables["customer"], tables["orders"], tables["lineitem"]
    return build_urgent_orders_report(
        *inputs, segment=segment, priority=priority, customers=customers
    )
