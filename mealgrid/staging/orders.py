"""Staging transforms for orders and line items, with prices rounded to exact cents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealgrid.functions.numbers import round_to_cents
from mealgrid.operators.skew import lookup_join

# The market segment and order priority that the order reports filter on.
AUTOMOBILE = "AUTOMOBILE"
URGENT = "1-URGENT"


def select_order_prices(orders: DataFrame) -> DataFrame:
    """Select each order's customer key, order key, priority, ``order_date`` and ``order_price``."""
    return orders.withColumn("order_price", round_to_cents("o_totalprice")).selectExpr(
        "o_custkey AS c_custkey",
        "o_orderkey",
        "o_orderpriority",
        "to_date(o_orderdate) AS order_date",
        "order_price",
    )


def filter_segment_orders(
    customer: DataFrame, orders: DataFrame, segment: str, priority: str
) -> DataFrame:
    """Return orders and their prices, filtered by customer market segment and order priority."""
    segment_customers = customer.where(F.col("c_mktsegment") == segment).select(
        "c_custkey"
    )
    priority_orders = select_order_prices(
        orders.where(F.col("o_orderpriority") == priority)
    )
    return lookup_join(
        priority_orders, segment_customers, ["c_custkey"], "left_semi"
    ).drop("o_orderpriority")


def join_order_lines(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Return the orders' line items, including duplicates, with the customer key and ``line_price``.

    Both sides are shuffled only for this join, so adaptive query execution can split partitions
    skewed by orders with many line items.
    """
    order_customers = orders.selectExpr("o_orderkey AS l_orderkey", "c_custkey")
    return lineitem.join(order_customers, "l_orderkey").withColumn(
        "line_price", round_to_cents("l_extendedprice")
    )
