"""Top-N orders and parts by spend for each customer."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from mealgrid.functions.numbers import price_desc_nulls_last
from mealgrid.operators.ranking import list_top, pivot_top
from mealgrid.operators.sizing import shuffle_partitions
from mealgrid.sources.tables import Tables
from mealgrid.staging.orders import (
    AUTOMOBILE,
    URGENT,
    join_order_lines,
    select_order_prices,
    filter_segment_orders,
)

_GROUP_KEYS = ["c_custkey", "o_orderpriority"]
_UNBOUNDED_FRAME = Window.unboundedPreceding, Window.unboundedFollowing


def _price_desc_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(
        price_desc_nulls_last("order_price"), "o_orderkey"
    )


def _top_orders_per_salt(orders: DataFrame, top: int) -> DataFrame:
    """Salt each group and keep the ``top`` orders by price per bucket, with the bucket's row count and latest date."""
    salted = orders.withColumn(
        "slice", F.pmod(F.xxhash64("o_orderkey"), F.lit(shuffle_partitions(orders)))
    )
    salt_window = _price_desc_window(*_GROUP_KEYS, "slice")
    window_cols = {
        "rank": F.row_number().over(salt_window),
        "slice_orders": F.count("*").over(salt_window.rowsBetween(*_UNBOUNDED_FRAME)),
        "slice_date": F.max("order_date").over(
            salt_window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
    }
    return salted.withColumns(window_cols).where(f"rank <= {top}")


def top_n_summary(spark: SparkSession, data_dir: str, *, top: int = 3) -> DataFrame:
    """Return the ``top`` highest-priced orders and their total for each customer and order priority.

    The order count and last order date cover all orders in the group. A null priority forms its own group.
    """
    tables = Tables(spark, data_dir)
    orders = select_order_prices(tables["orders"]).where("c_custkey IS NOT NULL")
    group_window = _price_desc_window(*_GROUP_KEYS).rowsBetween(*_UNBOUNDED_FRAME)
    totals = {
        "order_count": F.expr("sum(IF(rank = 1, slice_orders, 0))").over(group_window),
        "last_order_date": F.max("slice_date").over(group_window),
    }
    # Repartition once so the totals, ranking and join share a single shuffle.
    candidates = (
        _top_orders_per_salt(orders, top).repartition("c_custkey").withColumns(totals)
    )
    return (
        list_top(candidates, [*_GROUP_KEYS, *totals], "o_orderkey", "order_price", top)
        .join(tables["customer"], "c_custkey")
        .selectExpr(
            "c_custkey",
            "o_orderpriority",
            "c_mktsegment",
            "order_count",
            "last_order_date",
            "items AS order_numbers",
            "double(amount) AS total_spent",
        )
    )


def top_n_wide(
    spark: SparkSession,
    data_dir: str,
    *,
    segment: str = AUTOMOBILE,
    priority: str = URGENT,
    top: int = 3,
) -> DataFrame:
    """Pivot each customer's ``top`` parts by spend into columns, for the given market segment and order priority.

    Unlike the urgent orders report, this aggregates line items per part and returns the actual part key.
    """
    tables = Tables(spark, data_dir)
    orders = filter_segment_orders(
        tables["customer"], tables["orders"], segment, priority
    )
    part_totals = (
        join_order_lines(orders, tables["lineitem"].where("l_partkey IS NOT NULL"))
        .groupBy("c_custkey", "l_partkey")
        .agg(F.expr("sum(l_quantity) AS quantity"), F.expr("sum(line_price) AS spent"))
    )
    pivot_cols = {
        "part_{}_key": "l_partkey",
        "part_{}_quantity": "quantity",
        "part_{}_total_spent": "double(spent)",
    }
    return pivot_top(
        part_totals,
        ["c_custkey"],
        [price_desc_nulls_last("spent"), "l_partkey"],
        pivot_cols,
        top,
    )
