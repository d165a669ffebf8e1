"""Top-N per group, aggregations built on it, and global row numbering.

Every rank is filtered immediately after it is computed. This lets Spark apply the group limit
before the shuffle, so each task shuffles only a few rows per group regardless of group size.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mealgrid.functions.numbers import price_desc_nulls_last
from mealgrid.sources.scratch import materialize

Ordering = Sequence[Column | str]
# Stride between the first IDs of consecutive partitions in ``monotonically_increasing_id``.
_CODES_PER_PARTITION = 2**33


def top_per_group(
    df: DataFrame, keys: Ordering, order_by: Ordering, n: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based rank in ``rank_col``. Null keys compare equal."""
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(f"{rank_col} <= {n}")


def first_per_group(df: DataFrame, keys: Ordering, order_by: Ordering) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order. Keys may be expressions."""
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def mode_from_counts(value_col: str, count_col: str) -> Column:
    """Aggregate pre-counted rows to their most frequent non-null value, breaking ties by smallest value."""
    return F.expr(
        f"min(IF({value_col} IS NULL, NULL, struct(-{count_col} AS fewest, {value_col} AS value))).value"
    )


def most_frequent(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's mode, its ``occurrences`` and the ``total`` row count, ignoring null values."""
    value_counts = df.dropna(subset=[value_col]).groupBy(*keys, value_col).count()
    return value_counts.groupBy(*keys).agg(
        mode_from_counts(value_col, "count").alias(value_col),
        F.expr("max(count) AS occurrences"),
        F.expr("sum(count) AS total"),
    )


def pivot_top(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Ordering,
    value_exprs: Mapping[str, str],
    n: int,
) -> DataFrame:
    """Pivot each group's top ``n`` rows into columns, with nulls for missing ranks.

    ``value_exprs`` maps a column name pattern such as ``"part_{}_key"`` to its SQL expression.
    """
    pivot_cols = [
        F.expr(f"max(IF(_rank = {rank}, {value_expr}, NULL)) AS {pattern.format(rank)}")
        for rank in range(1, n + 1)
        for pattern, value_expr in value_exprs.items()
    ]
    return top_per_group(df, keys, order_by, n, "_rank").groupBy(*keys).agg(*pivot_cols)


def list_top(
    df: DataFrame, keys: Sequence[str], item_col: str, amount_col: str, n: int
) -> DataFrame:
    """Summarize each group's top ``n`` items by amount, breaking ties by smallest item.

    ``items`` is a comma-separated list sorted by item, and ``amount`` is the sum of their amounts.
    """
    top_rows = top_per_group(
        df, keys, [price_desc_nulls_last(amount_col), item_col], n, "_rank"
    )
    # One expression per rank keeps this a hash aggregate, whereas ``listagg`` would sort all rows again.
    items_sql = ", ".join(
        f"max(IF(_rank = {rank}, {item_col}, NULL))" for rank in range(1, n + 1)
    )
    return top_rows.groupBy(*keys).agg(
        F.expr(
            f"array_join(CAST(sort_array(array({items_sql})) AS array<string>), ', ') AS items"
        ),
        F.expr(f"sum({amount_col}) AS amount"),
    )


def with_order_code(df: DataFrame, order_by: Ordering, output_col: str) -> DataFrame:
    """Add a unique integer that preserves the ``order_by`` order, as a surrogate for wide keys.

    The IDs depend on how the sort was partitioned, so they are materialized to keep them stable.
    """
    return materialize(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )


def with_overall_position(df: DataFrame, order_by: Ordering, id_col: str) -> DataFrame:
    """Add a global 0-based row index in the given order, without shuffling to a single partition.

    An order code stores the partition ID in its upper bits and the row offset in its lower bits, so
    per-partition row counts are enough to make the IDs consecutive.
    """
    with_ids = with_order_code(df, order_by, id_col)
    partition = f"int({id_col} div {_CODES_PER_PARTITION})"
    offset = f"{id_col} % {_CODES_PER_PARTITION}"
    sizes = dict(with_ids.groupBy(F.expr(partition)).count().collect())
    starts = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=0,
    )
    return with_ids.withColumn(
        id_col,
        F.expr(
            f"array({', '.join(f'{start}L' for start in starts)})[{partition}] + {offset}"
        ),
    )


def with_compact_code(df: DataFrame, order_by: Ordering, id_col: str) -> DataFrame:
    """Add a global 0-based row index in the given order, cast to 32 bits if it fits to halve the size of ID arrays."""
    indexed = with_overall_position(df, order_by, id_col)
    return indexed.withColumn(
        id_col, F.col(id_col).cast("int" if indexed.count() <= 2**31 else "long")
    )
