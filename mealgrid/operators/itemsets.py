"""Item combinations and frequent itemsets over sorted, deduplicated arrays.

Combinations are built one item at a time, in the columns ``item_1``, ``item_2`` and so on, and are
pruned after every step to avoid enumerating all subsets of a long array.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealgrid.operators.skew import lookup_join
from mealgrid.sources.scratch import WorkTable


def item_columns(size: int) -> list[str]:
    """Return the column names for a combination of ``size`` items."""
    return [f"item_{position}" for position in range(1, size + 1)]


def combinations(
    baskets: DataFrame, size: int, allowed_prefixes: Sequence[DataFrame] = ()
) -> DataFrame:
    """Explode each row into one row per combination of ``size`` of its ``items``.

    ``allowed_prefixes[n]``, if provided, lists the valid prefixes of length ``n + 1``.
    """
    expanded = baskets.selectExpr("*", "0 AS _position")
    for length in range(1, size + 1):
        expanded = (
            expanded.where(f"_position + {size - length} < size(items)")
            .withColumn(
                "_position",
                F.expr(
                    f"explode(sequence(_position + 1, size(items) - {size - length}))"
                ),
            )
            .selectExpr("*", f"element_at(items, _position) AS item_{length}")
        )
        if length <= len(allowed_prefixes):
            expanded = lookup_join(
                expanded,
                allowed_prefixes[length - 1],
                item_columns(length),
                "left_semi",
            )
    return expanded.drop("_position")


def frequent_itemsets(baskets: DataFrame, min_support_count: int) -> DataFrame:
    """Return every set of ``items``, of any size, whose ``count`` is at least ``min_support_count``.

    ``baskets`` has ``items`` and a ``weight``, and is scanned once per itemset size. Uses Apriori so that
    tasks hold only counters, whereas FP-growth collects all baskets containing an item in one task.
    """
    levels, results = [], []
    while True:
        columns = item_columns(len(levels) + 1)
        support_counts = (
            combinations(baskets, len(columns), levels)
            .groupBy(*columns)
            .agg(F.expr("sum(weight) AS count"))
        )
        level = WorkTable(
            support_counts.where(f"count >= {min_support_count}"), sets="count(*)"
        )
        levels.append(level.rows.select(*columns))
        results.append(level.rows.select(F.array(*columns).alias("items"), "count"))
        # A frequent itemset of size n + 1 requires n + 1 frequent subsets of size n.
        if level.measured["sets"] <= len(columns):
            return reduce(DataFrame.unionByName, results)
