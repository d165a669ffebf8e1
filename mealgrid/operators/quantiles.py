"""Exact medians of groups too large for one task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealgrid.operators.sequences import with_total_before
from mealgrid.operators.skew import detect_hot_keys, salted_join


def exact_median(
    value_counts: DataFrame, key: str, value_col: str, count_col: str
) -> DataFrame:
    """Compute the ``median`` per key from distinct values and counts, averaging the middle two for an even total.

    Spark's built-in ``median`` holds all of a key's values in memory, so this uses a cumulative
    count instead. ``value_counts`` is read several times and should be materialized.
    """
    value_counts = value_counts.dropna(subset=[value_col])
    hot_keys = detect_hot_keys(value_counts, [key])
    totals = value_counts.groupBy(key).agg(F.expr(f"sum({count_col}) AS _total"))
    cumulative_counts = with_total_before(
        value_counts, [key], [value_col], F.col(count_col), "_before", hot_keys
    )
    middle_values = salted_join(
        cumulative_counts, totals, [key], "inner", hot_keys
    ).where(f"2 * _before <= _total AND 2 * (_before + {count_col}) >= _total")
    return middle_values.groupBy(key).agg(F.expr(f"double(avg({value_col})) AS median"))
