"""Skew-tolerant window aggregations over the preceding rows of each key.

A plain window sorts all rows of a key in one task, so it is used only for non-hot keys. Hot keys
are range-partitioned and aggregated per range, and each range is then merged with a carry-over
value that aggregates all preceding ranges.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mealgrid.operators.ranking import Ordering
from mealgrid.operators.sizing import shuffle_partitions
from mealgrid.operators.skew import HotKeys
from mealgrid.sources.scratch import materialize


class _Fold(NamedTuple):
    aggregate: Callable[[str], Column]
    merge_sql: str

    def merge(self, earlier: str, later: str) -> Column:
        return F.expr(self.merge_sql.format(earlier=earlier, later=later))


_LAST_NON_NULL = _Fold(
    lambda value_col: F.last(value_col, ignorenulls=True),
    "coalesce({later}, {earlier})",
)
_SUM = _Fold(F.sum, "coalesce({earlier}, 0) + coalesce({later}, 0)")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Ordering,
    value: Column,
    output_col: str,
    hot_keys: HotKeys,
) -> DataFrame:
    """Add the last non-null ``value`` among the key's preceding rows. Order descending to look ahead."""
    return _fold_preceding_rows(
        df.withColumn("_value", value),
        keys,
        order_by,
        output_col,
        hot_keys,
        _LAST_NON_NULL,
    )


def with_total_before(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Ordering,
    value: Column,
    output_col: str,
    hot_keys: HotKeys,
) -> DataFrame:
    """Add a running total of ``value`` per key, excluding the current row. The first row gets 0."""
    totals = _fold_preceding_rows(
        df.withColumn("_value", value), keys, order_by, output_col, hot_keys, _SUM
    )
    return totals.withColumn(output_col, F.expr(f"coalesce({output_col}, 0)"))


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Ordering,
    output_col: str,
    hot_keys: HotKeys,
) -> DataFrame:
    """Add a 0-based row index within each key."""
    return with_total_before(df, keys, order_by, F.lit(1), output_col, hot_keys)


def _fold_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Ordering,
    output_col: str,
    hot_keys: HotKeys,
    fold: _Fold,
) -> DataFrame:
    def agg_preceding(value_col: str, window) -> Column:
        return fold.aggregate(value_col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    per_key_agg = agg_preceding("_value", Window.partitionBy(*keys).orderBy(*order_by))
    if not hot_keys:
        return df.withColumn(output_col, per_key_agg).drop("_value")

    is_hot = hot_keys.contain(keys)
    range_window = Window.partitionBy("_key", "_range").orderBy(*order_by)
    ranges = materialize(
        df.where(is_hot)
        # Break ties by source partition so that even exact duplicates are split across ranges.
        .withColumn("_source", F.spark_partition_id())
        .repartitionByRange(shuffle_partitions(df), *keys, *order_by, "_source")
        .withColumns({"_key": F.struct(*keys), "_range": F.spark_partition_id()})
        .withColumns(
            {
                output_col: agg_preceding("_value", range_window),
                "_followed": F.lead(F.lit(True)).over(range_window),
            }
        )
    )
    # At most one row per range plus one per hot key, so this is always small enough to broadcast.
    carry_over = (
        ranges.where("_followed IS NULL")
        .withColumn("_whole_range", fold.merge(output_col, "_value"))
        .withColumn(
            "_carried",
            agg_preceding("_whole_range", Window.partitionBy("_key").orderBy("_range")),
        )
        .select("_key", "_range", "_carried")
    )
    hot_df = ranges.join(F.broadcast(carry_over), ["_key", "_range"]).withColumn(
        output_col, fold.merge("_carried", output_col)
    )
    non_hot_df = df.where(~is_hot).withColumn(output_col, per_key_agg).drop("_value")
    return non_hot_df.unionByName(hot_df.select(*non_hot_df.columns))
