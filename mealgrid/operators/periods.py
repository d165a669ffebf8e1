"""An as-of join to possibly overlapping periods that avoids a per-key cross join of timestamps and periods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealgrid.operators.sequences import with_total_before
from mealgrid.operators.skew import detect_hot_keys, lookup_join
from mealgrid.sources.scratch import materialize


def with_min_active_value(
    events: DataFrame, periods: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Add to distinct ``events`` the minimum ``value`` among the key's periods active at ``time_col``, or null if none.

    ``periods`` has the key, a ``value`` that is unique within the key, ``valid_from`` (inclusive) and
    ``valid_to`` (exclusive); null means unbounded. Period boundaries split each key's timeline into
    numbered steps. As in a segment tree, a period is covered by a few aligned segments of 1, 2, 4, ... steps.
    Each segment stores its minimum value, and an event looks up the one segment containing it at each level.
    """
    boundaries = periods.selectExpr(
        key,
        "value",
        f"stack(2, valid_from, false, valid_to, true) AS ({time_col}, is_end)",
    )
    timeline = materialize(boundaries.unionByName(events, allowMissingColumns=True))
    # Unbounded starts sort first and unbounded ends last. Boundaries sort before events at the same time.
    order_by = [
        F.expr(f"is_end IS TRUE AND {time_col} IS NULL"),
        time_col,
        F.isnull("is_end"),
    ]
    is_boundary = F.expr("int(is_end IS NOT NULL)")
    indexed_timeline = materialize(
        with_total_before(
            timeline,
            [key],
            order_by,
            is_boundary,
            "step",
            detect_hot_keys(timeline, [key]),
        )
    )

    segments = (
        indexed_timeline.where("is_end IS NOT NULL")
        .groupBy(key, "value")
        .agg(F.expr("min(step) AS before"), F.expr("max(step) AS last"))
        .selectExpr("*", "explode(sequence(0, int(log2(last - before + 1)))) AS level")
        .selectExpr(
            "*",
            "shiftright(before, level) + 1 AS leftmost",
            "shiftright(last + 1, level) - 1 AS rightmost",
        )
        .where("leftmost <= rightmost")
        .selectExpr(key, "level", "explode(array(leftmost, rightmost)) AS run", "value")
        .groupBy(key, "level", "run")
        .agg(F.expr("min(value) AS value"))
    )
    lookups = (
        indexed_timeline.where("is_end IS NULL")
        .selectExpr(
            *events.columns,
            "step",
            "explode(sequence(0, int(log2(step + 1)))) AS level",
        )
        .withColumn("run", F.expr("shiftright(step, level)"))
    )
    joined = lookup_join(lookups, materialize(segments), [key, "level", "run"], "left")
    return joined.groupBy(*events.columns).agg(F.expr("min(value) AS value"))
