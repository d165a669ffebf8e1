"""Size-based broadcast and partitioning heuristics. They affect performance only, never results."""

from pyspark.sql import DataFrame


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: file sizes for a scan, or the worst case after a join."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(df: DataFrame, size_factor: int = 1) -> bool:
    """Whether that many copies of a DataFrame stay within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) * size_factor <= threshold


def broadcast_if_small(
    df: DataFrame, bounded_by: DataFrame, size_factor: int = 1
) -> DataFrame:
    """Add a broadcast hint to ``df`` if its size bound is within the broadcast threshold.

    The caller guarantees that ``df`` has at most ``size_factor`` rows per row of ``bounded_by``, which
    the optimizer cannot infer after a join. Above the threshold, the join falls back to a shuffle.
    """
    return df.hint("broadcast") if is_small(bounded_by, size_factor) else df


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition, by ``keys`` if given, before a fan-out step. Small inputs get at most one partition per core.

    Adaptive query execution sizes partitions by input bytes and would otherwise run the step in a single task.
    """
    num_partitions = shuffle_partitions(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        num_cores if num_cores < num_partitions and is_small(df) else num_partitions,
        *keys
    )
