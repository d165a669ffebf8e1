"""Hot key detection and join strategies for skewed data."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealgrid.operators.sizing import is_small, shuffle_partitions
from mealgrid.sources.scratch import WorkTable

HOT_KEY_ROWS_SETTING = "spark.mealgrid.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 50_000
_EXPECTED_SAMPLE_HITS = 100
_HOT_KEYS_PER_TASK = 4


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the keys that have too many rows for one task. Falsy when empty."""

    hashes: tuple[int, ...] = ()

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def contain(self, keys: Sequence[str]) -> Column:
        """Return a non-null boolean column indicating whether the row's key is hot."""
        return F.expr(
            f"xxhash64({', '.join(keys)}) IN ({', '.join(f'{key_hash}L' for key_hash in self.hashes)})"
        )


def hot_key_rows(df: DataFrame) -> int:
    """Return the session's row count threshold for hot keys."""
    return int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS))
    )


def max_cross_join_rows(df: DataFrame) -> int:
    """Return the maximum number of rows per side to cross join in one task."""
    return 2 * math.isqrt(hot_key_rows(df))


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Estimate which keys are hot from a small sample of the key columns.

    The estimate only selects an execution path for each key. Both paths process every row, so a
    misclassified key affects performance but not correctness.
    """
    fraction = min(1.0, _EXPECTED_SAMPLE_HITS / hot_key_rows(df))
    sampled = df.select(*keys).sample(fraction, seed=0)
    return detect_weighted_hot_keys(sampled, keys, f"{1 / fraction}D")


def detect_weighted_hot_keys(
    df: DataFrame, keys: Sequence[str], weight: str
) -> HotKeys:
    """Detect hot keys in a table where each row represents ``weight`` rows.

    The result is capped at the largest four keys per shuffle partition, since any remaining key has
    at most a quarter of an average task's rows.
    """
    key_sizes = df.groupBy(F.xxhash64(*keys).alias("hash")).agg(
        F.expr(f"sum({weight}) AS size")
    )
    hot_key_sizes = key_sizes.where(f"size >= {hot_key_rows(df)}").orderBy(
        F.desc("size")
    )
    return HotKeys(
        tuple(
            row["hash"]
            for row in hot_key_sizes.take(_HOT_KEYS_PER_TASK * shuffle_partitions(df))
        )
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: HotKeys,
) -> DataFrame:
    """Run a shuffle join that salts the fact rows of hot keys and replicates their lookup rows for every salt.

    The salt is derived from the input partition ID. Unlike a random salt it is stable across task
    retries, and unlike a row hash it also distributes exact duplicates.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied lookup rows")
    if not hot_keys:
        return facts.join(lookup, list(keys), how)
    if facts.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise TypeError(f"the keys {list(keys)} must have the same types on both sides")
    num_salts = shuffle_partitions(facts)
    is_hot = hot_keys.contain(keys)
    fact_salt = F.when(is_hot, F.expr(f"spark_partition_id() % {num_salts}")).otherwise(
        0
    )
    lookup_salt = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    joined = facts.withColumn("_salt", fact_salt).join(
        lookup.withColumn("_salt", lookup_salt), [*keys, "_salt"], how
    )
    return joined.drop("_salt")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    bounded_by: DataFrame | None = None,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a lookup table with few rows per key, broadcasting it if small and salting otherwise.

    ``bounded_by`` is a table at least as large as the lookup, used in its place for size estimation.
    ``skewed_like`` is a cheaper table to scan with the same hot keys as the facts, used for hot key detection.
    """
    if is_small(lookup if bounded_by is None else bounded_by):
        return facts.join(lookup.hint("broadcast"), list(keys), how)
    return salted_join(
        facts,
        lookup,
        keys,
        how,
        detect_hot_keys(facts if skewed_like is None else skewed_like, keys),
    )


def tiled_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a many-to-many inner join, splitting the cross product of each large key into tiles.

    A key's output is the product of its row counts on both sides, so it is split well below the hot key
    threshold. Each side is hashed into buckets, and each row is replicated once per bucket of the other side.
    """
    rows_per_bucket = max_cross_join_rows(left)
    tagged_keys = left.selectExpr(key, "true AS is_left").union(
        right.selectExpr(key, "false")
    )
    bucket_counts = tagged_keys.groupBy(key).agg(
        F.expr(f"greatest(ceil(count_if(is_left) / {rows_per_bucket}), 1) AS _rows"),
        F.expr(
            f"greatest(ceil(count_if(NOT is_left) / {rows_per_bucket}), 1) AS _columns"
        ),
    )
    tiled_keys = WorkTable(
        bucket_counts.where("_rows > 1 OR _columns > 1"), keys="count(*)"
    )

    def assign_tiles(df: DataFrame, bucket_col: str, replica_col: str) -> DataFrame:
        return lookup_join(df, tiled_keys.rows, [key], "left").selectExpr(
            *df.columns,
            f"pmod(xxhash64({', '.join(df.columns)}), coalesce({bucket_col}s, 1)) AS {bucket_col}",
            f"explode(sequence(0L, coalesce({replica_col}s, 1) - 1)) AS {replica_col}",
        )

    join_keys = [key]
    if tiled_keys.measured["keys"]:
        left = assign_tiles(left, "_row", "_column")
        right = assign_tiles(right, "_column", "_row")
        join_keys = [key, "_row", "_column"]
    num_partitions = shuffle_partitions(left)
    left = left.repartition(num_partitions, *join_keys)
    right = right.repartition(num_partitions, *join_keys)
    return left.join(right.hint("merge"), join_keys).drop("_row", "_column")
