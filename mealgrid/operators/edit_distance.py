"""An exact join on Levenshtein distance, based on Pass-Join (Li, Deng, Wang and Feng, 2011)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealgrid.operators.sizing import broadcast_if_small, repartition_for_fanout


def _probes(max_edits: int) -> str:
    """Build SQL structs for each (length difference, segment, shift) at which the first unedited segment can match."""
    return ", ".join(
        f"struct({length_diff} AS _longer, {segment} AS _piece, {shift} AS _shift)"
        for length_diff in range(-max_edits, max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    )


def edit_distance_join(
    queries: DataFrame,
    references: DataFrame,
    query_col: str,
    reference_col: str,
    blocking_key: str,
    max_edits: int,
) -> DataFrame:
    """Join rows with the same ``blocking_key`` whose ``query_col`` and ``reference_col`` are within ``max_edits``.

    A reference string split into ``max_edits + 1`` segments keeps at least one segment unedited. Queries
    are therefore compared only with references that share a segment, using a number of lookups that is
    independent of string length. A pair appears once per shared segment, with its ``edit_distance``.
    """
    num_segments = max_edits + 1

    def hash_segment(column: str, length: str, shift: str) -> Column:
        start, end = (
            f"int({segment} * {length} div {num_segments})"
            for segment in ("_piece", "(_piece + 1)")
        )
        return F.expr(
            f"xxhash64({length}, _piece, substr({column}, {start} + {shift} + 1, {end} - {start}))"
        )

    index = (
        references.selectExpr("*", f"explode(sequence(0, {max_edits})) AS _piece")
        .withColumn(
            "_key", hash_segment(reference_col, f"length({reference_col})", "0")
        )
        .drop("_piece")
    )
    probes = (
        repartition_for_fanout(queries, query_col)
        .selectExpr("*", f"inline(array({_probes(max_edits)}))")
        .select(
            *queries.columns,
            hash_segment(query_col, f"(length({query_col}) - _longer)", "_shift").alias(
                "_key"
            ),
        )
    )
    return (
        probes.join(
            broadcast_if_small(index, references, num_segments), [blocking_key, "_key"]
        )
        .withColumn("edit_distance", F.levenshtein(query_col, reference_col, max_edits))
        .where("edit_distance >= 0")
        .drop("_key")
    )
