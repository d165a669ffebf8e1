"""Exact Jaccard self-joins on arrays of distinct items."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealgrid.operators.skew import lookup_join, tiled_join
from mealgrid.sources.scratch import materialize

# Items per signature for a set of a given size. Wider signatures produce fewer false positives,
# but a large set would need too many of them.
_MAX_SIGNATURE_WIDTH = 3
_SIGNATURE_WIDTH_SQL = f"CASE WHEN {{size}} <= 30 THEN {_MAX_SIGNATURE_WIDTH} WHEN {{size}} <= 120 THEN 2 ELSE 1 END"


def filter_by_jaccard(pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep pairs whose ``items`` and ``other_items`` meet the Jaccard threshold; add ``shared`` and ``jaccard``."""
    union_size = "(size(items) + size(other_items) - shared)"
    return (
        pairs.selectExpr("*", "size(array_intersect(items, other_items)) AS shared")
        .where(
            f"shared * {threshold.denominator} >= {union_size} * {threshold.numerator}"
        )
        .selectExpr("*", f"shared / {union_size} AS jaccard")
        .drop("items", "other_items")
    )


def sort_items_by_frequency(sets: DataFrame) -> DataFrame:
    """Sort the ``items`` of each ``set_id`` by ascending frequency across all sets."""
    set_items = sets.selectExpr("set_id", "explode(items) AS item")
    with_counts = lookup_join(
        set_items, set_items.groupBy("item").count(), ["item"], bounded_by=sets
    )
    return with_counts.groupBy("set_id").agg(
        F.expr("sort_array(collect_list(struct(count, item))).item AS items")
    )


def _min_overlap_sql(ratio: Fraction, size: str) -> str:
    return f"int(({size} * {ratio.numerator} + {ratio.denominator - 1}) div {ratio.denominator})"


def _prefix_signatures(sets: DataFrame, widths: str, min_overlap: str) -> DataFrame:
    """Hash every item combination that could be the first ``width`` items a set shares with a match."""
    signatures = sets.selectExpr(
        "set_id",
        "items",
        f"explode({widths}) AS width",
        "0 AS position",
        "0L AS signature",
    )
    max_unshared = f"size(items) - greatest({min_overlap}, width)"
    for step in range(1, _MAX_SIGNATURE_WIDTH + 1):
        positions = f"IF({step} <= width, sequence(position + 1, {max_unshared} + {step}), array(position))"
        signatures = signatures.withColumn("position", F.expr(f"explode({positions})"))
        signatures = signatures.withColumn(
            "signature", F.expr("xxhash64(signature, element_at(items, position))")
        )
    return signatures.select("set_id", "items", "signature")


def similar_sets(
    smaller: DataFrame, larger: DataFrame, threshold: Fraction, *, larger_from: int = 0
) -> DataFrame:
    """Pair each ``set_id`` in ``smaller`` with every similar ``other_id`` in ``larger`` of at least its size.

    Both inputs must come from the same :func:`sort_items_by_frequency` call. Candidates are found by
    prefix filtering: similar sets overlap enough that their rarest shared items fall in both prefixes,
    so the join key is a hash of a few prefix items. Very frequent items sort last and add no work.

    ``larger_from`` is a lower bound on the set sizes in ``larger``. A set below that size must share
    more of its items to match, so it needs fewer signatures.
    """

    def width_sql(size: str) -> str:
        return f"least({_SIGNATURE_WIDTH_SQL.format(size=size)}, {_min_overlap_sql(threshold, size)})"

    size = "size(items)"
    min_match_size = _min_overlap_sql(threshold, size)
    probe_widths = f"array_distinct(transform(sequence({min_match_size}, {size}), n -> {width_sql('n')}))"
    min_overlap = _min_overlap_sql(
        threshold / (1 + threshold), f"({size} + greatest({size}, {larger_from}))"
    )
    index = _prefix_signatures(smaller, f"array({width_sql(size)})", min_overlap)
    probes = _prefix_signatures(larger, probe_widths, min_match_size).toDF(
        "other_id", "other_items", "signature"
    )
    candidates = tiled_join(index, probes, "signature").where(
        f"""size(items) >= {_min_overlap_sql(threshold, "size(other_items)")}
            AND (size(items) < size(other_items) OR (size(items) = size(other_items) AND set_id < other_id))"""
    )
    return filter_by_jaccard(candidates, threshold).drop("signature").distinct()


def similar_pairs(owners: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs ``owner_a < owner_b`` whose sorted, non-empty ``items`` meet a Jaccard threshold.

    Identical sets are deduplicated before comparison and expanded back to their owners in the result.
    """
    owners = materialize(owners)
    sets = materialize(
        owners.groupBy("items").agg(
            F.expr("min(owner) AS set_id"), F.expr("count(*) AS owners")
        )
    )
    sorted_sets = materialize(sort_items_by_frequency(sets))
    exact_matches = sets.where("owners > 1").selectExpr(
        "set_id", "set_id AS other_id", "size(items) AS shared", "1D AS jaccard"
    )
    matches = materialize(
        similar_sets(sorted_sets, sorted_sets, threshold).unionByName(exact_matches)
    )

    set_owners = lookup_join(owners, sets, ["items"]).select("set_id", "owner")
    owner_matches = lookup_join(set_owners, matches, ["set_id"])
    return (
        tiled_join(
            owner_matches, set_owners.toDF("other_id", "other_owner"), "other_id"
        )
        .where("set_id <> other_id OR owner < other_owner")
        .selectExpr(
            "least(owner, other_owner) AS owner_a",
            "greatest(owner, other_owner) AS owner_b",
            "shared",
            "jaccard",
        )
    )
