"""Find a few similar owners for each owner of a small item set, without an all-pairs similarity join.

Two sets are similar when their Jaccard similarity is at least 0.5. For a given overlap with a query
set, the smallest sets are the most similar to it. Each subset therefore indexes only the few smallest
sets that contain it, and probing all of a set's sufficiently large subsets finds every required match.
The cost is linear in the number of sets, regardless of how many are similar.

A set has far more subsets than subset prefixes, so it is shuffled once per prefix. The receiving task
enumerates the subsets, compares the sets and emits only the top few. A set indexed under any shared
subset is also indexed under the full intersection, so each pair is emitted only for that subset.

Large sets have too many subsets to enumerate. MinHash LSH bands find their near-duplicates, and any
set that still has too few matches falls back to an exact join with all sets it could have missed.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mealgrid.operators.ranking import top_per_group, with_compact_code
from mealgrid.operators.set_similarity import (
    sort_items_by_frequency,
    filter_by_jaccard,
    similar_sets,
)
from mealgrid.operators.sizing import shuffle_partitions, repartition_for_fanout
from mealgrid.operators.skew import HotKeys, detect_hot_keys, hot_key_rows, lookup_join
from mealgrid.sources.scratch import WorkTable, materialize

_HALF = Fraction(1, 2)
_MAX_ENUMERATED_SET_SIZE = 10
_IS_LARGE = f"size(items) > {_MAX_ENUMERATED_SET_SIZE}"
_BANDS = 16
_HASHES_PER_BAND = 3
# Small enough for a task to sort without spilling.
_SUBSETS_PER_TASK = 1_000_000


def find_lookalikes(owners: DataFrame, partners: int) -> DataFrame:
    """Return ``partners`` similar owners for each ``owner``, or fewer only if no more exist.

    ``items`` must be sorted and non-empty. The result has ``owner``, ``partner`` and their exact ``jaccard``.
    """
    owner_sets = materialize(owners)
    distinct_sets = (
        top_per_group(owner_sets, ["items"], ["owner"], partners + 1)
        .groupBy("items")
        .agg(
            F.expr("min(owner) AS set_id"),
            F.expr("sort_array(collect_list(owner)) AS members"),
        )
    )
    set_table = WorkTable(
        distinct_sets,
        small=f"count_if(NOT {_IS_LARGE})",
        large=f"count_if({_IS_LARGE})",
        subsets=f"coalesce(sum(IF({_IS_LARGE}, 0, shiftleft(1, size(items)))), 0)",
    )
    sets = materialize(
        _with_item_codes(
            set_table.rows.selectExpr("set_id", "size(members) AS owners", "items")
        )
    )
    duplicates = materialize(
        set_table.rows.where("size(members) > 1").selectExpr(
            "set_id AS other_id", "members"
        )
    )

    pairs = materialize(
        _match_small_sets(set_table, sets, partners).unionByName(
            _match_large_sets_by_minhash(set_table, sets, partners)
        )
    )
    self_matches = set_table.rows.selectExpr(
        "set_id", "explode(members) AS partner", "1D AS jaccard"
    )
    initial_matches = materialize(
        _top_partners_per_set(
            self_matches.unionByName(_expand_to_partners(pairs, duplicates)),
            partners + 1,
        )
    )

    needs_fallback = F.expr(f"size(offers) <= {partners}")
    fallback_sets = materialize(initial_matches.where(needs_fallback))
    fallback_matches = _expand_to_partners(
        materialize(_pairs_with_large_sets(sets, fallback_sets)), duplicates
    )
    existing_matches = fallback_sets.selectExpr("set_id", "inline(offers)").drop("rank")
    final_matches = initial_matches.where(~needs_fallback).unionByName(
        _top_partners_per_set(
            existing_matches.unionByName(fallback_matches).distinct(), partners + 1
        )
    )

    members = final_matches.selectExpr(
        "explode(filter(offers, offer -> offer.jaccard = 1).partner) AS owner", "offers"
    )
    other_owners_sql = (
        f"slice(filter(offers, offer -> offer.partner <> owner), 1, {partners})"
    )
    owner_pairs = members.selectExpr("owner", f"inline({other_owners_sql})").drop(
        "rank"
    )
    return owner_pairs.unionByName(
        _pair_remaining_owners(owner_sets, set_table.rows, partners)
    )


def _with_item_codes(sets: DataFrame) -> DataFrame:
    """Encode ``items`` as integers, which are far cheaper to shuffle and compare."""
    group_keys = sets.drop("items").columns
    exploded = sets.selectExpr(*group_keys, "explode(items) AS item")
    item_codes = with_compact_code(exploded.select("item").distinct(), ["item"], "code")
    return (
        lookup_join(exploded, item_codes, ["item"])
        .groupBy(*group_keys)
        .agg(F.expr("sort_array(collect_list(code)) AS items"))
    )


def _explode_prefixes(sets: DataFrame) -> DataFrame:
    """Emit each set once per ``(first, second)`` prefix of a subset at least half its size.

    For a single-item subset, ``first`` equals ``second``.
    """
    return (
        sets.selectExpr("*", "posexplode(items) AS (i, first)")
        .selectExpr("*", "posexplode(items) AS (j, second)")
        .where("i <= j AND 2 * IF(i = j, 1, size(items) - j + 1) >= size(items)")
        .drop("i", "j")
    )


def _enumerate_subsets(prefixes: DataFrame) -> DataFrame:
    """Expand each prefix into subsets at least half the set's size, with their hash (``part``) and ``part_size``."""
    suffix_exprs = (
        f"IF(getbit(rest, {n}) = 1, get(items, begun + {n}), NULL)"
        for n in range(_MAX_ENUMERATED_SET_SIZE - 2)
    )
    return (
        prefixes.selectExpr(
            "*", "size(items) AS size", "int(array_position(items, second)) AS begun"
        )
        .selectExpr(
            "*",
            "explode(sequence(0, IF(first = second, 0, shiftleft(1, size - begun) - 1))) AS rest",
        )
        .selectExpr("*", "IF(first = second, 1, 2) + bit_count(rest) AS part_size")
        .where("2 * part_size >= size")
        .selectExpr(
            *prefixes.columns,
            "size",
            "part_size",
            f"xxhash64(first, second, {', '.join(suffix_exprs)}) AS part",
        )
    )


def _detect_hot_keys(df: DataFrame, keys: list[str], set_count: int) -> HotKeys:
    """Detect hot keys, skipping the scan when there are too few sets, since a key occurs at most once per set."""
    return HotKeys() if set_count < hot_key_rows(df) else detect_hot_keys(df, keys)


def _repartition_non_hot_keys(
    df: DataFrame, keys: list[str], hot_keys: HotKeys, subset_count: int
) -> DataFrame:
    """Filter out hot keys and repartition the remaining rows by ``keys``."""
    num_partitions = max(shuffle_partitions(df), subset_count // _SUBSETS_PER_TASK)
    return (df.where(~hot_keys.contain(keys)) if hot_keys else df).repartition(
        num_partitions, *keys
    )


def _with_smallest_sets(
    subsets: DataFrame, keys: list[str], max_candidates: int
) -> DataFrame:
    """Add an ``other`` struct for the smallest sets containing each subset, and null for the rest.

    The struct has the set's ID, size and items (if present), plus ``ahead``, the owner count of strictly smaller sets.
    """
    subset_window = Window.partitionBy(*keys)
    smaller_sets_window = subset_window.orderBy("size").rangeBetween(
        Window.unboundedPreceding, -1
    )
    items_field = ", items AS other_items" if "items" in subsets.columns else ""
    candidate = F.expr(
        f"struct(set_id AS other_id, size AS other_size, ahead{items_field})"
    )
    return (
        subsets.withColumn(
            "rank", F.row_number().over(subset_window.orderBy("size", "set_id"))
        )
        .withColumn(
            "ahead", F.coalesce(F.sum("owners").over(smaller_sets_window), F.lit(0))
        )
        .withColumn(
            "other",
            F.when(
                F.expr(f"rank <= {max_candidates} AND ahead < {max_candidates}"),
                candidate,
            ),
        )
    )


def _pair_within_partitions(
    subsets: DataFrame, keys: list[str], max_candidates: int
) -> DataFrame:
    """Pair each set with the smallest sets sharing a subset, given that each subset's rows are already co-located."""
    subset_window = Window.partitionBy(*keys).orderBy("size", "set_id")
    candidates = F.collect_list("other").over(
        subset_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    with_candidates = _with_smallest_sets(subsets, keys, max_candidates).withColumn(
        "others", candidates
    )
    return with_candidates.selectExpr(*subsets.columns, "inline(others)")


def _generate_candidate_pairs(
    subsets: DataFrame, max_candidates: int, set_count: int, subset_count: int
) -> DataFrame:
    """Pair each set with the smallest sets sharing a ``part`` (subset or band hash), regardless of partitioning.

    Non-hot keys are shuffled once and paired within a partition. For hot keys, the smallest sets are broadcast.
    """
    hot_keys = _detect_hot_keys(subsets, ["part"], set_count)
    pairs = _pair_within_partitions(
        _repartition_non_hot_keys(subsets, ["part"], hot_keys, subset_count),
        ["part"],
        max_candidates,
    )
    if not hot_keys:
        return pairs
    hot_subsets = subsets.where(hot_keys.contain(["part"]))
    smallest_sets = top_per_group(
        hot_subsets, ["part"], ["size", "set_id"], max_candidates
    )
    candidates = (
        _with_smallest_sets(smallest_sets, ["part"], max_candidates)
        .where("other IS NOT NULL")
        .select("part", "other.*")
    )
    return pairs.unionByName(hot_subsets.join(F.broadcast(candidates), "part"))


def _top_pairs_per_set(pairs: DataFrame, partners: int) -> DataFrame:
    """Keep the top of each set's distinct pairs: one per partner still needed after matching its own ``owners``.

    A set's ID is its lowest owner, so the top owners always belong to the top sets.
    """
    top_pairs = top_per_group(
        pairs, ["set_id"], [F.desc("jaccard"), "other_id"], partners
    )
    return top_pairs.where(f"rank + owners - 1 <= {partners}").select(
        "set_id", "other_id", "jaccard"
    )


def _match_small_sets(
    set_table: WorkTable, sets: DataFrame, partners: int
) -> DataFrame:
    """Pair each small set with its most similar small sets.

    A hot prefix is enumerated across many tasks, and its subsets are then shuffled.
    """
    keys = ["first", "second"]
    set_count = set_table.measured["small"]
    subset_count = set_table.measured["subsets"]
    prefixes = _explode_prefixes(sets.where(f"NOT {_IS_LARGE}"))
    hot_keys = _detect_hot_keys(prefixes, keys, set_count)
    candidates = _pair_within_partitions(
        _enumerate_subsets(
            _repartition_non_hot_keys(prefixes, keys, hot_keys, subset_count)
        ),
        ["part", *keys],
        partners + 1,
    )
    if hot_keys:
        hot_subsets = _enumerate_subsets(
            repartition_for_fanout(prefixes.where(hot_keys.contain(keys)), "set_id")
        )
        candidates = candidates.unionByName(
            _generate_candidate_pairs(
                hot_subsets, partners + 1, set_count, subset_count
            )
        )
    # Above this size, sharing only this subset is not enough to reach the Jaccard threshold.
    similar_pairs = candidates.where(
        "other_size <= 3 * part_size - size AND other_id <> set_id"
    )
    # Owners counted in `ahead` all outrank the other set's, and already include this set's own if it is smaller.
    pruned_pairs = similar_pairs.where(
        f"ahead + IF(size < other_size, 0, owners) <= {partners}"
    )
    scored_pairs = pruned_pairs.where(
        "size(array_intersect(items, other_items)) = part_size"
    ).selectExpr(
        "set_id",
        "owners",
        "other_id",
        "part_size / (size + other_size - part_size) AS jaccard",
    )
    return _top_pairs_per_set(scored_pairs, partners)


def _match_large_sets_by_minhash(
    set_table: WorkTable, sets: DataFrame, partners: int
) -> DataFrame:
    """Pair each large set with the most similar large sets that share one of its MinHash bands."""
    hashed = set_table.rows.where(_IS_LARGE).selectExpr(
        "set_id", "transform(items, x -> xxhash64(x)) AS hashes"
    )
    minhash_exprs = (
        f"array_min(transform(hashes, x -> xxhash64(band, {row}, x)))"
        for row in range(_HASHES_PER_BAND)
    )
    # A band's smallest sets may not be similar, so count each as one owner to stop duplicates displacing candidates.
    bands = (
        repartition_for_fanout(hashed, "set_id")
        .selectExpr("*", f"explode(sequence(1, {_BANDS})) AS band")
        .selectExpr(
            "set_id",
            "1 AS owners",
            "size(hashes) AS size",
            f"xxhash64({', '.join(minhash_exprs)}) AS part",
        )
    )
    band_pairs = _generate_candidate_pairs(
        bands,
        partners + 1,
        set_table.measured["large"],
        _BANDS * set_table.measured["large"],
    )
    size_filtered = band_pairs.where("other_size <= 2 * size AND other_id <> set_id")
    candidates = materialize(size_filtered.select("set_id", "other_id").distinct())
    large_sets = sets.where(_IS_LARGE)
    with_other_items = lookup_join(
        candidates,
        large_sets.selectExpr("set_id AS other_id", "items AS other_items"),
        ["other_id"],
    )
    return _top_pairs_per_set(
        filter_by_jaccard(with_other_items.join(large_sets, "set_id"), _HALF), partners
    )


def _pairs_with_large_sets(sets: DataFrame, fallback_sets: DataFrame) -> DataFrame:
    """Return all similar pairs between ``fallback_sets`` (too few matches) and ``sets`` where either set is large."""
    size_filtered = sort_items_by_frequency(
        sets.where(f"2 * size(items) > {_MAX_ENUMERATED_SET_SIZE}")
    )
    set_table = WorkTable(
        size_filtered.join(
            fallback_sets.selectExpr("set_id", "true AS is_short"), "set_id", "left"
        ),
        least_served=f"min(IF({_IS_LARGE} AND is_short IS NULL, size(items), NULL))",
    )
    query_sets = set_table.rows.where("is_short")
    large_sets = set_table.rows.where(_IS_LARGE)

    def find_similar_pairs(
        smaller: DataFrame, larger: DataFrame, min_larger_size: int
    ) -> DataFrame:
        return similar_sets(smaller, larger, _HALF, larger_from=min_larger_size).select(
            "set_id", "other_id", "jaccard"
        )

    # Two fallback sets are compared only once, and the pair is emitted in both directions.
    matches = materialize(
        find_similar_pairs(
            set_table.rows, large_sets.where("is_short"), _MAX_ENUMERATED_SET_SIZE + 1
        )
    )
    pairs = matches.join(query_sets, "set_id", "left_semi").unionByName(
        matches.toDF("other_id", "set_id", "jaccard")
    )
    if min_matched_size := set_table.measured["least_served"]:
        pairs = pairs.unionByName(
            find_similar_pairs(
                query_sets, large_sets.where("is_short IS NULL"), min_matched_size
            )
        )
    return pairs


def _expand_to_partners(pairs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Explode each ``other_id`` into its members as ``partner``. For sets not in ``duplicates``, use the ID itself."""
    with_members = lookup_join(pairs, duplicates, ["other_id"], "left")
    return with_members.selectExpr(
        "set_id", "explode(coalesce(members, array(other_id))) AS partner", "jaccard"
    )


def _top_partners_per_set(candidates: DataFrame, count: int) -> DataFrame:
    """Collect each set's ``count`` most similar owners into ``offers``, with its own members ranked first."""
    top_partners = top_per_group(
        candidates, ["set_id"], [F.desc("jaccard"), "partner"], count
    )
    return top_partners.groupBy("set_id").agg(
        F.expr("sort_array(collect_list(struct(rank, partner, jaccard))) AS offers")
    )


def _pair_remaining_owners(
    owners: DataFrame, sets: DataFrame, partners: int
) -> DataFrame:
    """Pair owners truncated from their set's ``members`` list with the first ``partners`` members of that set."""
    capped_sets = materialize(
        sets.where(f"size(members) > {partners}").select("items", "members")
    )
    remaining_owners = lookup_join(owners, capped_sets, ["items"]).where(
        "owner > array_max(members)"
    )
    return remaining_owners.selectExpr(
        "owner", f"explode(slice(members, 1, {partners})) AS partner", "1D AS jaccard"
    )
