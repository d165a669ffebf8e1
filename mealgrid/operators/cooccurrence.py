"""Exact top-k item co-occurrence, even when many baskets contain a large share of all items.

Regular baskets are expanded into pairs. Large baskets (the ``giant`` column) are not: their contribution
to a pair's count comes from a membership test. Pairs that co-occur only in large baskets are found by a
search with upper-bound pruning. With large baskets sorted by size, two items that first co-occur in one
share at most as many as either has ``remaining`` from there on. Each item is therefore compared only with
items that could still enter its top k, in batches that grow each round, and only a small part of its
largest basket is ever scanned.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealgrid.operators.ranking import (
    top_per_group,
    with_order_code,
    with_overall_position,
)
from mealgrid.operators.sequences import with_position
from mealgrid.operators.skew import (
    detect_hot_keys,
    lookup_join,
    max_cross_join_rows,
    tiled_join,
)
from mealgrid.sources.scratch import WorkTable, materialize

# Factor by which the number of items scanned per large basket grows each round.
_GROWTH_FACTOR = 4
# Number of 64-bit words in an item's large-basket sketch, which is carried on its rows to prune most pairs early.
_SKETCH_WORDS = 4


def top_cooccurring_items(basket_items: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` most frequently co-occurring items for each ``item`` in the ``(basket, item)`` rows.

    The result has ``item``, ``rank``, ``other`` and ``baskets``. Ties are broken by ``other``, ascending.
    """
    basket_items = materialize(basket_items.distinct())
    item_codes = with_order_code(
        basket_items.select("item").distinct(), ["item"], "code"
    )
    encoded = lookup_join(basket_items, item_codes, ["item"]).select("basket", "code")
    large_baskets = WorkTable(
        basket_items.groupBy("basket")
        .count()
        .where(f"count > {max_cross_join_rows(basket_items)}"),
        rows="count(*)",
    )
    if large_baskets.measured["rows"]:
        regular_pairs = _count_pairs(
            lookup_join(encoded, large_baskets.rows, ["basket"], "left_anti")
        )
        top_pairs = _top_pairs_with_large_baskets(
            materialize(regular_pairs),
            _large_basket_members(encoded, large_baskets.rows),
            count,
        )
    else:
        top_pairs = _top_pairs_per_item(_count_pairs(encoded), count)

    # Both sides are shuffled only for the second join, so adaptive execution can split a skewed other_code.
    decoded = top_pairs.join(item_codes, "code").join(
        item_codes.selectExpr("code AS other_code", "item AS other"), "other_code"
    )
    return decoded.select("item", "rank", "other", "baskets")


def _count_pairs(basket_items: DataFrame) -> DataFrame:
    """Count the ``baskets`` containing each ``(code, other_code)`` pair, emitting both directions."""
    return (
        tiled_join(basket_items, basket_items.toDF("basket", "other_code"), "basket")
        .where("code < other_code")
        .groupBy("code", "other_code")
        .count()
        .selectExpr(
            "stack(2, code, other_code, other_code, code) AS (code, other_code)",
            "count AS baskets",
        )
    )


def _top_pairs_per_item(pairs: DataFrame, count: int) -> DataFrame:
    return top_per_group(pairs, ["code"], [F.desc("baskets"), "other_code"], count)


def _large_basket_members(
    basket_items: DataFrame, large_baskets: DataFrame
) -> DataFrame:
    """Return each large basket's item ``code`` values with their ``remaining`` basket count and search ``round``.

    ``giant`` numbers the large baskets by ascending size. Items with the same ``remaining`` count
    are assigned to rounds in code order, matching the tie-break order.
    """
    indexed_baskets = with_overall_position(large_baskets, ["count", "basket"], "giant")
    members = materialize(
        lookup_join(basket_items, indexed_baskets, ["basket"]).select("giant", "code")
    )
    with_remaining = with_position(
        members,
        ["code"],
        [F.desc("giant")],
        "larger",
        detect_hot_keys(members, ["code"]),
    )
    with_remaining = materialize(
        with_remaining.selectExpr("giant", "code", "larger + 1 AS remaining")
    )
    group_keys = ["giant", "remaining"]
    ranked = with_position(
        with_remaining,
        group_keys,
        ["code"],
        "place",
        detect_hot_keys(with_remaining, group_keys),
    )
    return materialize(
        ranked.selectExpr(
            *with_remaining.columns, f"ceil(log({_GROWTH_FACTOR}, place + 1)) AS round"
        )
    )


def _shared_giants(pairs: DataFrame, masks: DataFrame) -> DataFrame:
    """Count the large ``baskets`` shared by each of the distinct ``pairs``, omitting pairs with no common mask word."""
    with_mask = lookup_join(pairs.select("code", "other_code"), masks, ["code"])
    with_both_masks = lookup_join(
        with_mask,
        masks.toDF("other_code", "word", "other_mask"),
        ["other_code", "word"],
    )
    return with_both_masks.groupBy("code", "other_code").agg(
        F.expr("sum(bit_count(mask & other_mask)) AS baskets")
    )


def _build_sketches(masks: DataFrame) -> DataFrame:
    """Build each item's ``sketch``: its masks ORed into ``bits``, and the number of baskets ``hidden`` by collisions."""
    word_exprs = [
        f"bit_or(IF(word % {_SKETCH_WORDS} = {word}, mask, 0))"
        for word in range(_SKETCH_WORDS)
    ]
    collisions_sql = " - ".join(
        ["sum(bit_count(mask))", *(f"bit_count({word})" for word in word_exprs)]
    )
    return masks.groupBy("code").agg(
        F.expr(
            f"struct(array({', '.join(word_exprs)}) AS bits, {collisions_sql} AS hidden) sketch"
        )
    )


def _could_enter_top_k_sql(*upper_bounds: str) -> str:
    """Build a SQL predicate for whether ``other_code`` could enter an item's top k, given bounds on the pair's count."""
    tightest_bound = (
        f"least({', '.join(('remaining', 'peers.remaining', *upper_bounds))})"
    )
    return f"(baskets IS NULL OR ({tightest_bound}, last_code) > (baskets, other_code))"


def _find_candidate_groups(
    members: DataFrame, batch: DataFrame, top_k_thresholds: DataFrame
) -> DataFrame:
    """Join each member to the ``peers`` groups in its large basket whose lowest code could enter its top k."""
    groups = (
        batch.groupBy("peers")
        .agg(F.expr("min(other_code) AS other_code"))
        .selectExpr("peers.giant", "*")
    )
    with_threshold = lookup_join(members, top_k_thresholds, ["code"], "left")
    return (
        lookup_join(with_threshold, materialize(groups), ["giant"])
        .where(_could_enter_top_k_sql())
        .drop("other_code")
    )


def _find_candidate_pairs(candidate_groups: DataFrame, batch: DataFrame) -> DataFrame:
    """Expand candidate groups into distinct item pairs, pruned by the sketch upper bound."""
    shared_bits = (
        f"bit_count(sketch.bits[{word}] & other.bits[{word}])"
        for word in range(_SKETCH_WORDS)
    )
    sketch_bound = " + ".join([*shared_bits, "least(sketch.hidden, other.hidden)"])
    candidates = tiled_join(candidate_groups, batch, "peers").where(
        f"code <> other_code AND {_could_enter_top_k_sql(sketch_bound)}"
    )
    return candidates.select("code", "other_code").distinct()


def _top_pairs_with_large_baskets(
    regular_pairs: DataFrame, members: DataFrame, count: int
) -> DataFrame:
    """Return each item's top pairs across all baskets, starting from the pairs in regular baskets."""
    by_word = members.groupBy("code", F.expr("giant div 64 AS word"))
    masks = materialize(
        by_word.agg(F.expr("bit_or(shiftleft(1L, int(giant % 64))) AS mask"))
    )
    by_pair = regular_pairs.union(_shared_giants(regular_pairs, masks)).groupBy(
        "code", "other_code"
    )
    top_pairs = materialize(
        _top_pairs_per_item(by_pair.agg(F.expr("sum(baskets) AS baskets")), count)
    )
    with_sketches = WorkTable(
        lookup_join(members, _build_sketches(masks), ["code"], bounded_by=masks),
        rounds="max(round) + 1",
    )
    for round_number in range(with_sketches.measured["rounds"]):
        top_k_thresholds = top_pairs.where(f"rank = {count}").selectExpr(
            "code", "baskets", "other_code AS last_code"
        )
        batch = with_sketches.rows.where(f"round = {round_number}")
        batch = batch.selectExpr(
            "struct(giant, remaining) AS peers", "code AS other_code", "sketch AS other"
        )
        candidate_groups = WorkTable(
            _find_candidate_groups(with_sketches.rows, batch, top_k_thresholds),
            rows="count(*)",
        )
        # Items in later rounds have higher codes, so they cannot qualify if none in this round does.
        if not candidate_groups.measured["rows"]:
            break
        candidate_pairs = materialize(
            _find_candidate_pairs(candidate_groups.rows, batch)
        )
        # A pair that also shares regular baskets is undercounted here, but was already ranked with its full count.
        merged = (
            top_pairs.drop("rank")
            .union(_shared_giants(candidate_pairs, masks))
            .groupBy("code", "other_code")
        )
        top_pairs = materialize(
            _top_pairs_per_item(merged.agg(F.expr("max(baskets) AS baskets")), count)
        )
    return top_pairs
