import random
import re
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from mealgrid.llm import jaccard_join as join_module
from mealgrid.llm import voronoi
from mealgrid.llm.jaccard_join import drop_near_duplicates, jaccard_join
from mealgrid.llm.queries import near_duplicate_groups
from mealgrid.llm.shingles import shingle_sets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    apply_random_edits,
    make_dataframe,
    random_words,
    with_conflicting_columns,
)
from tests.support import LARGE_SCALE_CONFIG, assert_same_rows, sample_dir, settings


def shingles(text, width):
    words = re.findall(rb"\S+", (text or "").encode().lower())
    return (
        {
            tuple(words[pos : pos + width])
            for pos in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def similar_pairs(sets, threshold):
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if not a.isdisjoint(b) and len(a & b) >= threshold * len(a | b)
    ]


def brute_force(texts, width=5, threshold=Fraction(3, 4)):
    sets = [shingles(text, width) for text in texts]
    components, degrees = list(range(len(sets))), [0] * len(sets)
    for first, second in similar_pairs(sets, threshold):
        degrees[first] += 1
        degrees[second] += 1
        low, high = sorted((components[first], components[second]))
        if low != high:
            components = [
                low if component == high else component for component in components
            ]
    return list(zip(range(len(sets)), map(len, sets), components, degrees))


def make_near_duplicate_texts(rng, num_groups, group_size, num_shared_words):
    """Generate groups of near-duplicate texts that all share a common suffix."""
    suffix = random_words(rng, num_shared_words)
    bases = [random_words(rng, 40) + suffix for _ in range(num_groups)]
    return [
        apply_random_edits(rng, base, rng.randrange(4))
        for base in bases
        for _ in range(group_size)
    ]


def test_sample_matches_crosscheck_sql(spark):
    assert_matches_sql(spark, near_duplicate_groups, sample_dir("sf0.01"))


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(3, 4), Fraction(9, 10)])
def test_pivot_partitioning_finds_each_pair_once_with_fewer_comparisons(
    monkeypatch, threshold
):
    rng = random.Random(3)
    # Overlapping excerpts form a chain, so similar pairs span every region boundary.
    source_words = random_words(rng, 700)
    texts = [
        *(" ".join(source_words[pos : pos + 60]) for pos in range(600)),
        *make_near_duplicate_texts(rng, 10, 30, 10),
    ]
    sets = shingle_sets(pa.array(texts), 5)
    tags = pa.array([[]] * len(texts), pa.list_(pa.int64()))
    members = voronoi.Members.of(
        pa.table({"size": sets.lengths, "items": sets.to_lists(), "tags": tags})
    )
    comparison_counts = []
    original_overlaps = voronoi.overlaps

    def overlaps_spy(left, right):
        comparison_counts.append(
            len(left) * len(right) * (len(left.values) > 5 * len(left))
        )
        return original_overlaps(left, right)

    monkeypatch.setattr(voronoi, "overlaps", overlaps_spy)
    actual_pairs = [
        pair
        for first, second in voronoi.links(members, threshold)
        for pair in zip(first, second)
    ]
    assert sorted(actual_pairs) == similar_pairs(
        [shingles(text, 5) for text in texts], threshold
    )
    assert sum(comparison_counts) < len(texts) ** 2 / 4


def test_oversized_regions_match_brute_force(spark):
    rng = random.Random(4)
    source_words = random_words(rng, 260)
    cluster_base = random_words(rng, 70)
    excerpts = [" ".join(source_words[pos : pos + 40]) for pos in range(220)]
    # A tiny vocabulary gives heavily overlapping sets, so the same pair appears in several neighbourhoods.
    small_vocab_texts = [" ".join(random_words(rng, 12, "v", 3)) for _ in range(120)]
    texts = [
        " ".join(source_words),
        *excerpts,
        *small_vocab_texts,
        *(apply_random_edits(rng, cluster_base, rng.randrange(7)) for _ in range(150)),
    ]
    with settings(spark, LARGE_SCALE_CONFIG):
        result = jaccard_join(
            make_dataframe(spark, enumerate(texts)),
            shingle_words=2,
            task_shingles=30 * 256,
        )
        assert_same_rows(result, brute_force(texts, width=2))


def test_links_large_dense_cluster_without_pairwise_comparison(spark, monkeypatch):
    rng, size = random.Random(6), 30_000
    base = random_words(rng, 120)
    texts = [
        " ".join([*base[: n % 120], f"own{n}", *base[n % 120 + 1 :]])
        for n in range(size)
    ]
    # The outlier lacks a fifth of the shingles, so it meets the threshold for only some of the near-duplicates.
    outlier = " ".join(base[:97])
    matches_outlier = [
        bool(similar_pairs([shingles(text, 5), shingles(outlier, 5)], 0.75))
        for text in texts[:120]
    ]
    assert any(matches_outlier) and not all(matches_outlier)

    split_results = []
    original_split = join_module._split_to_size
    monkeypatch.setattr(
        join_module,
        "_split_to_size",
        lambda *args: split_results.append(original_split(*args)) or split_results[0],
    )
    result = jaccard_join(make_dataframe(spark, enumerate([*texts, outlier]))).drop(
        "n_shingles"
    )
    cluster_rows = [(n, 0, size - 1 + matches_outlier[n % 120]) for n in range(size)]
    assert_same_rows(
        result, [*cluster_rows, (size, 0, sum(matches_outlier) * size // 120)]
    )
    assert split_results[0][0].selectExpr("sum(size(members))").first()[0] < 2 * size


def test_edge_case_texts_and_threshold_boundary(spark):
    rng = random.Random(5)
    long_doc = random_words(rng, 250_000)
    short_doc = "a b c d e f g h".split()
    boundary_texts = [
        " ".join(short_doc),
        " ".join(short_doc[:7]).upper(),
        " ".join(short_doc[:6]),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "É",
        "é",
        "A",
        "a b",
        "a  B ",
        *boundary_texts,
    ]
    texts += [" ".join(long_doc), apply_random_edits(rng, long_doc, 99)]
    docs = with_conflicting_columns(
        make_dataframe(spark, enumerate(texts)),
        "digest",
        "node",
        "region",
        "size",
        "component_id",
    )
    assert_same_rows(jaccard_join(docs), brute_force(texts))


def test_duplicate_and_null_ids(spark):
    rows = [
        (1, "x"),
        (1, "x"),
        (2, "x"),
        (2, "y"),
        (3, "y"),
        (4, None),
        (4, None),
        (None, "x"),
        (5, "z"),
    ]
    docs = with_conflicting_columns(make_dataframe(spark, rows), "row", "repeat")
    linked_rows = [(1, 1, 1, 2), (1, 1, 1, 2), (2, 1, 1, 2), (2, 1, 1, 1), (3, 1, 1, 1)]
    assert_same_rows(
        jaccard_join(docs), [*linked_rows, (4, 0, 4, 0), (4, 0, 4, 0), (5, 1, 5, 0)]
    )
    deduplicated_rows = [(1, "x"), (4, None), (None, "x"), (5, "z")]
    assert_same_rows(
        drop_near_duplicates(docs),
        [(*row, "mine", "mine") for row in deduplicated_rows],
    )


def test_empty_table(spark):
    assert jaccard_join(make_dataframe(spark, [])).collect() == []
