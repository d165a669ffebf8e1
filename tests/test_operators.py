"""Test operators against brute-force results on random inputs with many ties and heavy skew."""

import json
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise, permutations
from random import Random
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from mealgrid.functions.geo import make_point
from mealgrid.operators.centres import with_centres
from mealgrid.operators.components import connected_components
from mealgrid.operators.cooccurrence import top_cooccurring_items
from mealgrid.operators.differences import diff_tables
from mealgrid.operators.edit_distance import edit_distance_join
from mealgrid.operators.json_objects import extract_fields
from mealgrid.operators.lookalikes import find_lookalikes
from mealgrid.operators.pagerank import pagerank
from mealgrid.operators.periods import with_min_active_value
from mealgrid.operators.quantiles import exact_median
from mealgrid.operators.ranking import with_overall_position
from mealgrid.operators.sequences import with_position, with_previous, with_total_before
from mealgrid.operators.set_similarity import similar_pairs
from mealgrid.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    detect_hot_keys,
    lookup_join,
    tiled_join,
)
from mealgrid.operators.spatial import compute_diameters, knn_join, distance_join
from mealgrid.sources.scratch import materialize
from tests.brute_force import group_by_key, tenths
from tests.support import LARGE_SCALE_CONFIG, assert_same_rows, settings, to_tuples

NO_AQE_CONFIG = {**LARGE_SCALE_CONFIG, "spark.sql.adaptive.enabled": "false"}


@pytest.fixture
def table(spark):
    return lambda rows, schema: materialize(
        spark.createDataFrame(list(rows), schema).repartition(8)
    )


def largest_task_share(df) -> float:
    sizes = [
        count
        for _, count in to_tuples(
            df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
        )
    ]
    return max(sizes) / sum(sizes)


class TestSkew:
    FACTS = [(None if n % 50 == 0 else 0 if n % 3 else n, n) for n in range(1500)]
    LOOKUP = [(key, copy) for key in range(0, 1500, 2) for copy in range(2)]

    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_salted_join_matches_plain_join(self, spark, table, how):
        facts = table(self.FACTS, "key long, n long")
        lookup = table(self.LOOKUP, "key long, copy long")
        expected = to_tuples(facts.join(lookup, "key", how))
        with settings(spark, LARGE_SCALE_CONFIG):
            assert_same_rows(lookup_join(facts, lookup, ["key"], how), expected)

    def test_lookup_join_spreads_hot_key_across_partitions(self, spark, table):
        facts = table(self.FACTS, "key long, n long")
        lookup = table(self.LOOKUP, "key long, copy long")
        with settings(spark, NO_AQE_CONFIG):
            assert largest_task_share(facts.join(lookup, "key")) > 0.75
            assert largest_task_share(lookup_join(facts, lookup, ["key"])) < 0.5

    def test_detects_hot_key_in_highly_compressible_data(self, spark):
        constant_df = materialize(
            spark.range(500_000, numPartitions=1).selectExpr("7 AS key")
        )
        assert len(detect_hot_keys(constant_df, ["key"]).hashes) == 1

    def test_hot_key_limit_scales_with_shuffle_partitions(self, spark):
        facts = spark.range(1500 * 20).selectExpr("id % 1500 AS key")
        with settings(
            spark, {**LARGE_SCALE_CONFIG, "spark.sql.shuffle.partitions": "400"}
        ):
            assert len(detect_hot_keys(facts, ["key"]).hashes) == 1500

    def test_tiled_join_splits_hot_key_on_either_side(self, spark, table):
        facts = table(self.FACTS, "key long, n long")
        lookup = table(self.LOOKUP, "key long, copy long")
        for left, right in permutations([facts, lookup]):
            with settings(spark, NO_AQE_CONFIG):
                joined_df = tiled_join(left, right, "key")
                assert largest_task_share(joined_df) < 0.3
                assert_same_rows(joined_df, to_tuples(left.join(right, "key")))

    def test_lookup_join_rejects_full_join_and_mismatched_key_types(self, spark, table):
        facts = table(self.FACTS, "key long, n long")
        lookup = table(self.LOOKUP, "key int, copy long")
        with settings(spark, LARGE_SCALE_CONFIG):
            with pytest.raises(ValueError, match="full"):
                lookup_join(facts, lookup, ["key"], "full")
            with pytest.raises(TypeError, match="same types"):
                lookup_join(facts, lookup, ["key"])


class TestSequences:
    def test_values_carry_forward_across_all_null_ranges(self, spark, table):
        rows = [
            (None if n % 2 else 1 if n % 3 else n, n, n if n % 401 == 5 else None)
            for n in range(1200)
        ]
        last_values = {}
        running_totals = Counter()
        expected_previous = []
        expected_totals = []
        for key, n, value in rows:
            expected_previous.append((key, n, value, last_values.get(key)))
            expected_totals.append((key, n, value, running_totals[key]))
            if value is not None:
                last_values[key] = value
                running_totals[key] += value
        df = table(rows, "key long, n long, value long")
        with settings(spark, LARGE_SCALE_CONFIG):
            hot_keys = detect_hot_keys(df, ["key"])
            assert len(hot_keys.hashes) == 2
            assert_same_rows(
                with_previous(df, ["key"], ["n"], F.col("value"), "previous", hot_keys),
                expected_previous,
            )
            assert_same_rows(
                with_total_before(
                    df, ["key"], ["n"], F.col("value"), "total", hot_keys
                ),
                expected_totals,
            )

    def test_duplicate_rows_get_distinct_positions(self, spark, table):
        df = table([(1, 1)] * 500, "key long, n long")
        with settings(spark, LARGE_SCALE_CONFIG):
            numbered_df = with_position(
                df, ["key"], ["n"], "position", detect_hot_keys(df, ["key"])
            )
            assert_same_rows(numbered_df, [(1, 1, position) for position in range(500)])

    def test_overall_positions_are_contiguous_across_partitions(self, spark, table):
        df = table(((n,) for n in range(1000)), "n long")
        with settings(spark, NO_AQE_CONFIG):
            numbered_df = with_overall_position(df, [F.desc("n")], "position")
        assert len(numbered_df.inputFiles()) > 1
        assert_same_rows(numbered_df, [(n, 999 - n) for n in range(1000)])

    def test_exact_median(self, spark, table):
        rng = Random(0)
        counts = [
            (key, value, rng.randint(1, 2))
            for key in range(30)
            for value in rng.sample(range(99), key + 1)
        ]
        expected = [
            (key, float(median(v for k, v, n in counts if k == key for _ in range(n))))
            for key in range(30)
        ]
        with settings(spark, LARGE_SCALE_CONFIG):
            df = table([*counts, (3, None, 50)], "key long, value long, n long")
            assert_same_rows(exact_median(df, "key", "value", "n"), expected)


def random_points(rng: Random, count: int) -> list[tuple[float, float]]:
    """Generate points worldwide, with clusters at the poles, on the antimeridian and at (0, 0)."""

    def sample_point() -> tuple[float, float]:
        jitter = rng.choice([0.0, 0.002, 0.5]) * rng.random()
        return rng.choice(
            [
                (rng.uniform(-90, 90), rng.uniform(-180, 180)),
                (rng.choice([-1, 1]) * (90 - jitter), rng.uniform(-180, 180)),
                (50 + jitter, rng.choice([-1, 1]) * (180 - jitter)),
                (jitter, -jitter),
            ]
        )

    return [sample_point() for _ in range(count)]


class TestSpatial:
    @pytest.fixture
    def points(self, table):
        def build_points(id_col, coordinates, ids=None):
            rows = [
                (point_id, *point)
                for point_id, point in zip(ids or range(len(coordinates)), coordinates)
            ]
            df = table(
                [*rows, (-1, None, 0.0)], f"{id_col} long, lat double, lon double"
            )
            return df.select(id_col, make_point("lat", "lon").alias("point"))

        return build_points

    @pytest.mark.parametrize(
        "site_count, k", [(1, 1), (2, 3), (9, 2), (300, 1), (300, 4)]
    )
    def test_knn_join(self, points, site_count, k):
        rng = Random(site_count)
        places = random_points(rng, 500)
        sites = random_points(rng, site_count)
        expected = [
            (place, rank, int(site), int(distances[site]))
            for place, distances in enumerate(tenths(places, sites))
            for rank, site in enumerate(np.argsort(distances, kind="stable")[:k], 1)
        ]
        actual = knn_join(
            points("place", places), points("site", sites), "place", "site", k
        )
        assert_same_rows(actual.select("place", "rank", "site", "tenths"), expected)

    @pytest.mark.parametrize("miles", [0.0, 15.0, 13_000.0])
    def test_distance_join(self, points, miles):
        left = random_points(Random(1), 150)
        right = random_points(Random(2), 150)
        distances = tenths(left, right)
        expected = [
            (int(a), int(b), int(distances[a, b]))
            for a, b in np.argwhere(distances <= miles * 10)
        ]
        assert_same_rows(
            distance_join(points("a", left), points("b", right), miles).select(
                "a", "b", "tenths"
            ),
            expected,
        )

    def test_outliers_get_their_own_centres(self, points):
        rng = Random(8)
        cluster = [(rng.gauss(0, 0.01), rng.gauss(0, 0.01)) for _ in range(20_000)]
        points_df = points("place", [*cluster, (60.0, 0.0), (60.0, 10.0)]).where(
            "point IS NOT NULL"
        )
        clustered_df = with_centres(
            materialize(points_df.selectExpr("*", "1 AS weight")), "place", "weight", 3
        )
        assert sorted(
            size for _, size in to_tuples(clustered_df.groupBy("number").count())
        ) == [1, 1, 20_000]

    def test_compute_diameters(self, points):
        rng = Random(3)
        groups = [random_points(rng, size) for size in (1, 2, 3, 3, 4, 5, 8, 13, 400)]
        groups.append([(rng.gauss(40, 3), rng.gauss(-100, 5)) for _ in range(400)])
        ids = [group_id for group_id, group in enumerate(groups) for _ in group]
        actual = compute_diameters(
            points("number", [point for group in groups for point in group], ids),
            "number",
        )
        assert_same_rows(
            actual,
            [
                (group_id, int(tenths(group, group).max()))
                for group_id, group in enumerate(groups)
            ],
        )


def test_connected_components_on_chain_star_and_small_graphs(table):
    groups = [
        list(range(400)),
        list(range(1000, 1300)),
        [-5, 2**62],
        [7000, 7001, 7002],
    ]
    edges = [
        *pairwise(groups[0]),
        *((1299, leaf) for leaf in groups[1]),
        (-5, 2**62),
        *permutations(groups[3], 2),
    ]
    labels = to_tuples(
        connected_components(table([*edges, (9000, 9000), (3, None)], "a long, b long"))
    )
    assert sorted(
        map(sorted, group_by_key((label, node) for node, label in labels).values())
    ) == sorted(groups)


def test_pagerank_with_cycle_dangling_node_and_isolated_node(table):
    edges = [
        (0, 1, 1),
        (1, 2, 1),
        (2, 0, 3),
        (2, 1, 1),
        (3, 0, 1),
        (3, 4, 9),
        *((n, 3, 1) for n in range(6, 30)),
    ]
    adjacency = np.zeros((30, 30))
    for source, target, weight in edges:
        adjacency[target, source] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    expected = np.linalg.solve(
        np.eye(30) - 0.85 * adjacency / adjacency.sum(axis=0), np.full(30, 0.15 / 30)
    )
    nodes = table(((node,) for node in range(30)), "node long")
    scores = pagerank(
        nodes, table(edges, "source long, target long, weight long"), 0.85, 1e-3
    )
    np.testing.assert_allclose(
        [score for _, score in sorted(to_tuples(scores))], expected, rtol=1e-3
    )


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@pytest.mark.parametrize("most_edits", [1, 2, 3])
def test_edit_distance_join(table, most_edits):
    rng = Random(most_edits)
    texts, names = (
        {
            (rng.randrange(2), "".join(rng.choices("abéè😀", k=rng.randrange(9))))
            for _ in range(250)
        }
        for _ in "12"
    )
    pairs = [
        (block, a, b, levenshtein(a, b))
        for block, a in texts
        for name_block, b in names
        if block == name_block
    ]
    actual = edit_distance_join(
        table(texts, "block int, text string"),
        table(names, "block int, name string"),
        "text",
        "name",
        "block",
        most_edits,
    )
    assert_same_rows(
        actual.distinct(), [pair for pair in pairs if pair[3] <= most_edits]
    )


def make_near_duplicate_sets(
    rng: Random, sizes: list[int], vocabulary: int
) -> list[frozenset]:
    """Generate near and exact duplicates of a random base set for each size."""
    sets = []
    for size in sizes:
        base = rng.sample(range(vocabulary), size)
        for _ in range(rng.randint(1, 7)):
            num_dropped, num_added = (rng.randint(0, size // 4 + 1) for _ in "12")
            sets.append(
                frozenset(
                    rng.sample(base, max(size - num_dropped, 1))
                    + rng.sample(range(vocabulary), num_added)
                )
            )
    return sets + [sets[5]] * 30


def make_owner_table(table, sets):
    return table(
        ((owner, sorted(map(str, items))) for owner, items in enumerate(sets)),
        "owner long, items array<string>",
    )


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_similar_pairs_across_all_signature_widths(table, threshold):
    sets = make_near_duplicate_sets(
        Random(4), [1, 2, 3, 4, 5, 8, 12, 28, 31, 34, 115, 122] * 4, vocabulary=400
    )
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if Fraction(len(x & y), len(x | y)) >= threshold
    ]
    assert_same_rows(similar_pairs(make_owner_table(table, sets), threshold), expected)


def test_lookalikes_return_all_matches_up_to_limit(table):
    sets = make_near_duplicate_sets(
        Random(5), [1, 2, 3, 4, 6, 8, 10, 13, 30] * 8, vocabulary=90
    )
    pairs = to_tuples(find_lookalikes(make_owner_table(table, sets), partners=5))
    assert all(
        a != b and jaccard == len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.5
        for a, b, jaccard in pairs
    )
    expected_counts = {
        a: min(5, sum(2 * len(x & y) >= len(x | y) for y in sets) - 1)
        for a, x in enumerate(sets)
    }
    assert Counter(a for a, _, _ in set(pairs)) == Counter(expected_counts)


def test_lookalikes_match_sets_differing_by_one_item_among_unrelated_sets(table):
    pairs = [
        range(100 * size, 101 * size + extra)
        for size in range(1, 16)
        for extra in (0, 1)
    ]
    unrelated = [
        range(10_000 + 10 * (owner % 100), 10_003 + 10 * (owner % 100))
        for owner in range(800)
    ]
    actual = find_lookalikes(
        make_owner_table(table, [*pairs, *unrelated]), partners=5
    ).where(f"owner < {len(pairs)}")
    assert_same_rows(
        actual.drop("jaccard"), [(owner, owner ^ 1) for owner in range(len(pairs))]
    )


def test_min_active_value_with_overlapping_periods(spark, table):
    rng = Random(9)
    spans = [
        (start, start + rng.choice([1, 2, 9, 60]))
        for start in rng.choices(range(900), k=150)
    ]
    periods = [
        (1, value, *span)
        for value, span in enumerate([*spans, (None, 40), (950, None)])
    ] + [(2, 0, None, None)]
    lookups = [(key, ts) for key in (1, 2, 3) for ts in range(-1, 1000)]

    def build_expected_row(key, ts):
        active_values = (
            v
            for k, v, a, b in periods
            if k == key and (a is None or a <= ts) and (b is None or ts < b)
        )
        return key, ts, min(active_values, default=None)

    inputs = [table(lookups, "key long, moment long")]
    inputs.append(
        table(periods, "key long, value long, valid_from long, valid_to long")
    )
    with settings(spark, LARGE_SCALE_CONFIG):
        assert_same_rows(
            with_min_active_value(*inputs, "key", "moment"),
            [build_expected_row(*row) for row in lookups],
        )


class TestDifferences:
    SCHEMA = "key long, status string, `a.b` array<long>"

    def test_uses_null_safe_multiset_comparison(self, table):
        common = [(0, None, None), (None, "x", [1]), (4, "x", [1])]
        removed = [
            (1, "x", []),
            (None, "x", [1]),
            (3, "x", [1]),
            (3, "y", [2]),
            (4, "X", [1]),
        ]
        added = [(2, "x", []), (3, "x", [2]), (3, "y", [1]), (4, None, [1, None])]
        expected = table(common + removed, self.SCHEMA)
        actual = table(common + added, self.SCHEMA)
        assert_same_rows(
            diff_tables(expected, actual.select("`a.b`", "status", "key"), ["key"]),
            [
                (1, "missing", 1, 0, 1, 0, []),
                (2, "added", 0, 1, 0, 1, []),
                (None, "changed", 2, 1, 1, 0, []),
                (3, "changed", 2, 2, 2, 2, []),
                (4, "changed", 2, 2, 1, 1, ["a.b", "status"]),
            ],
        )
        assert diff_tables(expected, expected, expected.columns).isEmpty()

    def test_rejects_schema_mismatch_and_unknown_keys(self, spark):
        df = spark.range(1)
        for other_df, keys in [
            (df.toDF("key"), ["id"]),
            (df.selectExpr("int(id) AS id"), ["id"]),
            (df, ["key"]),
        ]:
            with pytest.raises(ValueError):
                diff_tables(df, other_df, keys)


@pytest.mark.parametrize(
    "hot_key_rows",
    ["4", "100", "1000000"],
    ids=["mostly giants", "some giants", "no giants"],
)
def test_top_cooccurring_items(spark, table, hot_key_rows):
    rng = Random(6)
    baskets = [
        rng.sample(range(150), size)
        for size in [150, 110, 60, 25, *rng.choices(range(1, 10), k=160)]
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = [
        (item, rank, other, -neg_count)
        for item in range(150)
        for rank, (neg_count, other) in enumerate(
            sorted((-pair_counts[item, b], b) for b in range(150))[:5], 1
        )
    ]
    items_df = table(
        ((n, item) for n, basket in enumerate(baskets) for item in basket * 2),
        "basket long, item long",
    )
    with settings(spark, {HOT_KEY_ROWS_SETTING: hot_key_rows}):
        assert_same_rows(top_cooccurring_items(items_df, 5), expected)


def test_extract_fields_matches_strict_parser_on_malformed_json(table):
    def reject_duplicate_keys(members):
        if len(dict(members)) < len(members):
            raise ValueError("repeated key")
        return dict(members)

    def build_expected_row(text):
        try:
            parsed = json.loads(text, object_pairs_hook=reject_duplicate_keys)
        except ValueError:
            parsed = None
        if not isinstance(parsed, dict):
            return text, None, None, True
        values = (parsed.get(key) for key in "ab")
        texts = (
            (
                v
                if v is None or isinstance(v, str)
                else json.dumps(v, separators=(",", ":"), ensure_ascii=False)
            )
            for v in values
        )
        return text, *(value and value.strip("*") for value in texts), False

    # Fuzz synthetic payloads by mutating one or two random positions.
    rng = Random(7)
    valid_payloads = [
        '{"a":"*x*","b":"a"}',
        '{"b": "a:", "c": "b", "aa":"é"}',
        '{"c":{"a":"y"},"a":[1,true],"b":17}',
        '{"a":"\\"b\\":"}',
    ]
    texts = set(valid_payloads)
    while len(texts) < 6000:
        text = rng.choice(valid_payloads)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *'ab"\\{}[],: \t\n*'])
                + text[pos + rng.randrange(2) :]
            )
        texts.add(text)
    actual = extract_fields(
        table(((text,) for text in texts), "text string"),
        "text",
        {"a": "a", "b": "b"},
        strip="*",
    )
    assert_same_rows(actual, map(build_expected_row, texts))
