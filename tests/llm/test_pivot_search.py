import numpy as np
import pytest

from mealgrid.llm.pivot_search import build_pivot_index, plan_region_probes, top_k
from mealgrid.llm.queries import nearest_embeddings
from tests.llm.corpus import (
    assert_matches_sql,
    make_dataframe,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, sample_dir

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force(rows, queries, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


def test_sample_matches_crosscheck_sql(spark):
    assert_matches_sql(spark, nearest_embeddings, sample_dir("sf0.1"))


def test_prunes_clustered_vectors_and_returns_exact_results(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(20, 6))
    centres *= 500 / np.linalg.norm(centres, axis=1, keepdims=True)
    vectors = (
        centres[rng.integers(20, size=3000)] + rng.normal(scale=15, size=(3000, 6))
    ).astype(int)
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    index = build_pivot_index(
        with_conflicting_columns(
            make_dataframe(spark, rows, VECTORS_SCHEMA), "pivot", "distance"
        ),
        region_rows=100,
    )
    queries = rows[::20]
    expected = list(brute_force(rows, queries, 7))
    assert_same_rows(
        top_k(
            index,
            make_dataframe(spark, queries, VECTORS_SCHEMA),
            7,
            skip_own_id=True,
            task_rows=40,
        ),
        expected,
    )
    assert_same_rows(
        top_k(
            index, make_dataframe(spark, queries, VECTORS_SCHEMA), 7, skip_own_id=True
        ),
        expected,
    )

    lower_bounds = [
        (query_id, rows[query_id][1], score)
        for query_id, rank, _, score in expected
        if rank == 7
    ]
    probes = plan_region_probes(
        index,
        make_dataframe(
            spark, lower_bounds, "query_id long, vector array<long>, floor long"
        ),
        at_home=False,
    )
    assert probes.count() < 0.2 * len(queries) * index.regions.count()


def test_mixed_dimensions_ties_duplicates_and_large_scores(spark):
    large_value = 2**30 + 1
    valid_rows = [
        (0, [1, 2]),
        (1, [1]),
        (2, []),
        (3, [-4, 0, 9]),
        (3, [-4, 0, 9]),
        (4, [large_value, 3]),
        (5, [large_value, 4]),
    ]
    df = make_dataframe(
        spark, [*valid_rows, (6, None), (7, [1, None]), (None, [5, 5])], VECTORS_SCHEMA
    )
    result = top_k(build_pivot_index(df, region_rows=2), df, 9, skip_own_id=True)
    assert_same_rows(result, brute_force(valid_rows, dict(valid_rows).items(), 9))


def test_ignores_invalid_embeddings(spark, tmp_path):
    invalid_rows = [
        (50, [float("nan"), 1]),
        (2, [float("inf"), 1]),
        (3, [None, 1.0]),
        (100, None),
    ]
    data_dir = write_corpus(
        tmp_path, embeddings=[(0, [0.5, -0.001]), (1, [1.0, 1.0]), *invalid_rows]
    )
    assert_same_rows(nearest_embeddings(spark, data_dir), [(0, 1, 1, 128 * 256 - 256)])


def test_empty_table(spark, tmp_path):
    assert nearest_embeddings(spark, write_corpus(tmp_path)).collect() == []


def test_rejects_unquantised_vectors(spark):
    with pytest.raises(TypeError):
        build_pivot_index(
            make_dataframe(spark, [(1, [0.5])], "vec_id long, vector array<float>")
        )
