"""Exact top-k inner-product search with a pivot-distance index, after iDistance (Jagadish et al., 2005).

Each vector is keyed by its nearest pivot and its distance from it. By the triangle inequality a query
is at least ``gap = |d(query, pivot) - d(vector, pivot)|`` from the vector, and so

    query . vector <= (|query|^2 + |vector|^2 - gap^2) / 2.

A query first searches the region of its own pivot, which gives it a score to beat, and then every
region that this bound does not rule out. Within a region it starts in the annulus at its own
distance and expands outwards and inwards until the bound falls below its k-th best score.

Regions are cut into parts, and their visitors into blocks. A task takes one part and one block, so
neither a crowd of equal vectors nor the number of queries is limited by memory.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mealgrid.llm.arrays import Ragged, is_run_start, concat_ranges
from mealgrid.operators.sizing import shuffle_partitions
from mealgrid.sources.scratch import WorkTable, materialize

_ANNULUS_ROWS = 256
_BATCH_ROWS = 512
_SAMPLE_PER_PIVOT = 16
_KMEANS_ITERATIONS = 5
_NO_SCORE = np.iinfo(np.int64).min
# Bounds are widened by this share of the squared lengths, far more than floating point can lose.
_ROUNDING_TOLERANCE = 1e-6


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Integer vectors as rows of that width: filled up with zeros, or without components that would meet only zeros."""
    ragged = Ragged.from_lists(vectors)
    matrix = np.zeros(
        (len(ragged), max(width, ragged.lengths.max(initial=0))), np.int64
    )
    matrix[ragged.rows, concat_ranges(0, ragged.lengths)] = ragged.values
    return matrix[:, :width]


def _squared_lengths(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=float).sum(axis=1)


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared = (
        _squared_lengths(vectors)[:, None]
        + _squared_lengths(pivots)
        - 2.0 * vectors @ pivots.T
    )
    return np.sqrt(np.maximum(squared, 0))


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact scores: in floating point, which is faster, as long as that holds every partial sum exactly."""
    largest = math.sqrt(
        _squared_lengths(queries).max() * _squared_lengths(vectors).max()
    )
    if largest >= 2**63:
        raise OverflowError(
            "inner products may exceed 64 bits; quantise the vectors more coarsely"
        )
    kind = float if largest < 2**52 else np.int64
    return (queries.astype(kind) @ vectors.T.astype(kind)).astype(np.int64)


def _score_upper_bound(
    squares: np.ndarray, distance: np.ndarray, inner: np.ndarray, outer: np.ndarray
) -> np.ndarray:
    """The most that a query at ``distance`` from a pivot can score between two radii around it.

    ``squares`` is the query's squared length plus the greatest among the vectors there.
    """
    gap = np.maximum(np.maximum(inner - distance, distance - outer), 0)
    return (squares - gap**2) / 2 + _ROUNDING_TOLERANCE * (
        squares + distance**2 + outer**2
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(at, _BATCH_ROWS)
        for batch in batches
        for at in range(0, len(batch), _BATCH_ROWS)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    if dict(vectors.select("vector").dtypes)["vector"] in (
        "array<float>",
        "array<double>",
    ):
        raise TypeError("vectors must be quantised to integers")
    rows = vectors.selectExpr(
        "CAST(vec_id AS long) AS vec_id", "CAST(vector AS array<long>) AS vector"
    )
    return rows.where(
        "vec_id IS NOT NULL AND forall(vector, component -> component IS NOT NULL)"
    )


def _choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """A few rounds of k-means. Better pivots prune more, but any give the same result."""
    pivots = sample[:count].astype(float)
    for _ in range(_KMEANS_ITERATIONS):
        pieces = np.array_split(sample, math.ceil(len(sample) / _BATCH_ROWS))
        nearest = np.concatenate(
            [_distances(piece, pivots).argmin(axis=1) for piece in pieces]
        )
        # Each pivot counts as one of its own vectors, so none is left without any.
        np.add.at(pivots, nearest, sample)
        pivots /= np.bincount(nearest, minlength=len(pivots))[:, None] + 1
    return pivots


@dataclass(frozen=True)
class PivotIndex:
    """The ``pivots``; every vector's ``pivot`` and ``distance`` in ``entries``; and a row per pivot in ``regions``."""

    pivots: np.ndarray
    entries: DataFrame
    regions: DataFrame


def build_pivot_index(
    vectors: DataFrame, *, region_rows: int = 2048, max_pivots: int = 2048
) -> PivotIndex:
    """Index every row of ``vec_id`` and integer ``vector``.

    There is a pivot for every ``region_rows`` rows, but no more than ``max_pivots``, fitted to a sample
    of 16 rows per pivot. Rows with a null id, vector or component take no part. Shorter vectors count
    as filled up with zeros. Other columns are ignored.
    """
    rows = WorkTable(
        _filter_valid_vectors(vectors), count="count(*)", width="max(size(vector))"
    )
    count = min(math.ceil(rows.measured["count"] / region_rows), max_pivots)
    width = rows.measured["width"] or 0
    sample = (
        rows.rows.orderBy(F.xxhash64("vec_id", "vector"))
        .limit(_SAMPLE_PER_PIVOT * count)
        .toArrow()
    )
    pivots = (
        _choose_pivots(_to_matrix(sample["vector"], width), count)
        if count
        else np.zeros((1, 0))
    )

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            matrix = _to_matrix(batch["vector"], width)
            distances = _distances(matrix, pivots)
            keys = [
                distances.argmin(axis=1),
                distances.min(axis=1),
                _squared_lengths(matrix),
            ]
            yield pa.record_batch(
                [*batch.columns, *keys],
                ["vec_id", "vector", "pivot", "distance", "square"],
            )

    columns = (
        "vec_id long, vector array<long>, pivot long, distance double, square double"
    )
    entries = materialize(rows.rows.mapInArrow(add_keys, columns))
    rows.discard()
    extent = (
        "count(*) AS vectors",
        "min(distance) AS inner",
        "max(distance) AS outer",
        "max(square) AS square",
    )
    return PivotIndex(
        pivots, entries, materialize(entries.groupBy("pivot").agg(*map(F.expr, extent)))
    )


class _TopKAccumulator:
    """The ``k`` best scores of each query so far, with the ids that made them."""

    def __init__(self, floors: np.ndarray, k: int):
        self._floors, self._k = floors, k
        self.scores = np.full((len(floors), k), _NO_SCORE)
        self.ids = np.zeros((len(floors), k), np.int64)

    def to_reach(self) -> np.ndarray:
        """The score below which a vector is of no interest to each query."""
        return np.maximum(self._floors, self.scores[:, -1])

    def admit(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in the scores of some queries against some vectors. Ties go to the smaller id."""
        rows, columns = np.nonzero(scores >= self.to_reach()[queries, None])
        owners = np.append(np.repeat(queries, self._k), queries[rows])
        scores = np.append(self.scores[queries], scores[rows, columns])
        ids = np.append(self.ids[queries], ids[columns])
        order = np.lexsort((ids, ~scores, owners))
        best = order[
            np.flatnonzero(is_run_start(owners[order]))[:, None] + np.arange(self._k)
        ]
        self.scores[queries], self.ids[queries] = scores[best], ids[best]


def _search_part(
    part: pa.Table, visitors: pa.Table, k: int, width: int, skip_own_id: bool
) -> pa.Table:
    """Each visitor's best ``k`` in a part of one region, as far as they reach its ``floor``."""
    part = part.sort_by("distance")
    ids = part["vec_id"].to_numpy()
    radii = part["distance"].to_numpy()
    vectors = _to_matrix(part["vector"], width)
    query_ids = visitors["query_id"].to_numpy()
    distances = visitors["distance"].to_numpy()
    queries = _to_matrix(visitors["vector"], width)
    squares = _squared_lengths(queries) + part["square"].to_numpy().max(initial=0)
    leaders = _TopKAccumulator(visitors["floor"].fill_null(_NO_SCORE).to_numpy(), k)

    annuli = [
        slice(start, start + _ANNULUS_ROWS)
        for start in range(0, len(part), _ANNULUS_ROWS)
    ]
    own_place = np.searchsorted(radii, distances)
    outwards = [(annulus, own_place < annulus.stop) for annulus in annuli]
    inwards = [(annulus, own_place >= annulus.stop) for annulus in reversed(annuli)]
    for annulus, has_arrived in outwards + inwards:
        bounds = _score_upper_bound(
            squares, distances, radii[annulus][0], radii[annulus][-1]
        )
        active = np.flatnonzero(has_arrived & (bounds >= leaders.to_reach()))
        if len(active):
            scores = _inner_products(queries[active], vectors[annulus])
            scores[skip_own_id & (query_ids[active, None] == ids[annulus])] = _NO_SCORE
            leaders.admit(active, scores, ids[annulus])

    found = np.nonzero(leaders.scores != _NO_SCORE)
    return pa.table(
        {
            "query_id": query_ids[found[0]],
            "vec_id": leaders.ids[found],
            "score": leaders.scores[found],
        }
    )


def plan_region_probes(
    index: PivotIndex, queries: DataFrame, *, at_home: bool
) -> DataFrame:
    """Each query (``query_id``, ``vector``, ``floor``) with the ``pivot`` and ``distance`` of regions to search.

    That is either its own region, or all others in which the bound reaches its ``floor``, if it has one.
    """
    regions = index.regions.toArrow().sort_by("pivot")
    numbers, inner, outer, square = (
        regions[name].to_numpy() for name in ("pivot", "inner", "outer", "square")
    )
    pivots = index.pivots[numbers]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            matrix = _to_matrix(batch["vector"], pivots.shape[1])
            distances = _distances(matrix, pivots)
            is_home = distances.argmin(axis=1)[:, None] == np.arange(len(pivots))
            bounds = _score_upper_bound(
                _squared_lengths(matrix)[:, None] + square, distances, inner, outer
            )
            is_promising = (
                bounds >= batch["floor"].fill_null(_NO_SCORE).to_numpy()[:, None]
            )
            for region, is_visited in enumerate(
                (is_home if at_home else is_promising & ~is_home).T
            ):
                if is_visited.any():
                    visits = batch.append_column(
                        "pivot", pa.repeat(numbers[region], len(batch))
                    )
                    yield visits.append_column(
                        "distance", pa.array(distances[:, region])
                    ).filter(is_visited)

    routed = queries.select("query_id", "vector", "floor").where(F.lit(len(pivots) > 0))
    return routed.mapInArrow(
        route,
        "query_id long, vector array<long>, floor long, pivot long, distance double",
    )


def _search(
    index: PivotIndex, visits: DataFrame, k: int, skip_own_id: bool, task_rows: int
) -> DataFrame:
    """The candidates from every pairing of a part of a region with a block of its visitors."""
    # One row per pivot at most.
    tiling = (
        visits.groupBy("pivot").count().join(index.regions.hint("broadcast"), "pivot")
    )
    tiling = tiling.selectExpr(
        "pivot",
        f"ceil(vectors / {task_rows}) AS parts",
        f"ceil(count / {task_rows}) AS blocks",
    )
    tiling = materialize(tiling).hint("broadcast")

    def tiled(rows: DataFrame, key: str, own: str, other: str):
        placed = rows.join(tiling, "pivot").selectExpr(
            *rows.columns,
            f"pmod(xxhash64({key}), {own}s) AS {own}",
            f"explode(sequence(0, {other}s - 1)) AS {other}",
        )
        return placed.repartition(
            shuffle_partitions(rows), "pivot", "part", "block"
        ).groupBy("pivot", "part", "block")

    width = index.pivots.shape[1]
    tiles = tiled(index.entries, "vec_id", "part", "block").cogroup(
        tiled(visits, "query_id", "block", "part")
    )
    return tiles.applyInArrow(
        lambda part, visitors: _search_part(part, visitors, k, width, skip_own_id),
        "query_id long, vec_id long, score long",
    )


def top_k(
    index: PivotIndex,
    queries: DataFrame,
    k: int,
    *,
    skip_own_id: bool = False,
    task_rows: int = 4096,
) -> DataFrame:
    """Each query's ``k`` highest inner products, exactly: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    ``queries`` has ``vec_id`` and ``vector``, under the same rules as the indexed rows. Ties go to the
    smaller id. With ``skip_own_id`` a query ignores the rows that have its id. A query gets all
    candidates if there are fewer than ``k``, so an empty index gives no rows. Repeated indexed rows
    are separate candidates. Of queries that share an id, the one whose vector sorts first is answered.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    asked = (
        _filter_valid_vectors(queries)
        .groupBy(F.col("vec_id").alias("query_id"))
        .agg(F.min("vector").alias("vector"))
    )
    asked = materialize(asked)

    def best(candidates: DataFrame) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(f"rank <= {k}")

    first_visits = plan_region_probes(
        index, asked.withColumn("floor", F.lit(None).cast("long")), at_home=True
    )
    at_home = materialize(best(_search(index, first_visits, k, skip_own_id, task_rows)))
    floors = at_home.where(f"rank = {k}").selectExpr("query_id", "score AS floor")
    later_visits = plan_region_probes(
        index, materialize(asked.join(floors, "query_id", "left")), at_home=False
    )
    return best(
        at_home.drop("rank").union(
            _search(index, later_visits, k, skip_own_id, task_rows)
        )
    )
