"""Weighted spherical k-means for geographic points.

MLlib's k-means does not accept initial centres and ignores weights during initialization, so it cannot
guarantee a result at least as good as a known baseline. This implementation does, by using the baseline
as one of its initializations. A placement is one candidate set of centres.
"""

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealgrid.functions.geo import miles_between

_RANDOM_STARTS = 4
_MIN_IMPROVEMENT = 0.01


def _placements_to_literal(placements: list[np.ndarray]) -> Column:
    placements_json = json.dumps(
        [
            [dict(zip("xyz", centre)) for centre in centres.tolist()]
            for centres in placements
        ]
    )
    return F.from_json(
        F.lit(placements_json), "array<array<struct<x: double, y: double, z: double>>>"
    )


def _with_nearest_centre(points: DataFrame, placements: list[np.ndarray]) -> DataFrame:
    """Return one row per point and ``placement``, with the nearest ``centre`` and its index as ``number``."""
    squared_distances_sql = "transform(centres, c -> pow(c.x - point.x, 2) + pow(c.y - point.y, 2) + pow(c.z - point.z, 2))"
    return (
        points.select(
            "*",
            F.posexplode(_placements_to_literal(placements)).alias(
                "placement", "centres"
            ),
        )
        .selectExpr("*", f"{squared_distances_sql} AS gaps")
        .selectExpr("*", "int(array_position(gaps, array_min(gaps))) - 1 AS number")
        .selectExpr(*points.columns, "placement", "number", "centres[number] AS centre")
    )


def _init_kmeans_plus_plus(
    points: DataFrame, id_column: str, weight_column: str, k: int
) -> list[np.ndarray]:
    """Sample k-means++ initial centres from the full dataset for each random start.

    A row's sampling probability is proportional to its weight times its squared distance from the
    nearest centre already chosen for that start.
    """
    initial_centres = [np.empty((0, 3))] * _RANDOM_STARTS
    candidates = points.selectExpr(
        "*", f"explode(sequence(0, {_RANDOM_STARTS - 1})) AS placement", "1 AS miles"
    )
    for iteration in range(k):
        uniform_sql = f"(pmod(xxhash64({id_column}, placement, {iteration}), 1000000007) + 1) / 1000000007"
        sampled_point = F.expr(
            f"min_by(point, -ln({uniform_sql}) / ({weight_column} * miles * miles))"
        )
        for placement, point in (
            candidates.where("miles > 0")
            .groupBy("placement")
            .agg(sampled_point)
            .collect()
        ):
            initial_centres[placement] = np.vstack(
                [initial_centres[placement], tuple(point)]
            )
        candidates = _with_nearest_centre(points, initial_centres).withColumn(
            "miles", miles_between("point", "centre")
        )
    return initial_centres


def with_centres(
    points: DataFrame, id_column: str, weight_column: str, k: int
) -> DataFrame:
    """Fit at most ``k`` centres and add each row's nearest ``centre`` and its index as ``number``.

    The cost (weighted sum of squared distances) never exceeds that of centres at the ``k``
    highest-weight points. All starts are optimized together, in one aggregation per iteration, until
    the best cost converges. ``points`` is read many times, so it should be materialized.
    """
    baseline_centres = np.array(
        [
            tuple(row.point)
            for row in points.orderBy(F.desc(weight_column), id_column).take(k)
        ]
    )
    if not len(baseline_centres):
        return _with_nearest_centre(points, []).drop("placement")
    placements = [
        baseline_centres,
        *_init_kmeans_plus_plus(points, id_column, weight_column, k),
    ]

    best_centres, best_cost = baseline_centres, np.inf
    while True:
        clusters = (
            _with_nearest_centre(points, placements)
            .withColumn("miles", miles_between("point", "centre"))
            .groupBy("placement", "number")
            .agg(
                F.expr(f"sum({weight_column} * miles * miles) AS cost"),
                F.array(
                    *(F.expr(f"sum({weight_column} * point.{axis})") for axis in "xyz")
                ).alias("pull"),
            )
        )
        costs = np.zeros(len(placements))
        updated_placements = [centres.copy() for centres in placements]
        for cluster in clusters.collect():
            costs[cluster.placement] += cluster.cost
            if norm := np.linalg.norm(cluster.pull):
                updated_placements[cluster.placement][cluster.number] = (
                    np.array(cluster.pull) / norm
                )
        has_converged = costs.min() >= best_cost * (1 - _MIN_IMPROVEMENT)
        if costs.min() < best_cost:
            best_centres = placements[costs.argmin()]
            best_cost = costs.min()
        if has_converged:
            return _with_nearest_centre(points, [best_centres]).drop("placement")
        placements = updated_placements
