"""Exact geospatial distance joins, implemented as equi-joins on the cells of a 3D grid.

Both sides must have a ``point`` column (see :mod:`mealgrid.functions.geo`) and no other column
names in common. Rows with a null point never match. Results keep the left side's point and report
the rounded distance in ``tenths`` of a mile.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mealgrid.functions.geo import chord_distance, miles_to_chord, mile_tenths_between
from mealgrid.operators.ranking import top_per_group
from mealgrid.operators.sizing import broadcast_if_small, repartition_for_fanout
from mealgrid.sources.scratch import materialize

# Level 0 is a single cell enclosing the globe. Each further level halves the cell size, down to about 8 miles.
_GRID_LEVELS = 11
_ROOT_CELL_SIZE = 2.001
_CELL_SIZE_AT_LEVEL = f"({_ROOT_CELL_SIZE}D / shiftleft(1, _level))"
# Two distances that round to the same tenth of a mile differ by less than this.
_ROUNDING_TOLERANCE_MILES = 0.11


def _grid_index(coordinate: str, cell_size: str) -> str:
    return f"floor(({coordinate} + 1) / {cell_size})"


def _encode_cell_id(x: str, y: str, z: str) -> Column:
    return F.expr(f"shiftleft({x}, 40) + shiftleft({y}, 20) + {z}")


def _point_cell_id(cell_size: str) -> Column:
    return _encode_cell_id(*(_grid_index(f"point.{axis}", cell_size) for axis in "xyz"))


def _explode_neighbour_cells(df: DataFrame, radius: str, cell_size: str) -> DataFrame:
    """Emit one row per cell within ``radius`` of the point on each axis: at most 27, as cell_size >= radius."""
    for axis in "xyz":
        min_index = _grid_index(f"greatest(point.{axis} - {radius}, -1D)", cell_size)
        max_index = _grid_index(f"least(point.{axis} + {radius}, 1D)", cell_size)
        df = df.selectExpr(
            "*", f"explode(sequence({min_index}, {max_index})) AS _{axis}"
        )
    return df.withColumn("_cell", _encode_cell_id("_x", "_y", "_z")).drop(
        "_x", "_y", "_z"
    )


def grid_cell_id(miles: float) -> Column:
    """Return the point's cell ID in a grid where points sharing a cell are less than ``miles`` apart."""
    return _point_cell_id(f"{miles_to_chord(max(miles, 0.04)) / 1.75!r}D")


def distance_join(left: DataFrame, right: DataFrame, max_miles: float) -> DataFrame:
    """Return all pairs of left and right rows whose rounded distance is at most ``max_miles``."""
    radius = f"{miles_to_chord(max_miles + _ROUNDING_TOLERANCE_MILES)!r}D"
    index = right.where("point IS NOT NULL").withColumn("_cell", _point_cell_id(radius))
    probes = _explode_neighbour_cells(
        repartition_for_fanout(left.where("point IS NOT NULL"), *left.columns),
        radius,
        radius,
    )
    return (
        probes.join(
            broadcast_if_small(index.withColumnRenamed("point", "_other"), right),
            "_cell",
        )
        .withColumn("tenths", mile_tenths_between("point", "_other"))
        .where(f"tenths <= {max_miles} * 10")
        .drop("_cell", "_other")
    )


def knn_join(
    queries: DataFrame,
    sites: DataFrame,
    query_id_col: str,
    site_id_col: str,
    k: int = 1,
) -> DataFrame:
    """Return the ``k`` nearest sites per query point, at any distance, with their ``rank``. Ties go to the lowest ID.

    Sites are indexed at every grid level. The distances from a query point to ``k`` sites in each of
    its enclosing cells give an upper bound on its search radius. That radius is then searched at the
    level with a similar cell size, so dense and sparse regions cost the same.
    """
    sites = materialize(sites.where("point IS NOT NULL"))
    queries = repartition_for_fanout(queries.where("point IS NOT NULL"), query_id_col)

    def explode_grid_levels(df: DataFrame) -> DataFrame:
        with_levels = df.selectExpr(
            "*", f"explode(sequence(0, {_GRID_LEVELS - 1})) AS _level"
        )
        return with_levels.withColumn("_cell", _point_cell_id(_CELL_SIZE_AT_LEVEL))

    cell_keys = ["_level", "_cell"]
    index = explode_grid_levels(sites).withColumnRenamed("point", "_other")
    # With fewer than k sites in total, fall back to the level 0 cell, which contains all of them.
    cell_samples = (
        top_per_group(index, cell_keys, [site_id_col], k)
        .groupBy(*cell_keys)
        .agg(F.expr("collect_list(_other) AS _witnesses"))
        .where(f"size(_witnesses) = {k} OR _level = 0")
    )
    max_sample_distance = F.array_max(
        F.array(*(chord_distance("point", f"get(_witnesses, {i})") for i in range(k)))
    )
    queries_with_radius = (
        explode_grid_levels(queries)
        .join(broadcast_if_small(cell_samples, sites, _GRID_LEVELS), cell_keys)
        .groupBy(*queries.columns)
        .agg(
            (
                F.min(max_sample_distance) + miles_to_chord(_ROUNDING_TOLERANCE_MILES)
            ).alias("_reach")
        )
        .withColumn(
            "_level",
            F.expr(
                f"int(greatest(0, least({_GRID_LEVELS - 1}, floor(log2({_ROOT_CELL_SIZE}D / _reach)))))"
            ),
        )
    )
    candidates = (
        _explode_neighbour_cells(queries_with_radius, "_reach", _CELL_SIZE_AT_LEVEL)
        .join(broadcast_if_small(index, sites, _GRID_LEVELS), cell_keys)
        .where(chord_distance("point", "_other") <= F.col("_reach"))
        .withColumn("tenths", mile_tenths_between("point", "_other"))
        .drop(*cell_keys, "_reach", "_other")
    )
    return top_per_group(candidates, [query_id_col], ["tenths", site_id_col], k)


def compute_diameters(points: DataFrame, group_col: str) -> DataFrame:
    """Return the maximum pairwise distance within each group, in ``tenths`` of a mile.

    The longest distance from the point farthest from the centroid gives a lower bound. By the triangle
    inequality only points far enough from the centroid can exceed it, so only those are self-joined.
    """
    window = Window.partitionBy(group_col)
    centroid = F.struct(
        *(F.avg(f"point.{axis}").over(window).alias(axis) for axis in "xyz")
    )
    candidates = (
        points.where("point IS NOT NULL")
        .withColumn("centre", centroid)
        .withColumn("offset", chord_distance("point", "centre"))
        .withColumns(
            {
                "radius": F.max("offset").over(window),
                "outer": F.max_by("point", "offset").over(window),
            }
        )
        .withColumn(
            "longest_known", F.max(chord_distance("point", "outer")).over(window)
        )
        .where("offset + radius >= longest_known - 1e-12")
        .select(group_col, "point")
    )
    pairs = candidates.join(candidates.withColumnRenamed("point", "other"), group_col)
    return pairs.groupBy(group_col).agg(
        F.max(mile_tenths_between("point", "other")).alias("tenths")
    )
