"""Proximity search using a 3D grid of cubes over Earth-centred Cartesian coordinates.

Inputs are points with `latitude` and `longitude` columns. A chord is never longer than the
great-circle distance, so the grid misses no pairs, even at the poles.
"""

import math
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelbook.functions.geo import EARTH_RADIUS_METRES, cartesian_sql, distance_metres
from keelbook.operators.graph import with_component
from keelbook.operators.joins import (
    matching,
    find_duplicate_values,
    union_all,
    anti_join,
)
from keelbook.operators.tiles import has_hot_key, tiled_join
from keelbook.sources.workspace import stage

JoinFunction = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]

_POINT = ("latitude", "longitude")
_AXES = ("x", "y", "z")
_CUBE_SIDE_FACTOR = 4.0

# Lengths below this many metres are floating-point noise.
_FLOAT_TOLERANCE = 1e-6


def nearby_pairs(points: DataFrame, metres: float) -> DataFrame:
    """Return each pair of points strictly closer than `metres`, lower point first, with its distance.

    Duplicate points count once. Cube sizes are estimated in a single scan of the raw input, and
    the join inputs are sampled and tiled only if that scan finds a hot cube.
    """
    points = points.selectExpr(*_POINT)
    coordinates = cartesian_sql(_POINT).values()
    is_skewed = has_hot_key(points.selectExpr(*_cube_index_exprs(coordinates, metres)))
    cartesian_df = points.distinct().selectExpr(
        "struct(*) AS item", *_cartesian_exprs()
    )
    first_cols, second_cols = (
        [f"{side}_{name}" for name in _POINT] for side in ("first", "second")
    )
    return (
        _grid_neighbours(cartesian_df, metres, tiled_join if is_skewed else _inner_join)
        .selectExpr(
            *(
                f"{name.replace('_', '.')} AS {name}"
                for name in (*first_cols, *second_cols)
            )
        )
        .withColumn("metres", distance_metres(first_cols, second_cols))
        .filter(f"metres < {metres!r}D")
    )


def proximity_groups(points: DataFrame, metres: float) -> DataFrame:
    """Label distinct points with their connected `component`, linking those closer than `metres`."""
    indexed_df, edges = _build_cube_graph(points, metres)
    return with_component(indexed_df, "cube", edges).select(
        *points.columns, "component"
    )


def points_with_neighbours(points: DataFrame, metres: float) -> DataFrame:
    """Filter distinct points to those with a neighbour strictly closer than `metres`."""
    indexed_df, edges = _build_cube_graph(points, metres)
    linked_cubes = edges.selectExpr("explode(array(src, dst)) AS cube")
    cubes_with_neighbours = linked_cubes.union(
        find_duplicate_values(indexed_df, ["cube"]).select("cube")
    )
    return matching(indexed_df, cubes_with_neighbours, ["cube"]).select(*points.columns)


def _build_cube_graph(points: DataFrame, metres: float) -> tuple[DataFrame, DataFrame]:
    """Return the points with their `cube`, and the edges between cubes that contain nearby points.

    This avoids listing all nearby pairs, which are too many in dense areas such as harbours. The
    cubes are small enough that all points in one cube are within `metres` of each other.
    """
    cube_size = _chord_length(metres) / math.sqrt(3) - _FLOAT_TOLERANCE
    indexed_df = stage(
        points.selectExpr("*", *_cartesian_exprs()).withColumn(
            "cube", _grid_cell(cube_size)
        )
    )
    return indexed_df, _find_linked_cubes(indexed_df, cube_size, metres)


def _find_linked_cubes(
    indexed_df: DataFrame, cell_size: float, metres: float
) -> DataFrame:
    """Find the linked cubes without comparing all their points.

    A pair of cells is pruned if their bounding boxes are too far apart, and linked if their
    representative points are close enough. Only unresolved pairs are subdivided and tested again.
    """
    axis_gaps = (
        f"greatest(0, first.low_{axis} - second.high_{axis}, second.low_{axis} - first.high_{axis})"
        for axis in _AXES
    )
    boxes_in_range = f"sqrt({' + '.join(f'pow({gap}, 2)' for gap in axis_gaps)}) < {_chord_length(metres) + _FLOAT_TOLERANCE}D"
    representatives = (
        [f"{cell}.member.{name}" for name in _POINT] for cell in ("first", "second")
    )
    is_linked = distance_metres(*representatives) < metres

    min_corner_exprs = [f"item.low_{axis} AS {axis}" for axis in _AXES]
    pairs = _grid_neighbours(
        _bounding_boxes(indexed_df, cell_size, cell_size).selectExpr(
            "item", *min_corner_exprs
        ),
        metres + cell_size,
    )
    edge_dfs = []
    while True:
        tested_pairs = stage(
            pairs.filter(boxes_in_range)
            .withColumn("is_linked", is_linked)
            .filter("is_linked OR first.is_spread OR second.is_spread")
            .select(
                "first.cube", "second.cube", "first.cell", "second.cell", "is_linked"
            )
            .toDF("src", "dst", "first_cell", "second_cell", "is_linked")
        )
        edge_dfs.append(tested_pairs.filter("is_linked").select("src", "dst"))
        unresolved_pairs = anti_join(
            tested_pairs.filter("NOT is_linked"), edge_dfs[-1], ["src", "dst"]
        )
        if unresolved_pairs.isEmpty():
            return union_all(edge_dfs)
        unresolved_cubes = unresolved_pairs.selectExpr(
            "explode(array(src, dst)) AS cube"
        )
        subcells = _bounding_boxes(
            matching(indexed_df, unresolved_cubes, ["cube"]), cell_size, cell_size / 4
        )
        pairs = unresolved_pairs.join(
            subcells.toDF("first_cell", "first"), "first_cell"
        ).join(subcells.toDF("second_cell", "second"), "second_cell")
        cell_size /= 4


def _bounding_boxes(
    indexed_df: DataFrame, parent_size: float, cell_size: float
) -> DataFrame:
    """Return each cell's `parent` and an `item` with its bounding box and a representative point."""
    bounds_sql = ", ".join(f"min({a}) AS low_{a}, max({a}) AS high_{a}" for a in _AXES)
    extent_sql = f"greatest({', '.join(f'max({a}) - min({a})' for a in _AXES)})"
    item_sql = f"""struct(cube, cell, {bounds_sql}, {extent_sql} > {_FLOAT_TOLERANCE} AS is_spread,
                      min(struct(latitude, longitude)) AS member) AS item"""
    cells = indexed_df.withColumns(
        {"parent": _grid_cell(parent_size), "cell": _grid_cell(cell_size)}
    )
    return (
        cells.groupBy("cube", "parent", "cell")
        .agg(F.expr(item_sql))
        .select("parent", "item")
    )


def _grid_neighbours(
    cartesian_df: DataFrame, radius: float, join_fn: JoinFunction = tiled_join
) -> DataFrame:
    """Return unique candidate pairs `first < second`, including all within `radius` on every axis."""
    cube_size = _CUBE_SIDE_FACTOR * radius
    nearby_cube_exprs = (
        f"explode(sequence(floor(({a} - {radius}) / {cube_size}), floor(({a} + {radius}) / {cube_size}))) {a}"
        for a in _AXES
    )
    first_df = cartesian_df.selectExpr("item AS first", *nearby_cube_exprs)
    second_df = cartesian_df.selectExpr(
        "item AS second", *_cube_index_exprs(_AXES, radius)
    )
    return join_fn(first_df, second_df, _AXES).filter("first < second")


def _inner_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    return left.join(right, list(keys))


def _cube_index_exprs(coordinates: Iterable[str], radius: float) -> list[str]:
    return [
        f"floor({coord} / {_CUBE_SIDE_FACTOR * radius}) AS {a}"
        for coord, a in zip(coordinates, _AXES)
    ]


def _cartesian_exprs() -> list[str]:
    return [f"{sql} AS {axis}" for axis, sql in cartesian_sql(_POINT).items()]


def _grid_cell(cell_size: float) -> Column:
    return F.expr(
        f"struct({', '.join(f'floor({a} / {cell_size!r}D) AS {a}' for a in _AXES)})"
    )


def _chord_length(metres: float) -> float:
    """Convert a great-circle distance in metres to the straight-line (chord) distance."""
    return (
        2
        * EARTH_RADIUS_METRES
        * math.sin(min(metres / EARTH_RADIUS_METRES, math.pi) / 2)
    )
