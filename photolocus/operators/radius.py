"""Great-circle radius queries, implemented as equi-joins on grid cells.

Points are converted to unit vectors, so the poles and the antimeridian need no special case. The root cells
of the grid are cubes small enough that all points in one are within the radius of each other. Dense cells are
subdivided until their leaves hold few points, and every cell stores its bounding box, its weight and one
representative point (``witness``). These summaries resolve most queries; individual points are compared only
in leaves that intersect the radius boundary. This avoids generating all point pairs in dense areas.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from photolocus.execution import checkpoint, get_shuffle_partitions
from photolocus.functions.geo import (
    KM_DECIMALS,
    MEAN_RADIUS_KM,
    POINT_COLUMNS,
    chord_to_km,
    haversine_km,
    km_to_chord,
    unit_vector,
)
from photolocus.functions.numbers import round_to
from photolocus.kernels.spheres import aggregate_within_radius
from photolocus.operators.joins import Lookup, salt_skewed_keys

RADIUS_KM = 1.5
# A root cell's three grid indices are packed into one key, which limits the grid resolution.
KEY_BITS = 21
MIN_RADIUS_KM = 0.02
LEAF_POINTS = 1024
# A leaf's probes are split into batches of about this size to keep the row size bounded.
PARTY_PROBES = 4096
SPLIT_FACTOR = 4
# At this depth the cell size reaches the limit of double precision.
MAX_DEPTH = 20
# Root cells are joined on tiles of this many cells per axis, so a radius touches at most two tiles per axis.
TILE_CELLS = 4

AXES = "xyz"

# In the SQL below, a point is the prefix of its x, y and z columns, and a box is its min and max corner points.
Box = tuple[str, str]


def _cell_box(cell: str) -> Box:
    return f"{cell}.low.", f"{cell}.high."


def _point_box(point: str) -> Box:
    return point, point


def _flatten_point(point: str, prefix: str) -> list[str]:
    """Flatten a point struct into top-level columns, which are much faster to read in a join's inner loop."""
    return [f"{point}.{axis} AS {prefix}{axis}" for axis in AXES]


def _min_squared_distance_sql(a: Box, b: Box) -> str:
    """Build SQL for the minimum squared distance between two boxes."""
    return " + ".join(
        f"pow(greatest({a[0]}{i} - {b[1]}{i}, {b[0]}{i} - {a[1]}{i}, 0), 2)"
        for i in AXES
    )


def _max_squared_distance_sql(a: Box, b: Box) -> str:
    """Build SQL for the maximum squared distance between two boxes."""
    return " + ".join(
        f"pow(greatest({a[1]}{i} - {b[0]}{i}, {b[1]}{i} - {a[0]}{i}), 2)" for i in AXES
    )


def _squared_distance_sql(a: str, b: str) -> str:
    """Build SQL for the squared distance between two points."""
    return " + ".join(f"({a}{i} - {b}{i}) * ({a}{i} - {b}{i})" for i in AXES)


def _pack_key_sql(indices: list[str]) -> str:
    return " + ".join(
        f"shiftleft({index}, {KEY_BITS * i})" for i, index in enumerate(indices)
    )


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)


class Grid:
    """A spatial grid of cells and tiles sized for a given radius."""

    def __init__(self, km: float):
        if km < MIN_RADIUS_KM:
            raise ValueError(f"The radius must be at least {MIN_RADIUS_KM} km")
        self.chord = km_to_chord(km)
        self.limit = f"{self.chord**2!r}D"
        self.edge = self.chord / math.sqrt(3) * (1 - 1e-9)

    def _numbers(self, position: str, edge: float) -> list[str]:
        return [f"floor({position}.{axis} / {edge!r}D)" for axis in AXES]

    def root(self, position: str) -> Column:
        """Return the key of a position's root cell. Neighbouring cells tend to have similar keys."""
        return F.expr(_pack_key_sql(self._numbers(position, self.edge)))

    def cell(self, position: str, level: int) -> Column:
        """Return the key of a position's cell at the given level."""
        x, y, z = self._numbers(position, self.edge / SPLIT_FACTOR**level)
        return F.expr(f"struct({level} AS level, {x} AS x, {y} AS y, {z} AS z)")

    def tile(self, position: str) -> Column:
        """Return the key of a position's tile."""
        return F.expr(_pack_key_sql(self._numbers(position, self.edge * TILE_CELLS)))

    def with_tiles_around(self, df: DataFrame, box: Box) -> DataFrame:
        """Explode each row into one row per ``tile`` within the radius of its box."""
        margin = f"{self.chord * (1 + 1e-9)!r}D"
        edge = f"{self.edge * TILE_CELLS!r}D"
        index_cols = [f"tile_{axis}" for axis in AXES]
        for axis, index_col in zip(AXES, index_cols, strict=True):
            bounds = f"floor(({box[0]}{axis} - {margin}) / {edge}), floor(({box[1]}{axis} + {margin}) / {edge})"
            df = df.selectExpr("*", f"explode(sequence({bounds})) AS {index_col}")
        return df.withColumn("tile", F.expr(_pack_key_sql(index_cols))).drop(
            *index_cols
        )


class CellTree:
    """A hierarchical spatial index of valid photo locations, built for a given radius."""

    def __init__(
        self, photos: DataFrame, km: float = RADIUS_KM, leaf_points: int = LEAF_POINTS
    ):
        self.grid = Grid(km)
        self._levels, leaf_point_dfs = [], []
        points = checkpoint(
            photos.groupBy(unit_vector().alias("position")).agg(
                F.count("*").alias("weight")
            )
        )
        for level in range(MAX_DEPTH + 1):
            points = points.select(
                "position", "weight", self.grid.cell("position", level).alias("key")
            )
            cells = checkpoint(self._summarise(points, level, leaf_points))
            self._levels.append(cells)
            dense_cells = cells.filter("NOT cell.is_leaf").selectExpr(
                "cell.key", "true AS is_crowded"
            )
            if dense_cells.isEmpty():
                leaf_point_dfs.append(points)
                break
            flagged = checkpoint(Lookup(dense_cells, "key").join(points, "left"))
            leaf_point_dfs.append(
                flagged.filter("is_crowded IS NULL").select(points.columns)
            )
            points = flagged.filter("is_crowded")
        self._points = _union_all(leaf_point_dfs)

    def _summarise(self, points: DataFrame, level: int, leaf_points: int) -> DataFrame:
        low, high = (
            ", ".join(f"{agg}(position.{axis}) AS {axis}" for axis in AXES)
            for agg in ("min", "max")
        )
        representative = ", ".join(
            f"min_by(position.{axis}, xxhash64(position)) AS {axis}" for axis in AXES
        )
        cell_sql = (
            f"struct(key, struct({low}) AS low, struct({high}) AS high, struct({representative}) AS witness, "
            f"sum(weight) AS weight, count(*) <= {leaf_points} OR {level == MAX_DEPTH} AS is_leaf) AS cell"
        )
        cells = points.groupBy("key").agg(F.expr(cell_sql))
        return cells.select(
            "cell", self.grid.cell("cell.witness", level - 1).alias("parent")
        )

    def _with_near_roots(
        self, df: DataFrame, box: Box, min_tile: Column | None = None
    ) -> DataFrame:
        """Join each row to every root ``cell`` within the radius of its box, skipping tiles below ``min_tile``."""
        roots = Lookup(
            self._levels[0].select(
                "cell", self.grid.tile("cell.witness").alias("tile")
            ),
            "tile",
        )
        tiled = self.grid.with_tiles_around(df, box)
        pairs = roots.join(
            tiled if min_tile is None else tiled.filter(F.col("tile") >= min_tile)
        ).drop("tile")
        return pairs.filter(
            f"{_min_squared_distance_sql(box, _cell_box('cell'))} <= {self.grid.limit}"
        )

    def _near_root_pairs(self) -> DataFrame:
        """Return each pair of root cells within the radius once, with the lower key as ``a``.

        Cross-tile pairs are joined on the higher tile only, so a cell is replicated to about half of its nearby tiles.
        """
        own_tile = self.grid.tile("own.witness")
        cells = self._levels[0].selectExpr("cell AS own")
        is_lower = self.grid.root("own.witness") < self.grid.root("cell.witness")
        sides = {"a": ("own", "cell"), "b": ("cell", "own")}
        return (
            self._with_near_roots(cells, _cell_box("own"), own_tile)
            .filter(is_lower | (own_tile != self.grid.tile("cell.witness")))
            .select(
                [
                    F.when(is_lower, F.col(x)).otherwise(F.col(y)).alias(side)
                    for side, (x, y) in sides.items()
                ]
            )
        )

    def root_count(self) -> int:
        """Return the number of non-empty root cells."""
        return self._levels[0].count()

    def linked_roots(self) -> DataFrame:
        """Return a ``(source, target)`` edge for every two root cells with a pair of points within the radius."""
        sq_radius = self.grid.limit
        root_keys = {
            "source": self.grid.root("a.witness"),
            "target": self.grid.root("b.witness"),
        }
        pairs = self._near_root_pairs().withColumns(root_keys)
        edges, leaf_pairs = [], []
        for children in [*self._levels[1:], None]:
            pairs = checkpoint(
                pairs.selectExpr(
                    "*",
                    f"{_squared_distance_sql('a.witness.', 'b.witness.')} <= {sq_radius} AS is_linked",
                )
            )
            edges.append(pairs.filter("is_linked").select(*root_keys))
            unresolved = pairs.filter("NOT is_linked").drop("is_linked")
            if len(edges) > 1:
                unresolved = unresolved.join(
                    edges[-1].distinct(), list(root_keys), "left_anti"
                )
            leaf_pairs.append(
                unresolved.filter("a.is_leaf AND b.is_leaf").select(
                    *root_keys, "a.key", "b"
                )
            )
            if children is not None:
                pairs = self._open_pairs(
                    unresolved.filter("NOT (a.is_leaf AND b.is_leaf)"),
                    Lookup(children, "parent"),
                )

        probes = (
            _union_all(leaf_pairs)
            .join(self._points, "key")
            .filter(
                f"{_min_squared_distance_sql(_point_box('position.'), _cell_box('b'))} <= {sq_radius}"
            )
            .selectExpr(
                *root_keys, *_flatten_point("position", "probe_"), "b.key AS wanted"
            )
        )
        candidates = self._points.selectExpr("key AS offered", "position.*")
        matched = probes.join(
            candidates,
            F.expr(
                f"wanted = offered AND {_squared_distance_sql('probe_', '')} <= {sq_radius}"
            ),
            "left_semi",
        )
        return _union_all([*edges, matched.select(*root_keys)]).distinct()

    def _open_pairs(self, pairs: DataFrame, children: Lookup) -> DataFrame:
        """Expand each non-leaf cell of a pair into its children that are within the radius of the other cell."""
        for side in "ab":
            expanded = children.join(
                pairs.withColumn("parent", F.col(f"{side}.key")), "left"
            )
            pairs = expanded.withColumn(side, F.coalesce("cell", side)).drop(
                "parent", "cell"
            )
            pairs = pairs.filter(
                f"{_min_squared_distance_sql(_cell_box('a'), _cell_box('b'))} <= {self.grid.limit}"
            )
        return pairs

    def _search_leaves(self, probes_df: DataFrame) -> DataFrame:
        """Return the uncounted ``weight`` and minimum squared distance (``gap``) per probe and leaf within the radius.

        Each batch of probes is compared with all points of its leaf at once, so probe-point pairs never become rows.
        """
        probe_cols = [f"probe_{axis}" for axis in AXES]
        sq_radius = self.grid.chord**2
        points_df = self._points.select(
            "key", F.struct("position.*", "weight").alias("point")
        )
        *sides, join_keys = salt_skewed_keys(
            probes_df, points_df, ["key"], PARTY_PROBES, None
        )
        probes_df, points_df = (
            side.repartition(
                get_shuffle_partitions(side.sparkSession), *join_keys
            ).groupBy(join_keys)
            for side in sides
        )
        probe_batches = probes_df.agg(
            F.collect_list(F.struct(*probe_cols, "is_counted")).alias("probes")
        )
        joined = probe_batches.join(
            points_df.agg(F.collect_list("point").alias("points")), join_keys
        ).select("probes", "points")

        def split_by_leaf(lists: pa.ListArray, fields: list[str]) -> list[np.ndarray]:
            values = np.array(
                [lists.flatten().field(name).to_numpy() for name in fields]
            )
            return np.split(
                values, lists.value_lengths().to_numpy().cumsum()[:-1], axis=1
            )

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                probes, points = batch["probes"], batch["points"]
                leaves = zip(
                    split_by_leaf(probes, probe_cols),
                    split_by_leaf(points, [*AXES]),
                    split_by_leaf(points, ["weight"]),
                    strict=True,
                )
                results = [
                    aggregate_within_radius(probe_xyz, point_xyz, weights[0], sq_radius)
                    for probe_xyz, point_xyz, weights in leaves
                ]
                weights, sq_distances = map(np.concatenate, zip(*results, strict=True))
                *coords, is_counted = probes.flatten().flatten()
                weights[is_counted.to_numpy(zero_copy_only=False)] = 0
                yield pa.record_batch(
                    [*coords, weights, sq_distances], [*probe_cols, "weight", "gap"]
                ).filter(sq_distances <= sq_radius)

        return joined.mapInArrow(
            search_batches,
            f"{', '.join(f'{name} double' for name in probe_cols)}, weight long, gap double",
        )

    def neighbourhoods(self, probes: DataFrame) -> DataFrame:
        """Return ``n_neighbours`` and ``nearest_km`` for each distinct ``probe`` with photos within the radius."""
        sq_radius = self.grid.limit
        probe_box = _point_box("probe.")
        cell_box = _cell_box("cell")
        candidates = self._with_near_roots(probes, probe_box).withColumn(
            "is_counted", F.lit(False)
        )
        probe_exprs = _flatten_point("probe", "probe_")
        partial_results = []
        leaf_probes = []
        for children in [*self._levels[1:], None]:
            distances = candidates.selectExpr(
                "probe",
                "cell.key",
                "cell.is_leaf",
                f"{_min_squared_distance_sql(probe_box, cell_box)} AS least_gap",
                f"{_squared_distance_sql('probe.', 'cell.witness.')} AS gap",
                f"{_max_squared_distance_sql(probe_box, cell_box)} <= {sq_radius} AS is_inside",
                "if(is_counted, 0, cell.weight) AS weight",
            ).filter(f"least_gap <= {sq_radius}")
            distances = checkpoint(
                distances.withColumn(
                    "best_gap", F.min("gap").over(Window.partitionBy("probe"))
                )
            )
            partial_results.append(
                distances.filter("is_inside").selectExpr(*probe_exprs, "weight", "gap")
            )
            # A cell fully inside the radius is already counted, so search it only if it may hold the nearest point.
            unresolved = distances.filter("NOT is_inside OR least_gap < best_gap")
            leaf_probes.append(
                unresolved.filter("is_leaf").selectExpr(
                    *probe_exprs, "key", "is_inside AS is_counted"
                )
            )
            if children is not None:
                non_leaves = unresolved.filter("NOT is_leaf").selectExpr(
                    "probe", "key AS parent", "is_inside AS is_counted"
                )
                candidates = Lookup(children, "parent").join(non_leaves)

        probe_cols = [f"probe_{axis}" for axis in AXES]
        return (
            _union_all([*partial_results, self._search_leaves(_union_all(leaf_probes))])
            .groupBy(probe_cols)
            .agg(
                F.expr(
                    f"struct({', '.join(f'probe_{axis} AS {axis}' for axis in AXES)}) AS probe"
                ),
                F.sum("weight").alias("n_neighbours"),
                round_to(chord_to_km(F.sqrt(F.min("gap"))), KM_DECIMALS).alias(
                    "nearest_km"
                ),
            )
            .drop(*probe_cols)
        )


def count_neighbours(
    photos: DataFrame,
    candidates: DataFrame,
    km: float = RADIUS_KM,
    leaf_points: int = LEAF_POINTS,
) -> DataFrame:
    """Add to each photo the number of ``candidates`` within ``km`` and the distance to the nearest of them."""
    probes = photos.withColumn("probe", unit_vector())
    distinct_probes = (
        probes.select("probe")
        .distinct()
        .repartition(get_shuffle_partitions(photos.sparkSession), "probe")
    )
    neighbour_stats = CellTree(candidates, km, leaf_points).neighbourhoods(
        distinct_probes
    )
    return (
        Lookup.stored(neighbour_stats, "probe")
        .join(probes, "left")
        .drop("probe")
        .fillna({"n_neighbours": 0})
    )


def find_nearby_pairs(locations: DataFrame, km: float = RADIUS_KM) -> DataFrame:
    """Return each pair of distinct points within ``km`` of each other once, with the lower point as ``a``.

    Every such pair is materialised, so snap the points to a grid first to bound the neighbours per point.
    """
    grid = Grid(km)
    points = checkpoint(
        locations.select(*POINT_COLUMNS)
        .distinct()
        .select(
            F.struct(*POINT_COLUMNS).alias("point"), unit_vector().alias("position")
        )
    )
    points_by_tile = Lookup(
        points.select(F.col("point").alias("b"), grid.tile("position").alias("tile")),
        "tile",
    )
    pairs = points_by_tile.join(
        grid.with_tiles_around(points, _point_box("position.")).selectExpr(
            "point AS a", "tile"
        )
    )
    pair_coords = pairs.filter("a < b").selectExpr(
        *[f"{side}.{axis} AS {axis}_{side}" for side in "ab" for axis in POINT_COLUMNS]
    )
    distance = haversine_km(*pair_coords.columns, MEAN_RADIUS_KM)
    return pair_coords.filter(distance <= km).withColumn(
        "distance_km", round_to(distance, KM_DECIMALS)
    )
