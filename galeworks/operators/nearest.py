"""Exact k-nearest-neighbour search on the globe, at any distance and without a cross join.

Places (the query points) and sites are converted to unit vectors, so the poles and the antimeridian
need no special handling. Space is recursively split into cubes until each holds few enough sites
for one task; these leaf cubes are called tiles. Each place is first searched within its own tile,
so its candidate sites are never shuffled along with it. Only places that may have a nearer site
outside their tile then traverse the tree top-down to all tiles within their search radius. Tiles
with many places are salted across several tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    broadcast,
    coalesce,
    col,
    collect_list,
    cos,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    radians,
    row_number,
    sin,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from galeworks.operators import skew
from galeworks.operators.rows import with_expensive_columns
from galeworks.operators.skew import salted_join
from galeworks.operators.tile_search import make_tile_searcher
from galeworks.schemas import record
from galeworks.session import new_scratch_path
from galeworks.sources.datasets import materialize_parquet

EARTH_RADIUS_KM = 6371
# Distances in kilometres are tied if they are equal when rounded to this many decimals.
TIE_DECIMALS = 6
# A cube with at most this many sites is searched rather than split further.
TILE_SITES = 1 << 17

_AXES = ("x", "y", "z")
# The first level has 8 cubes per axis, and each further level splits them into 4 per axis. Cubes at
# the deepest level are several centimetres wide.
_ROOT_SPLIT_FACTOR = 8
_SPLIT_FACTOR = 4
_MAX_LEVEL = 13
# Edge length of the root cube enclosing the unit sphere.
_GRID_SPAN = "2.001D"
# Prevents pruning any cube or site that could be part of a tie.
_CHORD_TOLERANCE = 2 * 10**-TIE_DECIMALS / EARTH_RADIUS_KM

Summary = Callable[[Column], Mapping[str, Column]]


def great_circle_km(
    lat: Column | str,
    lon: Column | str,
    other_lat: Column | str,
    other_lon: Column | str,
) -> Column:
    """Return the haversine distance in kilometres between two points given in degrees."""
    lat, lon, other_lat, other_lon = (
        expr(coord) if isinstance(coord, str) else coord
        for coord in (lat, lon, other_lat, other_lon)
    )
    lat_term, lon_term = (
        sin(radians(delta) / 2) ** 2 for delta in (other_lat - lat, other_lon - lon)
    )
    haversine = lat_term + cos(radians(lat)) * cos(radians(other_lat)) * lon_term
    clamped = greatest(lit(0.0), least(lit(1.0), haversine))
    return 2 * EARTH_RADIUS_KM * asin(sqrt(clamped))


def _with_unit_vector(places: DataFrame) -> DataFrame:
    return places.selectExpr(
        "*",
        "cos(radians(lat)) * cos(radians(lon)) AS x",
        "cos(radians(lat)) * sin(radians(lon)) AS y",
        "sin(radians(lat)) AS z",
    )


def _cubes_per_axis(level: int) -> int:
    return _ROOT_SPLIT_FACTOR * _SPLIT_FACTOR ** (level - 1) if level else 1


def _cube(level: int) -> Column:
    """Return the cube at ``level`` containing a unit vector. Level 0 is the single root cube."""
    index_template = (
        f"floor(({{}} + 1) / {_GRID_SPAN} * {_cubes_per_axis(level)})"
        if level
        else "0L"
    )
    axis_indices = (f"{index_template.format(axis)} AS {axis}" for axis in _AXES)
    return expr(f"struct({level} AS level, {', '.join(axis_indices)})")


def _distance_to_cube_boundary(level: int) -> Column:
    """Return the distance from a unit vector to the nearest neighbouring cube at ``level``."""
    if not level:
        return lit(math.inf)
    grid_coords = (
        f"({axis} + 1) / {_GRID_SPAN} * {_cubes_per_axis(level)}" for axis in _AXES
    )
    face_distances = ", ".join(f"abs({coord} - rint({coord}))" for coord in grid_coords)
    return expr(f"least({face_distances}) * {_GRID_SPAN} / {_cubes_per_axis(level)}")


def _stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in scratch storage.

    Parquet takes a fraction of a checkpoint's space and gives the planner accurate size statistics.
    """
    return materialize_parquet(
        rows, new_scratch_path(rows.sparkSession, f"nearest-{label}")
    )


def _first(
    rows: DataFrame, count: int, partition_by: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first ``count`` rows per group. Each task applies the limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return rows.withColumn("_rank", rank).where(col("_rank") <= count).drop("_rank")


def _summarize_cubes(
    places: DataFrame, sites: DataFrame, within: Sequence[str]
) -> list[DataFrame]:
    """Compute each cube's place count, site count and site bounding box.

    Returns one DataFrame per level, from the root down to the tiles.
    """
    query_points = places.select(*within, "lat", "lon", lit(False).alias("is_site"))
    points = _with_unit_vector(
        query_points.union(sites.select(*within, "lat", "lon", lit(True)))
    )
    bbox_exprs = [
        expr(f"{bound}({axis}) FILTER (WHERE is_site) AS {bound}_{axis}")
        for axis in _AXES
        for bound in ("min", "max")
    ]
    levels: list[DataFrame] = []
    for level in range(_MAX_LEVEL + 1):
        level_points = points.withColumns(
            {"parent": _cube(max(level - 1, 0)), "cube": _cube(level)}
        )
        if levels:
            cubes_to_split = (
                levels[-1]
                .where("NOT is_tile")
                .select(*within, col("cube").alias("parent"))
            )
            if cubes_to_split.isEmpty():
                break
            level_points = level_points.join(
                _stored(cubes_to_split, "cut-cubes"), [*within, "parent"], "semi"
            )
        cubes = level_points.groupBy(*within, "parent", "cube").agg(
            expr("count_if(NOT is_site) AS place_count"),
            expr("count_if(is_site) AS site_count"),
            *bbox_exprs,
        )
        is_tile = f"site_count <= {TILE_SITES} OR {level == _MAX_LEVEL} AS is_tile"
        levels.append(_stored(cubes.selectExpr("*", is_tile), "cubes"))
    return levels


@dataclass(frozen=True)
class _NearestSiteSearch:
    """A nearest-neighbour search over ``sites``, with its spatial index and query parameters."""

    sites: DataFrame
    levels: Sequence[DataFrame]
    within: Sequence[str]
    count: int
    max_km: float

    @property
    def limit(self) -> float:
        """Maximum chord length to search. A chord never exceeds its arc or the diameter."""
        return min(self.max_km / EARTH_RADIUS_KM, 2.0)

    def in_cubes(self, rows: DataFrame) -> DataFrame:
        """Explode each row into its enclosing ``cube`` at every level, one of which is its tile."""
        cubes = explode(array(*map(_cube, range(len(self.levels)))))
        return _with_unit_vector(rows).select(*rows.columns, cubes.alias("cube"))

    def in_tiles(self, places: DataFrame, tiles: DataFrame) -> DataFrame:
        """Search each place's tile, adding its ``_level`` and the candidate sites as ``_found``.

        Rows whose ``cube`` is not in ``tiles`` are dropped.
        """
        join_keys = [*self.within, "cube"]
        place_cols = places.drop("cube").columns
        # A tile's sites are replicated to every salt bucket. This bucket size limits the extra
        # copies to half the number of places.
        rows_per_bucket = f"greatest(2 * site_count, {skew.MIN_HOT_ROWS})"
        num_buckets = expr(f"ceil(place_count / {rows_per_bucket}) AS _pieces")
        indexed_tiles = tiles.select(
            *join_keys, num_buckets, monotonically_increasing_id().alias("_tile")
        )
        indexed_tiles = _stored(indexed_tiles.where("_pieces > 0"), "tiles")
        salted_places = salted_join(places, indexed_tiles, join_keys, "lat").select(
            "_tile",
            pmod(xxhash64(*place_cols), "_pieces").alias("_piece"),
            col("cube.level").alias("_level"),
            *place_cols,
        )
        replicated_sites = (
            self.in_cubes(self.sites)
            .join(indexed_tiles, join_keys)
            .selectExpr(
                "_tile AS _tile",
                "explode(sequence(0L, _pieces - 1)) AS _piece",
                "lat",
                "lon",
                "site",
            )
        )
        site_type = (
            replicated_sites.select(struct("lat", "lon", "site")).schema[0].dataType
        )
        schema = record(
            salted_places.drop("_tile", "_piece").schema, _found=ArrayType(site_type)
        ).toNullable()
        cogrouped = salted_places.groupBy("_tile", "_piece").cogroup(
            replicated_sites.groupBy("_tile", "_piece")
        )
        search_tile = make_tile_searcher(
            to_arrow_schema(schema), self.count, self.limit, _CHORD_TOLERANCE
        )
        return cogrouped.applyInArrow(search_tile, schema)

    def ranked(self, places: DataFrame) -> DataFrame:
        """Add ``_nearest``: the top-k sites in ``_found``, nearest first, with ``distance_km``."""
        site_fields = self.sites.schema["site"].dataType.names

        def add_distance(candidate: Column) -> Column:
            distance = great_circle_km(
                "lat", "lon", candidate["lat"], candidate["lon"]
            ).alias("distance_km")
            return struct(
                *(candidate["site"][name].alias(name) for name in site_fields), distance
            )

        def add_sort_key(site: Column) -> Column:
            rounded_km = F.round(site["distance_km"], TIE_DECIMALS)
            return struct(rounded_km.alias("km"), site.alias("site"))

        # The id is the first field of the site struct, so it acts as the tie-breaker.
        candidates = transform(transform("_found", add_distance), add_sort_key)
        candidates_in_range = F.filter(candidates, lambda x: x["km"] <= self.max_km)
        nearest_sites = F.slice(sort_array(candidates_in_range), 1, self.count)["site"]
        return with_expensive_columns(places, _nearest=nearest_sites)

    def descend(self, frontier: DataFrame, level: int) -> DataFrame:
        """Expand each place's cubes into the child cubes that may contain a nearest site."""

        def build_chord_sql(axis_template: str) -> str:
            return f"sqrt({' + '.join(f'pow({axis_template.format(a=axis)}, 2)' for axis in _AXES)})"

        frontier = frontier.withColumnRenamed("cube", "parent")
        cubes = self.levels[level].where("site_count > 0")
        if level == 1 and not self.within:
            # Safe to broadcast: there are at most 8 * 8 * 8 cubes regardless of input size.
            joined_df = frontier.join(broadcast(cubes), "parent")
        else:
            joined_df = salted_join(frontier, cubes, [*self.within, "parent"], "lat")

        # If a cube has at least `count` sites, the farthest corner of their bounding box is an
        # upper bound on the search radius.
        max_distance = build_chord_sql("greatest(max_{a} - {a}, {a} - min_{a})")
        is_within_radius = f"at_least <= _reach + {_CHORD_TOLERANCE!r}D"
        child_cubes = _with_unit_vector(joined_df).selectExpr(
            *self.within,
            "lat",
            "lon",
            "cube",
            "is_tile",
            "site_count",
            f"{build_chord_sql('greatest(min_{a} - {a}, {a} - max_{a}, 0D)')} AS at_least",
            f"least(_reach, IF(site_count >= {self.count}, {max_distance}, NULL)) AS _reach",
        )
        min_radius = F.min("_reach").over(
            Window.partitionBy(*self.within, "lat", "lon")
        )
        candidate_cubes = child_cubes.where(is_within_radius).withColumn(
            "_reach", min_radius
        )
        return candidate_cubes.where(is_within_radius).drop("at_least")

    def across_tiles(self, places: DataFrame) -> DataFrame:
        """Collect ``_found`` candidates per distinct place from all tiles within its ``_reach``."""
        place_keys = [*self.within, "lat", "lon"]
        frontier = places.groupBy(*place_keys).agg(F.min("_reach").alias("_reach"))
        frontier = frontier.withColumn("cube", _cube(0))
        tiles_by_level = []
        for level in range(1, len(self.levels)):
            child_cubes = _stored(self.descend(frontier, level), "descent")
            tiles_by_level.append(
                child_cubes.where("is_tile").select(*place_keys, "cube", "site_count")
            )
            frontier = child_cubes.where("NOT is_tile").select(
                *place_keys, "cube", "_reach"
            )
        place_tile_pairs = reduce(DataFrame.union, tiles_by_level)
        tiles = place_tile_pairs.groupBy(*self.within, "cube", "site_count").agg(
            F.count("*").alias("place_count")
        )
        candidates = self.in_tiles(place_tile_pairs.drop("site_count"), tiles)
        return candidates.groupBy(*place_keys).agg(
            flatten(collect_list("_found")).alias("_found")
        )


def find_nearest_sites(
    places: DataFrame,
    sites: DataFrame,
    site_id_col: str,
    count: int = 1,
    max_km: float = math.inf,
    within: Sequence[str] = (),
    summary: Summary | None = None,
) -> DataFrame:
    """Find the ``count`` nearest sites for each distinct ``lat`` and ``lon`` in ``places``.

    Each output row has the place, the site's other columns and ``distance_km``. Only sites at most
    ``max_km`` away that match the place on the ``within`` columns are considered, so a place may
    have fewer rows or none. Ties are broken by the smallest value of ``site_id_col``.

    Pass a ``summary`` function to avoid grouping these rows and joining them back. It receives the
    array of a place's sites, nearest first and possibly empty, and returns columns by name. The
    result is then every row of ``places`` with those columns added. In this mode, ``places`` is
    read several times.
    """
    place_keys = [*within, "lat", "lon"]
    site_cols = [name for name in sites.columns if name not in place_keys]
    if summary is None:
        distinct_places = _stored(places.select(*place_keys).distinct(), "places")
        nearest_df = find_nearest_sites(
            distinct_places,
            sites,
            site_id_col,
            count,
            max_km,
            within,
            lambda nearest: {"_sites": nearest},
        )
        return nearest_df.select(*place_keys, inline("_sites")).select(
            *place_keys, *site_cols, "distance_km"
        )

    site_struct = struct(
        site_id_col, *(name for name in site_cols if name != site_id_col)
    ).alias("site")
    is_valid = expr(" AND ".join(f"{name} IS NOT NULL" for name in place_keys))
    is_valid &= F.abs("lat") + F.abs("lon") < math.inf
    candidate_sites = _first(
        sites.where(is_valid), count, place_keys, site_id_col
    ).select(*place_keys, site_struct)
    candidate_sites = _stored(candidate_sites, "sites")
    valid_places = places.where(is_valid)
    search = _NearestSiteSearch(
        candidate_sites,
        _summarize_cubes(valid_places, candidate_sites, within),
        within,
        count,
        max_km,
    )
    tiles = reduce(DataFrame.union, search.levels).where("is_tile")
    same_tile_matches = search.ranked(
        search.in_tiles(search.in_cubes(valid_places), tiles)
    )

    def apply_summary(ranked_df: DataFrame, *extra_cols: Column) -> DataFrame:
        summary_cols = (
            column.alias(name) for name, column in summary(col("_nearest")).items()
        )
        return ranked_df.select(*places.columns, *summary_cols, *extra_cols)

    empty_array = array().cast(same_tile_matches.schema["_nearest"].dataType)
    invalid_places = apply_summary(
        places.where(~is_valid).withColumn("_nearest", empty_array)
    )
    if len(search.levels) == 1:
        return apply_summary(same_tile_matches).union(invalid_places)

    kth_distance_km = get("_nearest", count - 1)["distance_km"]
    search_radius = least(kth_distance_km / EARTH_RADIUS_KM, lit(search.limit))
    boundary_distance = get(
        array(*map(_distance_to_cube_boundary, range(len(search.levels)))), "_level"
    )
    cross_tile_radius = when(
        search_radius + _CHORD_TOLERANCE >= boundary_distance, search_radius
    ).alias("_reach")
    first_pass_df = _stored(
        apply_summary(_with_unit_vector(same_tile_matches), cross_tile_radius),
        "answers",
    )
    unresolved_df = first_pass_df.where("_reach IS NOT NULL").withColumn(
        "_row", xxhash64(*places.columns)
    )
    cross_tile_df = salted_join(
        unresolved_df, search.across_tiles(unresolved_df), place_keys, "_row", "left"
    )
    cross_tile_df = search.ranked(
        cross_tile_df.withColumn("_found", coalesce("_found", array()))
    )
    return (
        first_pass_df.where("_reach IS NULL")
        .drop("_reach")
        .union(apply_summary(cross_tile_df))
        .union(invalid_places)
    )
