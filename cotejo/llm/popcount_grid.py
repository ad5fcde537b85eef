"""Link 64-bit fingerprints within a Hamming distance, using a range join on per-segment popcounts.

A fingerprint is split into segments, and each segment's popcount is one coordinate of a *point*. Every
differing bit changes one coordinate by at most one, so the Manhattan distance between two points is a lower
bound on the Hamming distance between their fingerprints.

Points within Manhattan distance d differ on at most d axes. If the axes are partitioned into d + 1 groups, each
spanning a grid of unit cells, such points must share a cell in at least one grid. The same holds for the
remaining axes within a cell, so oversized cells are subdivided recursively. Cells stay small at any scale.
Within each, a range sweep generates candidate pairs, the lower bound prunes them, and the rest are verified exactly.

A point is packed into one integer, with each count unary-encoded in its segment's bits. A bit mask then gives
its cell, and the Manhattan distance between two points is the popcount of their XOR.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    xxhash64,
)

from cotejo.llm.arrays import changes
from cotejo.llm.tasks import Chunks, stored
from cotejo.operators.joins import lookup
from cotejo.sources.workers import ship_library

_CELL_KEY = ["free_axes", "cell"]
_TILE_KEY = [*_CELL_KEY, "low_slice", "high_slice"]
EDGES_PER_BATCH = 1 << 18


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    segment_bits: int = 2,
    cell_rows: int = 2048,
) -> DataFrame:
    """Return edges (`node`, `peer`) spanning the connected components of `fingerprint`s within `max_distance` bits.

    Each cell's edges are reduced to a spanning forest, so a dense group yields far fewer edges than it has pairs.
    No task compares more than about twice `cell_rows` points with each other. Narrow segments preserve more
    information about a fingerprint, so they need fewer cell subdivisions than wide ones.
    """
    if segment_bits not in (2, 4, 8, 16, 32) or max_distance < 0:
        raise ValueError(
            "segment_bits must be 2, 4, 8, 16 or 32, and max_distance at least 0"
        )
    ship_library(fingerprints.sparkSession)
    num_grids = max_distance + 1
    axes = list(range(0, 64, segment_bits))
    points = (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("point", _embedding(axes, segment_bits))
    )
    points = points.withColumn("free_axes", lit(-1).cast("long"))
    if len(axes) >= num_grids:
        points = _assign_to_grids(points, axes, num_grids)

    tiles = []
    while True:
        sliced = _with_slices(
            stored(points.withColumn("cell", expr("point & ~free_axes"))), cell_rows
        )
        should_split = (col("slices") > num_grids) & (
            bit_count("free_axes") >= num_grids * segment_bits
        )
        tiles.append(_assign_to_tiles(sliced.filter(~should_split)))
        if sliced.filter(should_split).isEmpty():
            break
        points = _assign_to_grids(sliced.filter(should_split), axes, num_grids)

    sorted_tiles = (
        reduce(DataFrame.union, tiles)
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, bit_count("point"))
    )
    return sorted_tiles.mapInArrow(
        partial(_find_partition_edges, max_distance), "node long, peer long"
    ).distinct()


def _embedding(axes: list[int], segment_bits: int) -> Column:
    counts = {
        axis: f"bit_count(shiftrightunsigned(fingerprint, {axis}) & {2**segment_bits - 1}L)"
        for axis in axes
    }
    return expr(
        " | ".join(
            f"shiftleft(shiftleft(1L, {count}) - 1, {axis})"
            for axis, count in counts.items()
        )
    )


def _assign_to_grids(points: DataFrame, axes: list[int], num_grids: int) -> DataFrame:
    """Replicate each point once per grid. Grid g fixes every `num_grids`-th free axis, starting at index g."""
    segment_mask = 2 ** (64 // len(axes)) - 1
    free_masks = F.filter(
        array([shiftleft(lit(segment_mask).cast("long"), axis) for axis in axes]),
        lambda bits: bits.bitwiseAND(col("free_axes")) != 0,
    )
    grid_masks = F.filter(free_masks, lambda _, index: index % num_grids == col("grid"))
    remaining_axes = aggregate(
        grid_masks, col("free_axes"), lambda mask, bits: mask.bitwiseXOR(bits)
    )
    replicated = points.withColumn("grid", explode(lit(list(range(num_grids)))))
    return replicated.select("fingerprint", "point", remaining_axes.alias("free_axes"))


def _with_slices(points: DataFrame, cell_rows: int) -> DataFrame:
    slice_counts = points.groupBy(_CELL_KEY).agg(
        ceil(F.count("*") / cell_rows).alias("slices")
    )
    return lookup(
        points, stored(slice_counts.filter(col("slices") > 1)), _CELL_KEY
    ).fillna({"slices": 1})


def _assign_to_tiles(points: DataFrame) -> DataFrame:
    """Assign points to one tile per pair of slices, bounding task size for large cells not worth subdividing."""
    slice_id = pmod(xxhash64("fingerprint"), col("slices"))
    paired = points.withColumn("other", explode(sequence(lit(0), col("slices") - 1)))
    slice_columns = [
        least(slice_id, "other").alias("low_slice"),
        greatest(slice_id, "other").alias("high_slice"),
    ]
    return paired.select(*_CELL_KEY, *slice_columns, "fingerprint", "point")


def _find_partition_edges(
    max_distance: int, batches: Chunks
) -> Iterator[pa.RecordBatch]:
    """Realign a partition's sorted batches to tile boundaries and yield the edges within each tile."""
    buffer = np.empty((len(_TILE_KEY) + 2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        last_tile_start = np.flatnonzero(changes(*buffer[: len(_TILE_KEY)])).max(
            initial=0
        )
        yield _find_tile_edges(buffer[:, :last_tile_start], max_distance)
        buffer = buffer[:, last_tile_start:]
    yield _find_tile_edges(buffer, max_distance)


def _find_tile_edges(columns: np.ndarray, max_distance: int) -> pa.RecordBatch:
    """Sweep tiles for spanning edges. Points are sorted by coordinate sum, which differs by at most their distance."""
    *tile_key, fingerprints, points = columns.view(np.uint64)
    sweep_key = np.cumsum(changes(*tile_key)) * (65 + max_distance) + np.bitwise_count(
        points
    )
    range_ends = np.searchsorted(sweep_key, sweep_key + max_distance, "right")
    nodes, node_idx = np.unique(fingerprints.view(np.int64), return_inverse=True)
    roots = np.arange(len(nodes))
    edges = []
    num_pending = 0
    left, step = np.arange(len(fingerprints)), 1
    while len(left := left[left + step < range_ends[left]]):
        candidates = left[
            np.bitwise_count(points[left] ^ points[left + step]) <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(fingerprints[candidates] ^ fingerprints[candidates + step])
            <= max_distance
        ]
        edges.append([node_idx[matches], node_idx[matches + step]])
        step = step + 1
        num_pending = num_pending + len(matches)
        if num_pending >= EDGES_PER_BATCH:
            roots = _union_sets(roots, *np.hstack(edges))
            edges = []
            num_pending = 0
    if num_pending:
        roots = _union_sets(roots, *np.hstack(edges))
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[roots[has_parent]], "peer": nodes[has_parent]}
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each `left` and `right` pair, and return each node's root (the smallest node in its set)."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
