"""Exact set similarity within arbitrarily large groups, tiled to bound memory usage."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tripflow.llm.frames import with_group_aggregates

# Approximate limits on the number of elements and sets on each side of a tile.
TILE_ELEMENTS = 1 << 19
TILE_SETS = 512
_SLAB_COLUMNS = 2048


def _intersection_sizes(
    sets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the ``left`` and ``right`` sets."""
    elements = sets.flatten().to_numpy()
    order = np.argsort(elements)
    set_indices = pc.list_parent_indices(sets).to_numpy()[order]
    is_new = np.append(True, np.diff(elements[order]) != 0)
    is_shared = ~(is_new & np.append(is_new[1:], True))
    set_indices = set_indices[is_shared]
    columns = np.cumsum(is_new[is_shared]) - 1
    n_columns = columns[-1] + 1 if len(columns) else 0

    intersections = np.zeros((len(left), len(right)))
    for start in range(0, n_columns, _SLAB_COLUMNS):
        entries = slice(*np.searchsorted(columns, [start, start + _SLAB_COLUMNS]))
        incidence = np.zeros(
            (len(sets), min(_SLAB_COLUMNS, n_columns - start)), np.float32
        )
        incidence[set_indices[entries], columns[entries] - start] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component, given an edge list."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        np.minimum.at(roots, dst, roots[src])
        roots = roots[roots]
    return roots


def _find_spanning_links(tile: pa.Table, threshold: float) -> pa.Table:
    """Return an edge from each non-root node to its component root in a tile's similarity graph."""
    tile = tile.sort_by("node")
    sets = tile["bag"].combine_chunks()
    nodes = tile["node"].to_numpy()
    left, right = (np.flatnonzero(tile[side].to_numpy()) for side in ("left", "right"))
    sizes = sets.value_lengths().to_numpy()
    intersections = _intersection_sizes(sets, left, right)
    unions = sizes[left, None] + sizes[None, right] - intersections
    left_matches, right_matches = np.nonzero(intersections / unions >= threshold)
    roots = nodes[
        _find_component_roots(len(nodes), left[left_matches], right[right_matches])
    ]
    return pa.table({"node": nodes[roots != nodes], "root": roots[roots != nodes]})


def similar_links(
    groups: DataFrame, bags: DataFrame, threshold: float, folder: str
) -> DataFrame:
    """Compare each group's pivots with all its members and return edges connecting similar nodes.

    ``groups`` has columns ``group``, ``node``, ``size`` and ``pivot``; ``bags`` holds each node's
    set in ``bag``. Each group is split into chunks, pivots first, and each pivot chunk is compared
    with itself and every later chunk, one tile per chunk pair. Node pairs are never materialized
    as rows: the result has just enough (``node``, ``root``) edges to connect the pairs whose
    Jaccard similarity is at least ``threshold``.
    """
    pivot = col("pivot")
    chunk = col("chunk")
    partner = col("partner")
    chunk_fraction = greatest(col("size") / TILE_ELEMENTS, lit(1 / TILE_SETS))
    groups_with_counts = with_group_aggregates(
        groups,
        "group",
        folder,
        pivots=count_if(pivot),
        pivot_chunks=ceil(F.sum(when(pivot, chunk_fraction).otherwise(0))),
        other_chunks=ceil(F.sum(when(pivot, 0).otherwise(chunk_fraction))),
    )
    pivot_chunks = col("pivot_chunks")
    other_chunks = col("other_chunks")
    chunk_id = when(pivot, pmod(xxhash64("node"), pivot_chunks)).otherwise(
        pivot_chunks + pmod(xxhash64("node"), other_chunks)
    )
    n_partners = pivot_chunks + when(pivot, other_chunks).otherwise(0)
    tiles = (
        groups_with_counts.withColumn("chunk", chunk_id)
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .filter((chunk != partner) | (col("pivots") > 1))
        .select(
            "group",
            least(chunk, partner).alias("row"),
            greatest(chunk, partner).alias("column"),
            "node",
            (chunk <= partner).alias("left"),
            (chunk >= partner).alias("right"),
        )
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _find_spanning_links(tile, threshold)

    return (
        tiles.join(bags.select("node", "bag"), "node")
        .groupBy("group", "row", "column")
        .applyInArrow(compare_tile, "node bigint, root bigint")
    )
