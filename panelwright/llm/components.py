"""Connected components by iterative graph contraction.

Each task runs union-find on its local edges and assigns a root to each node. A node with multiple
roots connects them, producing a smaller graph of roots for the next iteration. Roots are chosen by
a hash that is reseeded every iteration, so the iteration count is logarithmic in component size.
No task has to hold an entire component or all the edges of one node.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.operators.skew import skew_aware_join
from panelwright.sources.workspace import materialise

MAX_BUFFERED_EDGES = 500_000

# 2**64 divided by the golden ratio. It is odd, so multiplying by it permutes the 64-bit integers.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

Batches = Iterable[pa.RecordBatch]


def connected_components(
    df: DataFrame, find_edges: Callable[[Batches], Batches] = iter
) -> DataFrame:
    """Return each `node` and its `component`, given (left, right) edges of non-null bigints.

    The edges are the rows of `df`, or the output of `find_edges` on each partition. `find_edges`
    runs in the worker that merges the edges, so they are never shuffled. A component's ID is an
    arbitrary one of its nodes.
    """
    levels = []
    while True:
        contract = partial(_contract_to_stars, len(levels), find_edges)
        stars = df.mapInArrow(contract, "node bigint, root bigint")
        roots = F.sort_array(F.collect_set("root")).alias("roots")
        level = materialise(stars.groupBy("node").agg(roots), "component-level")
        min_root = F.col("roots")[0]
        levels.append(level.select("node", min_root.alias("component")))
        multi_root_nodes = level.filter(F.size("roots") > 1)
        if multi_root_nodes.isEmpty():
            return reduce(_propagate_components, reversed(levels))
        df = multi_root_nodes.select(
            min_root.alias("left"), F.explode("roots").alias("right")
        )
        find_edges = iter


def _propagate_components(roots_df: DataFrame, level: DataFrame) -> DataFrame:
    """Assign each node in a level its root's component. An isolated root is its own component."""
    lookup = roots_df.select(
        F.col("node").alias("component"), F.col("component").alias("merged")
    )
    joined = skew_aware_join(level, lookup, "component", "left")
    component = F.coalesce("merged", "component").alias("component")
    return materialise(joined.select("node", component), "components")


def _contract_to_stars(
    level: int, find_edges: Callable[[Batches], Batches], batches: Batches
) -> Iterator[pa.RecordBatch]:
    buffer, edge_count = [], 0
    for batch in find_edges(batches):
        buffer.append(np.stack([batch["left"].to_numpy(), batch["right"].to_numpy()]))
        edge_count += batch.num_rows
        if edge_count >= MAX_BUFFERED_EDGES:
            yield _merge(np.hstack(buffer), level)
            buffer, edge_count = [], 0
    if buffer:
        yield _merge(np.hstack(buffer), level)


def _merge(edges: np.ndarray, level: int) -> pa.RecordBatch:
    """Run vectorised union-find: link each root to its lowest neighbour, then compress paths."""
    hashes = edges.ravel().view(np.uint64) + np.uint64(level)
    for _ in range(2):
        hashes = (hashes ^ hashes >> np.uint64(29)) * np.uint64(_HASH_MULTIPLIER)
    _, first_indices, endpoints = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes = edges.ravel()[first_indices]
    endpoints = endpoints.reshape(edges.shape)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch({"node": nodes, "root": nodes[parent]})
