"""Transitive closure of a directed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.operators.skew import salted_join
from panelwright.sources.workspace import checkpoint


def transitive_closure(edges: DataFrame, *, source: str, target: str) -> DataFrame:
    """Return every reachable (`source`, `target`) pair, with its shortest path length as `depth`.

    Cycles are allowed; a node is never paired with itself. Each iteration doubles the depth: given
    all pairs up to depth d, any new shortest path of up to 2d edges is a path of exactly depth d
    followed by a known path. A chain of a thousand edges therefore takes ten iterations, each of
    which extends only the frontier and checkpoints only the new pairs.
    """
    pair_keys = [source, target]
    not_self_loop = F.col(source) != F.col(target)
    direct = (
        edges.select(*pair_keys)
        .filter(not_self_loop)
        .distinct()
        .withColumn("depth", F.lit(1))
    )
    closure = new_pairs = checkpoint(direct)
    current_depth = 1
    while not (frontier := new_pairs.filter(F.col("depth") == current_depth)).isEmpty():
        path_prefixes = frontier.select(source, F.col(target).alias("_via"))
        # Size estimates are squared on each iteration, so leave broadcast decisions to AQE.
        extended_paths = (
            salted_join(
                path_prefixes, closure.withColumnRenamed(source, "_via"), "_via"
            )
            .filter(not_self_loop)
            .groupBy(*pair_keys)
            .agg((F.min("depth") + current_depth).alias("depth"))
        )
        new_pairs = checkpoint(extended_paths.join(closure, pair_keys, "left_anti"))
        closure = closure.unionByName(new_pairs)
        current_depth *= 2
    return closure
