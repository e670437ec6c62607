"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Each shard has many virtual nodes on the ring, and each row is positioned by the hash of its key.
Rows are processed in ring order and assigned to the first virtual node clockwise whose shard has
spare capacity (Mirrokni, Thorup and Zadimoghaddam, 2018). This bounds the load of every shard, and
adding a shard moves few rows.

Rows between the same two virtual nodes probe shards in the same order. It is therefore enough to
count the rows in each ring segment (the `stretch` column), allocate those counts to shards, and
rank the rows within each segment.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DateType,
    IntegralType,
    StringType,
    TimestampType,
)

from panelwright.llm.columns import AliasedTable
from panelwright.operators.ordered import with_row_number
from panelwright.operators.skew import apply_by_group_size, task_count
from panelwright.sources.literals import literal_table

# Collected and broadcast tables have at most twice this many rows, plus one per shard.
MAX_POINTS = 2**19

_RING_BITS = 63
_TIE_BREAKER_TYPES = (BinaryType, DateType, IntegralType, StringType, TimestampType)


@dataclass(frozen=True)
class HashRing:
    """A consistent-hash ring of `shards` shards, each with `virtual_nodes` virtual nodes.

    `slack` is spare capacity as a fraction of the row count. With no slack, shard row counts differ
    by at most one. With slack, fewer rows overflow to another shard.
    """

    shards: int
    virtual_nodes: int = 256
    slack: float = 0.0

    def __post_init__(self) -> None:
        if self.shards < 1 or self.virtual_nodes < 1 or self.slack < 0:
            raise ValueError(
                "a ring needs a shard, a virtual node and no negative slack"
            )
        if self.shards * self.virtual_nodes > MAX_POINTS:
            raise ValueError(
                f"a ring has at most {MAX_POINTS} points; use fewer virtual nodes"
            )

    def points(self) -> list[tuple[int, int]]:
        """Return the (position, shard) of each virtual node in ring order.

        Adding shards never moves existing virtual nodes.
        """
        return sorted(
            (
                xxhash.xxh64_intdigest(f"{shard}/{node}".encode()) >> 64 - _RING_BITS,
                shard,
            )
            for shard in range(self.shards)
            for node in range(self.virtual_nodes)
        )

    def capacities(self, n_rows: int) -> list[int]:
        """Return each shard's row capacity for a total of `n_rows` rows."""
        base_capacity, remainder = divmod(
            n_rows + math.ceil(n_rows * self.slack), self.shards
        )
        return [base_capacity + (shard < remainder) for shard in range(self.shards)]


class _ShardAllocation(NamedTuple):
    """A range of `rows` rows in a ring segment, starting at `first_rank`, assigned to one shard."""

    stretch: int
    first_rank: int
    rows: int
    shard: int
    first_slot: int


def assign_shards(df: DataFrame, ring: HashRing, *, key: str = "doc_id") -> DataFrame:
    """Add each row's `shard` and `slot`, a contiguous zero-based index within the shard.

    Rows are shuffled once. Null keys are treated like any other key. Rows with the same key are
    ordered by content hash and can overflow to other shards, so hot keys can't cause skew. The
    result doesn't depend on input order or partitioning.
    """
    spark = df.sparkSession
    source = AliasedTable(df)
    position = F.shiftrightunsigned(F.xxhash64(source[key]), 64 - _RING_BITS)
    tie_breakers = [
        f.name for f in source.rows.schema if isinstance(f.dataType, _TIE_BREAKER_TYPES)
    ]
    hashed_df = source.rows.withColumns(
        {
            "position": position,
            "content": F.xxhash64(source[key], *tie_breakers),
            "origin": F.spark_partition_id(),
        }
    )

    tasks_per_shard = math.ceil(task_count(spark) / ring.shards)
    segments = _RingSegments(ring, at_least=16 * ring.shards * tasks_per_shard)
    counts = dict(
        segments.locate(hashed_df, segments.table).groupBy("stretch").count().collect()
    )
    capacities = ring.capacities(sum(counts.values()))
    allocations = list(segments.deal(counts, capacities))

    # Each task handles a contiguous slot range of one shard. Segments aren't split across tasks, so
    # it also gets the overflow rows of the segment that fills the shard.
    first_allocations = [alloc for alloc in allocations if alloc.first_rank == 0]
    task_ids = [
        alloc.shard * tasks_per_shard
        + alloc.first_slot * tasks_per_shard // capacities[alloc.shard]
        for alloc in first_allocations
    ]
    used_segments = segments.table.take(
        pa.array([alloc.stretch for alloc in first_allocations], pa.int64())
    )
    segmented_df = segments.locate(
        hashed_df, used_segments.append_column("task", pa.array(task_ids, pa.int32()))
    )

    def add_rank(subset_df: DataFrame, *, bounded: bool) -> DataFrame:
        if bounded:
            subset_df = subset_df.repartitionById(ring.shards * tasks_per_shard, "task")
        keys = ["task", "stretch"]
        order = ["position", "content", "origin"]
        return with_row_number(
            subset_df, keys=keys, order=order, name="rank", bounded=bounded
        )

    schema = (
        "stretch bigint, first_rank bigint, rows bigint, shard int, first_slot bigint"
    )
    offset = F.col("rank") - F.col("first_rank")
    sharded_df = (
        apply_by_group_size(segmented_df, ["stretch"], add_rank)
        .join(F.broadcast(literal_table(spark, allocations, schema)), "stretch")
        .filter((offset >= 0) & (offset < F.col("rows")))
        .withColumn("slot", F.col("first_slot") + offset)
    )
    return source.restore(sharded_df, "shard", "slot")


def write_shards(
    df: DataFrame, ring: HashRing, path: str, *, key: str = "doc_id"
) -> DataFrame:
    """Write the output of `assign_shards` as Parquet to the new directory `path` and read it back.

    Each shard is a `shard=<number>` partition directory, and each file is sorted by slot.
    """
    sharded_df = assign_shards(df, ring, key=key)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return df.sparkSession.read.schema(sharded_df.schema).parquet(path)


class _RingSegments:
    """The ring split into segments at each virtual node and sector boundary.

    Sectors are equal-width buckets that serve as the equi-join key for segment lookups.
    """

    def __init__(self, ring: HashRing, at_least: int) -> None:
        positions, self._shards = zip(*ring.points(), strict=True)
        sector_bits = min(max(len(positions), at_least), MAX_POINTS).bit_length() - 1
        self._shift = _RING_BITS - sector_bits
        sector_ends = (np.arange(2**sector_bits) << self._shift) + (2**self._shift - 1)
        segment_ends = np.union1d(positions, sector_ends)
        self._next_point = np.searchsorted(positions, segment_ends).tolist()
        self.table = pa.table(
            {
                "stretch": np.arange(len(segment_ends)),
                "sector": segment_ends >> self._shift,
                "first": np.append(0, segment_ends[:-1] + 1),
                "last": segment_ends,
            }
        )

    def locate(self, df: DataFrame, segments: pa.Table) -> DataFrame:
        """Range-join each row to the segment that contains its `position`."""
        lookup_df = F.broadcast(df.sparkSession.createDataFrame(segments))
        in_sector = F.shiftright("position", self._shift) == F.col("sector")
        in_segment = F.col("position").between(F.col("first"), F.col("last"))
        return df.join(lookup_df, in_sector & in_segment).drop(
            "sector", "first", "last"
        )

    def deal(
        self, counts: Mapping[int, int], capacities: list[int]
    ) -> Iterator[_ShardAllocation]:
        """Allocate each segment's rows to shards in a single pass over the ring.

        Full shards stay full, so the search never needs to backtrack.
        """
        loads, node_index = [0] * len(capacities), 0
        for segment, count in sorted(counts.items()):
            node_index = max(node_index, self._next_point[segment])
            rank = 0
            while rank < count:
                shard = self._shards[node_index % len(self._shards)]
                if n_allocated := min(count - rank, capacities[shard] - loads[shard]):
                    yield _ShardAllocation(
                        segment, rank, n_allocated, shard, loads[shard]
                    )
                    loads[shard] += n_allocated
                    rank += n_allocated
                else:
                    node_index += 1
