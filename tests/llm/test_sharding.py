from __future__ import annotations

import bisect
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from panelwright.llm import queries
from panelwright.llm.sharding import HashRing, assign_shards, write_shards
from panelwright.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    add_conflicting_columns,
)
from tests.support import get_max_partition_fraction


def ids(spark, count):
    return spark.range(count, numPartitions=4).toDF("doc_id")


def assert_balanced_contiguous_shards(rows, num_shards):
    shard_sizes = Counter(row.shard for row in rows)
    assert set(shard_sizes) <= set(range(num_shards))
    assert (
        max(shard_sizes.values())
        - min(shard_sizes[shard] for shard in range(num_shards))
        <= 1
    )
    assignments = sorted((row.shard, row.slot) for row in rows)
    assert assignments == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


@pytest.mark.parametrize(
    "ring", [HashRing(7, 3), HashRing(40), HashRing(5, 2, slack=0.2), HashRing(1, 1)]
)
def test_assign_shards_matches_sequential_assignment(spark, ring, either_route):
    docs = ids(spark, 3001)
    points = ring.points()
    capacities = ring.capacities(3001)
    shard_sizes = Counter()
    expected = []
    positions = docs.select(F.shiftrightunsigned(F.xxhash64("doc_id"), 1), "doc_id")
    for position, doc_id in sorted(positions.collect()):
        index = bisect.bisect_left(points, (position, 0))
        while shard_sizes[shard := points[index % len(points)][1]] == capacities[shard]:
            index += 1
        expected.append((doc_id, shard, shard_sizes[shard]))
        shard_sizes[shard] += 1
    assert sort_rows(assign_shards(docs, ring).collect()) == sort_rows(expected)


def test_adding_a_shard_reassigns_few_rows(spark):
    def get_reassignments(slack):
        sharded_dfs = (
            assign_shards(ids(spark, 50_000), HashRing(n, slack=slack))
            for n in (40, 41)
        )
        before, after = (dict(df.drop("slot").collect()) for df in sharded_dfs)
        return [after[doc_id] for doc_id in before if before[doc_id] != after[doc_id]]

    assert len(get_reassignments(0)) < 0.06 * 50_000
    assert set(get_reassignments(1)) == {40}


def test_edge_case_assignment_is_independent_of_row_order(spark, either_route):
    first, second = (
        assign_shards(
            add_conflicting_columns(
                documents(spark, rows, num_partitions), "Shard", "rank", "task"
            ),
            HashRing(5),
        )
        for rows, num_partitions in ((EDGE_CASE_ROWS, 1), (EDGE_CASE_ROWS[::-1], 4))
    )
    assert first.columns[-4:] == ["rank", "task", "shard", "slot"]
    rows = first.collect()
    assert sort_rows(rows) == sort_rows(second.collect())
    assert sort_rows(row[:2] for row in rows) == sort_rows(EDGE_CASE_ROWS)
    assert_balanced_contiguous_shards(rows, 5)


def test_skewed_key_is_spread_across_shards_and_partitions(spark, as_if_large):
    docs = ids(spark, 6000).select(
        F.when(F.col("doc_id") % 3 > 0, F.col("doc_id")).alias("doc_id"),
        F.col("doc_id").cast("string").alias("text"),
    )
    sharded_df = assign_shards(docs, HashRing(8))
    assert_balanced_contiguous_shards(sharded_df.collect(), 8)
    assert get_max_partition_fraction(sharded_df) < 0.2


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    written_df = write_shards(ids(spark, 500), HashRing(3), str(tmp_path / "shards"))
    assert_balanced_contiguous_shards(written_df.collect(), 3)
    files = list(tmp_path.glob("shards/shard=*/*.parquet"))
    assert 3 <= len(files) <= 9
    for slots in (pq.read_table(file)["slot"].to_pylist() for file in files):
        assert slots == sorted(slots)


def test_empty_table_and_invalid_ring_arguments(spark, tmp_path):
    assert (
        write_shards(
            documents(spark, []), HashRing(3), str(tmp_path / "none")
        ).collect()
        == []
    )
    for args in ((0,), (3, 0), (10_000, 10_000)):
        with pytest.raises(ValueError):
            HashRing(*args)


def test_shard_manifest_query(spark, sample_dir):
    rows = queries.shard_manifest(spark, sample_dir).collect()
    assert_balanced_contiguous_shards(rows, 40)
    docs = read_table(spark, sample_dir, "documents").collect()
    texts = [(doc.doc_id, doc.text.encode()) for doc in docs]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows") for doc_id, text in texts
    ]
    assert sort_rows(row[:4] for row in rows) == sort_rows(expected)
