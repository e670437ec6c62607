from __future__ import annotations

import random
import re
from functools import partial

import pytest
import xxhash
from pyspark.sql import functions as F

from panelwright.llm import queries
from panelwright.llm.components import connected_components
from panelwright.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    assign_grid_cells,
    group_near_duplicates,
    verified_links,
)
from panelwright.sources.literals import literal_table
from panelwright.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import settings


def signed(value):
    return value - (value >> 63 << 64)


def compute_reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def compute_reference_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return components


def compute_reference_groups(rows):
    fingerprints = [
        (doc_id, compute_reference_fingerprint(text)) for doc_id, text in rows
    ]
    values = {value for _, value in fingerprints}
    edges = [(a, b) for a in values for b in values if (a ^ b).bit_count() <= 2]
    components = compute_reference_components(values, edges)

    def get_min_doc_id(value):
        return min(
            (i for i, fp in fingerprints if fp in components[value] and i is not None),
            default=None,
        )

    return [(doc_id, value, get_min_doc_id(value)) for doc_id, value in fingerprints]


@pytest.fixture(scope="module")
def drifting_copies():
    """Build near-duplicate chains by replacing one word in each successive document."""
    rng = random.Random(1)
    words = generate_text(9, 400).split()
    rows = []
    for doc_id in rng.sample(range(100, 1000), 80):
        words[rng.randrange(len(words))] = "changed"
        rows.append((doc_id, " ".join(words)))
    return rows


@pytest.mark.parametrize(
    ("distance", "segments"), [(0, 32), (1, 16), (2, 32), (2, 2), (3, 8), (5, 4)]
)
def test_grid_finds_exactly_the_pairs_within_hamming_distance(
    spark, distance, segments
):
    rng, values = random.Random(distance), set()
    for centre in (0, 2**64 - 1, rng.getrandbits(64), rng.getrandbits(64)):
        bits = [0, 1, 62, 63, *rng.sample(range(2, 62), 6)]
        for _ in range(60):
            values.add(
                centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 5)))
            )
    fingerprints_df = literal_table(
        spark, [(signed(value),) for value in values], "fingerprint bigint"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        cells_df = assign_grid_cells(
            fingerprints_df, SimHash(max_distance=distance, segments=segments)
        )
        verify = partial(verified_links, distance)
        edges = cells_df.mapInArrow(verify, "left bigint, right bigint").collect()
    expected = [
        (a, b) for a in values for b in values if 0 < (a ^ b).bit_count() <= distance
    ]
    assert set(map(frozenset, edges)) == {
        frozenset(map(signed, pair)) for pair in expected
    }


def test_connected_components_on_path_star_and_random_graphs(spark, as_if_large):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(1500)] + [(-1, -n) for n in range(1, 1500)]
    edges += [
        (rng.randrange(5000, 6000), rng.randrange(5000, 6000)) for _ in range(600)
    ]
    edges_df = literal_table(spark, edges, "left bigint, right bigint").repartition(16)
    actual = connected_components(edges_df).collect()
    expected = compute_reference_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(node for node, _ in actual) == sorted(expected)
    assert all(component in expected[node] for node, component in actual)
    assert len({component for _, component in actual}) == len(
        set(map(id, expected.values()))
    )


def test_groups_match_brute_force_reference(spark, drifting_copies, either_route):
    rows = (
        EDGE_CASE_ROWS
        + drifting_copies
        + [(2000 + n, generate_text(5)) for n in range(60)]
    )
    docs = add_conflicting_columns(
        documents(spark, rows), "fingerprint", "component_id", "least"
    )
    expected = [
        (doc_id, signed(value), min_id)
        for doc_id, value, min_id in compute_reference_groups(rows)
    ]
    assert sort_rows(group_near_duplicates(docs).collect()) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_group(spark, either_route):
    rows = [
        (5, generate_text(1)),
        (3, generate_text(1).upper()),
        (None, generate_text(1)),
        (5, generate_text(2)),
    ]
    rows += [
        (None, generate_text(3)),
        (None, generate_text(3)),
        (7, None),
        (8, ""),
        *[(9, generate_text(4))] * 50,
    ]
    keyed_rows = [(*row, f"source{99 - n}") for n, row in enumerate(rows)]
    input_df = literal_table(
        spark, keyed_rows, "doc_id bigint, text string, key string"
    )
    docs = add_conflicting_columns(input_df, "won")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [keyed_rows[n] for n in (1, 3, 5, 6, -1)]
    assert sort_rows(
        deduplicated_df.select("doc_id", "text", "key").collect()
    ) == sort_rows(expected)


def test_deduplication_keeps_min_doc_id_per_chain(spark, drifting_copies):
    min_ids = {min_id for _, _, min_id in compute_reference_groups(drifting_copies)}
    actual = drop_near_duplicates(documents(spark, drifting_copies)).collect()
    assert len(min_ids) < 40 and sorted(row.doc_id for row in actual) == sorted(min_ids)


def test_empty_table(spark):
    docs = documents(spark, [])
    assert (
        group_near_duplicates(docs).collect()
        == drop_near_duplicates(docs).collect()
        == []
    )


def test_single_shingle_fingerprint_equals_its_hash(spark):
    groups = group_near_duplicates(documents(spark, [(1, " Two\tWORDS É")]))
    assert (
        groups.filter(F.col("fingerprint") == F.xxhash64(F.lit("two words É"))).count()
        == 1
    )


def test_near_duplicate_groups_query(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (doc_id, f"{value:016x}", min_id)
        for doc_id, value, min_id in compute_reference_groups(rows)
    ]
    actual = queries.near_duplicate_groups(spark, sample_dir).collect()
    assert sort_rows(actual) == sort_rows(expected)
