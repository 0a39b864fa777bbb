"""Test SimHash fingerprints, near-duplicate pairs and groups against a brute-force reference."""

import re
from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pytest
from xxhash import xxh64_intdigest

from riskloom.llm import simhash
from riskloom.llm.graphs import connected_components
from riskloom.llm.simhash import SimHashSettings
from riskloom.session import get_parallelism
from riskloom.sources.tables import create_literal_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    count_id_text_pairs,
    generate_text,
)


def compute_expected_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = filter(
        None, (b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)))
    )
    hashes = [xxh64_intdigest(shingle, seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components |= dict.fromkeys(merged, merged)
    return components


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    words = generate_text(rng, 1500).split()
    near_duplicates = []
    for _ in range(40):
        words[rng.randrange(len(words))] = "changed"
        near_duplicates.append(" ".join(words))
    other_texts = [
        "Two\tWords",
        "two words",
        "two\xa0words",
        "É",
        "é",
        generate_text(rng, 30_000),
    ]
    texts = [*near_duplicates, *other_texts, *["the same short notice"] * 30]
    return [*zip(rng.sample(range(-50, 50), len(texts)), texts), *EDGE_CASE_ROWS]


def compute_expected_groups(rows):
    fingerprints = [compute_expected_simhash(text) for _, text in rows]
    edges = (
        pair
        for pair in combinations(set(fingerprints), 2)
        if hamming_distance(*pair) <= 2
    )
    components = find_connected_components(fingerprints, edges)
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        member_ids = {
            other_id
            for (other_id, _), other_fingerprint in zip(rows, fingerprints)
            if other_fingerprint in components[fingerprint]
        }
        yield doc_id, fingerprint, min(member_ids - {None}, default=None)


def test_assigns_fingerprint_and_min_id_of_component_to_every_row(spark, rows):
    actual_rows = simhash.find_near_duplicate_groups(
        make_documents(spark, rows)
    ).collect()
    unsigned_rows = (
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual_rows
    )
    assert Counter(unsigned_rows) == Counter(compute_expected_groups(rows))


def test_keeps_exactly_one_row_per_group(spark, rows):
    canonical_rows = {
        row
        for row, (*_, min_id) in zip(rows, compute_expected_groups(rows))
        if row[0] == min_id
    }
    assert count_id_text_pairs(
        simhash.drop_near_duplicates(make_documents(spark, rows))
    ) == Counter(canonical_rows)


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_finds_each_pair_exactly_once_with_small_lane_and_tile_sizes(spark, radius):
    rng = Random(radius)
    cluster_centers = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), n % 5)) for n in range(700)
    )
    fingerprints = {(rng.choice(cluster_centers) ^ mask) - 2**63 for mask in flip_masks}
    fingerprints_df = create_literal_table(
        spark, zip(fingerprints), "fingerprint bigint"
    )
    pairs_df = simhash.find_near_duplicate_pairs(
        fingerprints_df, SimHashSettings(radius=radius, lane_size=100, tile_size=8)
    )
    all_pairs = combinations(sorted(fingerprints, reverse=True), 2)
    assert sorted(pairs_df.collect()) == sorted(
        pair for pair in all_pairs if hamming_distance(*pair) <= radius
    )


@pytest.mark.parametrize("links_per_task", [50, 1000])
def test_connected_components_of_path_star_and_clique(spark, links_per_task):
    nodes = Random(2).sample(range(-200, 200), 130)
    star_edges = ((nodes[60], node) for node in nodes[61:120])
    edges = [*pairwise(nodes[:60]), *star_edges, *combinations(nodes[120:], 2)]
    edges_df = create_literal_table(
        spark, [(max(edge), min(edge)) for edge in edges], "high int, low int"
    )
    expected_roots = {
        (node, min(component))
        for node, component in find_connected_components(nodes, edges).items()
    }
    actual_roots = connected_components(edges_df, links_per_task).collect()
    assert sorted(actual_roots) == sorted(
        (node, root) for node, root in expected_roots if node != root
    )


def test_small_graph_uses_full_parallelism(spark, monkeypatch):
    edges_df = create_literal_table(
        spark, [(n + 1, n) for n in range(20)], "high int, low int"
    )
    original_map_in_arrow = type(edges_df).mapInArrow
    partition_counts = []

    def spy_map_in_arrow(df, *args):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(type(edges_df), "mapInArrow", spy_map_in_arrow)
    assert sorted(connected_components(edges_df).collect()) == [
        (n + 1, 0) for n in range(20)
    ]
    assert min(partition_counts) >= get_parallelism(spark)


def test_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(make_documents(spark, [])).isEmpty()
