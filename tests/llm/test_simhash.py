"""Tests that SimHash clusters match a brute-force pairwise comparison of fingerprints."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from funnelmart.llm import queries
from funnelmart.llm.bk_trees import BKForest, build_bk_trees
from funnelmart.llm.components import find_min_reachable_nodes
from funnelmart.llm.simhash import (
    drop_near_duplicates,
    build_shard_masks,
    cluster_by_simhash,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    lower,
    generate_text,
    find_connected_components,
    read_stored_rows,
)
from tests.support import to_multiset, make_df


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_simhash_clusters(rows):
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [fingerprint(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    return list(zip(ids, fingerprints, find_connected_components(ids, edges)))


def generate_near_duplicate_chain(count):
    rng = random.Random(2)
    words = generate_text(1, 900).split()
    for doc_id in rng.sample(range(100, 1000), count):
        words[rng.randrange(len(words))] = f"edit{doc_id}"
        yield doc_id, " ".join(words)


@pytest.mark.parametrize("radius", [0, 2, 4, 40])
def test_bk_tree_search_returns_exactly_the_values_within_radius(radius):
    bits = np.random.default_rng(radius).random((900, 64)) < 0.04
    values = np.packbits(bits, axis=1).view(np.int64).ravel() ^ -12345
    sizes = np.array([1, 599, 300])
    tree_ids = np.repeat(range(3), sizes)
    forest = BKForest(values, build_bk_trees(values, sizes), sizes)
    matches = [
        pair
        for batch in forest.search(values, tree_ids, radius)
        for pair in zip(*batch)
    ]
    within_radius = (
        np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= radius
    )
    assert sorted(matches) == list(
        zip(*np.nonzero(within_radius & (tree_ids[:, None] == tree_ids)))
    )


@pytest.mark.parametrize("count", [10, 10**8, 10**11])
def test_similar_fingerprints_share_a_shard_at_any_corpus_size(count):
    rng = random.Random(3)
    masks = build_shard_masks(count, 4)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(flipped_bits & mask == 0 for mask in masks)


def test_connected_components_handle_long_chains_and_hubs(spark):
    chain = random.Random(4).sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((900, n) for n in range(500, 600)),
        (7, None),
        (999, 999),
    ]
    expected = [(n, 0) for n in range(1, 150)] + [
        (n, 500) for n in [*range(501, 600), 900]
    ]
    components_df = find_min_reachable_nodes(
        make_df(spark, "node bigint, other bigint", edges)
    )
    assert to_multiset(components_df) == to_multiset(expected)


def test_clusters_match_brute_force_when_shards_are_split(spark, as_if_large):
    rows = [
        *EDGE_CASE_ROWS,
        *generate_near_duplicate_chain(120),
        *((2000 + n, "A  b\tC") for n in range(70)),
    ]
    clusters = cluster_by_simhash(documents(spark, rows), tree_size=4).collect()
    assert to_multiset((a, b % 2**64, c) for a, b, c in clusters) == to_multiset(
        brute_force_simhash_clusters(rows)
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [EDGE_CASE_ROWS[index] for index in (0, 3, 4, 5, 6, 8, 10, 12)]
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        expected
    )


def test_empty_input_produces_no_clusters(spark):
    assert cluster_by_simhash(documents(spark, [])).collect() == []


def test_simhash_duplicates_job_clusters_every_document(spark, small_tables):
    expected = brute_force_simhash_clusters(
        read_stored_rows(small_tables, "documents", "doc_id", "text")
    )
    clusters_df = queries.simhash_duplicates(spark, small_tables)
    assert to_multiset(clusters_df) == to_multiset(
        (a, f"{b:016x}", c) for a, b, c in expected
    )
