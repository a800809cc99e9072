"""Test cover tree similarity search against a brute-force all-pairs comparison."""

from itertools import combinations

import numpy as np
import pytest

from funnelmart.llm import queries
from funnelmart.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    find_close_node_pairs,
)
from funnelmart.llm.embeddings import cluster_embeddings, find_similar_pairs
from tests.llm.support import find_connected_components
from tests.support import assert_tables_equal, to_multiset, run_sql

SCHEMA = "vec_id long, embedding array<double>, label int, point string, space string"


def generate_clustered_vectors(count, dim, seed):
    rng = np.random.default_rng(seed)
    centroids = np.random.default_rng(0).normal(size=(6, dim))[
        rng.integers(6, size=count)
    ]
    noise_scale = rng.choice([0, 1e-9, 0.02, 0.3, 1], (count, 1))
    points = centroids + noise_scale * rng.normal(size=(count, dim))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


ROWS = [
    *(
        (100 + n, vector.tolist(), n % 5 // 4)
        for n, vector in enumerate(generate_clustered_vectors(260, 5, 1))
    ),
    (1, None, 0),
    (2, [], 0),
    *((n, [0.0] * 5, 0) for n in (3, 4)),
    *((n, [1.0, None, 1.0, 1.0, 1.0], 0) for n in (5, 6)),
    *((n, [1.0, float("nan"), 1.0, 1.0, 1.0], 0) for n in (7, 8)),
    *((n, [1.0, float("-inf"), 1.0, 1.0, 1.0], 0) for n in (9, 10)),
    *((n, [1.0] * 5, None) for n in (11, 12)),
    *[(13, [1e300, 2e300], 0), (14, [1e-300, 2e-300], 0), (14, [1e-300, 2e-300], 0)],
    (None, [1.0, 2.1], 0),
]


def embeddings(spark, rows):
    return spark.createDataFrame([(*row, "extra", "extra") for row in rows], SCHEMA)


def brute_force_links(rows, threshold):
    normalized = {}
    for index, (_, vector, label) in enumerate(rows):
        vector = np.array(vector or [], float)
        if label is not None and np.isfinite(vector).all() and vector.any():
            vector /= np.abs(vector).max()
            normalized[index] = (label, len(vector)), vector / np.linalg.norm(vector)
    return [
        (a, b)
        for a, b in combinations(normalized, 2)
        if normalized[a][0] == normalized[b][0]
        and normalized[a][1] @ normalized[b][1] >= threshold
    ]


def test_cover_tree_levels_are_nested_and_radii_halve():
    tree, order = CoverTree.build(points := generate_clustered_vectors(500, 3, 2))
    assert sorted(order) == list(range(500)) and (tree.points == points[order]).all()
    for index in np.flatnonzero(tree.nodes["radius"] > DISTANCE_TOLERANCE):
        node = tree.nodes[index]
        children = tree.children(tree.nodes[index : index + 1])
        covered = tree.points[node["first"] :][: node["size"]]
        assert (
            np.linalg.norm(covered - covered[0], axis=1).max()
            <= node["radius"] + DISTANCE_TOLERANCE
        )
        assert (
            children["first"][0] == node["first"]
            and children["size"].sum() == node["size"]
        )
        assert (
            children["radius"].max()
            <= 2 ** np.ceil(np.log2(node["radius"])) / 2 + DISTANCE_TOLERANCE
        )


@pytest.mark.parametrize("width", [1, 2, 8, 64])
@pytest.mark.parametrize("threshold", [-0.5, 0.93, 0.9999])
def test_dual_tree_traversal_yields_each_close_pair_once(width, threshold):
    left, right = (
        CoverTree.build(generate_clustered_vectors(size, width, size))[0]
        for size in (150, 200)
    )
    pair_counts = np.zeros((150, 200), int)
    for left_nodes, right_nodes in find_close_node_pairs(left, right, threshold):
        for a, b in zip(left_nodes, right_nodes):
            pair_counts[
                a["first"] : a["first"] + a["size"], b["first"] : b["first"] + b["size"]
            ] += 1
    assert (pair_counts == (left.points @ right.points.T >= threshold)).all()


def test_splitting_a_label_across_trees_preserves_all_edges(spark, as_if_large):
    edges = brute_force_links(ROWS, 0.93)
    ids = [row[0] for row in ROWS]
    degrees = np.bincount(np.ravel(edges), minlength=len(ROWS))
    expected = [
        (a, b, c, a == c)
        for a, b, c in zip(ids, degrees, find_connected_components(ids, edges))
    ]
    assert to_multiset(
        cluster_embeddings(embeddings(spark, ROWS), tree_size=16)
    ) == to_multiset(expected)


def test_returns_each_pair_of_distinct_vectors_once(spark):
    distinct_rows = list(
        {(tuple(row[1]), row[2]): row for row in reversed(ROWS[:260])}.values()
    )
    edges = brute_force_links(distinct_rows, 0.9)
    pairs = find_similar_pairs(
        embeddings(spark, ROWS[:260]), 0.9, tree_size=50
    ).collect()
    expected = [sorted(distinct_rows[index][0] for index in edge) for edge in edges]
    assert to_multiset(row[:2] for row in pairs) == to_multiset(expected)
    assert min(row.cosine for row in pairs) >= 0.9


def test_empty_table_returns_no_clusters(spark):
    assert cluster_embeddings(embeddings(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, small_tables):
    expected = run_sql(queries.EMBEDDING_DUPLICATES_SQL, small_tables)
    assert_tables_equal(queries.embedding_duplicates(spark, small_tables), expected)
