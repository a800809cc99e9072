"""Find near-duplicate embeddings with an exact cosine similarity join over cover trees.

Identical vectors are deduplicated first. Each label's vectors are then partitioned into cover trees
of bounded size, so a large label is spread across many tasks. Vectors are bucketed by their side of
fixed hyperplanes, which keeps neighbours together. Spark prunes the tree pairs whose roots are too
far apart, and a task runs a dual-tree traversal on each remaining pair.

Vectors are compared only if they have the same non-null ``label`` and the same dimension. Null
vectors, zero vectors and vectors with a null or non-finite component never match.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    count,
    exists,
    floor,
    forall,
    isnotnull,
    lit,
    md5,
    pmod,
    size,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from funnelmart.llm.arrays import concat_ranges
from funnelmart.llm.batches import configure_python_workers
from funnelmart.llm.components import UnionFind, find_min_reachable_nodes
from funnelmart.llm.cover_tree import (
    NODE_DTYPE,
    DISTANCE_TOLERANCE,
    CoverTree,
    chord_distance,
    find_close_node_pairs,
)
from funnelmart.session import get_shuffle_partitions, write_scratch

# Number of leading components whose signs determine a vector's cell.
_CELL_BITS = 12
_TREE_SCHEMA = "space binary, tree long, centre array<double>, radius double, body binary, nodes binary"
# By default, Parquet buffers 100 rows (here, whole trees) in memory before its first size check.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
}


@dataclass(frozen=True)
class _Block:
    """A cover tree with the key (``names``) and input row count (``copies``) of each point."""

    tree: CoverTree
    names: pa.Array
    copies: np.ndarray

    @classmethod
    def load(cls, body: pa.Scalar, nodes: pa.Scalar) -> "_Block":
        batch = pa.ipc.open_stream(body.as_buffer()).read_next_batch()
        points = np.array(batch["unit"].flatten()).reshape(len(batch), -1)
        tree = CoverTree(points, np.frombuffer(nodes.as_py(), NODE_DTYPE))
        return cls(tree, batch["point"], batch["copies"].to_numpy())


def _build_cover_tree(members: pa.Table) -> pa.Table:
    members = members.sort_by("point").combine_chunks().to_batches()[0]
    vectors = members["vector"].flatten().to_numpy().reshape(len(members), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    tree, order = CoverTree.build(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    )
    unit_vectors = pa.FixedSizeListArray.from_arrays(
        tree.points.ravel(), tree.points.shape[1]
    )
    batch = (
        members.select(["point", "copies"])
        .take(order)
        .append_column("unit", unit_vectors)
    )
    with pa.ipc.new_stream(sink := pa.BufferOutputStream(), batch.schema) as writer:
        writer.write(batch)
    return pa.table(
        {
            "space": members["space"][:1],
            "tree": members["tree"][:1],
            "centre": [tree.points[0]],
            "radius": [tree.nodes["radius"][0]],
            "body": [sink.getvalue().to_pybytes()],
            "nodes": [tree.nodes.tobytes()],
        }
    )


def _md5_digest(*columns: Column) -> Column:
    return unhex(md5(to_json(struct(*columns))))


def _add_vector_keys(embeddings: DataFrame) -> DataFrame:
    """Return each row's ``vec_id`` and ``vector`` with its blocking and deduplication keys.

    ``space`` hashes the label and dimension. ``point`` hashes the label and embedding, and is null
    if the label is null or the vector is invalid.
    """
    vector = col("embedding").cast("array<double>")
    is_valid = (
        isnotnull("label")
        & forall(vector, lambda x: F.abs(x) < float("inf"))
        & exists(vector, lambda x: x != 0)
    )
    return embeddings.select(
        "vec_id",
        vector.alias("vector"),
        _md5_digest(col("label"), size(vector)).alias("space"),
        when(is_valid, _md5_digest(col("label"), col("embedding"))).alias("point"),
    )


def _build_trees(vectors: DataFrame, tree_size: int) -> DataFrame:
    """Build and materialize cover trees of about ``tree_size`` distinct points, one per row."""
    signs = transform(F.slice("vector", 1, _CELL_BITS), lambda x: (x > 0).cast("int"))
    points = write_scratch(
        vectors.filter(isnotnull("point"))
        .groupBy("space", "point", "vector")
        .agg(count("*").alias("copies"))
        .withColumn("cell", array_join(signs, ""))
    )
    # Pack adjacent cells into trees in order, and hash-partition large cells across several trees.
    space_window = Window.partitionBy("space")
    cell_size = col("count")
    cells = (
        points.groupBy("space", "cell")
        .count()
        .withColumn(
            "before", F.sum(cell_size).over(space_window.orderBy("cell")) - cell_size
        )
    )
    tree_id = floor((col("before") + pmod(xxhash64("point"), cell_size)) / tree_size)
    members = points.join(write_scratch(cells), ["space", "cell"]).select(
        "space", tree_id.alias("tree"), "point", "copies", "vector"
    )
    partitioned = members.repartition(
        get_shuffle_partitions(vectors.sparkSession), "space", "tree"
    )
    trees = partitioned.groupBy("space", "tree").applyInArrow(
        _build_cover_tree, _TREE_SCHEMA
    )
    return write_scratch(trees, _LARGE_ROW_PARQUET_OPTIONS)


def _find_candidate_tree_pairs(
    vectors: DataFrame, threshold: float, tree_size: int
) -> DataFrame:
    """Return the tree pairs, including self-pairs, whose roots are close enough to hold a match."""
    if tree_size < 1 or not -1 <= threshold <= 1:
        raise ValueError(
            "A tree holds at least one point, and a cosine lies from -1 to 1"
        )
    configure_python_workers(vectors.sparkSession)
    trees = _build_trees(vectors, tree_size)
    other_trees = trees.toDF("space", *(f"other_{name}" for name in trees.columns[1:]))
    squared_diffs = zip_with("centre", "other_centre", lambda x, y: (x - y) * (x - y))
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    prune_distance = (
        col("radius")
        + col("other_radius")
        + float(chord_distance(threshold))
        + DISTANCE_TOLERANCE
    )
    pairs = (
        trees.drop("body", "nodes")
        .join(other_trees.drop("other_body", "other_nodes"), "space")
        .filter((col("tree") <= col("other_tree")) & (distance <= prune_distance))
        .select("space", "tree", "other_tree")
    )
    return (
        pairs.join(trees.drop("centre", "radius"), ["space", "tree"])
        .join(other_trees.drop("other_centre", "other_radius"), ["space", "other_tree"])
        .repartition(
            get_shuffle_partitions(vectors.sparkSession), "space", "tree", "other_tree"
        )
    )


def _iter_block_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[_Block, _Block]]:
    """Deserialize each pair of trees, yielding the same object twice for a self-pair."""
    for batch in batches:
        for row in range(len(batch)):
            left = _Block.load(batch["body"][row], batch["nodes"][row])
            if batch["tree"][row] == batch["other_tree"][row]:
                yield left, left
            else:
                yield left, _Block.load(
                    batch["other_body"][row], batch["other_nodes"][row]
                )


def _summarize_links(left: _Block, right: _Block, threshold: float) -> pa.RecordBatch:
    """Return each matched point's link count and one spanning forest edge.

    The link count is the number of matching input rows that belong to other points. Node pairs are
    counted by their index ranges, so a dense cluster is never expanded into point pairs.
    """
    blocks = [left] if left is right else [left, right]
    point_keys = pa.concat_arrays([block.names for block in blocks])
    row_counts = np.concatenate([block.copies for block in blocks])
    row_offsets = np.cumsum([0, *row_counts])
    right_offset = len(point_keys) - len(right.names)
    link_counts, range_deltas = np.zeros((2, len(point_keys) + 1), np.int64)
    forest = UnionFind(len(point_keys))
    for left_nodes, right_nodes in find_close_node_pairs(
        left.tree, right.tree, threshold
    ):
        left_range = left_nodes["first"], left_nodes["first"] + left_nodes["size"]
        right_range = (
            right_nodes["first"] + right_offset,
            right_nodes["first"] + right_offset + right_nodes["size"],
        )
        directions = [(left_range, right_range), (right_range, left_range)]
        for (start, end), (other_start, other_end) in directions[: len(blocks)]:
            match_counts = row_offsets[other_end] - row_offsets[other_start]
            np.add.at(link_counts, start, match_counts)
            np.subtract.at(link_counts, end, match_counts)
            np.add.at(range_deltas, start + 1, 1)
            np.subtract.at(range_deltas, end, 1)
        forest.link(left_range[0], right_range[0])
    linked_to_previous = np.flatnonzero(np.cumsum(range_deltas))
    forest.link(linked_to_previous - 1, linked_to_previous)
    link_counts = np.cumsum(link_counts)[:-1] - (row_counts if left is right else 0)
    summary = pa.record_batch(
        {
            "node": point_keys,
            "other": point_keys.take(forest.roots),
            "links": link_counts,
        }
    )
    return summary.filter(pa.array(link_counts > 0))


def cluster_embeddings(
    embeddings: DataFrame, threshold: float = 0.93, tree_size: int = 4096
) -> DataFrame:
    """Cluster vectors by linking those with a cosine similarity of at least ``threshold``.

    Returns each row's ``vec_id``, its ``n_links`` to other rows, the smallest non-null id in its
    connected component as ``component_id``, and ``kept``, which is true if the row has that id.
    Duplicate rows link to each other. Similarity is computed in double precision.
    """

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _summarize_links(left, right, threshold)
            for left, right in _iter_block_pairs(batches)
        )

    vectors = write_scratch(_add_vector_keys(embeddings))
    tree_pairs = _find_candidate_tree_pairs(vectors, threshold, tree_size)
    edges = write_scratch(
        tree_pairs.mapInArrow(summarize, "node binary, other binary, links long")
    )
    link_counts = edges.groupBy(col("node").alias("point")).agg(
        F.sum("links").alias("links")
    )
    points = write_scratch(
        vectors.filter(isnotnull("point"))
        .groupBy("point")
        .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .join(link_counts, "point", "left")
        .withColumn("n_links", col("copies") - 1 + zeroifnull("links"))
        .filter(col("n_links") > 0)
        .join(find_min_reachable_nodes(edges).toDF("point", "group"), "point", "left")
        .withColumn("group", coalesce("group", "point"))
    )
    components = write_scratch(
        points.groupBy("group").agg(F.min("first_id").alias("component_id"))
    )
    linked_points = write_scratch(
        points.join(components, "group").select("point", "n_links", "component_id")
    )
    component_id = coalesce("component_id", "vec_id")
    return vectors.join(linked_points, "point", "left").select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def find_similar_pairs(
    embeddings: DataFrame, threshold: float = 0.93, tree_size: int = 4096
) -> DataFrame:
    """Return each pair of distinct vectors with a ``cosine`` of at least ``threshold``, once.

    Identical vectors are represented by their smallest id, as either ``vec_id`` or ``other_id``.
    """

    def expand_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for left, right in _iter_block_pairs(batches):
            for left_nodes, right_nodes in find_close_node_pairs(
                left.tree, right.tree, threshold
            ):
                right_nodes = np.repeat(right_nodes, left_nodes["size"])
                left_idx = np.repeat(
                    concat_ranges(left_nodes["first"], left_nodes["size"]),
                    right_nodes["size"],
                )
                right_idx = concat_ranges(right_nodes["first"], right_nodes["size"])
                if left is right:
                    left_idx, right_idx = (
                        left_idx[left_idx < right_idx],
                        right_idx[left_idx < right_idx],
                    )
                for start in range(0, len(left_idx), tree_size):
                    left_chunk = left_idx[start : start + tree_size]
                    right_chunk = right_idx[start : start + tree_size]
                    cosine = np.vecdot(
                        left.tree.points[left_chunk], right.tree.points[right_chunk]
                    )
                    columns = [
                        left.names.take(left_chunk),
                        right.names.take(right_chunk),
                        cosine,
                    ]
                    yield pa.record_batch(columns, ["point", "other", "cosine"])

    vectors = write_scratch(_add_vector_keys(embeddings))
    min_ids = write_scratch(vectors.groupBy("point").agg(F.min("vec_id")))
    return (
        _find_candidate_tree_pairs(vectors, threshold, tree_size)
        .mapInArrow(expand_pairs, "point binary, other binary, cosine double")
        .join(min_ids.toDF("point", "one"), "point")
        .join(min_ids.toDF("other", "two"), "other")
        .select(sort_array(array("one", "two")).alias("ids"), "cosine")
        .select(
            col("ids")[0].alias("vec_id"), col("ids")[1].alias("other_id"), "cosine"
        )
    )
