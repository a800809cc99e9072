"""Detect near-duplicate documents using SimHash fingerprints and BK-tree search.

Fingerprints are deduplicated first, then sharded by subsets of their bits so that any two within
the Hamming radius share at least one shard. Each shard is indexed by one or more BK-trees of
bounded size. The search is exact.
"""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from funnelmart.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)
from funnelmart.llm.batches import WHITE_SPACE, Texts, map_texts
from funnelmart.llm.bk_trees import BKForest, build_bk_trees
from funnelmart.llm.components import UnionFind, find_min_reachable_nodes
from funnelmart.llm.corpus import filter_by_row_key, row_key, unique_column_name
from funnelmart.operators.joins import fits_broadcast
from funnelmart.session import write_scratch

HASH_SEED = 42

_ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_SHINGLE_BATCH_SIZE = 1 << 15
# Shard keys use enough bits that each shard holds about this many unrelated fingerprints.
_TARGET_SHARD_SIZE = 256


def _extract_shingles(
    texts: Texts, shingle_words: int
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return the space-joined words, shingle start and end offsets, and shingle counts per text."""
    words, n_words = texts.words(WHITE_SPACE)
    joined_words = np.insert(_ASCII_LOWER.take(words.data), words.offsets[1:], ord(" "))
    word_starts = words.offsets + np.arange(len(words) + 1)
    widths = np.minimum(n_words, shingle_words)
    counts = np.where(n_words > 0, n_words - widths + 1, 0)
    first_word_indices = concat_ranges(lengths_to_offsets(n_words)[:-1], counts)
    ends = word_starts[first_word_indices + np.repeat(widths, counts)] - 1
    return joined_words.tobytes(), word_starts[first_word_indices], ends, counts


def simhash(texts: Texts, shingle_words: int) -> np.ndarray:
    """Compute each text's fingerprint: the bits set in over half of its shingles' XXH64 hashes."""
    data, starts, ends, counts = _extract_shingles(texts, shingle_words)
    text_indices = lengths_to_row_indices(counts)
    bit_counts = np.zeros((len(texts), 64), np.int64)
    for batch_start in range(0, len(starts), _SHINGLE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        shingles = [
            data[start:end]
            for start, end in zip(starts[batch].tolist(), ends[batch].tolist())
        ]
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        text_starts = np.flatnonzero(np.diff(text_indices[batch], prepend=-1))
        for text_index, text_bits in zip(
            text_indices[batch][text_starts], np.split(bits, text_starts[1:])
        ):
            bit_counts[text_index] += text_bits.sum(axis=0, dtype=np.uint16)
    majority_bits = np.packbits(
        2 * bit_counts > counts[:, None], axis=1, bitorder="little"
    )
    return majority_bits.view("<i8").ravel()


def build_shard_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Return signed long bit masks such that any two fingerprints within radius match on one.

    If the bits are split into radius + k blocks, at least k blocks are identical. Larger inputs
    use a larger k, which produces more but smaller shards and finds the same pairs.
    """
    k = 1
    while radius + k < 64 and n_fingerprints > _TARGET_SHARD_SIZE * 2 ** (
        64 * k / (radius + k)
    ):
        k += 1
    block_masks = [
        sum(1 << bit for bit in range(block, 64, radius + k))
        for block in range(radius + k)
    ]
    return (
        np.array(list(map(sum, combinations(block_masks, k))), np.uint64)
        .view(np.int64)
        .tolist()
    )


def _build_shard_trees(
    fingerprints_df: DataFrame, radius: int, tree_size: int
) -> DataFrame:
    """Return one row per BK-tree with its ``shard``, ``part``, ``values`` and ``parents``."""
    masks = array(
        *(
            lit(mask).cast("long")
            for mask in build_shard_masks(fingerprints_df.count(), radius)
        )
    )
    shard = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask"))).alias("shard")
    sharded_df = fingerprints_df.withColumn("mask", explode(masks)).select(
        shard, "fingerprint"
    )
    part_counts_df = sharded_df.groupBy("shard").agg(
        ceil(count("*") / tree_size).alias("parts")
    )
    part = pmod(xxhash64("fingerprint"), coalesce("parts", lit(1))).alias("part")

    @arrow_udf("array<int>")
    def compute_tree_parents(values: pa.Array) -> pa.Array:
        sizes = values.value_lengths().to_numpy()
        parents = build_bk_trees(values.flatten().to_numpy(), sizes).astype(np.int32)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(sizes).astype(np.int32), parents
        )

    return (
        sharded_df.join(
            write_scratch(part_counts_df.filter(col("parts") > 1)), "shard", "left"
        )
        .select("shard", part, "fingerprint")
        .repartition("shard", "part")
        .groupBy("shard", "part")
        .agg(sort_array(collect_list("fingerprint")).alias("values"))
        .withColumn("parents", compute_tree_parents("values"))
    )


def _find_near_duplicate_edges(
    fingerprints_df: DataFrame, radius: int, tree_size: int
) -> DataFrame:
    """Return edges with the same connected components as all fingerprint pairs within radius."""

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probes, values, parents = (
                column.flatten().to_numpy() for column in batch.columns
            )
            forest = BKForest(
                values, parents, batch["values"].value_lengths().to_numpy()
            )
            tree_indices = lengths_to_row_indices(
                batch["probes"].value_lengths().to_numpy()
            )
            nodes, node_indices = np.unique(
                np.concatenate([probes, values]), return_inverse=True
            )
            union_find = UnionFind(len(nodes))
            for probe_indices, value_indices in forest.search(
                probes, tree_indices, radius
            ):
                union_find.link(
                    node_indices[probe_indices],
                    node_indices[len(probes) + value_indices],
                )
            roots = nodes[union_find.roots]
            yield pa.record_batch(
                {"node": nodes[roots != nodes], "other": roots[roots != nodes]}
            )

    trees_df = write_scratch(_build_shard_trees(fingerprints_df, radius, tree_size))
    # Each fingerprint probes its own tree and the earlier trees in the same shard.
    parts = explode(sequence(lit(0).cast("long"), "part"))
    probes_df = trees_df.select(
        "shard", parts.alias("part"), col("values").alias("probes")
    )
    if fits_broadcast(trees_df):
        trees_df = broadcast(trees_df)
    searches_df = probes_df.join(trees_df, ["shard", "part"]).select(
        "probes", "values", "parents"
    )
    return searches_df.mapInArrow(search_trees, "node long, other long")


def _assign_groups(
    docs: DataFrame, shingle_words: int, radius: int, tree_size: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``group`` (its cluster's min fingerprint)."""
    if shingle_words < 1 or tree_size < 1 or not 0 <= radius < 64:
        raise ValueError(
            "Shingles and trees cannot be empty, and the radius is 0 to 63 bits"
        )
    fingerprint = map_texts(
        docs.sparkSession, lambda texts: pa.array(simhash(texts, shingle_words)), "long"
    )
    keyed_df = write_scratch(
        docs.select(row_key().alias("key"), fingerprint.alias("fingerprint"))
    )
    fingerprints_df = write_scratch(keyed_df.select("fingerprint").distinct())
    components_df = find_min_reachable_nodes(
        _find_near_duplicate_edges(fingerprints_df, radius, tree_size)
    ).toDF("fingerprint", "group")
    grouped_df = keyed_df.join(write_scratch(components_df), "fingerprint", "left")
    return grouped_df.withColumn("group", coalesce("group", "fingerprint"))


def cluster_by_simhash(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, tree_size: int = 1024
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (a signed long) and ``component_id``.

    Texts are split on ASCII whitespace, and A to Z are lowercased. A text shorter than
    ``shingle_words`` forms a single shingle, and a text with no words has fingerprint 0.
    Fingerprints within Hamming distance ``radius`` are connected, and ``component_id`` is the
    smallest non-null id in the connected component.

    A shard with more than ``tree_size`` fingerprints is split into several trees, all of which are
    searched. The trees are broadcast if their stored size is within Spark's broadcast threshold.
    Otherwise, each tree is shuffled only to the tasks that search it.
    """
    grouped_df = _assign_groups(docs, shingle_words, radius, tree_size)
    grouped_df = write_scratch(grouped_df.select("key.doc_id", "fingerprint", "group"))
    component_ids_df = write_scratch(
        grouped_df.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    )
    return grouped_df.join(component_ids_df, "group").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, tree_size: int = 1024
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each ``cluster_by_simhash`` cluster.

    Ties on id are broken by text hash, and any remaining ties arbitrarily. Documents are joined
    against the keys that have rows to drop, which are usually far fewer than the keys to keep. No
    other text is shuffled as long as those keys fit within Spark's broadcast threshold.
    """
    grouped_df = _assign_groups(docs, shingle_words, radius, tree_size)
    key_counts_df = write_scratch(grouped_df.groupBy("group", "key").count())
    sort_key = struct(isnull("key.doc_id"), "key", "count")
    canonical_keys_df = write_scratch(
        key_counts_df.groupBy("group")
        .agg(F.min(sort_key).alias("first"))
        .select("first.key", (col("first.count") > 1).alias("repeated"))
    )
    duplicate_keys_df = key_counts_df.select("key").join(
        canonical_keys_df.filter(~col("repeated")), "key", "left_anti"
    )
    unique_df = filter_by_row_key(docs, write_scratch(duplicate_keys_df), "left_anti")
    if canonical_keys_df.filter("repeated").isEmpty():
        return unique_df
    exact_duplicates_df = filter_by_row_key(
        docs, canonical_keys_df.filter("repeated"), "left_semi"
    )
    key_col = unique_column_name(docs, "key")
    return unique_df.union(
        exact_duplicates_df.withColumn(key_col, row_key())
        .dropDuplicates([key_col])
        .drop(key_col)
    )
