"""Tests that extendible hashing splits only the buckets that exceed the size limit."""

from collections import Counter

import pytest

from funnelmart.llm import queries
from funnelmart.llm.sharding import ADDRESS_BITS, address, assign_shards, write_shards
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, read_stored_rows
from tests.support import to_multiset

REGULAR_ROWS = [(100 + n, generate_text(n, 5 + n % 40)) for n in range(400)]


def split(rows, max_bytes, bucket=1, depth=0):
    size = sum(len((text or "").encode()) for _, text, _ in rows)
    if size <= max_bytes or len({hash_bits for _, _, hash_bits in rows}) == 1:
        return [
            (doc_id, text, bucket, depth, size, size > max_bytes)
            for doc_id, text, _ in rows
        ]
    assignments = []
    for child_bucket in (2 * bucket, 2 * bucket + 1):
        child_rows = [
            row for row in rows if row[2] >> (ADDRESS_BITS - depth - 1) == child_bucket
        ]
        assignments += split(child_rows, max_bytes, child_bucket, depth + 1)
    return assignments


def test_shards_match_recursive_split_with_hot_key(spark, as_if_large):
    docs = documents(
        spark,
        REGULAR_ROWS + EDGE_CASE_ROWS + [(8, generate_text(n, 20)) for n in range(200)],
    )
    columns = "doc_id", "text", "shard_id", "shard_depth", "shard_bytes", "oversized"
    assignments = assign_shards(docs, 3000).select(*columns).collect()
    assert to_multiset(assignments) == to_multiset(
        split(docs.select("doc_id", "text", address()).collect(), 3000)
    )
    assert {row.doc_id for row in assignments if row.oversized} == {5, 6}


def test_adding_documents_moves_rows_only_to_descendant_shards(spark):
    before, after = (
        {
            row.doc_id: row
            for row in assign_shards(documents(spark, rows), 4000).collect()
        }
        for rows in (REGULAR_ROWS[:330], REGULAR_ROWS)
    )
    depth_deltas = {
        doc_id: after[doc_id].shard_depth - row.shard_depth
        for doc_id, row in before.items()
    }
    assert min(depth_deltas.values()) == 0 < max(depth_deltas.values())
    assert all(
        after[doc_id].shard_id >> depth_deltas[doc_id] == row.shard_id
        for doc_id, row in before.items()
    )


def test_write_shards_partitions_by_shard_id_and_preserves_columns(spark, tmp_path):
    docs = documents(spark, REGULAR_ROWS)
    stored_df = write_shards(docs, str(tmp_path / "shards"), 20_000)
    assert to_multiset(stored_df.select(docs.columns)) == to_multiset(docs)
    shard_sizes = Counter()
    for row in stored_df.collect():
        shard_sizes[f"shard_id={row.shard_id}"] += len(row.text.encode())
    assert shard_sizes.keys() == {
        path.name for path in tmp_path.glob("shards/shard_id=*")
    }
    assert len(shard_sizes) > 2 and max(shard_sizes.values()) <= 20_000


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert (
        write_shards(documents(spark, []), str(tmp_path / "shards"), 10).collect() == []
    )
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), 0)


def test_hash_shards_job_assigns_every_document(spark, small_tables):
    rows = read_stored_rows(small_tables, "documents", "doc_id", "text")
    assignments_df = queries.hash_shards(spark, small_tables).select(
        "doc_id", "n_bytes", "oversized"
    )
    assert to_multiset(assignments_df) == to_multiset(
        (doc_id, len(text.encode()), False) for doc_id, text in rows
    )
