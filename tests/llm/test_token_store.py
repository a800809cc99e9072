"""Tests that token IDs round-trip through plane files losslessly and in order."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from funnelmart.llm import queries
from funnelmart.llm.plane_file import PlaneFormat, PlaneReader, PlaneWriter
from funnelmart.llm.token_store import read_token_store, write_token_store
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, read_stored_rows
from tests.support import LARGE_DATA_SETTINGS, to_multiset, session_settings


def serialize_plane_file(ids, plane_format):
    writer = PlaneWriter(stream := pa.BufferOutputStream(), plane_format)
    for doc_id, token_ids in enumerate(np.array_split(ids, 3)):
        writer.add(pa.array([doc_id]), token_ids, np.array([len(token_ids)]))
    writer.finish()
    return stream.getvalue().to_pybytes()


def encode_to_bytes(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 2], "<u4").tobytes()


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("count", [0, 1, 100, 101, 1234])
def test_reads_arbitrary_token_ranges(plane_bits, count):
    ids = np.random.default_rng(count).integers(2**31, size=count).astype(np.int32)
    reader = PlaneReader(
        pa.BufferReader(
            serialize_plane_file(ids, PlaneFormat(plane_bits, chunk_ids=100))
        )
    )
    assert reader.documents["n_tokens"].sum() == reader.n_tokens == count
    for start, stop in [(0, count), (99, 101), (100, 200), (37, 5000), (7, 7)]:
        assert reader.read(start, stop).tolist() == ids[start:stop].tolist()


def test_planes_compress_better_than_raw_ids():
    ids = (np.random.default_rng(0).zipf(1.2, 200_000) % 50_000).astype(np.int32)
    assert len(serialize_plane_file(ids, PlaneFormat())) < len(
        zstandard.compress(ids.tobytes())
    )


def test_corruption_is_detected_and_isolated_to_its_chunk():
    ids = np.arange(1000, dtype=np.int32)
    content = bytearray(serialize_plane_file(ids, PlaneFormat(chunk_ids=100)))
    # Simulate corruption by flipping one bit.
    content[30] ^= 1
    reader = PlaneReader(pa.BufferReader(content))
    assert reader.read(100, 1000).tolist() == ids[100:].tolist()
    with pytest.raises(zstandard.ZstdError):
        reader.read(0, 1)
    with pytest.raises(ValueError, match="whole token file"):
        PlaneReader(pa.BufferReader(content[:-5]))


def test_edge_case_rows_form_contiguous_stream_across_files(
    spark, tmp_path, tokenizer, tokenizer_file
):
    rows = EDGE_CASE_ROWS + [(100 - n, generate_text(n, 30)) for n in range(60)]
    path = tmp_path / "my tokens"
    docs = documents(spark, rows)
    plane_format = PlaneFormat(plane_bits=1, chunk_ids=500)
    small_batch_settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    with session_settings(spark, LARGE_DATA_SETTINGS | small_batch_settings):
        manifest = write_token_store(
            docs, str(path), tokenizer_file, 2, plane_format, file_tokens=200
        )
    assert manifest.count() > 8
    (path / "files" / "00000000-000000-lost.planes").write_bytes(
        b"left by a task that was lost"
    )
    stored_rows = read_token_store(spark, str(path)).orderBy("start").collect()
    assert to_multiset(
        (row.doc_id, bytes(row.ids)) for row in stored_rows
    ) == to_multiset(
        (doc_id, encode_to_bytes(tokenizer, text)) for doc_id, text in rows
    )
    non_null_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [None, None, *non_null_ids]
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in stored_rows[:-1]]),
    ]
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, rows), str(path), tokenizer_file, 2)


def test_empty_input_produces_empty_store(spark, tmp_path, tokenizer_file):
    assert write_token_store(
        documents(spark, []), str(tmp_path), tokenizer_file, 2
    ).isEmpty()
    assert read_token_store(spark, str(tmp_path)).collect() == []


def test_token_planes_job_checksums_every_document(spark, small_tables, tokenizer):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_stored_rows(small_tables, "documents", "doc_id", "text")
    ):
        token_bytes = encode_to_bytes(tokenizer, text)
        expected.append((doc_id, start, len(token_bytes) // 4, zlib.crc32(token_bytes)))
        start += len(token_bytes) // 4
    assert to_multiset(queries.token_planes(spark, small_tables)) == to_multiset(
        expected
    )
