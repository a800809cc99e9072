"""Store a corpus as a single ordered stream of token ids in compressed plane files.

    <path>/files/*.planes   token ids, in the format defined by ``plane_file``
    <path>/manifest         Parquet: one row per file, with its start offset in the stream

Each task attempt writes to unique file names, and only files listed in the manifest are read. The
manifest is committed last, so failed and retried tasks are safe. Tasks access the files through
PyArrow, which supports mounted file systems, HDFS and the common object stores.
"""

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, spark_partition_id, xxhash64

from funnelmart.llm.arrays import lengths_to_offsets, iter_batch_ranges
from funnelmart.llm.batches import BATCH_BYTES, Texts, configure_python_workers
from funnelmart.llm.corpus import text_or_empty
from funnelmart.llm.pieces import LibraryEncoder, TextEncoder, read_byte_level_bpe
from funnelmart.llm.plane_file import PlaneFormat, PlaneReader, PlaneWriter
from funnelmart.session import write_scratch
from funnelmart.sources.files import Folder


def _resolve_files_uri(spark: SparkSession, path: str) -> str:
    """Resolve the plane file directory as Spark does and return a PyArrow-compatible URI."""
    files_dir = spark._jvm.org.apache.hadoop.fs.Path(path, "files")
    files_dir = files_dir.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(
        files_dir
    )
    return files_dir.toUri().toASCIIString().replace("s3a://", "s3://", 1)


def _sort_in_stream_order(docs: DataFrame) -> DataFrame:
    """Range-partition and sort. Input partition id breaks ties, so duplicates can span ranges."""
    sort_cols = ["doc_id", "text_hash"]
    df = docs.select(
        col("doc_id").cast("long"),
        make_valid_utf8("text").alias("text"),
        xxhash64(text_or_empty()).alias("text_hash"),
        spark_partition_id().alias("source"),
    )
    return df.repartitionByRange(*sort_cols, "source").sortWithinPartitions(*sort_cols)


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield document ids, concatenated token ids and per-document token counts in batches."""
    for batch in batches:
        doc_ids = batch["doc_id"]
        for texts in Texts.from_arrow(batch["text"]).in_batches():
            token_ids, offsets = encoder.encode(texts)
            yield doc_ids[: len(texts)], np.insert(
                token_ids, offsets[1:], end_id
            ), np.diff(offsets) + 1
            doc_ids = doc_ids[len(texts) :]


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    plane_format: PlaneFormat = PlaneFormat(),
    file_tokens: int = 1 << 26,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    A null or empty text produces only the end id. Null ids sort first, and rows with duplicate ids
    are all written, ordered by text hash. A file is closed after the batch of documents that brings
    it to ``file_tokens`` tokens. ``path`` must not already contain data. Returns the manifest,
    which is empty for empty input.
    """
    spark = docs.sparkSession
    if Folder(spark, path).names():
        raise FileExistsError(f"{path} is not empty")
    configure_python_workers(spark)
    uri = _resolve_files_uri(spark, path)
    broadcast_encoder = spark.sparkContext.broadcast(
        LibraryEncoder(read_byte_level_bpe(tokenizer_file))
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, files_dir = pyarrow.fs.FileSystem.from_uri(uri)
        encoded_batches = _encode_batches(batches, broadcast_encoder.value, end_id)
        for file_index, first_batch in enumerate(encoded_batches):
            file_name = f"{TaskContext.get().partitionId():08d}-{file_index:06d}-{uuid.uuid4().hex}.planes"
            fs.create_dir(files_dir)
            with fs.open_output_stream(f"{files_dir}/{file_name}") as stream:
                writer = PlaneWriter(stream, plane_format)
                for encoded_batch in chain([first_batch], encoded_batches):
                    writer.add(*encoded_batch)
                    if writer.n_tokens >= file_tokens:
                        break
                writer.finish()
                file_stats = [writer.n_documents], [writer.n_tokens], [stream.tell()]
            yield pa.record_batch(
                [[file_name], *file_stats],
                ["file", "n_documents", "n_tokens", "n_bytes"],
            )

    sorted_df = _sort_in_stream_order(docs).select("doc_id", "text")
    files_df = write_scratch(
        sorted_df.mapInArrow(
            write_partition,
            "file string, n_documents long, n_tokens long, n_bytes long",
        )
    )
    # An unpartitioned window is safe here: there is only one small row per file.
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    files_df.withColumn("start", start_offset).write.parquet(f"{path}/manifest")
    return spark.read.parquet(f"{path}/manifest")


def _read_document_batches(
    reader: PlaneReader, start_offset: int
) -> Iterator[pa.RecordBatch]:
    offsets = lengths_to_offsets(reader.documents["n_tokens"])
    for start, stop in iter_batch_ranges(offsets, BATCH_BYTES // 4):
        documents = reader.documents[start:stop]
        batch_offsets = offsets[start : stop + 1]
        token_ids = reader.read(int(batch_offsets[0]), int(batch_offsets[-1]))
        packed_ids = Texts(
            token_ids.view(np.uint8), 4 * (batch_offsets - batch_offsets[0])
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=documents["id_is_null"].copy()
                ),
                "start": start_offset + batch_offsets[:-1],
                "n_tokens": np.diff(batch_offsets),
                "ids": packed_ids.to_arrow().cast(pa.binary()),
            }
        )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, including the end id.
    """
    configure_python_workers(spark)
    uri = _resolve_files_uri(spark, path)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, files_dir = pyarrow.fs.FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{files_dir}/{entry['file']}") as file:
                yield from _read_document_batches(PlaneReader(file), entry["start"])

    manifest_df = spark.read.parquet(f"{path}/manifest").select("file", "start")
    return manifest_df.repartition(max(manifest_df.count(), 1)).mapInArrow(
        read_files, "doc_id long, start long, n_tokens long, ids binary"
    )
