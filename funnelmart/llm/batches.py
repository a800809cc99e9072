"""Process text with NumPy inside Spark tasks, in batches of a few megabytes."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from funnelmart.llm.arrays import iter_batch_ranges
from funnelmart.session import add_library_to_worker_path

BATCH_BYTES = 4 << 20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_python_workers(spark: SparkSession) -> None:
    """Make this library importable on Python workers and set a small Arrow batch size if unset."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(BATCH_BYTES * 7 // 8))
    add_library_to_worker_path(spark)


def byte_set(members: bytes) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that is true for ``members``."""
    return np.isin(np.arange(256), list(members))


WHITE_SPACE = byte_set(b" \t\n\v\f\r")


@dataclass(frozen=True)
class Texts:
    """Byte strings in a contiguous buffer, where string i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, values: pa.Array) -> "Texts":
        """Create an instance from an Arrow string or binary array. Nulls become empty strings."""
        values = values.cast(pa.large_binary())
        if values.null_count:
            values = values.fill_null(b"")
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    def to_arrow(self, data_type: pa.DataType = pa.large_binary()) -> pa.Array:
        """Return a zero-copy Arrow view as a large binary or large string array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(data_type, len(self), buffers)

    def in_batches(self, max_bytes: int = BATCH_BYTES) -> Iterator["Texts"]:
        """Yield batches of whole texts up to ``max_bytes``. An oversized text gets its own batch."""
        for start, stop in iter_batch_ranges(self.offsets, max_bytes):
            offsets = self.offsets[start : stop + 1]
            yield Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def lower(self) -> "Texts":
        """Lowercase the texts using Unicode case mapping."""
        return Texts.from_arrow(pc.utf8_lower(self.to_arrow(pa.large_string())))

    def words(self, separators: np.ndarray) -> tuple["Texts", np.ndarray]:
        """Split on a ``byte_set`` of separators, returning all words and each text's word count."""
        is_word_byte = ~separators.take(self.data)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
        words = Texts(
            self.data[is_word_byte], np.concatenate([[0], np.cumsum(lengths)])
        )
        return words, np.diff(np.searchsorted(starts, self.offsets))

    def distinct(self) -> tuple["Texts", np.ndarray]:
        """Dictionary-encode the texts, returning the unique values and each text's index into them."""
        encoded = self.to_arrow().dictionary_encode()
        return Texts.from_arrow(encoded.dictionary), encoded.indices.to_numpy()


def map_texts(
    spark: SparkSession, func: Callable[[Texts], pa.Array], return_type: str
) -> Column:
    """Apply ``func``, which returns one value per text, to the ``text`` column as an Arrow UDF.

    Nulls are passed as empty strings, and invalid UTF-8 bytes as replacement characters.
    """
    configure_python_workers(spark)

    @arrow_udf(return_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(map(func, Texts.from_arrow(texts).in_batches())))

    return apply(make_valid_utf8("text"))
