"""File format for token ids, stored as compressed byte or bit planes with a chunk index.

Ids are split into fixed-size chunks. Each chunk is transposed so that each byte or bit position of
its ids forms a plane, and each plane is written as one zstandard frame. High-order planes are
nearly constant and compress to almost nothing. All numbers are little-endian:

    frames          in chunk order, lowest plane first; an all-zero plane takes no bytes
    chunk index     int64: the start offset of each frame, then the end offset of the last
    document table  one ``DOCUMENT_DTYPE`` record per document, in order
    footer          ``FOOTER``
"""

import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

MAGIC = b"IDPLANE1"
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("id_is_null", "?"), ("n_tokens", "<i8")])
# Bits per plane, ids per chunk, number of ids, number of documents, index offset, magic.
FOOTER = struct.Struct("<5q8s")

_ID_DTYPE = np.dtype("<u4")
_OFFSET_DTYPE = np.dtype("<i8")


@dataclass(frozen=True)
class PlaneFormat:
    """``plane_bits`` is 8 for byte planes or 1 for bit planes; ``level`` is the zstandard level."""

    plane_bits: int = 8
    chunk_ids: int = 1 << 17
    level: int = 3

    def __post_init__(self) -> None:
        if self.plane_bits not in (1, 8) or self.chunk_ids < 1:
            raise ValueError(
                "Planes are 1 or 8 bits wide, and a chunk holds at least one id"
            )

    @property
    def planes(self) -> int:
        """The number of planes per chunk."""
        return 8 * _ID_DTYPE.itemsize // self.plane_bits

    def shuffle(self, ids: np.ndarray) -> np.ndarray:
        """Transpose a chunk of ids into one row of bytes per plane."""
        planes = np.ascontiguousarray(
            ids.astype(_ID_DTYPE).view(np.uint8).reshape(-1, _ID_DTYPE.itemsize).T
        )
        if self.plane_bits == 8:
            return planes
        bits = np.unpackbits(planes, axis=0, bitorder="little")
        return np.packbits(bits, axis=1, bitorder="little")

    def unshuffle(self, planes: np.ndarray, count: int) -> np.ndarray:
        """Reconstruct ``count`` ids from their planes."""
        if self.plane_bits == 1:
            bits = np.unpackbits(planes, axis=1, count=count, bitorder="little")
            planes = np.packbits(bits, axis=0, bitorder="little")
        return np.stack(planes, axis=1).view(_ID_DTYPE).ravel()


class PlaneWriter:
    """Appends documents to a stream, buffering less than one chunk of ids between calls."""

    def __init__(self, stream: pa.NativeFile, layout: PlaneFormat):
        self.n_documents = self.n_tokens = 0
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(
            level=layout.level, write_checksum=True
        )
        self._pending = np.empty(0, np.int32)
        self._index = [0]
        self._documents: list[bytes] = []

    def add(self, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Append documents, given their concatenated token ``ids`` and per-document ``lengths``."""
        columns = [
            doc_ids.fill_null(0).to_numpy(),
            doc_ids.is_null().to_numpy(False),
            lengths,
        ]
        self._documents.append(
            np.rec.fromarrays(columns, dtype=DOCUMENT_DTYPE).tobytes()
        )
        self.n_documents += len(lengths)
        self.n_tokens += len(ids)
        self._pending = np.concatenate([self._pending, ids])
        while len(self._pending) >= self._layout.chunk_ids:
            self._write_chunk()

    def finish(self) -> None:
        """Flush any partial chunk and write the tables and footer. Does not close the stream."""
        if len(self._pending):
            self._write_chunk()
        layout = self._layout
        sizes = (self.n_tokens, self.n_documents, self._index[-1])
        self._stream.write(np.array(self._index, _OFFSET_DTYPE).tobytes())
        self._stream.write(b"".join(self._documents))
        self._stream.write(
            FOOTER.pack(layout.plane_bits, layout.chunk_ids, *sizes, MAGIC)
        )

    def _write_chunk(self) -> None:
        chunk, self._pending = np.split(self._pending, [self._layout.chunk_ids])
        for plane in self._layout.shuffle(chunk):
            frame = self._compressor.compress(plane.tobytes()) if plane.any() else b""
            self._stream.write(frame)
            self._index.append(self._index[-1] + len(frame))


class PlaneReader:
    """Random-access reader for a file's token ids. ``documents`` holds the document table."""

    def __init__(self, file: pa.NativeFile):
        footer = file.read_at(FOOTER.size, max(file.size() - FOOTER.size, 0))
        if len(footer) < FOOTER.size or not footer.endswith(MAGIC):
            raise ValueError("This is not a whole token file")
        plane_bits, chunk_ids, self.n_tokens, n_documents, index_offset, _ = (
            FOOTER.unpack(footer)
        )
        self._file = file
        self._layout = PlaneFormat(plane_bits, chunk_ids)
        self._decompressor = zstandard.ZstdDecompressor()
        tables = file.read_at(file.size() - index_offset, index_offset)
        n_frames = -(-self.n_tokens // chunk_ids) * self._layout.planes
        self._index = np.frombuffer(tables, _OFFSET_DTYPE, n_frames + 1)
        self.documents = np.frombuffer(
            tables, DOCUMENT_DTYPE, n_documents, self._index.nbytes
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the ids at positions ``[start, stop)``, reading only the chunks that hold them."""
        size, stop = self._layout.chunk_ids, min(stop, self.n_tokens)
        if start >= stop:
            return np.empty(0, _ID_DTYPE)
        chunks = [
            self._chunk(chunk_idx)
            for chunk_idx in range(start // size, -(-stop // size))
        ]
        return np.concatenate(chunks)[start % size :][: stop - start]

    def _chunk(self, chunk_idx: int) -> np.ndarray:
        layout = self._layout
        count = min(layout.chunk_ids, self.n_tokens - chunk_idx * layout.chunk_ids)
        offsets = self._index[chunk_idx * layout.planes :][: layout.planes + 1].tolist()
        frames = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
        planes = np.zeros((layout.planes, -(-count * layout.plane_bits // 8)), np.uint8)
        for plane, start, stop in zip(planes, offsets, offsets[1:]):
            if frame := frames[start - offsets[0] : stop - offsets[0]]:
                plane[:] = np.frombuffer(self._decompressor.decompress(frame), np.uint8)
        return layout.unshuffle(planes, count)
