"""Tokenize text with a cache, so that each distinct word is encoded only once.

A byte-level BPE tokenizer pre-tokenizes text into words and never merges across them. Text can thus
be split into pieces at any guaranteed word boundary, and the token ids of each piece can be cached.
"""

import json
import re
from abc import ABC, abstractmethod
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import Model
from tokenizers.pre_tokenizers import ByteLevel

from funnelmart.llm.batches import Texts, byte_set

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_TO_UNICODE = {byte: chr(byte) for byte in _PRINTABLE_BYTES} | {
    byte: chr(0x100 + idx)
    for idx, byte in enumerate(sorted({*range(0x100)} - {*_PRINTABLE_BYTES}))
}

# Per-worker cache limit. Once exceeded, the least frequently used pieces are evicted to halve it.
_MAX_CACHE_BYTES = 32 << 20
_CACHE_ENTRY_OVERHEAD = 24

_ASCII_SPACE = b" \t\n\r"
_PUNCTUATION = b'.,;:!?)"*#$%&'
_ALPHANUMERIC = byte_set(bytes(code for code in range(128) if chr(code).isalnum()))
_CONTROL_OR_SPACE = byte_set(bytes(range(0x21)))
# UTF-8 lead bytes of the two-byte and three-byte non-ASCII whitespace characters.
_TWO_BYTE_SPACE_LEADS = byte_set(b"\xc2")
_THREE_BYTE_SPACE_LEADS = byte_set(b"\xe1\xe2\xe3")
_SPACE_START_BYTES = _CONTROL_OR_SPACE | _TWO_BYTE_SPACE_LEADS | _THREE_BYTE_SPACE_LEADS
# An optional space, then Latin, Greek or Cyrillic letters: a single word in every Unicode version.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+$"


def read_byte_level_bpe(tokenizer_file: str) -> dict:
    """The contents of a ``tokenizers`` JSON file, which must describe plain byte-level BPE."""
    spec = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        model.get("type") == "BPE"
        and model["vocab"].keys() >= set(BYTE_TO_UNICODE.values())
        and not any(map(model.get, model_options))
        and not spec.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in spec["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    return spec


def added_tokens(spec: dict) -> dict[str, int]:
    """Map each added token to its id. These are matched verbatim before pre-tokenization."""
    return {token["content"]: token["id"] for token in spec["added_tokens"]}


class TextEncoder(ABC):
    """Base class for text encoders that call ``encode_word`` only on cache misses."""

    def __init__(self, spec: dict, memory_bytes: int = _MAX_CACHE_BYTES):
        self._added = added_tokens(spec)
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._splitter = ByteLevel(add_prefix_space=False)
        not_in_added_tokens = ~byte_set("".join(self._added).encode())
        self._spaces = byte_set(_ASCII_SPACE) & not_in_added_tokens
        self._cut_before = byte_set(_ASCII_SPACE + _PUNCTUATION) & not_in_added_tokens
        self._memory_bytes = memory_bytes
        self._pieces = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.int32()))
        self._uses = np.zeros(0)

    @abstractmethod
    def encode_word(self, word: str) -> list[int]:
        """Return the token ids of one pre-tokenized word, given in the byte-level alphabet."""

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        boundaries = self._cuts(texts)
        n_cached = len(self._pieces)
        pieces = Texts(texts.data, boundaries).to_arrow(pa.large_string())
        # Dictionary indices follow order of first appearance, so cached pieces keep their indices.
        dict_array = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        piece_indices = dict_array.indices[n_cached:].to_numpy()
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_pieces(dict_array.dictionary[n_cached:])]
        )
        self._pieces = dict_array.dictionary
        encoded = self._ids.take(piece_indices)
        self._count_uses(piece_indices)
        offsets = encoded.offsets.to_numpy()[np.searchsorted(boundaries, texts.offsets)]
        return encoded.flatten().to_numpy(), offsets

    def _cuts(self, texts: Texts) -> np.ndarray:
        """Find split offsets: before whitespace runs or trailing punctuation, after lone newlines."""
        data = texts.data
        positions = np.flatnonzero(self._cut_before.take(data))
        next_byte, current_byte, prev_byte, prev2_byte, prev3_byte = (
            data.take(positions - lag, mode="clip") for lag in range(-1, 4)
        )
        starts_space = self._spaces[current_byte] & ~(
            _CONTROL_OR_SPACE[prev_byte]
            | _TWO_BYTE_SPACE_LEADS[prev2_byte]
            | _THREE_BYTE_SPACE_LEADS[prev3_byte]
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[positions] = starts_space | _ALPHANUMERIC[prev_byte]
        is_boundary[
            positions[
                starts_space
                & (current_byte == ord("\n"))
                & ~_SPACE_START_BYTES[next_byte]
            ]
            + 1
        ] = True
        is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        plain_word_mask = pc.match_substring_regex(
            pieces, _PLAIN_WORD_PATTERN
        ).to_numpy(False)
        ids = (
            (
                self.encode_word(
                    piece.encode().decode("latin-1").translate(BYTE_TO_UNICODE)
                )
                if is_word
                else self._split_and_encode(piece)
            )
            for piece, is_word in zip(pieces.to_numpy(False), plain_word_mask.tolist())
        )
        return pa.array(list(ids), self._ids.type)

    def _split_and_encode(self, piece: str) -> list[int]:
        ids = []
        for part in self._around_added.split(piece):
            if part in self._added:
                ids.append(self._added[part])
            else:
                for word, _ in self._splitter.pre_tokenize_str(part):
                    ids += self.encode_word(word)
        return ids

    def _count_uses(self, piece_indices: np.ndarray) -> None:
        counts = np.bincount(piece_indices, minlength=len(self._pieces)).astype(float)
        counts[: len(self._uses)] += self._uses
        self._uses = counts
        if self._pieces.nbytes + self._ids.nbytes + counts.nbytes > self._memory_bytes:
            sizes = Texts.from_arrow(self._pieces).lengths + 4 * np.diff(
                self._ids.offsets
            )
            by_frequency = np.argsort(-counts, kind="stable")
            fits = (
                np.cumsum(sizes[by_frequency] + _CACHE_ENTRY_OVERHEAD)
                <= self._memory_bytes // 2
            )
            keep_idx = np.sort(by_frequency[fits])
            self._pieces, self._ids = self._pieces.take(keep_idx), self._ids.take(
                keep_idx
            )
            self._uses = counts[keep_idx] / 2


class LibraryEncoder(TextEncoder):
    """Encoder backed by the ``tokenizers`` library. Does not add special tokens."""

    def __init__(self, spec: dict, memory_bytes: int = _MAX_CACHE_BYTES):
        super().__init__(spec, memory_bytes)
        self._json = json.dumps(spec)

    @cached_property
    def _model(self) -> Model:
        return Tokenizer.from_str(self._json).model

    def encode_word(self, word: str) -> list[int]:
        return [token.id for token in self._model.tokenize(word)]
