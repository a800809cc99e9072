"""Byte-level BPE encoding and decoding with a tokenization automaton.

The automaton is deterministic, its arcs are labelled with tokens, and its paths are exactly the
token sequences that BPE can produce (Berglund, Martens and van der Merwe, "Constructing a BPE
tokenization DFA", 2024). A word is encoded by finding the unique path that matches it, so no merge
is ranked or applied at run time. Token ids are decoded by emitting the labels of their arcs.
"""

from array import array
from bisect import bisect_right
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, make_valid_utf8

from funnelmart.llm.arrays import lengths_to_offsets
from funnelmart.llm.batches import Texts, map_texts, configure_python_workers
from funnelmart.llm.pieces import (
    BYTE_TO_UNICODE,
    TextEncoder,
    added_tokens,
    read_byte_level_bpe,
)

START_STATE = 0
NO_ARC = -1


class TokenAutomaton:
    """Tokenization DFA built from a vocabulary and its merges, listed in priority order.

    All arcs with the same label lead to the same state, so the transition table only stores each
    token's target state and each state's forbidden tokens. Tokens are assigned columns so that the
    forbidden ones form few contiguous ranges, and a state's row stores the bounds of those ranges.
    """

    def __init__(self, vocabulary: Mapping[str, int], merges: Sequence[Sequence[str]]):
        rows, columns = self._apply_gadgets(
            [t for t in vocabulary if len(t) == 1], merges
        )
        states = {
            row: state for state, row in enumerate(dict.fromkeys([b"", *rows.values()]))
        }
        self._bounds = array("i", b"".join(states))
        self._row_starts = [
            0,
            *accumulate(len(row) // self._bounds.itemsize for row in states),
        ]
        self._longest: dict[str, int] = {}
        for prefix in sorted(
            {token[:end] for token in rows for end in range(1, len(token) + 1)}
        ):
            fallback_id = self._longest.get(prefix[:-1], NO_ARC)
            self._longest[prefix] = (
                vocabulary[prefix] if prefix in rows else fallback_id
            )
        # Token id -> (column, target state, length, id of the longest proper prefix token).
        self._arcs = {
            vocabulary[token]: (
                columns[token],
                states[row],
                len(token),
                self._longest.get(token[:-1], NO_ARC),
            )
            for token, row in rows.items()
        }

    @staticmethod
    def _apply_gadgets(
        symbols: Sequence[str], merges: Sequence[Sequence[str]]
    ) -> tuple[dict[str, bytes], dict[str, int]]:
        """Apply the merges and return each token's target state row and column index.

        Construction starts from one state with a self-loop for every symbol. Each merge gadget adds
        an arc for the merged token alongside every pair of consecutive arcs ``left``, ``right``,
        then redirects ``left`` to a copy of its target without ``right``. A token's column range
        covers all tokens that later extend it, so a merged token is forbidden wherever its left
        part already is.
        """
        descendant_counts = Counter()
        for left, right in reversed(merges):
            descendant_counts[left] += descendant_counts[left + right] + 1
        symbol_ends = list(
            accumulate(descendant_counts[symbol] + 1 for symbol in symbols)
        )
        columns = dict(zip(symbols, [0, *symbol_ends]))
        ends = dict(zip(symbols, symbol_ends))
        rows = dict.fromkeys(symbols, b"")
        for left, right in merges:
            merged = left + right
            if merged in columns or left not in columns or right not in columns:
                raise ValueError(
                    f"{merged!r} must come from one merge, listed after its parts"
                )
            forbidden_range = array("i", [columns[right], ends[right]])
            columns[merged], ends[merged] = (
                ends[left] - descendant_counts[merged] - 1,
                ends[left],
            )
            ends[left] = columns[merged]
            if left in rows and right in rows:
                row = array("i", rows[left])
                index = bisect_right(row, columns[right])
                if index % 2 == 0:
                    rows[merged] = rows[right]
                    rows[left] = (row[:index] + forbidden_range + row[index:]).tobytes()
        return rows, columns

    def step(self, state: int, token_id: int) -> int:
        """Return the next state for ``token_id``, or ``NO_ARC`` if there is no such transition."""
        if token_id not in self._arcs:
            return NO_ARC
        column, target, _, _ = self._arcs[token_id]
        row_start = self._row_starts[state]
        row_end = self._row_starts[state + 1]
        return (
            NO_ARC
            if bisect_right(self._bounds, column, row_start, row_end) % 2
            else target
        )

    def path(self, word: str) -> list[int]:
        """Return the token ids on the unique path from the start state that matches ``word``.

        Longer tokens are tried first. Each prefix is matched by only one path, so backtracking
        never reaches a position twice and the run time is linear in the length of the word.
        """
        arcs = self._arcs
        longest_match = self._longest.get
        step = self.step
        length = len(word)
        token_ids, states, pos = [], [START_STATE], 0
        while pos < length:
            token_id, end = NO_ARC, pos + 1
            while end <= length and (match := longest_match(word[pos:end])) is not None:
                token_id, end = match, end + 1
            while (state := step(states[-1], token_id)) == NO_ARC:
                if token_id == NO_ARC:
                    if not token_ids:
                        raise ValueError(f"The vocabulary cannot spell {word!r}")
                    token_id = token_ids.pop()
                    pos -= arcs[token_id][2]
                    states.pop()
                token_id = arcs[token_id][3]
            token_ids.append(token_id)
            states.append(state)
            pos += arcs[token_id][2]
        return token_ids


class AutomatonEncoder(TextEncoder):
    """Text encoder that tokenizes each pre-tokenized word with a ``TokenAutomaton``."""

    def __init__(self, spec: dict):
        super().__init__(spec)
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        self._automaton = TokenAutomaton(spec["model"]["vocab"], merges)

    def encode_word(self, word: str) -> list[int]:
        return self._automaton.path(word)


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column using a byte-level BPE ``tokenizers`` file.

    Null and empty texts produce an empty array. There is no truncation or padding and no special
    tokens are inserted, but a special token that appears literally in a text is mapped to its id.
    The automaton is compiled once, and its size depends only on the vocabulary. No shuffle is
    required.
    """
    spark = docs.sparkSession
    encoder = spark.sparkContext.broadcast(
        AutomatonEncoder(read_byte_level_bpe(tokenizer_file))
    )

    def encode(texts: Texts) -> pa.Array:
        ids, offsets = encoder.value.encode(texts)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    return docs.withColumn("ids", map_texts(spark, encode, "array<int>"))


def _build_arc_labels(spec: dict) -> pa.Array:
    """Build a lookup array from token id to bytes, with a final empty entry for unknown ids."""
    to_byte = {symbol: byte for byte, symbol in BYTE_TO_UNICODE.items()}
    labels = {
        token_id: (
            bytes(map(to_byte.get, token))
            if to_byte.keys() >= set(token)
            else token.encode()
        )
        for token, token_id in (spec["model"]["vocab"] | added_tokens(spec)).items()
    }
    return pa.array(
        [labels.get(i, b"") for i in range(max(labels) + 2)], pa.large_binary()
    )


def decode_ids(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode the ``ids`` array into a ``decoded`` text column, including special tokens.

    A null array decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8
    bytes become replacement characters.
    """
    configure_python_workers(encoded_df.sparkSession)
    labels = _build_arc_labels(read_byte_level_bpe(tokenizer_file))
    unk_id = len(labels) - 1

    @arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(unk_id).to_numpy()
        tokens = Texts.from_arrow(
            labels.take(np.where((ids < 0) | (ids > unk_id), unk_id, ids))
        )
        row_offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        return (
            Texts(tokens.data, tokens.offsets[row_offsets]).to_arrow().cast(pa.binary())
        )

    # Without the coalesce, Spark would chain this UDF to the encoder UDF and encode twice.
    decoded_bytes = decode(coalesce("ids", F.array()))
    return encoded_df.withColumn(
        "decoded", make_valid_utf8(decoded_bytes.cast("string"))
    )
