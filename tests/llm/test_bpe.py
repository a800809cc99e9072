"""Test that the BPE automaton encodes and decodes identically to the tokenizers library."""

import hashlib
import json
import random
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelmart.llm import queries
from funnelmart.llm.bpe import (
    NO_ARC,
    START_STATE,
    AutomatonEncoder,
    TokenAutomaton,
    decode_ids,
    encode_texts,
)
from funnelmart.llm.pieces import LibraryEncoder, read_byte_level_bpe
from tests.llm.support import EDGE_CASE_ROWS, documents, read_stored_rows, make_texts
from tests.support import to_multiset

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000\x00'.,!$|<aZ7é×ж語🙂\u0301",
    *["  ", "\n\n", "'s", "'ll", " the", "aaa", "<|endoftext|>", "<|endof"],
]
EDGE_CASE_TEXTS = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map(
    "".join
)


def apply_merges_in_order(word, merges):
    tokens = list(word)
    for left, right in merges:
        i = 0
        while i < len(tokens) - 1:
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [left + right]
            i += 1
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_automaton_accepts_exactly_the_canonical_tokenizations(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 9:
        left, right = rng.choices(tokens, [1 / len(token) for token in tokens], k=2)
        if left + right not in tokens:
            merges.append((left, right))
            tokens.append(left + right)
    automaton = TokenAutomaton(
        {token: token_id for token_id, token in enumerate(tokens)}, merges
    )
    for word in (
        "".join(letters)
        for length in range(9)
        for letters in product("ab", repeat=length)
    ):
        assert [
            tokens[token_id] for token_id in automaton.path(word)
        ] == apply_merges_in_order(word, merges)
    for token_ids in product(range(len(tokens)), repeat=3):
        state = START_STATE
        sequence = [tokens[token_id] for token_id in token_ids]
        for token_id in token_ids:
            state = state if state == NO_ARC else automaton.step(state, token_id)
        assert (state != NO_ARC) == (
            apply_merges_in_order("".join(sequence), merges) == sequence
        )


@pytest.fixture(scope="module")
def encoders(tokenizer_file):
    spec = read_byte_level_bpe(tokenizer_file)
    return AutomatonEncoder(spec), LibraryEncoder(spec, memory_bytes=2000)


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(EDGE_CASE_TEXTS | st.text(), max_size=8))
def test_pretokenization_and_caching_preserve_token_ids(encoders, tokenizer, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    for encoder in encoders:
        ids, offsets = encoder.encode(make_texts(texts))
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:])[:-1]
        ] == expected


def test_round_trip_preserves_edge_case_rows(spark, tokenizer, tokenizer_file):
    result = decode_ids(
        encode_texts(documents(spark, EDGE_CASE_ROWS), tokenizer_file), tokenizer_file
    )
    rows = result.collect()
    assert to_multiset((row.doc_id, row.text) for row in rows) == to_multiset(
        EDGE_CASE_ROWS
    )
    for row in rows:
        assert row.ids == tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")
    assert encode_texts(documents(spark, []), tokenizer_file).collect() == []


def test_round_trip_encodes_each_text_once(spark, tokenizer_file):
    result = decode_ids(
        encode_texts(documents(spark, EDGE_CASE_ROWS), tokenizer_file), tokenizer_file
    )
    assert result._jdf.queryExecution().executedPlan().toString().count("apply(") == 1


def test_decoding_invalid_ids_matches_library(spark, tokenizer, tokenizer_file):
    rng = random.Random(1)
    id_lists = [[rng.randrange(94, 256) for _ in range(12)] for _ in range(400)] + [
        [],
        [60_000, 64],
    ]
    df = spark.createDataFrame(zip([*id_lists, None, [None, -1, 64]]), "ids array<int>")
    expected = [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists
    ] + ["", "a"]
    assert [row.decoded for row in decode_ids(df, tokenizer_file).collect()] == expected


def test_rejects_unsupported_tokenizers(tmp_path, tokenizer_file):
    spec = json.loads(Path(tokenizer_file).read_text()) | {
        "normalizer": {"type": "Lowercase"}
    }
    (path := tmp_path / "lower.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="plain byte-level"):
        read_byte_level_bpe(path)
    with pytest.raises(ValueError, match="after its parts"):
        TokenAutomaton({"a": 0, "aa": 1, "aaa": 2}, [("aa", "a"), ("a", "a")])


def test_round_trip_query_hashes_every_document(spark, small_tables, tokenizer):
    def compute_digests(text):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        outputs = ",".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *(
            hashlib.sha256(output.encode()).hexdigest() for output in outputs
        )

    rows = read_stored_rows(small_tables, "documents", "doc_id", "text")
    expected = [(doc_id, *compute_digests(text)) for doc_id, text in rows]
    assert to_multiset(queries.bpe_round_trip(spark, small_tables)) == to_multiset(
        expected
    )
