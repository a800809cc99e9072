"""Compression-based language identification.

Each language has a zstandard raw-content dictionary built from sample text in that language. A text
is compressed with every dictionary and assigned the language with the smallest compressed size.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    ceil,
    col,
    desc,
    explode,
    greatest,
    isnotnull,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    substring,
    xxhash64,
)

from funnelmart.llm.batches import Texts, map_texts
from funnelmart.llm.corpus import text_or_empty, with_struct_fields
from funnelmart.session import write_scratch

UNDETERMINED = "und"

_PASSAGE_BYTES = 512
# Compress in blocks, because a long text would mostly match itself rather than the dictionary.
_BLOCK_BYTES = 4096
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "min_match": 4,
    "search_log": 1,
    "window_log": 20,
    "hash_log": 17,
    "chain_log": 17,
}
_SPACE = ord(" ")
_LETTER_OR_SPACE = np.array(
    [code if code > 127 or chr(code).isalpha() else _SPACE for code in range(256)],
    np.uint8,
)


def _normalize_texts(texts: Texts) -> Texts:
    """Lowercase the texts and collapse each run of non-letter ASCII characters into one space."""
    texts = texts.lower()
    data = _LETTER_OR_SPACE.take(texts.data)
    is_extra_space = np.zeros(len(data) + 1, bool)
    is_extra_space[1:-1] = (data[1:] == _SPACE) & (data[:-1] == _SPACE)
    is_extra_space[texts.offsets] = False
    offset_shifts = np.searchsorted(np.flatnonzero(is_extra_space), texts.offsets)
    return Texts(data[~is_extra_space[:-1]], texts.offsets - offset_shifts)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language compression dictionaries. Ties go to the language listed first."""

    dictionaries: Mapping[str, bytes]

    def __reduce__(self) -> tuple:
        return LanguageModel, (self.dictionaries,)

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        params = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
        compressors = []
        for content in self.dictionaries.values():
            zdict = zstandard.ZstdCompressionDict(
                content, zstandard.DICT_TYPE_RAWCONTENT
            )
            zdict.precompute_compress(compression_params=params)
            compressors.append(
                zstandard.ZstdCompressor(dict_data=zdict, compression_params=params)
            )
        return compressors

    def compressed_sizes(self, texts: Texts) -> np.ndarray:
        """Return compressed sizes in bytes, with one row per text and one column per language."""
        texts = _normalize_texts(texts)
        data = memoryview(texts.data)
        offsets = texts.offsets.tolist()
        text_indices, blocks = [], []
        for text_idx, (text_start, text_end) in enumerate(zip(offsets, offsets[1:])):
            for start in range(text_start, text_end, _BLOCK_BYTES):
                text_indices.append(text_idx)
                blocks.append(data[start : min(start + _BLOCK_BYTES, text_end)])
        sizes = np.zeros((len(texts), len(self.dictionaries)))
        for column, compressor in zip(sizes.T, self._compressors):
            np.add.at(
                column,
                text_indices,
                [len(compressor.compress(block)) for block in blocks],
            )
        return sizes


def fit_language_model(
    docs: DataFrame, dictionary_bytes: int = 128 << 10, model_bytes: int = 64 << 20
) -> LanguageModel:
    """Build a dictionary for every non-null ``lang`` from passages of its ``text``.

    Distinct passages are sampled by hash from anywhere in the texts, up to ``dictionary_bytes`` per
    language. That limit is lowered if needed to keep the total size within ``model_bytes``.
    Languages are ordered by their approximate number of distinct passages, descending.
    """
    n_passages = ceil(length("text") / _PASSAGE_BYTES).cast("int")
    passage = substring("text", col("number") * _PASSAGE_BYTES + 1, _PASSAGE_BYTES)
    candidates = (
        docs.filter(isnotnull("lang"))
        .select("lang", text_or_empty().cast("binary").alias("text"))
        .withColumn(
            "number", explode(sequence(lit(0), greatest(n_passages - 1, lit(0))))
        )
        .select("lang", passage.alias("passage"))
    )
    passage_hash = xxhash64("passage")
    n_distinct = approx_count_distinct(passage_hash).alias("supply")
    languages = write_scratch(candidates.groupBy("lang").agg(n_distinct))
    sample_size = (
        min(dictionary_bytes, model_bytes // max(languages.count(), 1))
        // _PASSAGE_BYTES
    )
    if not sample_size:
        raise ValueError(
            f"Each language needs a dictionary of {_PASSAGE_BYTES} bytes or more"
        )
    # Safe to broadcast: the check above bounds the language count. The filter oversamples about 4x.
    sample = (
        candidates.join(broadcast(languages), "lang")
        .filter(pmod(passage_hash, col("supply")) < 4 * sample_size)
        .select("lang", "passage")
        .distinct()
        .withColumn(
            "place", row_number().over(Window.partitionBy("lang").orderBy(passage_hash))
        )
        .filter(col("place") <= sample_size)
    )
    passages = {
        row.lang: [] for row in languages.orderBy(desc("supply"), "lang").collect()
    }
    for row in sorted(sample.collect(), key=lambda row: row.place):
        passages[row.lang].append(bytes(row.passage).decode(errors="ignore"))
    joined = pa.array([" ".join(texts) for texts in passages.values()], pa.string())
    contents = _normalize_texts(Texts.from_arrow(joined)).to_arrow().to_pylist()
    return LanguageModel(dict(zip(passages, contents)))


def _predict_languages(
    model: LanguageModel, texts: Texts, min_margin: float
) -> pa.Array:
    labels = np.array([*model.dictionaries, UNDETERMINED], object)
    best_idx = np.full(len(texts), -1)
    score = np.zeros(len(texts))
    margin = np.zeros(len(texts))
    if model.dictionaries:
        has_letters = pc.match_substring_regex(
            texts.to_arrow(pa.large_string()), r"\pL"
        )
        has_letters = has_letters.to_numpy(False)
        sizes = model.compressed_sizes(texts)[has_letters]
        sorted_sizes = np.sort(
            np.pad(sizes, [(0, 0), (0, 1)], constant_values=np.inf), axis=1
        )
        best_idx[has_letters] = sizes.argmin(axis=1)
        score[has_letters] = 1 / np.exp2(sorted_sizes[:, :1] - sorted_sizes).sum(axis=1)
        margin[has_letters] = 1 - sorted_sizes[:, 0] / sorted_sizes[:, 1]
    accepted_idx = np.where(margin >= min_margin, best_idx, -1)
    languages = [pa.array(labels[idx], pa.string()) for idx in (accepted_idx, best_idx)]
    return pa.StructArray.from_arrays(
        [*languages, score, margin], ["language", "best_language", "score", "margin"]
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.02
) -> DataFrame:
    """Add language prediction columns computed from the full ``text``, without a shuffle.

    - ``best_language`` has the smallest compressed size, and ``margin`` is the fraction of bytes it
      saves over the runner-up.
    - ``language`` is ``best_language``, or ``und`` when the margin is below ``min_margin``.
    - ``score``, from 0 to 1, is the best language's normalized weight, where each extra compressed
      byte halves a language's weight.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    prediction = map_texts(
        docs.sparkSession,
        lambda texts: _predict_languages(broadcast_model.value, texts, min_margin),
        "language string, best_language string, score double, margin double",
    )
    return with_struct_fields(docs, prediction)
