"""Surface-level text features that are independent of language and topic."""

import string

import numpy as np

from funnelmart.llm.arrays import lengths_to_row_indices
from funnelmart.llm.batches import WHITE_SPACE, Texts, byte_set

# Byte classes whose fractions are used as features. All other bytes count as symbols.
_BYTE_CLASSES = {
    "letters": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t\r",
    "newlines": b"\n",
    "stops": b".,",
    "other_punctuation": b"!?;:'\"()-",
}
FEATURES = (
    *_BYTE_CLASSES,
    "symbols",
    "short_words",
    "long_words",
    "doubled_words",
    "repeated_trigrams",
    "log_words",
)

_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = np.select(
    list(map(byte_set, _BYTE_CLASSES.values())),
    range(_NUM_BYTE_CLASSES - 1),
    _NUM_BYTE_CLASSES - 1,
)
_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def measure(texts: Texts) -> np.ndarray:
    """Compute ``FEATURES`` for each full text. All but the last are fractions; empty gives 0."""
    n_texts = len(texts)
    bin_indices = np.repeat(np.arange(n_texts) * _NUM_BYTE_CLASSES, texts.lengths)
    bin_indices += _BYTE_TO_CLASS.astype(np.uint8).take(texts.data)
    byte_counts = np.bincount(
        bin_indices, minlength=n_texts * _NUM_BYTE_CLASSES
    ).reshape(n_texts, _NUM_BYTE_CLASSES)

    words, n_words = texts.words(WHITE_SPACE)
    text_indices = lengths_to_row_indices(n_words)
    # Word ids include the text index, so repeats are never counted across texts.
    word_ids = (text_indices << 32 | words.distinct()[1]).astype(np.uint64)
    trigram_hashes = (
        word_ids[:-2] * _HASH_MULTIPLIER + word_ids[1:-1]
    ) * _HASH_MULTIPLIER + word_ids[2:]
    order = np.argsort(trigram_hashes)
    matches_by_feature = [
        text_indices[words.lengths <= _SHORT_WORD_BYTES],
        text_indices[words.lengths >= _LONG_WORD_BYTES],
        text_indices[1:][word_ids[1:] == word_ids[:-1]],
        text_indices[order[1:][np.diff(trigram_hashes[order]) == 0]],
    ]
    match_counts = np.stack(
        [np.bincount(matches, minlength=n_texts) for matches in matches_by_feature],
        axis=1,
    )
    return np.column_stack(
        [
            byte_counts / np.maximum(texts.lengths, 1)[:, None],
            match_counts / np.maximum(n_words, 1)[:, None],
            np.log1p(n_words),
        ]
    ).astype(np.float32)
