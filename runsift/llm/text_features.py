"""Extract hashed features from text: words, word prefixes and thresholded text statistics."""

from __future__ import annotations

from string import ascii_uppercase, digits

import numpy as np
import pyarrow as pa

from runsift.llm.batches import run_starts
from runsift.llm.words import ALPHANUMERIC, Words, hash_slices, splitmix64

# Word prefixes of these lengths approximate stems, matching inflected forms and compounds.
_STEM_BYTES = (4, 5, 6, 7)

# A ratio is computed for each of these character classes.
_CHAR_CLASSES = [
    ascii_uppercase,
    digits,
    " \t",
    "\r\n",
    ".,;:'\"()-",
    "!?",
    "|",
    "#$%&*+=@^~",
]
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (i for i, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars),
        len(_CHAR_CLASSES),
    )
    for byte in range(256)
)

# Three more ratios cover all other characters, repeated words and consecutively repeated words.
_NUM_RATIOS = len(_CHAR_CLASSES) + 3

# A statistic emits one binary feature for each threshold it meets.
_RATIO_THRESHOLDS = np.array(
    [0.002, 0.01, 0.03, 0.06, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.65, 0.8, 0.9]
)
_SIZE_THRESHOLDS = 2.0 ** np.arange(14)


def hashed_features(
    texts: pa.Array, feature_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each full text's feature count and a flat array of its distinct, sorted ids."""
    words = Words.of(texts, ALPHANUMERIC)

    def build_unique_keys(text_idx: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        keys = np.sort(text_idx << feature_bits | _feature_ids(hashes, feature_bits))
        return keys[run_starts(keys)]

    def build_stem_keys(length: int) -> np.ndarray:
        word_idx = np.flatnonzero(words.lengths > length)
        hashes = hash_slices(
            words.data, words.starts[word_idx], np.full(len(word_idx), length)
        )
        return build_unique_keys(words.text_of[word_idx], ~hashes)

    word_keys = build_unique_keys(words.text_of, words.hashes)
    vocabulary_sizes = np.bincount(word_keys >> feature_bits, minlength=len(texts))
    text_idx, threshold_idx = np.nonzero(
        _threshold_indicators(texts, words, vocabulary_sizes)
    )
    stat_keys = (
        text_idx << feature_bits | text_stat_feature_ids(feature_bits)[threshold_idx]
    )
    keys = np.concatenate([word_keys, *map(build_stem_keys, _STEM_BYTES), stat_keys])
    keys.sort(kind="stable")
    keys = keys[run_starts(keys)]
    counts = np.bincount(keys >> feature_bits, minlength=len(texts))
    return counts, (keys & (2**feature_bits - 1)).astype(np.int32)


def text_stat_feature_ids(feature_bits: int) -> np.ndarray:
    """Return the feature ids of the text statistics, one per threshold of each statistic."""
    n_thresholds = _NUM_RATIOS * len(_RATIO_THRESHOLDS) + len(_SIZE_THRESHOLDS)
    return _feature_ids(
        splitmix64(np.arange(1, n_thresholds + 1, dtype=np.uint64)), feature_bits
    )


def _feature_ids(hashes: np.ndarray, feature_bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - feature_bits)).view(np.int64)


def _threshold_indicators(
    texts: pa.Array, words: Words, vocabulary_sizes: np.ndarray
) -> np.ndarray:
    """Flag the character class, repetition and word count thresholds that each text meets."""
    class_counts = np.zeros((len(texts), len(_CHAR_CLASSES) + 1))
    for row, text in enumerate(texts.cast(pa.binary()).fill_null(b"").to_pylist()):
        counts = np.bincount(
            np.frombuffer(text.translate(_BYTE_TO_CHAR_CLASS), np.uint8)
        )
        class_counts[row, : len(counts)] = counts
    n_words = words.counts()
    repeats_previous = ~run_starts(words.hashes) & ~run_starts(words.text_of)
    n_consecutive_repeats = words.per_text(np.flatnonzero(repeats_previous))
    ratios = np.column_stack(
        [
            class_counts / np.maximum(class_counts.sum(axis=1, keepdims=True), 1),
            (n_words - vocabulary_sizes) / np.maximum(n_words, 1),
            n_consecutive_repeats / np.maximum(n_words, 1),
        ]
    )
    ratio_indicators = (ratios[:, :, None] >= _RATIO_THRESHOLDS).reshape(len(texts), -1)
    return np.hstack([ratio_indicators, n_words[:, None] >= _SIZE_THRESHOLDS])
