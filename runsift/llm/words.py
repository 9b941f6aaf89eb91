"""Vectorised word tokenisation, n-gram hashing and winnowing for a batch of texts.

Words and n-grams are compared by 64-bit hashes throughout.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from runsift.llm.batches import concat_ranges, lengths_to_offsets, run_starts, to_lists

_SPACE = ord(" ")
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)

# Translation tables that normalise each UTF-8 byte. Separators map to a space.
PRESERVE_CASE = bytes(
    _SPACE if bytes([byte]).isspace() else byte for byte in range(256)
)
LOWER_CASE = PRESERVE_CASE.lower()
ALPHANUMERIC = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else _SPACE for byte in range(256)
).lower()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each input bit affects every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts, stored as flat arrays. Word indices are global to the batch."""

    data: (
        np.ndarray
    )  # Concatenated bytes of all texts, separated and padded with spaces.
    text_starts: (
        np.ndarray
    )  # Byte offset of each text in ``data``, plus a final end offset.
    offsets: np.ndarray  # Index of each text's first word, plus a final end index.
    text_of: np.ndarray  # Index of the text that contains each word.
    starts: np.ndarray  # Byte offset of each word in ``data``.
    lengths: np.ndarray  # Length of each word in bytes.
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> Words:
        """Normalise and tokenise ``texts`` with ``translation_table``. A null text has no words."""
        padded = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        bounds = lengths_to_offsets(pc.binary_length(padded).to_numpy())
        normalised = (
            padded.buffers()[2].to_pybytes()[: bounds[-1]].translate(translation_table)
        )
        data = np.frombuffer(b"".join([b" ", normalised, b" " * 8]), np.uint8)
        in_word = data != _SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = edges[::2] + 1
        lengths = edges[1::2] - edges[::2]
        offsets = np.searchsorted(starts, bounds + 1)
        text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
        hashes = hash_slices(data, starts, lengths)
        return cls(data, bounds + 1, offsets, text_indices, starts, lengths, hashes)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def per_text(self, indices: np.ndarray) -> np.ndarray:
        """Count how many of the given words belong to each text."""
        return np.bincount(self.text_of[indices], minlength=len(self.offsets) - 1)

    def positions(self, indices: np.ndarray) -> np.ndarray:
        """Return the zero-based position of each given word within its text."""
        return indices - self.offsets[self.text_of[indices]]

    def fits(self, n: int) -> np.ndarray:
        """Return a mask of the words that start a complete n-gram within their text."""
        return np.arange(n, len(self.hashes) + n) <= np.repeat(
            self.offsets[1:], self.counts()
        )

    def grams(self, n: int) -> np.ndarray:
        """Hash the n-gram starting at each word. Only valid where ``fits(n)`` is true."""
        ngram_hashes = self.hashes.copy()
        for step in range(1, n):
            ngram_hashes *= _ODD_MULTIPLIER
            ngram_hashes[:-step] += self.hashes[step:]
        return splitmix64(ngram_hashes)

    def flanks(
        self, start: np.ndarray, end: np.ndarray, max_words: int | np.ndarray
    ) -> dict:
        """Return up to ``max_words`` hashes ``before`` and ``after`` each span, nearest first."""
        text_indices = self.text_of[start]
        hashes = self.hashes.view(np.int64)
        before = np.minimum(max_words, start - self.offsets[text_indices])
        after = np.minimum(max_words, self.offsets[text_indices + 1] - end)
        return {
            "before": to_lists(
                before, hashes[np.repeat(start - 1, before) - concat_ranges(before)]
            ),
            "after": to_lists(
                after, hashes[np.repeat(end, after) + concat_ranges(after)]
            ),
        }


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash slices of ``data`` in 8-byte chunks. At least 8 more bytes must follow each slice."""
    uint64_view = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunks = uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        return splitmix64(chunks + remaining_bytes.astype(np.uint64) * _ODD_MULTIPLIER)

    hashes = hash_chunks(starts, lengths)
    long_slices = np.flatnonzero(lengths > 8)
    num_extra = (lengths[long_slices] - 1) // 8
    slice_ids = np.repeat(long_slices, num_extra)
    chunk_starts = 8 * concat_ranges(num_extra) + 8
    chunk_hashes = hash_chunks(
        starts[slice_ids] + chunk_starts, lengths[slice_ids] - chunk_starts
    )
    hashes[long_slices] += np.add.reduceat(
        chunk_hashes, lengths_to_offsets(num_extra)[:-1]
    )
    return hashes


def window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``width`` hashes, leftmost on ties.

    The result depends only on the window's contents, so identical windows always select the same
    relative position.
    """
    step_mask = np.uint64(2 ** width.bit_length() - 1)
    keys = hashes & ~step_mask
    minima = keys.copy()
    for step in range(1, width):
        np.minimum(minima[:-step], keys[step:] | np.uint64(step), out=minima[:-step])
    return np.arange(len(hashes)) + (minima & step_mask).view(np.int64)


def winnow(
    words: Words, gram_words: int, span_words: int, start_mask: np.ndarray | bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and hashes of the minimum-hash n-grams over spans of ``span_words`` words.

    Texts that share such a span share one of these fingerprints at the same position in it
    (Schleimer, Wilkerson and Aiken, "Winnowing", SIGMOD 2003). ``start_mask`` marks the first word
    of each span to include.
    """
    hashes = words.grams(gram_words)
    chosen = window_minima(hashes, span_words - gram_words + 1)[
        words.fits(span_words) & start_mask
    ]
    chosen = chosen[run_starts(chosen)]
    return chosen, hashes[chosen].view(np.int64)
