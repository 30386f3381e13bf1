"""Vectorised word splitting and n-gram hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from shelfsift.llm.arrays import (
    as_binary,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    mix_hash64,
    to_utf8_bytes,
)

ASCII_SPACE = b" \t\n\v\f\r"


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words, where text ``i`` consists of ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return np.fromiter(
            map(xxh3_64_intdigest, to_utf8_bytes(self.vocabulary)), np.uint64
        )[self.codes]

    def window_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices of all windows that lie within a single text, and each text's offsets into them."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], window_counts), sizes_to_offsets(
            window_counts
        )

    def stretches(self, length: int) -> np.ndarray:
        """Return the text index, start and length of each sliding window of ``length`` words.

        A shorter text with at least one word forms a single window.
        """
        n_windows = np.where(
            self.counts > 0, np.maximum(self.counts - length + 1, 1), 0
        )
        text_idx = parent_indices(sizes_to_offsets(n_windows))
        return np.stack(
            (
                text_idx,
                concat_ranges(self.bounds[:-1], n_windows),
                np.minimum(self.counts, length)[text_idx],
            )
        )


class Splitter:
    """Split texts into words on ``separators``, treating each run of ``marks`` as its own word. Both must be ASCII."""

    def __init__(
        self, separators: bytes, marks: bytes = b"", lower_ascii: bool = False
    ) -> None:
        self._separators = separators
        self._kinds = bytes(
            0 if byte in separators else 2 if byte in marks else 1
            for byte in range(256)
        )
        self._spelling = bytes(range(256)).lower() if lower_ascii else None

    def split(self, texts: pa.Array) -> Words:
        """Split each text into words. Null texts produce no words."""
        utf8_texts = to_utf8_bytes(texts)
        separator = self._separators[:1]
        data = separator.join([b"", *utf8_texts, b""])
        byte_classes = np.frombuffer(data.translate(self._kinds), np.uint8)
        boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
        start_idx = np.flatnonzero(byte_classes[boundaries] != 0)
        starts = boundaries[start_idx]
        stops = boundaries[start_idx + 1]
        word_bytes = data.translate(self._spelling, self._separators)
        words = as_binary(
            word_bytes, sizes_to_offsets(stops - starts)
        ).dictionary_encode()
        text_offsets = sizes_to_offsets(np.fromiter(map(len, utf8_texts), np.int64) + 1)
        return Words(
            words.dictionary,
            words.indices.to_numpy().astype(np.intp),
            np.searchsorted(starts, text_offsets),
        )


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive 64-bit values."""
    n_windows = max(len(values) - width + 1, 0)
    hashes = mix_hash64(values[:n_windows])
    for offset in range(1, width):
        hashes = mix_hash64(
            hashes + values[offset : offset + n_windows].view(np.uint64)
        )
    return hashes


def build_shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text, and each text's offsets into them.

    A text with fewer than ``width`` words forms a single shingle, unless it has no words.
    """
    word_counts = words.counts
    padded_offsets = sizes_to_offsets(np.maximum(word_counts, width))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes()
    sizes = np.where(word_counts > 0, np.maximum(word_counts - width + 1, 1), 0)
    shingles = hash_windows(padded, width)[concat_ranges(padded_offsets[:-1], sizes)]
    offsets = sizes_to_offsets(sizes)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    distinct_idx = np.flatnonzero(is_first[:-1])
    return shingles[distinct_idx], np.searchsorted(distinct_idx, offsets)
