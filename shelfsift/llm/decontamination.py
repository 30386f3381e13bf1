"""Detect benchmark contamination with a prefix-filtered set join between documents and benchmark item windows.

Each window is a set of word shingles, ordered by ascending corpus frequency. A passage that contains the window must
contain one of its first few shingles, so only that prefix is joined. Each shingle match determines a single candidate
alignment, which is checked against the document bounds and then verified word by word.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    lit,
    octet_length,
    size,
    sort_array,
)

from shelfsift.llm.arrays import (
    as_lists,
    sizes_to_offsets,
    find_sorted_indices,
    parent_indices,
    chunk_by_size,
    concat_ranges,
    runs,
    mix_hash64,
    value_counts,
)
from shelfsift.llm.corpus import (
    select_id_and_text,
    map_texts,
    deduplicate_by_id,
    run_bounds,
    exclude_ids,
)
from shelfsift.llm.window_join import WindowJoin
from shelfsift.llm.words import Splitter, Words

BROADCAST_BYTES = 16 << 20
FILTER_BYTES = 64 << 20

_SPLITTER = Splitter(
    bytes(byte for byte in range(128) if not chr(byte).isalnum()), lower_ascii=True
)
_SHINGLE_WORDS = 3
_WINDOW_BATCH_SIZE = 1 << 17
_UNKNOWN = -1
_MATCH_SCHEMA = "doc_id long, n_words long, hits array<long>, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    containment: float = 1.0,
    broadcast_bytes: int = BROADCAST_BYTES,
    filter_bytes: int = FILTER_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``hit_bounds``, ``item_ids`` and ``contaminated`` for each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of a benchmark item, or the whole item if it is shorter. A window matches a
    passage when at least a ``containment`` fraction of its shingles appear at the same offsets; the default requires
    the exact word sequence. Every word in a matched passage counts as a hit. ``hit_bounds`` lists the zero-based start
    and exclusive end of each run of hits. ``item_ids`` lists the ids of the matched items as sorted strings.

    Document text is scanned twice and never shuffled. A benchmark of up to ``broadcast_bytes`` is broadcast.
    A larger one stays distributed (see ``WindowJoin``), and only two filters of at most ``filter_bytes`` are broadcast.
    Neither limit affects the result.

    Null text has no words, so an item with null text has no windows. A null ``item_id`` becomes an empty string, and
    items that share an id count as one. Rows with a null ``doc_id`` are dropped, and duplicate ids keep the text that
    sorts last. Documents and items are never truncated. Other columns are ignored. An empty benchmark produces no
    hits; an empty corpus produces no rows.
    """
    if window_words < 1 or not 0 < containment <= 1:
        raise ValueError(
            "window_words must be at least 1, and containment above 0 and at most 1"
        )
    texts = deduplicate_by_id(select_id_and_text(docs))
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    items = benchmark.select(item_id, col("text").cast("string")).dropna().distinct()
    if (
        items.agg(F.sum(octet_length("text") + octet_length("item_id"))).first()[0] or 0
    ) <= broadcast_bytes:
        matches = _join_block(texts, items, window_words, containment)
    else:
        matches = WindowJoin(
            _SPLITTER, window_words, _SHINGLE_WORDS, containment, filter_bytes
        ).matches(texts, items)
    return matches.select(
        "doc_id",
        "n_words",
        size("hits").cast("long").alias("n_hit"),
        run_bounds(col("hits")).alias("hit_bounds"),
        sort_array(array_distinct("item_ids")).alias("item_ids"),
        (size("hits") > 0).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_ids(
        docs, find_contamination(docs, benchmark, window_words).filter("contaminated")
    )


@dataclass(frozen=True)
class _Windows:
    """The distinct windows in a block of benchmark items, stored as ``starts`` and ``lengths`` into its word ``codes``.

    ``shingle_at`` holds the id of the shingle starting at each word. Window ``i`` belongs to the items
    ``items[item_bounds[i]:item_bounds[i + 1]]``.
    """

    vocabulary: pa.Array
    item_ids: pa.Array
    shingle_hashes: np.ndarray
    shingle_widths: frozenset[int]
    codes: np.ndarray
    shingle_at: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_bounds: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, window_words: int) -> "_Windows":
        words = _SPLITTER.split(block["text"].combine_chunks())
        _, starts, widths = words.stretches(min(window_words, _SHINGLE_WORDS))
        hashes = _hash_spans(words.codes, starts, widths)
        shingle_at = np.full(len(words.codes), -1)
        distinct_hashes = value_counts(hashes)[0]
        shingle_at[starts] = find_sorted_indices(distinct_hashes, hashes)

        windows = words.stretches(window_words)
        items, starts, lengths = windows[
            :, np.argsort(_hash_spans(words.codes, *windows[1:]))
        ]
        is_new = np.diff(lengths, prepend=0) != 0
        for offset in range(lengths.max(initial=0)):
            is_new |= (
                np.diff(_word_code_at(words.codes, starts, lengths, offset), prepend=0)
                != 0
            )
        arrays = (
            words.codes,
            shingle_at,
            starts[is_new],
            lengths[is_new],
            items,
            runs(np.cumsum(is_new)),
        )
        item_ids = block["item_id"].combine_chunks()
        shingle_widths = frozenset(value_counts(widths)[0].tolist())
        return cls(
            words.vocabulary,
            item_ids,
            distinct_hashes,
            shingle_widths,
            *(array.astype(np.int32) for array in arrays),
        )

    def occurrences(self, texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
        """Return the texts encoded with the block's vocabulary, and the position and id of each matching shingle."""
        doc_words = _SPLITTER.split(texts)
        codes = (
            pc.index_in(doc_words.vocabulary, self.vocabulary)
            .fill_null(_UNKNOWN)
            .to_numpy()[doc_words.codes]
        )
        in_vocabulary = np.append(codes != _UNKNOWN, [False] * _SHINGLE_WORDS)
        starts = np.flatnonzero(in_vocabulary)
        matches = [np.empty((2, 0), np.intp)]
        for width in range(1, _SHINGLE_WORDS + 1):
            starts = starts[in_vocabulary[starts + width - 1]]
            if width in self.shingle_widths:
                shingles = find_sorted_indices(
                    self.shingle_hashes, _hash_spans(codes, starts, width)
                )
                matches.append(np.stack((starts, shingles))[:, shingles >= 0])
        return Words(self.vocabulary, codes, doc_words.bounds), *np.concatenate(
            matches, axis=1
        )


def _word_code_at(
    codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int, offset: int
) -> np.ndarray:
    """Return ``code + 1`` for the word at ``offset`` in each span, or 0 if the offset is past the span's end."""
    return (codes.take(starts + offset, mode="clip") + 1) * (offset < lengths)


def _hash_spans(
    codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(np.max(lengths, initial=0)):
        next_hashes = mix_hash64(
            hashes + _word_code_at(codes, starts, lengths, offset).astype(np.uint64)
        )
        hashes = np.where(offset < lengths, next_hashes, hashes)
    return hashes


@dataclass(frozen=True)
class _Prefixes:
    """An inverted index from prefix shingles to windows.

    ``requires`` holds each window's minimum number of matching shingles. Shingle ``i`` is in the prefix of
    ``windows[bounds[i]:bounds[i + 1]]``, at the corresponding ``offsets``.
    """

    requires: np.ndarray
    bounds: np.ndarray
    windows: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, block: _Windows, frequencies: np.ndarray, containment: float
    ) -> "_Prefixes":
        sizes = np.maximum(block.lengths - _SHINGLE_WORDS + 1, 1)
        min_overlap = np.ceil(np.round(containment * sizes, 9)).astype(np.int32)
        positions = np.arange(sizes.max(initial=0))
        postings = [np.empty((2, 0), np.int32)]
        for chunk in chunk_by_size(sizes, _WINDOW_BATCH_SIZE):
            counts = frequencies[
                block.shingle_at.take(
                    block.starts[chunk, None] + positions, mode="clip"
                )
            ]
            rarest_first = np.argsort(
                np.where(positions < sizes[chunk, None], counts, np.inf),
                axis=1,
                kind="stable",
            )
            rows, ranks = np.nonzero(
                positions <= sizes[chunk, None] - min_overlap[chunk, None]
            )
            postings.append(
                np.stack((chunk.start + rows, rarest_first[rows, ranks])).astype(
                    np.int32
                )
            )
        windows, offsets = np.concatenate(postings, axis=1)
        shingles = block.shingle_at[block.starts[windows] + offsets]
        order = np.argsort(shingles, kind="stable")
        bounds = sizes_to_offsets(np.bincount(shingles, minlength=len(frequencies)))
        return cls(min_overlap, bounds, windows[order], offsets[order])


def _join_block(
    texts: DataFrame, items: DataFrame, window_words: int, containment: float
) -> DataFrame:
    sc = texts.sparkSession.sparkContext
    windows = _Windows.of(items.toArrow(), window_words)
    broadcast_windows = sc.broadcast(windows)
    counts = map_texts(
        texts.select("text"),
        partial(_count, broadcast_windows),
        "shingle long, uses long",
    )
    totals = counts.groupBy("shingle").agg(F.sum("uses").alias("uses")).toArrow()
    frequencies = np.zeros(len(windows.shingle_hashes))
    frequencies[totals["shingle"].to_numpy()] = totals["uses"].to_numpy()
    broadcast_prefixes = sc.broadcast(_Prefixes.of(windows, frequencies, containment))
    return map_texts(
        texts,
        partial(_match_documents, broadcast_windows, broadcast_prefixes),
        _MATCH_SCHEMA,
    )


def _count(block: Broadcast, docs: pa.RecordBatch) -> dict:
    _, _, shingles = block.value.occurrences(docs["text"])
    return dict(zip(("shingle", "uses"), value_counts(shingles), strict=True))


def _match_documents(
    shared_block: Broadcast, shared_prefixes: Broadcast, docs: pa.RecordBatch
) -> dict:
    block = shared_block.value
    prefixes = shared_prefixes.value
    words, positions, shingles = block.occurrences(docs["text"])
    candidate_counts = prefixes.bounds[shingles + 1] - prefixes.bounds[shingles]
    is_hit = np.zeros(len(words.codes), bool)
    doc_windows = [np.empty(0, np.int64)]
    for chunk in chunk_by_size(candidate_counts, _WINDOW_BATCH_SIZE):
        postings = concat_ranges(
            prefixes.bounds[shingles[chunk]], candidate_counts[chunk]
        )
        position = np.repeat(positions[chunk], candidate_counts[chunk])
        window = prefixes.windows[postings]
        doc = np.searchsorted(words.bounds, position, side="right") - 1
        start = position - prefixes.offsets[postings]
        in_bounds = (start >= words.bounds[doc]) & (
            start + block.lengths[window] <= words.bounds[doc + 1]
        )
        doc = doc[in_bounds]
        start = start[in_bounds]
        window = window[in_bounds]
        is_match = (
            _count_aligned_shingles(block, window, words.codes, start)
            >= prefixes.requires[window]
        )
        is_hit[concat_ranges(start[is_match], block.lengths[window[is_match]])] = True
        doc_windows.append(value_counts(doc[is_match] << 32 | window[is_match])[0])

    doc, window = np.divmod(np.concatenate(doc_windows), 1 << 32)
    item_counts = block.item_bounds[window + 1] - block.item_bounds[window]
    doc_items = value_counts(
        np.repeat(doc, item_counts) << 32
        | block.items[concat_ranges(block.item_bounds[window], item_counts)]
    )[0]
    doc, item = np.divmod(doc_items, 1 << 32)
    hits = np.flatnonzero(is_hit)
    hit_bounds = np.searchsorted(hits, words.bounds)
    return {
        "doc_id": docs["doc_id"],
        "n_words": words.counts,
        "hits": as_lists(hits - words.bounds[parent_indices(hit_bounds)], hit_bounds),
        "item_ids": as_lists(
            block.item_ids.take(item), np.searchsorted(doc, np.arange(len(docs) + 1))
        ),
    }


def _count_aligned_shingles(
    block: _Windows, window: np.ndarray, codes: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Count the shingles in each window that match the passage at ``start`` at the same offset."""
    run_lengths = np.zeros(len(window), np.int64)
    match_counts = np.zeros(len(window), np.int64)
    window_starts = block.starts[window]
    lengths = block.lengths[window]
    for offset in range(lengths.max(initial=0)):
        is_equal = codes.take(start + offset, mode="clip") == block.codes.take(
            window_starts + offset, mode="clip"
        )
        run_lengths = (run_lengths + 1) * (is_equal & (offset < lengths))
        match_counts += run_lengths >= np.minimum(lengths, _SHINGLE_WORDS)
    return match_counts
