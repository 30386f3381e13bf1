"""Build an inverted index of word shingles and map each document to its posting lists.

A shingle that occurs in only one document cannot contribute to an overlap, so it is not indexed. Shingles with the
same documents share one posting list, weighted by the number of shingles. Shingles are compared by 64-bit hashes.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline
from xxhash import xxh3_128_digest

from shelfsift.llm.arrays import (
    as_binary,
    find_sorted_indices,
    concat_ranges,
    release_memory,
    runs,
    mix_hash64,
    value_counts,
)
from shelfsift.llm.corpus import map_texts
from shelfsift.llm.words import ASCII_SPACE, Splitter, build_shingle_sets
from shelfsift.settings import max_group_rows
from shelfsift.workspace import stage

_SPLITTER = Splitter(ASCII_SPACE, lower_ascii=True)
_SLICE_BYTES = 4 << 20
_POSTINGS_PER_BUCKET = 2 << 20
_MIN_BUCKETS = 64

# A hot shingle must account for more than 1 / _MAX_HOT_SHINGLES of all postings, which bounds their number.
_MAX_HOT_SHINGLES = 1 << 20

# Added to a hot posting list's estimated length so that it sorts after every list whose length is exact.
_HOT_LENGTH = 1 << 60

_SHINGLE_STATS_SCHEMA = """documents array<struct<doc_id long, n_shingles long, digest binary>>,
             repeats array<struct<shingle long, holders long>>"""
_ENTRIES_SCHEMA = "doc_id long, list_id long, length long, weight long"


@dataclass(frozen=True)
class ShingleLists:
    """An inverted index of word shingles.

    ``documents`` holds ``doc_id``, ``n_shingles`` and a ``digest`` of the shingle set (null if the set is empty).
    ``entries`` holds ``doc_id``, ``list_id``, the posting list's ``length`` and a partial ``weight``.
    """

    documents: DataFrame
    entries: DataFrame

    @classmethod
    def of(cls, texts: DataFrame, width: int) -> "ShingleLists":
        """Build the index in two passes: compute set sizes and detect hot shingles, then partition the postings."""
        stats = stage(
            map_texts(
                texts,
                partial(_compute_shingle_stats, width),
                _SHINGLE_STATS_SCHEMA,
                size=_SLICE_BYTES,
            )
        )
        documents = stats.select(inline("documents"))
        n_postings = documents.agg(F.sum("n_shingles")).first()[0] or 0
        hot = texts.sparkSession.sparkContext.broadcast(
            _find_hot_shingles(stats, n_postings)
        )
        buckets = max(_MIN_BUCKETS, n_postings // _POSTINGS_PER_BUCKET)
        packed_postings = map_texts(
            texts,
            partial(_partition_postings, width, buckets, hot),
            "bucket int, shingles binary, doc_ids binary",
            size=_SLICE_BYTES,
        )

        def index_bucket(bucket: pa.Table) -> pa.Table:
            entries = _build_list_entries(
                *hot.value, *_find_shared_postings(hot.value[0], bucket)
            )
            release_memory()
            return entries

        return cls(
            documents,
            packed_postings.groupBy("bucket").applyInArrow(
                index_bucket, _ENTRIES_SCHEMA
            ),
        )


def _compute_shingle_stats(width: int, docs: pa.RecordBatch) -> dict:
    shingles, offsets = build_shingle_sets(_SPLITTER.split(docs["text"]), width)
    shingle_sets = np.split(shingles, offsets[1:-1])
    digests = pa.array(
        [xxh3_128_digest(hashes) if len(hashes) else None for hashes in shingle_sets],
        pa.binary(),
    )
    unique_shingles, doc_counts = value_counts(shingles.view(np.int64))
    columns = {
        "documents": {
            "doc_id": docs["doc_id"],
            "n_shingles": np.diff(offsets),
            "digest": digests,
        },
        "repeats": {
            "shingle": unique_shingles[doc_counts > 1],
            "holders": doc_counts[doc_counts > 1],
        },
    }
    structs = {
        name: pa.record_batch(fields).to_struct_array()
        for name, fields in columns.items()
    }
    return {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in structs.items()
    }


def _find_hot_shingles(
    stats: DataFrame, n_postings: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted shingles whose posting lists are too long for one task, with their estimated list lengths.

    The estimates only count repeats within a batch. That is enough to detect every frequent shingle, and the
    approximation does not affect the results.
    """
    max_list_length = max(
        n_postings // _MAX_HOT_SHINGLES, max_group_rows(stats.sparkSession)
    )
    counts = (
        stats.select(inline("repeats"))
        .groupBy("shingle")
        .agg(F.sum("holders").alias("holders"))
    )
    hot = counts.filter(col("holders") > max_list_length).toArrow().sort_by("shingle")
    return hot["shingle"].to_numpy(), hot["holders"].to_numpy()


def _partition_postings(
    width: int, buckets: int, hot: Broadcast, docs: pa.RecordBatch
) -> dict:
    """Hash-partition postings by shingle and pack them into one row per bucket.

    Postings of hot shingles are partitioned by document instead, to avoid skew.
    """
    shingles, offsets = build_shingle_sets(_SPLITTER.split(docs["text"]), width)
    doc_ids = np.repeat(docs["doc_id"].to_numpy(), np.diff(offsets))
    is_hot = find_sorted_indices(hot.value[0], shingles.view(np.int64)) >= 0
    bucket_ids = (
        np.where(is_hot, mix_hash64(doc_ids), shingles) % np.uint64(buckets)
    ).view(np.int64)
    sorted_keys = np.sort(bucket_ids << 32 | np.arange(len(bucket_ids)))
    bucket_ids = sorted_keys >> 32
    order = sorted_keys & 0xFFFFFFFF
    bucket_offsets = runs(bucket_ids)
    return {
        "bucket": bucket_ids[bucket_offsets[:-1]],
        "shingles": as_binary(shingles[order], bucket_offsets * 8),
        "doc_ids": as_binary(doc_ids[order], bucket_offsets * 8),
    }


def _find_shared_postings(
    hot_shingles: np.ndarray, packed_postings: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return a bucket's shingles that occur in multiple documents, sorted, with the corresponding document ids."""

    def unpack_column(name: str) -> np.ndarray:
        """Read a packed binary column's contiguous data buffer as a single int64 array."""
        column = packed_postings[name].cast(pa.large_binary()).combine_chunks()
        _, offsets, data = column.buffers()
        start, stop = np.frombuffer(offsets, np.int64, column.offset + len(column) + 1)[
            [column.offset, -1]
        ]
        return np.frombuffer(data, np.int64, (stop - start) // 8, start)

    shingles = unpack_column("shingles")
    order = np.argsort(shingles)
    shingles = shingles[order]
    equals_previous = np.concatenate(([False], shingles[1:] == shingles[:-1], [False]))
    is_shared = equals_previous[:-1] | equals_previous[1:]
    hot_indices = find_sorted_indices(shingles, hot_shingles)
    is_shared[hot_indices[hot_indices >= 0]] = True
    return shingles[is_shared], unpack_column("doc_ids")[order[is_shared]]


def _build_list_entries(
    hot_shingles: np.ndarray,
    hot_lengths: np.ndarray,
    shingles: np.ndarray,
    doc_ids: np.ndarray,
) -> pa.Table:
    """Build posting list entries from postings sorted by shingle.

    A list's id is a hash of its document ids, or the shingle hash for a hot shingle.
    """
    offsets = runs(shingles)
    starts, sizes = offsets[:-1], np.diff(offsets)
    list_ids = np.add.reduceat(mix_hash64(~mix_hash64(doc_ids)), starts).view(np.int64)
    hot_indices = find_sorted_indices(hot_shingles, shingles[starts])
    is_hot, lengths = hot_indices >= 0, sizes.copy()
    list_ids[is_hot] = shingles[starts[is_hot]]
    lengths[is_hot] = _HOT_LENGTH + hot_lengths[hot_indices[is_hot]]

    order = np.argsort(list_ids)
    group_offsets = runs(list_ids[order])
    unique_indices = order[group_offsets[:-1]]
    list_columns = {
        "list_id": list_ids[unique_indices],
        "length": lengths[unique_indices],
        "weight": np.diff(group_offsets),
    }
    entry_columns = {
        name: np.repeat(values, sizes[unique_indices])
        for name, values in list_columns.items()
    }
    return pa.table(
        {
            "doc_id": doc_ids[
                concat_ranges(starts[unique_indices], sizes[unique_indices])
            ],
            **entry_columns,
        }
    )
