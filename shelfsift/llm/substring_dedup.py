"""Exact substring deduplication across documents using super-k-mer partitioning (Li et al., 2013).

A *window* is ``width`` consecutive words. Its *minimiser* is the minimum hash of its shorter n-grams, so identical
windows always share a minimiser and adjacent windows usually do. Consecutive windows with the same minimiser form a
super-k-mer, which is shuffled as a single string to that minimiser's bucket, where sorting finds duplicate windows.
Hashes are used only for partitioning; windows are compared by their words, so the result is exact.

A first pass shuffles only the minimisers, so strings whose minimiser occurs in a single document are never shuffled.
Texts are shuffled once, by id, and that shuffle is reused to extract the super-k-mers and to remove duplicate spans.
"""

from collections import OrderedDict
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    get,
    sort_array,
    struct,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from shelfsift.functions.binding import let
from shelfsift.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    runs,
    split_batches,
    to_utf8_bytes,
)
from shelfsift.llm.corpus import (
    ddl_to_arrow_schema,
    select_id_and_text,
    map_texts,
    deduplicate_by_id,
)
from shelfsift.llm.words import ASCII_SPACE, Splitter, hash_windows
from shelfsift.operators.skew import make_lookup_joiner
from shelfsift.workspace import stage

_WORD_SPLITTER = Splitter(ASCII_SPACE)

# A run of ``windows`` consecutive windows beginning at word ``start``. A null ``packed`` marks the run as a duplicate.
_RUN_SCHEMA = "bucket long, doc_id long, start int, windows int"
_STRING_SCHEMA = f"{_RUN_SCHEMA}, crowded boolean, packed binary"
_StringRow = tuple[int, int, int, int, bool, bytes | None]

_BATCH_BYTES = 4 << 20
_CACHE_BYTES = 32 << 20
_ROW_BYTES = 128


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_minimiser_runs(
    piece: pa.RecordBatch, width: int, minimiser_width: int
) -> dict:
    """Locate the super-k-mers in a batch. Runs extended by a recurring minimiser are split every ``width`` windows."""
    words = _WORD_SPLITTER.split(piece["text"])
    window_starts, offsets = words.window_starts(width)
    minimisers = _sliding_minimum(
        hash_windows(words.hashes(), minimiser_width), width - minimiser_width + 1
    )[window_starts]
    run_bounds = np.union1d(runs(minimisers), offsets)
    chunk_counts = -(-np.diff(run_bounds) // width)
    starts = np.repeat(run_bounds[:-1], chunk_counts) + width * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    doc_idx = np.searchsorted(offsets, starts, "right") - 1
    return {
        "bucket": minimisers[starts].view(np.int64),
        "doc_id": piece["doc_id"].take(doc_idx),
        "start": starts - offsets[doc_idx],
        "windows": np.diff(starts, append=len(window_starts)),
    }


def _content_bucket(packed: bytes) -> int:
    return xxh3_64_intdigest(packed) >> 1


def _batch_and_mark_repeats(
    strings: Iterable[_StringRow], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Batch a task's strings, nulling ``packed`` for duplicates found in its LRU cache with a smaller ``doc_id``.

    This map-side deduplication sends a bucket about one copy of a string per task, however many documents contain it.
    """
    min_doc_ids = OrderedDict()
    cache_bytes = 0
    rows = []
    batch_bytes = 0
    for bucket, doc_id, start, n_windows, is_hot, packed in strings:
        if packed is not None:
            cache_bytes += 0 if packed in min_doc_ids else len(packed) + _ROW_BYTES
            min_doc_ids[packed] = min(min_doc_ids.pop(packed, doc_id), doc_id)
            if min_doc_ids[packed] < doc_id:
                bucket, packed = doc_id, None
        while cache_bytes > _CACHE_BYTES:
            cache_bytes -= len(min_doc_ids.popitem(last=False)[0]) + _ROW_BYTES
        rows.append((bucket, doc_id, start, n_windows, is_hot, packed))
        if (
            batch_bytes := batch_bytes + len(packed or b"") + _ROW_BYTES
        ) > _BATCH_BYTES:
            yield pa.record_batch(
                list(map(list, zip(*rows, strict=True))), schema=schema
            )
            rows, batch_bytes = [], 0
    if rows:
        yield pa.record_batch(list(map(list, zip(*rows, strict=True))), schema=schema)


def _pack_super_kmers(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[_StringRow]:
    """Extract each document's ``shared`` super-k-mers. Those with a hot minimiser are bucketed by content hash."""
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        columns = (
            batch["doc_id"].to_pylist(),
            to_utf8_bytes(batch["text"]),
            batch["shared"].to_pylist(),
        )
        for doc_id, text, shared_runs in zip(*columns, strict=True):
            words = text.split()
            for bucket, start, n_windows, is_hot in map(dict.values, shared_runs):
                packed = b" ".join(words[start : start + n_windows + width - 1])
                yield (
                    _content_bucket(packed) if is_hot else bucket
                ), doc_id, start, n_windows, is_hot, packed


def _split_into_windows(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[_StringRow]:
    """Explode strings into windows bucketed by content hash, passing known duplicates through."""
    for batch in batches:
        for _, doc_id, start, n_windows, _, super_kmer in zip(
            *batch.to_pydict().values(), strict=True
        ):
            if super_kmer is None:
                yield doc_id, doc_id, start, n_windows, False, None
                continue
            words = super_kmer.split()
            for offset in range(n_windows):
                packed = b" ".join(words[offset : offset + width])
                yield _content_bucket(packed), doc_id, start + offset, 1, False, packed


def _rank_windows(strings: pa.RecordBatch, width: int) -> np.ndarray:
    """Rank all windows by prefix doubling. Two windows share a rank only if their words are identical."""
    encoded = strings["packed"].dictionary_encode()
    words = _WORD_SPLITTER.split(encoded.dictionary)
    ranks, prefix_length = words.codes, 1
    while prefix_length < width:
        step = min(prefix_length, width - prefix_length)
        ranks = np.unique(
            ranks[:-step] * len(words.codes) + ranks[step:], return_inverse=True
        )[1]
        prefix_length += step
    return ranks[
        concat_ranges(
            words.bounds[encoded.indices.to_numpy()], strings["windows"].to_numpy()
        )
    ]


def _count_windows(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of duplicate windows, plus hot-minimiser strings that still contain non-duplicate windows.

    Input must be sorted by bucket and id. The only strings carried over between batches are those in the last bucket
    that contain the first occurrence of a window.
    """
    carryover = []
    for batch in split_batches(batches, "packed", _BATCH_BYTES):
        yield batch.filter(batch["packed"].is_null())
        new_strings = batch.filter(batch["packed"].is_valid())
        if not len(new_strings):
            continue
        strings = pa.concat_batches([*carryover, new_strings])
        bucket, doc_id, start, n_windows = (
            strings[col_idx].to_numpy() for col_idx in range(4)
        )
        offsets = sizes_to_offsets(n_windows)
        first_new_row = len(strings) - len(new_strings)
        row_idx = parent_indices(offsets)
        _, first_seen, inverse = np.unique(
            _rank_windows(strings, width), return_index=True, return_inverse=True
        )
        is_duplicate = doc_id[row_idx] > doc_id[row_idx[first_seen]][inverse]

        run_bounds = runs(2 * row_idx + is_duplicate)
        dup_runs = np.flatnonzero(
            (is_duplicate & (row_idx >= first_new_row))[run_bounds[:-1]]
        )
        rows = row_idx[run_bounds[dup_runs]]
        columns = (
            bucket[rows],
            doc_id[rows],
            start[rows] + run_bounds[dup_runs] - offsets[rows],
            np.diff(run_bounds)[dup_runs],
        )
        yield pa.record_batch(
            [*columns, np.zeros(len(rows), bool), pa.nulls(len(rows))],
            schema=strings.schema,
        )

        has_non_duplicate = np.logical_or.reduceat(~is_duplicate, offsets[:-1])[
            first_new_row:
        ]
        yield new_strings.filter(
            has_non_duplicate & new_strings["crowded"].to_numpy(zero_copy_only=False)
        )
        first_seen_rows = np.unique(row_idx[first_seen])
        carryover = [
            strings.take(first_seen_rows[bucket[first_seen_rows] == bucket[-1]])
        ]


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and stops must be in ascending order."""
    opening = F.filter(
        spans,
        lambda span, index: (index == 0)
        | (get(spans, index - 1)["stop"] < span["start"]),
    )
    closing = F.filter(
        spans,
        lambda span, index: ~(
            get(spans, index + 1)["start"] <= span["stop"]
        ).eqNullSafe(True),
    )
    return zip_with(
        opening, closing, lambda first, last: first.withField("stop", last["stop"])
    )


def _spans(
    texts: DataFrame, width: int, minimiser_width: int, max_bucket_strings: int
) -> DataFrame:
    if width < 1 or minimiser_width < 1:
        raise ValueError("width and minimiser_width must be at least 1")
    find_runs = partial(
        _find_minimiser_runs, width=width, minimiser_width=min(minimiser_width, width)
    )
    minimiser_runs = stage(map_texts(texts, find_runs, _RUN_SCHEMA))
    schema = ddl_to_arrow_schema(_STRING_SCHEMA)
    bucket_stats = minimiser_runs.groupBy("bucket").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
        (F.count("*") > max_bucket_strings).alias("crowded"),
    )
    shared_buckets = stage(bucket_stats.filter("is_shared").drop("is_shared"))
    join_hot_buckets = make_lookup_joiner(shared_buckets.filter("crowded"), ["bucket"])
    non_hot_runs = join_hot_buckets(minimiser_runs, "left_anti").join(
        shared_buckets.hint("merge"), "bucket"
    )
    shared_runs = (
        non_hot_runs.union(join_hot_buckets(minimiser_runs, "inner"))
        .groupBy("doc_id")
        .agg(
            collect_list(struct("bucket", "start", "windows", "crowded")).alias(
                "shared"
            )
        )
    )

    def mark_duplicates(
        df: DataFrame, extract: Callable[..., Iterator[_StringRow]]
    ) -> DataFrame:
        strings = df.mapInArrow(
            lambda batches: _batch_and_mark_repeats(extract(batches, width), schema),
            _STRING_SCHEMA,
        )
        partitioned = strings.repartition("bucket").sortWithinPartitions(
            "bucket", "doc_id"
        )
        return partitioned.mapInArrow(
            partial(_count_windows, width=width), _STRING_SCHEMA
        )

    # For hot minimisers, the first pass only groups identical strings. The second explodes one of each into windows.
    duplicates = mark_duplicates(
        mark_duplicates(
            texts.join(shared_runs.hint("merge"), "doc_id"), _pack_super_kmers
        ),
        _split_into_windows,
    )
    span = struct("start", (col("start") + col("windows") + width - 1).alias("stop"))
    return duplicates.groupBy("doc_id").agg(
        let(sort_array(collect_list(span)), _merge_spans).alias("spans")
    )


def find_repeated_spans(
    docs: DataFrame,
    width: int = 50,
    minimiser_width: int = 10,
    max_bucket_strings: int = 1000,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each document that shares a window with a document with a smaller id.

    Spans are zero-based word ranges ``[start, stop)`` covering the duplicate windows. They are sorted and never
    overlapping or adjacent. Words are split on ASCII whitespace and compared without normalisation. Repetition within
    a single document is ignored. Null, empty and short texts have no windows, and long texts are not truncated. Rows
    with a null id are dropped, and if rows share an id, the maximum text is used. Other columns are not read.

    A minimiser with more than ``max_bucket_strings`` strings is treated as a hot key, and its windows are distributed
    across all tasks. Neither this threshold nor ``minimiser_width`` affects the result.
    """
    return _spans(
        deduplicate_by_id(select_id_and_text(docs)),
        width,
        minimiser_width,
        max_bucket_strings,
    )


def _remove_spans_from_text(text: bytes, spans: list[dict]) -> bytes:
    stripped = text.lstrip()
    segments = []
    position = 0
    segments.append(text[: len(text) - len(stripped)])
    in_word = ~np.isin(np.frombuffer(stripped, np.uint8), list(ASCII_SPACE))
    word_starts = [
        0,
        *(np.flatnonzero(in_word[1:] & ~in_word[:-1]) + 1).tolist(),
        len(stripped),
    ]
    for span in spans:
        segments.append(
            stripped[position : word_starts[min(span["start"], len(word_starts) - 1)]]
        )
        position = word_starts[min(span["stop"], len(word_starts) - 1)]
    return b"".join([*segments, stripped[position:]])


def _remove_spans_from_batch(piece: pa.RecordBatch) -> dict:
    texts = to_utf8_bytes(piece["text"])
    doc_spans = piece["spans"].to_pylist()
    cleaned = [
        _remove_spans_from_text(text, spans) if spans else text
        for text, spans in zip(texts, doc_spans, strict=True)
    ]
    n_before = np.array([len(text.split()) for text in texts], np.int64)
    n_after = [
        len(text.split()) if spans else count
        for text, spans, count in zip(cleaned, doc_spans, n_before, strict=True)
    ]
    counts = {"n_words": n_before, "n_removed": n_before - n_after}
    return {
        "doc_id": piece["doc_id"],
        **counts,
        "spans": piece["spans"],
        "text": cleaned,
    }


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_removed``, ``spans`` and ``text`` with those spans removed.

    Each word is removed along with its trailing whitespace. All other whitespace, including line breaks, is preserved.
    """
    joined = select_id_and_text(docs).join(
        spans.select("doc_id", "spans").hint("merge"), "doc_id", "left"
    )
    schema = "doc_id long, n_words long, n_removed long, spans array<struct<start int, stop int>>, text binary"
    cleaned = map_texts(
        joined.withColumn("spans", coalesce("spans", array())),
        _remove_spans_from_batch,
        schema,
    )
    return cleaned.withColumn("text", col("text").cast("string"))


def dedup_substrings(
    docs: DataFrame,
    width: int = 50,
    minimiser_width: int = 10,
    max_bucket_strings: int = 1000,
) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans``, returning one row per document.

    Null text is treated as empty, and an empty input produces no rows.
    """
    texts = deduplicate_by_id(select_id_and_text(docs))
    return remove_spans(
        texts, _spans(texts, width, minimiser_width, max_bucket_strings)
    )
