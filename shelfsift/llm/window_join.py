"""Prefix-filtered join between documents and the windows of a benchmark that is too large to broadcast.

Windows, shingle counts and prefixes remain distributed. Regardless of benchmark size, the corpus is scanned twice
through a bounded-size hash filter: once to count the benchmark's shingles, and once to extract a short passage around
each prefix shingle. Only those passages are joined to the windows. The filters are purely an optimisation, so their
size does not affect the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    flatten,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from shelfsift.functions.binding import let
from shelfsift.llm.arrays import (
    as_lists,
    sizes_to_offsets,
    concat_ranges,
    split_batches,
)
from shelfsift.llm.corpus import ddl_to_arrow_schema, map_texts
from shelfsift.llm.hash_filter import HashFilter
from shelfsift.llm.words import Splitter, Words, hash_windows
from shelfsift.operators.skew import make_lookup_joiner, salted_join
from shelfsift.workspace import stage

_WINDOWS_SCHEMA = "item_id string, window binary, length int, shingles array<long>"

# ``passage`` starts at word ``first`` and surrounds the ``shingle`` at word ``place``.
# Each document also has one row in which these four columns are null.
_PROBES_SCHEMA = (
    "doc_id long, n_words long, shingle long, place long, first long, passage binary"
)
_PROBE_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class WindowJoin:
    """Match windows of ``window_words`` words where at least a ``containment`` fraction of their shingles align."""

    splitter: Splitter
    window_words: int
    shingle_words: int
    containment: float
    filter_bytes: int

    def matches(self, texts: DataFrame, items: DataFrame) -> DataFrame:
        """Return each text's ``doc_id``, ``n_words``, sorted matching word indices (``hits``) and ``item_ids``."""
        item_windows = stage(map_texts(items, self._windows_of, _WINDOWS_SCHEMA))
        windows = stage(
            item_windows.drop("item_id")
            .distinct()
            .withColumn("window_no", monotonically_increasing_id())
        )
        prefixes = stage(self._prefixes(texts, windows))
        probe = partial(
            self._probe, self._share(prefixes), ddl_to_arrow_schema(_PROBES_SCHEMA)
        )
        probes = stage(texts.mapInArrow(probe, _PROBES_SCHEMA))
        verified = stage(
            self._verified(
                make_lookup_joiner(prefixes, ["shingle"])(
                    probes.dropna(subset="shingle"), "inner"
                )
            )
        )

        spans = collect_set(
            struct("start", (col("start") + col("length") - 1).alias("last"))
        )
        word_indices = flatten(
            transform(spans, lambda span: sequence(span["start"], span["last"]))
        )
        hits = verified.groupBy("doc_id").agg(
            sort_array(array_distinct(word_indices)).alias("hits")
        )
        matched_items = salted_join(
            verified.select("doc_id", "window").distinct(),
            item_windows.select("window", "item_id"),
            ["window"],
        )
        item_ids = matched_items.groupBy("doc_id").agg(
            collect_set("item_id").alias("item_ids")
        )
        docs = probes.filter(isnull("shingle")).select("doc_id", "n_words")
        joined = docs.join(hits, "doc_id", "left").join(item_ids, "doc_id", "left")
        return joined.withColumns(
            {name: coalesce(name, array()) for name in ("hits", "item_ids")}
        )

    def _prefixes(self, texts: DataFrame, windows: DataFrame) -> DataFrame:
        """Select enough of each window's rarest shingles that any match has one. Omit shingles not in the corpus."""
        shingles = windows.select(
            "window_no", "length", posexplode("shingles").alias("offset", "shingle")
        )
        counts = map_texts(
            texts.select("text"),
            partial(self._count, self._share(shingles)),
            "shingle long, uses long",
        )
        frequencies = stage(counts.groupBy("shingle").agg(F.sum("uses").alias("uses")))
        rarity_rank = row_number().over(
            Window.partitionBy("window_no").orderBy(asc_nulls_first("uses"), "offset")
        )
        ranked = salted_join(shingles, frequencies, ["shingle"], "left").withColumn(
            "rarity", rarity_rank
        )
        prefixes = ranked.filter(
            (col("rarity") <= self._size() - self._required() + 1) & isnotnull("uses")
        )
        return prefixes.select("window_no", "offset", "shingle").join(
            windows.drop("shingles"), "window_no"
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Keep candidates whose window fits in the document at the implied ``start`` and meets ``containment``."""
        start, length = col("start"), col("length")
        aligned = candidates.withColumn("start", col("place") - col("offset"))
        window_words, passage_words = (
            split(col(name).cast("string"), " ") for name in ("window", "passage")
        )
        aligned_words = F.slice(
            passage_words, (start - col("first") + 1).cast("int"), length
        )

        def count_matching_shingles(is_equal: Column) -> Column:
            shingles = transform(
                sequence(lit(1), self._size()),
                lambda i: F.slice(is_equal, i, self._width()),
            )
            return size(
                F.filter(
                    shingles, lambda word_matches: ~array_contains(word_matches, False)
                )
            )

        n_matching = let(
            zip_with(window_words, aligned_words, lambda x, y: x == y),
            count_matching_shingles,
        )
        in_bounds = (start >= 0) & (start + length <= col("n_words"))
        return aligned.filter(when(in_bounds, n_matching >= self._required())).select(
            "doc_id", "start", "length", "window"
        )

    def _width(self) -> Column:
        return least("length", lit(self.shingle_words))

    def _size(self) -> Column:
        return col("length") - self._width() + 1

    def _required(self) -> Column:
        return ceil(F.round(self._size() * float(self.containment), 9))

    def _share(self, shingles: DataFrame) -> Broadcast:
        """Broadcast a hash filter of the given shingles, along with the short list of their distinct widths."""
        widths = [
            width for (width,) in shingles.select(self._width()).distinct().collect()
        ]
        shingle_filter = HashFilter.of(shingles.select("shingle"), self.filter_bytes)
        return shingles.sparkSession.sparkContext.broadcast((shingle_filter, widths))

    def _windows_of(self, items: pa.RecordBatch) -> dict:
        words = self.splitter.split(items["text"])
        item_idx, starts, lengths = words.stretches(self.window_words)
        widths = np.minimum(lengths, self.shingle_words)
        shingle_counts = lengths - widths + 1
        hashes = words.hashes()
        positions = concat_ranges(starts, shingle_counts)
        shingles = np.zeros(shingle_counts.sum(), np.uint64)
        for width in np.unique(widths):
            width_mask = np.repeat(widths == width, shingle_counts)
            shingles[width_mask] = hash_windows(hashes, width)[positions[width_mask]]
        return {
            "item_id": items["item_id"].take(item_idx),
            "window": _join_words(words, starts, lengths),
            "length": lengths,
            "shingles": as_lists(
                shingles.view(np.int64), sizes_to_offsets(shingle_counts)
            ),
        }

    def _count(self, filter_broadcast: Broadcast, batch: pa.RecordBatch) -> dict:
        _, shingles = _find_shingle_occurrences(
            self.splitter.split(batch["text"]), *filter_broadcast.value
        )
        return dict(
            zip(
                ("shingle", "uses"),
                np.unique(shingles, return_counts=True),
                strict=True,
            )
        )

    def _probe(
        self,
        filter_broadcast: Broadcast,
        schema: pa.Schema,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", 1 << 20):
            words = self.splitter.split(batch["text"])
            yield pa.record_batch(
                [batch["doc_id"], words.counts, *[pa.nulls(len(batch))] * 4],
                schema=schema,
            )
            occurrences = _find_shingle_occurrences(words, *filter_broadcast.value)
            for chunk_start in range(0, occurrences.shape[1], _PROBE_BATCH_SIZE):
                positions, shingles = occurrences[
                    :, chunk_start : chunk_start + _PROBE_BATCH_SIZE
                ]
                doc_idx = np.searchsorted(words.bounds, positions, side="right") - 1
                doc_starts = words.bounds[doc_idx]
                doc_ends = words.bounds[doc_idx + 1]
                starts = np.maximum(
                    positions - max(self.window_words - self.shingle_words, 0),
                    doc_starts,
                )
                passages = _join_words(
                    words,
                    starts,
                    np.minimum(positions + self.window_words, doc_ends) - starts,
                )
                columns = (
                    doc_ends - doc_starts,
                    shingles,
                    positions - doc_starts,
                    starts - doc_starts,
                )
                yield pa.record_batch(
                    [batch["doc_id"].take(doc_idx), *columns, passages], schema=schema
                )


def _find_shingle_occurrences(
    words: Words, shingle_filter: HashFilter, widths: list[int]
) -> np.ndarray:
    """Return the start index and hash of each shingle that lies within a single text and passes the filter."""
    hashes = words.hashes()
    occurrences = [np.empty((2, 0), np.int64)]
    for width in widths:
        starts, _ = words.window_starts(width)
        shingles = hash_windows(hashes, width)[starts]
        occurrences.append(
            np.stack((starts, shingles.view(np.int64)))[
                :, shingle_filter.admits(shingles)
            ]
        )
    return np.concatenate(occurrences, axis=1)


def _join_words(words: Words, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Join the words in each span with spaces."""
    span_words = words.vocabulary.cast(pa.binary()).take(
        words.codes[concat_ranges(starts, lengths)]
    )
    return pc.binary_join(as_lists(span_words, sizes_to_offsets(lengths)), b" ")
