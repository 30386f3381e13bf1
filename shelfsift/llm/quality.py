"""Quality filtering with count-based heuristics and a likelihood ratio between trusted and raw text models.

Both models are multinomials over hashed word unigrams and bigrams, as in data selection via importance
resampling (Xie et al., 2023), but documents are filtered by a fixed threshold instead of being resampled.
"""

from collections.abc import Iterator
from functools import partial
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfsift.llm.arrays import (
    find_sorted_indices,
    parent_indices,
    mix_hash64,
    split_batches,
    segment_sums,
    value_counts,
    to_utf8_bytes,
)
from shelfsift.llm.corpus import select_id_and_text, map_texts, prepare_workers
from shelfsift.llm.words import ASCII_SPACE, Splitter, Words, hash_windows
from shelfsift.workspace import run_concurrently

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"

_WORD_SPLITTER = Splitter(ASCII_SPACE)

# The n-gram models tokenize punctuation separately and preserve case, since both help identify low-quality text.
_TOKEN_SPLITTER = Splitter(ASCII_SPACE, marks=punctuation.encode())

_METRICS_SCHEMA = """doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
               log_ratio double"""


def score_quality(
    docs: DataFrame,
    trusted: DataFrame,
    threshold: float = -0.25,
    bucket_bits: int = 16,
    smoothing: float = 5.0,
) -> DataFrame:
    """Score each row, returning ``doc_id``, five count metrics, ``base_failed``, ``kept`` and ``log_ratio``.

    Words are split on ASCII whitespace. The metrics are ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in
    repeated 5-grams). ``base_failed`` is true for texts with fewer than 10 words or more than 20% repeated words.

    ``log_ratio`` is the mean log ratio of each n-gram's probability in ``trusted`` to its probability in ``docs``.
    Raw counts are scaled to the trusted total, then ``smoothing`` is added to both counts in each of the
    ``2 ** bucket_bits`` hash buckets to limit the influence of rare n-grams. A text is ``kept`` if it passes the
    heuristics and its log ratio is at least ``threshold``.

    Null text has no words and a log ratio of 0. If there is no trusted text, every log ratio is 0. Duplicate rows and
    rows with null ids are all counted and scored. Texts are never truncated. Other columns are ignored, and empty
    input produces no rows.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    trusted_counts, raw_counts = run_concurrently(
        spark,
        *(partial(_count_ngram_buckets, df, bucket_bits) for df in (trusted, texts))
    )
    expected_counts = raw_counts * (trusted_counts.sum() / max(raw_counts.sum(), 1))
    ratios = spark.sparkContext.broadcast(
        np.log((trusted_counts + smoothing) / (expected_counts + smoothing))
    )
    metrics = map_texts(
        texts, partial(_compute_metrics, ratios, bucket_bits), _METRICS_SCHEMA
    )
    base_failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )
    passed = ~base_failed & (col("log_ratio") >= threshold)
    return metrics.select(
        *metrics.columns[:-1],
        base_failed.alias("base_failed"),
        passed.alias("kept"),
        "log_ratio"
    )


def _iter_ngram_buckets(
    texts: pa.Array, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hash bucket indices and per-text offsets, first for unigrams and then for bigrams."""
    tokens = _TOKEN_SPLITTER.split(texts)
    hashes, (bigram_starts, bigram_offsets) = tokens.hashes(), tokens.window_starts(2)
    for ngram_hashes, offsets in (
        (hashes, tokens.bounds),
        (hash_windows(hashes, 2)[bigram_starts], bigram_offsets),
    ):
        yield (ngram_hashes >> np.uint64(64 - bucket_bits)).view(np.int64), offsets


def _count_ngram_buckets(docs: DataFrame, bucket_bits: int) -> np.ndarray:
    """Count n-grams per hash bucket across all texts. Each task pre-aggregates to one count per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bucket_bits, np.int64)
        for batch in split_batches(batches, "text", 1 << 20):
            for buckets, _ in _iter_ngram_buckets(batch["text"], bucket_bits):
                counts += np.bincount(buckets, minlength=len(counts))
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    prepare_workers(docs.sparkSession)
    partial_counts = docs.select(col("text").cast("string")).mapInArrow(
        count_partition, "bucket long, uses long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        totals["bucket"].to_numpy(), totals["uses"].to_numpy(), 1 << bucket_bits
    )


def _compute_metrics(ratios: Broadcast, bucket_bits: int, docs: pa.RecordBatch) -> dict:
    words = _WORD_SPLITTER.split(docs["text"])
    contents = to_utf8_bytes(docs["text"])
    word_lengths = pc.utf8_length(words.vocabulary.view(pa.large_string())).to_numpy()
    non_blank_lines = (
        [line for line in content.split(b"\n") if line and not line.isspace()]
        for content in contents
    )
    log_ratio_sums = np.zeros(len(docs))
    ngram_counts = np.zeros(len(docs))
    for buckets, offsets in _iter_ngram_buckets(docs["text"], bucket_bits):
        log_ratio_sums += segment_sums(ratios.value.take(buckets), offsets)
        ngram_counts += np.diff(offsets)
    return {
        "doc_id": docs["doc_id"],
        "n_words": words.counts,
        "word_chars": segment_sums(word_lengths.take(words.codes), words.bounds),
        "n_symbols": [
            len(content) - len(content.translate(None, SYMBOLS)) for content in contents
        ],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in non_blank_lines],
        "n_repeat_words": _count_repeated_words(words),
        "log_ratio": log_ratio_sums / np.maximum(ngram_counts, 1),
    }


def _count_repeated_words(words: Words) -> np.ndarray:
    starts, _ = words.window_starts(REPEAT_WINDOW)
    window_hashes = hash_windows(
        mix_hash64(parent_indices(words.bounds) << 32 | words.codes), REPEAT_WINDOW
    )[starts]
    unique_hashes, counts = value_counts(window_hashes)
    repeated_starts = starts[
        find_sorted_indices(unique_hashes[counts > 1], window_hashes) >= 0
    ]
    is_repeated = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return segment_sums(is_repeated, words.bounds)
