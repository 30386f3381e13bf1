"""Line-level deduplication of cross-document boilerplate, such as menus and notices, using built-in Spark functions.

Duplicate detection shuffles only hashes. It produces a run-length encoded keep bitmap per document, which can be
persisted and applied to the texts later.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    dense_rank,
    desc,
    flatten,
    get,
    lag,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from shelfsift.functions.binding import with_computed_columns
from shelfsift.llm.corpus import select_id_and_text, deduplicate_by_id, run_bounds
from shelfsift.settings import get_shuffle_partitions

_WHITESPACE = " \t\n\v\f\r"
_HASH_COLUMNS = ["hash_high", "hash_low"]
_CANDIDATE_MARKER = -1


def _split_lines() -> Column:
    return split("text", "\n")


def _lower_ascii(text: Column) -> Column:
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def _hash_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    """Compute a 128-bit hash of each normalized line with at least ``min_chars`` characters."""
    lines = texts.select("doc_id", posexplode(_split_lines()).alias("position", "line"))
    trimmed = with_computed_columns(
        lines, trimmed=btrim("line", lit(_WHITESPACE))
    ).filter(length("trimmed") >= min_chars)
    normalized = with_computed_columns(trimmed, key=_lower_ascii(col("trimmed")))
    hash_columns = [xxhash64(lit(name), "key").alias(name) for name in _HASH_COLUMNS]
    return normalized.select(*hash_columns, "doc_id", "position")


def _find_duplicate_lines(hashes: DataFrame, min_docs: int) -> DataFrame:
    """Return lines whose key occurs in at least ``min_docs`` documents, except in the one with the largest id.

    A hot key would skew a single range partition, so keys are first salted into buckets (``lane``). Only the top
    ``min_docs`` documents per bucket are candidates to keep the line. The rest are known duplicates and stay salted.
    """
    salted = hashes.withColumn(
        "lane", pmod(F.hash("doc_id"), lit(get_shuffle_partitions(hashes.sparkSession)))
    )
    rank_in_bucket = dense_rank().over(
        Window.partitionBy(*_HASH_COLUMNS, "lane").orderBy(desc("doc_id"))
    )
    marked = salted.withColumn(
        "lane",
        when(rank_in_bucket > min_docs, col("lane")).otherwise(_CANDIDATE_MARKER),
    )

    key_window = Window.partitionBy(*_HASH_COLUMNS, "lane").orderBy(
        desc("doc_id"), "position"
    )
    is_first_in_doc = ~lag("doc_id").over(key_window).eqNullSafe(col("doc_id"))
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = (
        marked.repartitionByRange(*_HASH_COLUMNS, "lane")
        .withColumn("opens_document", is_first_in_doc)
        .withColumn("place", count_if("opens_document").over(running_window))
        .withColumn("holders", count_if("opens_document").over(full_window))
    )
    return ranked.filter(
        (col("lane") != _CANDIDATE_MARKER)
        | (col("place") > 1) & (col("holders") >= min_docs)
    )


def compute_keep_bitmaps(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """Return ``doc_id`` and ``keep_bitmap`` for each document with at least one line to drop.

    Texts are split on line feeds. A line's deduplication key is the line with ASCII whitespace trimmed and A-Z
    lowercased. If a key has at least ``min_chars`` code points and occurs in at least ``min_docs`` documents, it is
    kept only in the document with the largest id, which retains every occurrence.

    Bitmaps are run-length encoded as the zero-based line numbers at which the state flips, starting from "keep".
    For example, [3, 5] drops lines 3 and 4. Null or empty text counts as one empty line. Rows with a null ``doc_id``
    are dropped, and rows sharing an id are deduplicated by keeping the maximum text. Other columns are ignored.
    """
    return _build_bitmaps(
        deduplicate_by_id(select_id_and_text(docs)), min_chars, min_docs
    )


def _build_bitmaps(texts: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    duplicates = _find_duplicate_lines(_hash_lines(texts, min_chars), min_docs)
    return duplicates.groupBy("doc_id").agg(
        run_bounds(sort_array(collect_list("position"))).alias("keep_bitmap")
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped``, ``keep_bitmap`` and the filtered ``text`` for each row.

    Documents without a bitmap keep every line. If all lines are dropped, the text is empty.
    """
    joined = select_id_and_text(docs).join(
        bitmaps.withColumnRenamed("keep_bitmap", "flips"), "doc_id", "left"
    )
    with_lines = with_computed_columns(
        joined, lines=_split_lines(), keep_bitmap=coalesce("flips", array())
    )
    with_run_bounds = with_computed_columns(
        with_lines, edges=concat(array(lit(0)), "keep_bitmap", array(size("lines")))
    )

    def get_kept_indices(start: Column, run_index: Column) -> Column:
        stop = get("edges", run_index + 1)
        return when(
            (run_index % 2 == 0) & (stop > start), sequence(start, stop - 1)
        ).otherwise(array())

    with_kept_indices = with_computed_columns(
        with_run_bounds, kept=flatten(transform("edges", get_kept_indices))
    )
    return with_kept_indices.select(
        "doc_id",
        size("lines").cast("long").alias("n_lines"),
        (size("lines") - size("kept")).cast("long").alias("n_dropped"),
        "keep_bitmap",
        array_join(
            transform("kept", lambda line_index: get("lines", line_index)), "\n"
        ).alias("text"),
    )


def dedup_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Remove the duplicate lines identified by ``compute_keep_bitmaps``.

    Returns one row per document regardless of its length. Empty input returns no rows.
    """
    texts = deduplicate_by_id(select_id_and_text(docs))
    return apply_bitmaps(texts, _build_bitmaps(texts, min_chars, min_docs))
