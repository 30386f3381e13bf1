"""Deduplicate records by fingerprint, keeping the first record in a given sort order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
)

from shelfsift.functions.bits import bit_in_block, block_index
from shelfsift.functions.text import pack_fingerprint, unpack_fingerprint
from shelfsift.operators.ordering import OrderedGroups, first_per_group, number_sorted
from shelfsift.operators.skew import fits_broadcast
from shelfsift.schemas import CRAWL_ORDER, DATASET_ORDER, LISTED_RECORD_COLUMNS
from shelfsift.workspace import materialize

DEDUP_KEY = ["run_id", "fingerprint"]


def keep_first(valid: DataFrame, order: Sequence[str] = CRAWL_ORDER) -> DataFrame:
    """Return the first valid record for each run and fingerprint."""
    return first_per_group(valid, DEDUP_KEY, order)


def sort_and_flag_duplicates(valid: DataFrame) -> DataFrame:
    """Sort valid records by run and ``DATASET_ORDER``, and add an ``is_duplicate`` flag.

    Only keys are shuffled by fingerprint. Each fingerprint's first key is unioned back as a marker row that sorts
    next to its record, so full records are shuffled only once. ``valid`` is read twice.
    """
    sort_key = ["run_id", *DATASET_ORDER]
    markers = keep_first(valid.select("fingerprint", *sort_key), DATASET_ORDER).select(
        *sort_key, lit(True).alias("_mark")
    )
    partitioned = valid.unionByName(
        markers, allowMissingColumns=True
    ).repartitionByRange(*sort_key)
    flagged = partitioned.withColumn(
        "is_duplicate", count("_mark").over(Window.partitionBy(sort_key)) == 0
    )
    return (
        flagged.filter(col("_mark").isNull())
        .drop("_mark")
        .sortWithinPartitions(sort_key)
    )


def sort_and_flag_with_bitmap(valid: DataFrame) -> DataFrame:
    """Return the same rows as ``sort_and_flag_duplicates``; requires ``row_no`` to be unique within each source.

    First occurrences are broadcast as a bitmap, so the sort shuffles only the records. Falls back to
    ``sort_and_flag_duplicates`` if the bitmap is too large to broadcast.
    """
    sort_key = ["run_id", *DATASET_ORDER]
    block_key = ["source_no", "block"]
    with_blocks = valid.withColumn("block", block_index("row_no"))
    first_occurrences = keep_first(
        valid.select("fingerprint", *sort_key), DATASET_ORDER
    ).withColumn("block", block_index("row_no"))
    bitmap = materialize(
        first_occurrences.groupBy(block_key).agg(
            bit_or(bit_in_block("row_no")).alias("bits")
        )
    )
    if not fits_broadcast(bitmap):
        return sort_and_flag_duplicates(valid)
    is_duplicate = coalesce("bits", lit(0)).bitwiseAND(bit_in_block("row_no")) == 0
    joined = with_blocks.join(broadcast(bitmap), block_key, "left")
    flagged = joined.select(*valid.columns, is_duplicate.alias("is_duplicate"))
    return flagged.repartitionByRange(*sort_key).sortWithinPartitions(sort_key)


def split_duplicates(valid: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the sorted final records with their per-run ``ordinal``, and the duplicates. Both are materialized."""
    sorted_records = sort_and_flag_with_bitmap(
        valid.withColumn("fingerprint", pack_fingerprint("fingerprint"))
    )
    flagged = materialize(sorted_records.select(*LISTED_RECORD_COLUMNS, "is_duplicate"))
    final, duplicates = (
        flagged.filter(col("is_duplicate") == flag).select(LISTED_RECORD_COLUMNS)
        for flag in (False, True)
    )
    unpacked_columns = {"fingerprint": unpack_fingerprint("fingerprint")}
    return number_sorted(final, ["run_id"]).withColumns(
        unpacked_columns
    ), duplicates.withColumns(unpacked_columns)


def mark_duplicates(records: DataFrame, id_column: str) -> DataFrame:
    """Number each fingerprint's rows by their unique ID, flag duplicates, and add the ID of the retained row."""
    groups = (
        OrderedGroups.of(records, ["fingerprint"], [id_column])
        .numbered("occurrence")
        .overall(f"kept_{id_column}", F.min, col(id_column))
        .overall("copies", F.sum, lit(1))
    )
    return groups.rows.withColumn("is_duplicate", col("occurrence") > 1)


def summarize_duplicate_groups(valid: DataFrame) -> DataFrame:
    """Summarize each duplicate group in a run: the retained record and how much the group's records differ."""
    groups = valid.groupBy(DEDUP_KEY).agg(
        F.min(struct(*CRAWL_ORDER, "name_or_title")).alias("kept"),
        count("*").alias("copies"),
        count_distinct("site_id").alias("site_count"),
        count_distinct("source_url").alias("url_count"),
        count_distinct("name_or_title").alias("spelling_count"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    record_columns = [
        "kept.source",
        col("kept.record_id").alias("kept_record_id"),
        "kept.name_or_title",
    ]
    stat_columns = [
        "copies",
        "site_count",
        "url_count",
        "spelling_count",
        "min_price",
        "max_price",
    ]
    return groups.filter(col("copies") > 1).select(
        *DEDUP_KEY, *record_columns, *stat_columns
    )
