"""Schema conversion, merging and maintenance for the persistent record table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    first,
    floor,
    lit,
    max_by,
    min_by,
    posexplode,
    sort_array,
    struct,
    unix_micros,
    when,
)

from shelfsift.functions.text import fingerprint
from shelfsift.functions.timestamps import parse_iso
from shelfsift.operators.skew import salted_join
from shelfsift.operators.validation import is_valid, matching_rule_names
from shelfsift.schemas import (
    BOOKS,
    CANONICAL_COLUMNS,
    CRAWL_ORDER,
    STORED_COLUMNS,
    STORED_TYPES,
)
from shelfsift.workspace import materialize

_NARROWED_COLUMNS = ("price", "rating")
_PRECEDENCE_TYPE = "struct<latest_run_first:bigint,source:string,site_id:bigint,page_num:int,pos:int,record_id:bigint>"
_DAY_US = 24 * 3600 * 1_000_000


def schema_violations() -> Column:
    """Return the reasons a canonical record does not fit the table schema, or an empty array if it fits."""
    return matching_rule_names(
        {
            f"{name}_does_not_fit": col(name).isNotNull()
            & col(name).try_cast(STORED_TYPES[name]).isNull()
            for name in _NARROWED_COLUMNS
        }
    )


def with_schema_violations(validated: DataFrame) -> DataFrame:
    """Set rejection reasons on otherwise valid records that do not fit the table schema."""
    return validated.withColumn(
        "reasons", when(is_valid(), schema_violations()).otherwise(col("reasons"))
    )


def to_table_schema(records: DataFrame, seen_at: Column) -> DataFrame:
    """Cast canonical records to the table's types and set ``first_seen_at`` and ``last_seen_at`` to ``seen_at``.

    The records must have a fingerprint and no schema violations.
    """
    return records.withColumns(
        {
            **{
                name: col(name).try_cast(STORED_TYPES[name])
                for name in _NARROWED_COLUMNS
            },
            "scraped_at": parse_iso(col("scraped_at")),
            "first_seen_at": seen_at,
            "last_seen_at": seen_at,
        }
    )


def merge_loads(rows: DataFrame, *apart: str, ties: Sequence[str] = ()) -> DataFrame:
    """Merge rows by fingerprint, keeping the values of the ``last_run`` and ``first_seen_at`` of the ``first_run``.

    Null values overwrite earlier values, and a null run sorts first. The result does not depend on row order,
    batching or duplicates. ``apart`` lists additional grouping columns. If a run was loaded with conflicting values,
    the row with the greatest values in the ``ties`` columns is kept.
    """
    merged = rows.groupBy("fingerprint", *apart).agg(
        max_by(
            struct(*CANONICAL_COLUMNS, "last_seen_at", "last_run"),
            struct("last_run", *ties),
        ).alias("last"),
        F.min(struct("first_run", "first_seen_at")).alias("first"),
    )
    return merged.select("*", "last.*", "first.*").select(
        *STORED_COLUMNS, "first_run", "last_run", *apart
    )


def upsert(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the table after upserting ``incoming``, with each row's ``action``: 'inserted', 'updated' or 'kept'."""
    old, new = (
        rows.select(
            *STORED_COLUMNS,
            lit(load_order).alias("first_run"),
            lit(load_order).alias("last_run"),
        )
        for load_order, rows in enumerate((stored, incoming))
    )
    action = (
        when(col("last_run") == 0, "kept")
        .when(col("first_run") == 1, "inserted")
        .otherwise("updated")
    )
    return merge_loads(old.union(new)).select(*STORED_COLUMNS, action.alias("action"))


def diff_after_upsert(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the changed rows, marked 'inserted', 'updated', or 'backdated' if only ``first_seen_at`` changed."""
    values = struct(*CANONICAL_COLUMNS, "last_seen_at")
    old = before.select(
        "fingerprint",
        values.alias("old_values"),
        col("first_seen_at").alias("old_first_seen_at"),
    )
    action = (
        when(col("old_values").isNull(), "inserted")
        .when(values != col("old_values"), "updated")
        .when(col("first_seen_at") != col("old_first_seen_at"), "backdated")
    )
    return (
        after.join(old, "fingerprint", "left")
        .select(*STORED_COLUMNS, action.alias("action"))
        .dropna(subset="action")
    )


def diff_after_rollback(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows changed by rolling back loads, each with its ``action``.

    A 'removed' row has its values from before the rollback. Other rows have their current values and are marked
    'reverted', or 'postdated' if only ``first_seen_at`` changed.
    """
    old, new = col("old"), col("new")
    joined = before.select("fingerprint", struct(*STORED_COLUMNS).alias("old")).join(
        after.select("fingerprint", struct(*STORED_COLUMNS).alias("new")),
        "fingerprint",
        "left",
    )
    action = (
        when(new.isNull(), "removed")
        .when(
            old.dropFields("first_seen_at") != new.dropFields("first_seen_at"),
            "reverted",
        )
        .when(old != new, "postdated")
    )
    classified = joined.select(coalesce(new, old).alias("row"), action.alias("action"))
    return classified.select("row.*", "action").dropna(subset="action")


def to_observations(records: DataFrame) -> DataFrame:
    """Convert valid records to table rows with a ``precedence`` that sorts by latest run first, then crawl order."""
    precedence = struct(bitwise_not("run_id").alias("latest_run_first"), *CRAWL_ORDER)
    return to_table_schema(records, col("collected_at")).select(
        *STORED_COLUMNS, precedence.alias("precedence"), lit(False).alias("was_stored")
    )


def to_baseline_observations(stored: DataFrame) -> DataFrame:
    """Convert stored rows to observations that any incoming record overrides, except for ``first_seen_at``."""
    return stored.withColumns(
        {"precedence": lit(None).cast(_PRECEDENCE_TYPE), "was_stored": lit(True)}
    )


def merge_observations(observations: DataFrame) -> DataFrame:
    """Merge observations into one row per fingerprint, independent of row order, batching and duplicates."""
    values = struct(*CANONICAL_COLUMNS)
    merged = observations.groupBy("fingerprint").agg(
        coalesce(min_by(values, "precedence"), first(values)).alias("best"),
        min_by("first_seen_at", struct(~col("was_stored"), "first_seen_at")).alias(
            "first_seen_at"
        ),
        max_by(
            "last_seen_at", struct(col("precedence").isNotNull(), "last_seen_at")
        ).alias("last_seen_at"),
        F.min("precedence").alias("precedence"),
        bool_or("was_stored").alias("was_stored"),
    )
    return merged.select("fingerprint", "best.*", *merged.columns[2:])


def rekey(stored: DataFrame) -> DataFrame:
    """Recompute fingerprints and merge rows that now share one. ``old_keys`` is empty where no key changed."""
    latest_first = struct(-unix_micros("last_seen_at"), "stored_key")
    outdated_key = when(col("stored_key") != col("fingerprint"), col("stored_key"))
    merged = (
        stored.withColumnRenamed("fingerprint", "stored_key")
        .withColumn("fingerprint", fingerprint())
        .groupBy("fingerprint")
        .agg(
            min_by(struct(*CANONICAL_COLUMNS), latest_first).alias("latest"),
            F.min("first_seen_at").alias("first_seen_at"),
            F.max("last_seen_at").alias("last_seen_at"),
            count("*").alias("merged_rows"),
            sort_array(collect_list(outdated_key)).alias("old_keys"),
        )
    )
    return merged.select(
        "fingerprint",
        "latest.*",
        "first_seen_at",
        "last_seen_at",
        "merged_rows",
        "old_keys",
    )


def find_stale_rows(
    stored: DataFrame, valid: DataFrame, now_us: int | None
) -> DataFrame:
    """Return stored rows with no matching valid record, with their age and whether a book still uses their URL."""
    output_columns = ["fingerprint", "source", "name_or_title", "last_seen_at"]
    book_url = when(col("source") == BOOKS, col("source_url")).alias("book_url")
    seen_keys = materialize(
        valid.select(posexplode(array("fingerprint", book_url)).alias("kind", "key"))
        .dropna()
        .distinct()
    )
    fingerprints = seen_keys.filter(col("kind") == 0).select(
        col("key").alias("fingerprint")
    )
    urls = seen_keys.filter(col("kind") == 1).select(
        col("key").alias("source_url"), lit(True).alias("listed")
    )
    stale = stored.select(*output_columns, "source_url").join(
        fingerprints, "fingerprint", "left_anti"
    )
    return salted_join(stale, urls, ["source_url"], "left", sized_by=stored).select(
        *output_columns,
        floor(
            (lit(now_us).cast("bigint") - unix_micros("last_seen_at")) / _DAY_US
        ).alias("days_unseen"),
        ((col("source") == BOOKS) & col("listed").isNotNull()).alias(
            "url_still_listed"
        ),
    )
