"""Jobs for individual record processing steps: cleaning, validation, fingerprinting, deduplication and export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from shelfsift.functions.binding import with_computed_columns
from shelfsift.functions.text import fingerprint, match_key
from shelfsift.operators.cleaning import clean_urls, reclean_rows, raw_value
from shelfsift.operators.duplicates import mark_duplicates
from shelfsift.operators.kinds import BOOK_SOURCE, QUOTE_SOURCE
from shelfsift.operators.validation import is_valid, reasons
from shelfsift.plans.inputs import (
    read_validated_records,
    read_all_raw_records,
    read_raw_records,
)
from shelfsift.schemas import CANONICAL_COLUMNS
from shelfsift.sources.exports import read_csv, write_csv
from shelfsift.sources.tables import read_table
from shelfsift.sources.versions import publish
from shelfsift.workspace import materialize, run_concurrently, stage, write_table

_POSITION_COLUMNS = ["record_id", "run_id", "site_id", "page_num", "pos"]


def _get_raw_columns(cleaned: DataFrame) -> list[str]:
    return [
        *_POSITION_COLUMNS,
        "collected_at",
        *(name for name in cleaned.columns if name.startswith("raw_")),
    ]


def clean_books(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert every raw book to the canonical schema; unparseable values become null.

    Text fields are normalised. The price is the first amount in its text, and the rating the first number word.
    """
    return BOOK_SOURCE.clean(read_raw_records(spark, input_dir, BOOK_SOURCE)).select(
        "record_id", *CANONICAL_COLUMNS
    )


def clean_quotes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the raw quotes to the canonical schema; unparseable values become null.

    Strips the quotation marks from the text, sorts and joins the tags into one string, and resolves the
    author link to an absolute URL.

    Rows with unparseable URLs are excluded from the result and published as the ``unreadable`` table.
    """
    cleaned = QUOTE_SOURCE.clean(read_raw_records(spark, input_dir, QUOTE_SOURCE))
    raw_on_error = when(col("cleaning_error"), struct(_get_raw_columns(cleaned))).alias(
        "unreadable"
    )
    staged = stage(
        cleaned.select("record_id", *CANONICAL_COLUMNS, "cleaning_error", raw_on_error)
    )
    with publish(spark, output_dir, "clean_quotes") as folder:
        staged.filter("cleaning_error").select("unreadable.*").write.parquet(
            f"{folder}/unreadable"
        )
    return staged.filter(~col("cleaning_error")).select("record_id", *CANONICAL_COLUMNS)


def normalize_urls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the normalised URLs of all raw records; anything that is not a valid web URL becomes null.

    ``cleaning_error`` flags a quote whose author link cannot be resolved because the link or its page URL has a
    malformed host.
    """
    cleaned = clean_urls(read_all_raw_records(spark, input_dir))
    return cleaned.select(
        "source", "record_id", "source_url", "author_url", "cleaning_error"
    )


def reclean_imported_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply the cleaning rules to imported records to make them comparable with crawled ones. No rows are dropped."""
    return reclean_rows(read_table(spark, input_dir, "imported_records")).select(
        "row_id", *CANONICAL_COLUMNS, "cleaning_error"
    )


def validate_records(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each imported record without cleaning it, and list the rules it violates.

    Publishes the records with their reasons under ``records/verdict=valid`` and ``records/verdict=rejected``.
    """
    validated = read_table(spark, input_dir, "imported_records").withColumn(
        "reasons", reasons()
    )
    verdict = when(is_valid(), "valid").otherwise("rejected")
    with publish(spark, output_dir, "validate_records") as folder:
        written = write_table(
            validated.withColumn("verdict", verdict), f"{folder}/records", "verdict"
        )
    return written.select("row_id", is_valid().alias("valid"), "reasons")


def quarantine_rejects(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the raw rows that fail validation for later repair, with their reasons and crawl positions.

    Publishes the ``quarantine`` table, partitioned by run and source, with all scraped fields.
    """
    validated = read_validated_records(spark, input_dir)
    partition_columns = ("run_id", "source")
    rejected = validated.filter(~is_valid()).select(
        "source", *_get_raw_columns(validated), "reasons"
    )
    with publish(spark, output_dir, "quarantine_rejects") as folder:
        written = write_table(
            rejected.hint("rebalance", *partition_columns),
            f"{folder}/quarantine",
            *partition_columns,
        )
    return written.select(
        "source",
        *_POSITION_COLUMNS,
        raw_value("name_or_title").alias("name_raw"),
        "reasons",
    )


def fingerprint_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each imported record's match key and the fingerprint derived from it."""
    records = read_table(spark, input_dir, "imported_records")
    return records.select(
        "row_id", match_key().alias("match_key"), fingerprint().alias("fingerprint")
    )


def dedupe_records(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Number the imported records within each fingerprint by ``row_id`` and flag all but the first as duplicates.

    Publishes the ``unique`` and ``duplicates`` tables, each sorted by ``row_id``.
    """
    records = with_computed_columns(
        read_table(spark, input_dir, "imported_records"), fingerprint=fingerprint()
    )
    marked = materialize(mark_duplicates(records, "row_id").orderBy("row_id"))
    with publish(spark, output_dir, "dedupe_records") as folder:
        run_concurrently(
            spark,
            lambda: marked.filter(~col("is_duplicate")).write.parquet(
                f"{folder}/unique"
            ),
            lambda: marked.filter("is_duplicate").write.parquet(f"{folder}/duplicates"),
        )
    return marked.select(
        "row_id", "fingerprint", "occurrence", "is_duplicate", "kept_row_id", "copies"
    )


def csv_round_trip(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the imported records as CSV and read them back.

    Only ``row_id`` and the distinction between null and the empty string are lost.
    """
    with publish(spark, output_dir, "csv_round_trip") as folder:
        write_csv(read_table(spark, input_dir, "imported_records"), f"{folder}/dataset")
    return read_csv(spark, f"{folder}/dataset")
