"""Jobs that profile the imported records or each run's dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from shelfsift.operators import breakdowns, profiling
from shelfsift.operators.duplicates import keep_first
from shelfsift.operators.kinds import BOOK_SOURCE, QUOTE_SOURCE
from shelfsift.operators.ordering import first_per_group
from shelfsift.operators.validation import run_release_checks
from shelfsift.plans.inputs import read_final_records, read_valid_records
from shelfsift.schemas import CANONICAL_COLUMNS, CRAWL_ORDER
from shelfsift.sources.exports import write_json_per_run
from shelfsift.sources.tables import read_with_inferred_schema, read_table
from shelfsift.sources.versions import publish
from shelfsift.workspace import materialize, stage


def _read_imported_records(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "imported_records")


def null_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the count and percentage of null or empty values in each canonical column of the imported records."""
    return profiling.count_empty_values(_read_imported_records(spark, input_dir))


def price_statistics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise the finite prices of the imported books in one row; mean and median are exact before rounding."""
    return profiling.compute_price_stats(_read_imported_records(spark, input_dir))


def rating_distribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the imported books for each rating from one to five stars."""
    return profiling.count_books_per_rating(_read_imported_records(spark, input_dir))


def top_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top ten values each for book category, quote author and quote tag in the imported records.

    Ties are broken by value in code point order. ``distinct_values`` is the field's exact distinct count.
    """
    return profiling.find_top_values(_read_imported_records(spark, input_dir))


def dataset_verification(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the release checks on the imported records and report the first failing row for each check.

    Raises ValueError if the table does not have the canonical columns.
    """
    return run_release_checks(
        read_with_inferred_schema(spark, input_dir, "imported_records"), "row_id"
    )


def quality_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return data quality metrics for each run's dataset, as rows of metric, item and value.

    Covers the metrics that ``null_profile``, ``price_statistics``, ``rating_distribution`` and ``top_values``
    compute for imported records.

    Publishes each profile as one nested JSON document under ``quality/run_id=N``.
    """
    final_records = stage(
        keep_first(
            profiling.prepare_for_profiling(read_valid_records(spark, input_dir))
        ).select("run_id", *CANONICAL_COLUMNS)
    )
    profiles = materialize(profiling.build_quality_profiles(final_records))
    with publish(spark, output_dir, "quality_report") as folder:
        write_json_per_run(
            profiles.select("run_id", "data_quality.*"), f"{folder}/quality"
        )
    return profiling.flatten_quality_profiles(profiles)


def category_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank the categories in each run's dataset by book count, with price statistics and mean rating."""
    return breakdowns.compute_category_stats(
        read_final_records(spark, input_dir, [BOOK_SOURCE])
    )


def author_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return quote counts and tag statistics per author in each run's dataset."""
    return breakdowns.compute_author_stats(
        read_final_records(spark, input_dir, [QUOTE_SOURCE])
    )


def tag_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the tag pairs that co-occur in at least two quotes; a ``jaccard`` near 1 suggests synonyms.

    Each quote is counted once, using the tags from the latest run that contains it.
    """
    valid_quotes = read_valid_records(spark, input_dir, [QUOTE_SOURCE])
    return breakdowns.find_related_tags(
        first_per_group(valid_quotes, ["fingerprint"], [desc("run_id"), *CRAWL_ORDER])
    )
