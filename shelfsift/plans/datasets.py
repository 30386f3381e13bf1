"""Main jobs that build each run's dataset and report from delivered records or captured HTML.

Each job atomically publishes ``dataset/run_id=N`` (CSV in crawl order), ``rejected`` and
``duplicates`` (Parquet), ``report/run_id=N`` (JSON) and ``status.json``. A failed source produces no rows,
is recorded in the report and the status file, and does not block other sources.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfsift.operators.duplicates import DEDUP_KEY
from shelfsift.operators.parsers import PageParser, sources_with_parser
from shelfsift.operators.skew import join_runs
from shelfsift.plans.harvest import (
    CheckpointConfig,
    ingest_captures,
    ingest_deliveries,
    ingest_from_checkpoints,
    ingest_sources,
)
from shelfsift.schemas import CANONICAL_COLUMNS
from shelfsift.settings import RunOptions, is_capped
from shelfsift.sources.partner import partner_source
from shelfsift.sources.registry import DELIVERED_SOURCES, RecordSource
from shelfsift.sources.tables import read_table
from shelfsift.sources.versions import publish

SOURCES_WITH_PARTNER = (*DELIVERED_SOURCES, partner_source())


def final_dataset(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    sources: Sequence[RecordSource] = DELIVERED_SOURCES,
) -> DataFrame:
    """Build each run's dataset from the records delivered by collectors, or from custom ``sources``.

    Books and quotes are cleaned, validated and deduplicated by fingerprint across sites, keeping the first valid
    record in crawl order. ``ordinal`` is the row number within the run. Run options are ignored.
    """
    ingest_result = ingest_sources(spark, input_dir, sources)
    with publish(spark, output_dir, "final_dataset") as folder:
        final_df = ingest_result.write_with_reports(folder)
    return final_df.select(
        *DEDUP_KEY, "site_id", "record_id", "ordinal", *CANONICAL_COLUMNS
    )


def custom_source_dataset(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    sources: Sequence[RecordSource] = SOURCES_WITH_PARTNER,
) -> DataFrame:
    """Build each run's dataset from sources that need not be sites. Partner records are included by default.

    Each source defines its own reading, cleaning, validation and fingerprinting. A run's records are ordered by their
    source's position in the list, then by that source's own order, so appending a source does not affect rows from
    earlier ones. The report includes counts for every listed source.
    """
    ingest_result = ingest_sources(spark, input_dir, sources)
    with publish(spark, output_dir, "custom_source_dataset") as folder:
        final_df = ingest_result.write_with_reports(folder)
    return final_df.select(*DEDUP_KEY, "record_id", "ordinal", *CANONICAL_COLUMNS)


def partial_run_dataset(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Build each run's dataset from the delivered records that match its run options.

    Rows from unselected sources or beyond the page limit are dropped before deduplication, so they cannot
    displace selected rows. Descriptions require ``with_details``. Any page limit marks the result as ``incomplete``.
    """
    runs = options.apply(read_table(spark, input_dir, "crawl_runs")).withColumn(
        "incomplete", is_capped()
    )
    ingest_result = ingest_deliveries(spark, input_dir, runs)
    with publish(spark, output_dir, "partial_run_dataset") as folder:
        final_df = ingest_result.write_with_reports(folder, runs)
    return join_runs(final_df, runs).select(
        *DEDUP_KEY, "site_id", "page_num", "record_id", *CANONICAL_COLUMNS, "incomplete"
    )


def crawl_to_dataset(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: RunOptions = RunOptions(),
    parser: PageParser | None = None,
) -> DataFrame:
    """Build each run's dataset and report from its captured HTML.

    Records are extracted as in the two scrape jobs and processed as in ``final_dataset``. A book that does not
    appear on any category page is therefore rejected.

    The report and the ``failed_pages`` table list every visited URL for which no page was found, and
    ``unparsed_pages`` lists every page that failed to parse. ``parser`` overrides the built-in record parser.
    """
    runs = options.apply(read_table(spark, input_dir, "crawl_runs"))
    ingest_result = ingest_captures(spark, input_dir, runs, sources_with_parser(parser))
    with publish(spark, output_dir, "crawl_to_dataset") as folder:
        final_df = ingest_result.write_with_reports(folder, runs)
    return final_df.select(*DEDUP_KEY, "site_id", "page_num", "pos", *CANONICAL_COLUMNS)


def resumed_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: RunOptions = RunOptions(),
    resume: bool = True,
    save_checkpoints: bool = True,
    checkpoints_dir: str | None = None,
    parser: PageParser | None = None,
) -> DataFrame:
    """Like ``crawl_to_dataset``, but resume each crawl from its latest checkpoint, keeping the checkpointed records.

    Checkpointed records are exempt from the page limit, and keep their saved category or description if the pages
    provide none or none is requested. ``ordinal`` is a record's position in its crawl, checkpointed records first.

    The report also lists the resumed crawls. With ``save_checkpoints``, the output includes new checkpoints; pass the
    published directory as ``checkpoints_dir`` to resume from those instead of the ones in the input.
    """
    runs = options.apply(read_table(spark, input_dir, "crawl_runs"))
    resume_from = (checkpoints_dir or input_dir) if resume else None
    ingest_result = ingest_from_checkpoints(
        spark,
        input_dir,
        runs,
        sources_with_parser(parser),
        CheckpointConfig(resume_from, save_checkpoints),
    )
    with publish(spark, output_dir, "resumed_run") as folder:
        final_df = ingest_result.write_with_reports(folder, runs)
    return final_df.select(
        *DEDUP_KEY,
        "site_id",
        col("record_id").alias("ordinal"),
        "page_num",
        *CANONICAL_COLUMNS
    )
