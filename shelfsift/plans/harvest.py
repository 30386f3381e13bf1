"""Ingestion steps shared by all dataset jobs: read and validate each source, then write the records and reports."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfsift.operators import accounting, reports, robots
from shelfsift.operators.duplicates import split_duplicates
from shelfsift.operators.kinds import SOURCES, Source, union_all
from shelfsift.operators.resuming import (
    Checkpoints,
    ResumedScrape,
    get_latest_checkpoint_files,
)
from shelfsift.operators.skew import salted_join
from shelfsift.operators.validation import is_valid
from shelfsift.operators.walks import UNPARSED_PAGE_SCHEMA, Scrape, get_captured_crawls
from shelfsift.plans.inputs import (
    validate_each_source,
    read_raw_records,
    apply_run_options,
)
from shelfsift.schemas import CRAWL_KEY, LISTED_RECORD_COLUMNS, SOURCE_NAMES, TABLES
from shelfsift.settings import run_includes_source, get_sources_by_run
from shelfsift.sources.exports import add_empty_runs, write_csv_per_run, write_report
from shelfsift.sources.registry import RecordSource, get_source_names
from shelfsift.sources.tables import (
    create_empty_df,
    create_local_df,
    filter_by_runs,
    read_for_parsing,
    read_if_present,
    read_table,
)
from shelfsift.workspace import (
    ZSTD_WRITE_OPTIONS,
    create_file,
    materialize,
    run_concurrently,
    write_table,
)

STATUS_FILE = "status.json"
CHECKPOINT_TABLES = ("checkpoint_files", "checkpoint_records")

_FAILED_PAGES_SCHEMA = (
    "run_id bigint, site_id bigint, url string, source string, purpose string"
)


@dataclass(frozen=True)
class WriteResult:
    """The ``final`` records with their ``ordinal``, the ``duplicates``, and run ``reports`` with their detail tables."""

    final: DataFrame
    duplicates: DataFrame
    reports: DataFrame
    listings: dict[str, DataFrame]


@dataclass(frozen=True)
class IngestResult:
    """The validated rows (``checked``), the errors of failed sources, and the ``crawls`` of successful sources.

    ``failed_pages`` holds URLs with no page, and ``unparsed_pages`` holds parse failures. ``resumed`` lists the crawls
    resumed from a checkpoint, and ``new_checkpoints`` holds the checkpoint tables to write.
    """

    checked: DataFrame
    failed_sources: dict[str, str]
    crawls: DataFrame
    failed_pages: DataFrame | None = None
    unparsed_pages: DataFrame | None = None
    resumed: DataFrame | None = None
    new_checkpoints: dict[str, DataFrame] = field(default_factory=dict)
    sources: Sequence[str] = SOURCE_NAMES

    def write_records(self, folder: str, runs: DataFrame | None = None) -> WriteResult:
        """Write the final, rejected and duplicate rows and the status file.

        If ``runs`` is given, exactly those runs get a report. The rejected, duplicate and final counts are measured
        at write time, so a report fails reconciliation if an input row was lost upstream.
        """
        spark = self.checked.sparkSession
        valid_df = self.checked.filter(is_valid())
        (
            (final_df, duplicates_df),
            (tallies, groups),
            (report_details, run_metadata),
            *_,
        ) = run_concurrently(
            spark,
            lambda: split_duplicates(
                valid_df.select(*LISTED_RECORD_COLUMNS, "source_no", "row_no")
            ),
            lambda: self._write_rejected(f"{folder}/rejected"),
            lambda: self._write_listings(folder, runs),
            *(
                partial(write_table, df, f"{folder}/{name}.parquet")
                for name, df in self.new_checkpoints.items()
            ),
        )
        write_and_count = partial(accounting.written_tallies, groups=groups)
        duplicates_path = f"{folder}/duplicates"
        final_tallies, duplicate_tallies = run_concurrently(
            spark,
            partial(
                write_and_count,
                final_df,
                lambda df: write_csv_per_run(df, f"{folder}/dataset"),
                "final_count",
            ),
            partial(
                write_and_count,
                duplicates_df,
                lambda df: write_table(df, duplicates_path, **ZSTD_WRITE_OPTIONS),
                "duplicates_removed",
            ),
        )
        nonempty_run_ids = {
            run_id for run_id, *_, final_count in final_tallies if final_count
        }
        run_ids = {
            row[0]
            for row in (tallies if runs is None else runs.select("run_id").collect())
        }
        add_empty_runs(spark, f"{folder}/dataset", run_ids - nonempty_run_ids)
        status = {
            "succeeded": bool(nonempty_run_ids),
            "failed_sources": self.failed_sources,
        }
        create_file(spark, f"{folder}/{STATUS_FILE}", json.dumps(status))
        counts = create_local_df(
            spark,
            accounting.TALLY_SCHEMA,
            [*tallies, *final_tallies, *duplicate_tallies],
        ).coalesce(1)
        run_metrics = accounting.aggregate_tallies(counts, self.sources, run_metadata)
        duplicates_df = spark.read.schema(duplicates_df.schema).parquet(duplicates_path)
        return WriteResult(
            final_df,
            duplicates_df,
            reports.with_outcome(run_metrics, self.failed_sources),
            report_details,
        )

    def write_with_reports(
        self, folder: str, runs: DataFrame | None = None
    ) -> DataFrame:
        """Write the records and the reports, and return the final records."""
        write_result = self.write_records(folder, runs)
        write_report(write_result.reports, f"{folder}/report", **write_result.listings)
        return write_result.final

    def _write_rejected(self, path: str) -> tuple[list[tuple], list[tuple[int, str]]]:
        """Write the rejected rows. Return the input and rejected tallies, and their distinct (run, source) pairs."""
        input_tallies = accounting.collect_input_tallies(self.checked)
        groups = sorted({tally[:2] for tally in input_tallies})
        rejected_df = self.checked.filter(~is_valid()).drop("source_no", "row_no")
        rejected_tallies = accounting.written_tallies(
            rejected_df,
            partial(write_table, path=path, **ZSTD_WRITE_OPTIONS),
            "rejected",
            groups,
        )
        return input_tallies + rejected_tallies, groups

    def _write_listings(
        self, folder: str, runs: DataFrame | None
    ) -> tuple[dict[str, DataFrame], DataFrame | None]:
        """Write failed and unparsed pages. Return the reports' detail tables and run metadata (no record counts)."""
        report_details = {}
        if runs is None:
            return report_details, None
        if self.failed_pages is not None:
            report_details[reports.FAILED_URLS] = write_table(
                self.failed_pages, f"{folder}/failed_pages"
            )
            runs = reports.with_failed_pages(runs, report_details[reports.FAILED_URLS])
        if self.unparsed_pages is not None:
            report_details[reports.UNPARSED_PAGES] = write_table(
                self.unparsed_pages, f"{folder}/unparsed_pages"
            )
            runs = reports.with_unparsed_pages(
                runs, report_details[reports.UNPARSED_PAGES]
            )
        if self.resumed is not None:
            report_details[reports.RESUMED_CRAWLS] = self.resumed
            runs = reports.with_checkpoint(
                runs, self.resumed, enabled=bool(self.new_checkpoints)
            )
        return report_details, materialize(reports.with_times_and_settings(runs))


def ingest_sources(
    spark: SparkSession, input_dir: str, sources: Sequence[RecordSource]
) -> IngestResult:
    """Read and validate all rows from the given sources."""
    validated_df, failures = validate_each_source(
        spark, lambda source: source.read(spark, input_dir), sources=sources
    )
    return IngestResult(
        validated_df,
        failures,
        validated_df.select(CRAWL_KEY).distinct(),
        sources=get_source_names(sources),
    )


def ingest_deliveries(
    spark: SparkSession,
    input_dir: str,
    runs: DataFrame,
    sources_by_run: Mapping[int, Sequence[str]] | None = None,
    extra_sources: Sequence[RecordSource] = (),
) -> IngestResult:
    """Read and validate the delivered records selected by the run options.

    ``sources_by_run`` overrides each run's source selection. Rows from other runs and tables of sources that no run
    selects are not read. Records from ``extra_sources`` are ordered after the books and quotes.
    """
    source_names = get_source_names([*SOURCES, *extra_sources])
    sources_by_run = (
        get_sources_by_run(runs, source_names)
        if sources_by_run is None
        else sources_by_run
    )
    run_options = (
        runs.select("run_id", "max_pages", "with_details").collect()
        if extra_sources
        else []
    )
    configured_sources = [
        source.as_asked_by(
            [
                run
                for run in run_options
                if source.name in sources_by_run.get(run["run_id"], ())
            ]
        )
        for source in extra_sources
    ]

    def read_source(source: Source | RecordSource) -> DataFrame:
        if isinstance(source, RecordSource):
            return source.read(spark, input_dir)
        if run_ids := [
            run_id
            for run_id, selected_names in sources_by_run.items()
            if source.name in selected_names
        ]:
            return apply_run_options(
                read_raw_records(spark, input_dir, source), source, runs, run_ids
            )
        return create_empty_df(spark, TABLES[source.raw_table])

    validated_df, failures = validate_each_source(
        spark, read_source, sources=[*SOURCES, *configured_sources]
    )
    return IngestResult(
        validated_df,
        failures,
        validated_df.select(CRAWL_KEY).distinct(),
        sources=source_names,
    )


def get_requested_crawls(
    spark: SparkSession, input_dir: str, runs: DataFrame, *extra_dfs: DataFrame
) -> DataFrame:
    """Return the crawls selected by their run that have captures or rows in any of ``extra_dfs``."""
    captures = filter_by_runs(
        read_table(spark, input_dir, "page_captures"), list(get_sources_by_run(runs))
    )
    crawl_keys = union_all(df.select(CRAWL_KEY) for df in (captures, *extra_dfs))
    return get_captured_crawls(
        crawl_keys, read_table(spark, input_dir, "sites"), runs
    ).filter(run_includes_source(col("source")))


@dataclass(frozen=True)
class CheckpointConfig:
    """The checkpoint directory to resume from, if any, and whether to ``save`` new checkpoints.

    If the ``still_needed`` filter is set, checkpoints of non-matching runs are neither read nor carried over.
    """

    resume_from: str | None
    save: bool
    still_needed: Column | None = None

    def tables(self, spark: SparkSession) -> list[DataFrame]:
        """Read the ``CHECKPOINT_TABLES`` to resume from."""
        if self.resume_from is None:
            return [create_empty_df(spark, TABLES[name]) for name in CHECKPOINT_TABLES]
        tables = [
            read_if_present(spark, self.resume_from, name) for name in CHECKPOINT_TABLES
        ]
        return (
            tables
            if self.still_needed is None
            else [table.filter(self.still_needed) for table in tables]
        )


def ingest_captures(
    spark: SparkSession, input_dir: str, runs: DataFrame, sources: Sequence[Source]
) -> IngestResult:
    """Scrape and validate the captured crawls, starting each from its first page."""
    crawls = get_requested_crawls(spark, input_dir, runs)
    return _scrape_each_source(
        input_dir, runs, crawls, sources, Scrape, obey_robots=False
    )[0]


def ingest_from_checkpoints(
    spark: SparkSession,
    input_dir: str,
    runs: DataFrame,
    sources: Sequence[Source],
    checkpoint_config: CheckpointConfig,
    obey_robots: bool = False,
) -> IngestResult:
    """Scrape and validate the crawls that have captures or a checkpoint, resuming each where it stopped."""
    checkpoint_files, checkpoint_records = checkpoint_config.tables(spark)
    crawls = get_requested_crawls(spark, input_dir, runs, checkpoint_files)
    checkpoints = Checkpoints.of(
        get_latest_checkpoint_files(crawls, checkpoint_files),
        checkpoint_records,
        read_table(spark, input_dir, "sites"),
    )
    scrape_factory = partial(ResumedScrape, checkpoints=checkpoints)
    ingest_result, scrapes = _scrape_each_source(
        input_dir, runs, crawls, sources, scrape_factory, obey_robots
    )
    was_resumed = col("state").isin("open", "complete") & ~col("source").isin(
        *ingest_result.failed_sources
    )
    report_columns = [
        *CRAWL_KEY,
        "source",
        "checkpoint_id",
        "state",
        "saved_records",
        "first_url",
        "first_page",
    ]
    ingest_result = replace(
        ingest_result,
        resumed=checkpoints.heads.filter(was_resumed).select(report_columns),
    )
    if not checkpoint_config.save:
        return ingest_result
    # Carry over the checkpoints of unprocessed crawls, such as those of a failed source.
    retained_files = checkpoint_files.join(
        ingest_result.crawls, CRAWL_KEY, "left_anti"
    ).select(checkpoint_files.columns)
    retained_tables = retained_files, salted_join(
        checkpoint_records,
        retained_files.select("checkpoint_id"),
        ["checkpoint_id"],
        "left_semi",
    )
    table_parts = zip(
        retained_tables, *(scrape.new_checkpoints() for scrape in scrapes), strict=True
    )
    return replace(
        ingest_result,
        new_checkpoints=dict(
            zip(CHECKPOINT_TABLES, map(union_all, table_parts), strict=True)
        ),
    )


def _scrape_each_source(
    input_dir: str,
    runs: DataFrame,
    crawls: DataFrame,
    sources: Sequence[Source],
    scrape_factory: Callable[[DataFrame, DataFrame, Source], Scrape],
    obey_robots: bool,
) -> tuple[IngestResult, list[Scrape]]:
    """Parse and traverse each source's pages, isolating failures. Return the result and the successful scrapes."""
    spark = crawls.sparkSession
    captures, scrapes = (
        filter_by_runs(
            read_for_parsing(spark, input_dir, "page_captures"),
            list(get_sources_by_run(runs)),
        ),
        {},
    )
    if obey_robots:
        rules = materialize(
            robots.get_applicable_rules(
                read_if_present(spark, input_dir, "robots_files")
            )
        )
        captures = robots.filter_allowed_captures(captures, rules)

    def scrape_source(source: Source) -> DataFrame:
        scrapes[source.name] = scrape_factory(captures, crawls, source)
        return (
            scrapes[source.name]
            .records()
            .withColumnRenamed("fetched_at", "collected_at")
        )

    validated_df, failures = validate_each_source(spark, scrape_source, sources=sources)
    successful_scrapes = [scrapes[name] for name in scrapes if name not in failures]
    failed_pages = union_all(
        [
            create_empty_df(spark, _FAILED_PAGES_SCHEMA),
            *(scrape.missing_pages() for scrape in successful_scrapes),
        ]
    )
    if obey_robots:
        failed_pages = robots.with_outcome(
            failed_pages.withColumn("ok", lit(False)), rules
        )
    unparsed_pages = union_all(
        [
            create_empty_df(spark, UNPARSED_PAGE_SCHEMA),
            *(scrape.unparsed_pages() for scrape in successful_scrapes),
        ]
    )
    return (
        IngestResult(
            validated_df,
            failures,
            crawls.filter(~col("source").isin(*failures)),
            failed_pages,
            unparsed_pages,
        ),
        successful_scrapes,
    )
