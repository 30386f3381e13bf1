"""Readers that clean and validate the delivered records used as input by most jobs."""

import logging
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, when

from shelfsift.errors import headline
from shelfsift.functions.binding import split_codegen
from shelfsift.operators.duplicates import keep_first
from shelfsift.operators.fetches import (
    is_failed_page,
    filter_requests_with_failures,
    request_outcomes,
)
from shelfsift.operators.kinds import SOURCES, Source, union_all
from shelfsift.operators.ordering import number_within_runs
from shelfsift.operators.skew import join_runs, salted_join
from shelfsift.operators.validation import is_valid, with_evidence
from shelfsift.schemas import (
    CLEANED_TYPES,
    CRAWL_ORDER,
    CRAWL_URL_KEY,
    LISTED_RECORD_COLUMNS,
    to_ddl,
)
from shelfsift.settings import within_page_limit
from shelfsift.sources.registry import RecordSource, get_source_names
from shelfsift.sources.tables import (
    create_empty_df,
    filter_by_runs,
    read_for_parsing,
    read_if_present,
    read_table,
    stream_for_parsing,
)
from shelfsift.workspace import ZSTD_WRITE_OPTIONS, run_concurrently, stage

log = logging.getLogger(__name__)

AnySource = TypeVar("AnySource", Source, RecordSource)

_VALIDATED_TYPES = {**CLEANED_TYPES, "reasons": "array<string>"}


def read_raw_records(spark: SparkSession, input_dir: str, source: Source) -> DataFrame:
    """Read the raw rows that the collectors delivered for a source."""
    return read_for_parsing(spark, input_dir, source.raw_table)


def read_all_raw_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union the raw rows of all sources, adding a ``source`` column with the source name."""
    tables = {
        source.name: read_table(spark, input_dir, source.raw_table)
        for source in SOURCES
    }
    return union_all(df.withColumn("source", lit(name)) for name, df in tables.items())


def read_validated_records(
    spark: SparkSession, input_dir: str, sources: Sequence[Source] = SOURCES
) -> DataFrame:
    """Return every raw row, valid or not, with its canonical columns, rejection ``reasons`` and ``fingerprint``."""
    return union_all(
        source.check(read_raw_records(spark, input_dir, source)) for source in sources
    )


def stream_validated_records(
    spark: SparkSession, input_dir: str, sources: Sequence[Source] = SOURCES
) -> DataFrame:
    """Streaming version of ``read_validated_records``."""
    return union_all(
        source.check(stream_for_parsing(spark, input_dir, source.raw_table))
        for source in sources
    )


def read_valid_records(
    spark: SparkSession, input_dir: str, sources: Sequence[Source] = SOURCES
) -> DataFrame:
    """Return the rows that pass cleaning and validation, including duplicates."""
    return read_validated_records(spark, input_dir, sources).filter(is_valid())


def read_final_records(
    spark: SparkSession, input_dir: str, sources: Sequence[Source] = SOURCES
) -> DataFrame:
    """Return each run's valid records deduplicated by fingerprint, keeping the first in crawl order."""
    return keep_first(read_valid_records(spark, input_dir, sources))


def read_numbered_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the final records with their ``ordinal`` within the run, materialized in that order."""
    return number_within_runs(
        read_final_records(spark, input_dir).select(LISTED_RECORD_COLUMNS), CRAWL_ORDER
    )


def read_request_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the outcome of each request in the fetch log."""
    return request_outcomes(
        read_table(spark, input_dir, "fetch_log"),
        read_table(spark, input_dir, "crawl_runs"),
    )


def read_failed_pages(
    spark: SparkSession, input_dir: str, run_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return the failed pages in the fetch log with their site's ``source``, optionally filtered by ``run_ids``."""
    fetch_log = filter_by_runs(read_table(spark, input_dir, "fetch_log"), run_ids)
    requests = request_outcomes(
        filter_requests_with_failures(fetch_log),
        read_table(spark, input_dir, "crawl_runs"),
    )
    failed_pages = requests.filter(is_failed_page())
    site_sources = read_if_present(spark, input_dir, "sites").select(
        "site_id", "source"
    )
    joined_df = salted_join(
        failed_pages, site_sources, ["site_id"], "left", sized_by=fetch_log
    )
    return joined_df.select(
        *CRAWL_URL_KEY, "source", "purpose", "outcome", "final_status"
    )


def apply_run_options(
    raw_df: DataFrame, source: Source, runs: DataFrame, run_ids: Sequence[int]
) -> DataFrame:
    """Filter a source's raw rows by run and page limit, and null out descriptions unless ``with_details`` is set."""
    df = join_runs(filter_by_runs(raw_df, run_ids), runs).filter(
        within_page_limit(col("page_num"))
    )
    if description_col := source.fields.get("description"):
        df = df.withColumn(
            description_col, when(col("with_details"), col(description_col))
        )
    return df.select(raw_df.columns)


def validate_each_source(
    spark: SparkSession,
    read_source: Callable[[AnySource], DataFrame],
    project: Callable[[DataFrame], DataFrame] = with_evidence,
    sources: Sequence[AnySource] = SOURCES,
) -> tuple[DataFrame, dict[str, str]]:
    """Validate and stage each source in isolation, so a failed source produces no rows and does not block the others.

    ``read_source`` returns a source's raw rows, and ``project`` selects what to keep after validation. Returns
    the union of these rows, with the ``DATASET_ORDER`` columns, and the error for each failed source.
    """
    source_names = get_source_names(sources)
    failures = {}

    def project_with_order_columns(
        validated_df: DataFrame, source: AnySource
    ) -> DataFrame:
        selected_columns = [
            name
            for name in validated_df.columns
            if name in _VALIDATED_TYPES or name.startswith("raw_")
        ]
        order_columns = {
            "source_no": lit(source_names.index(source.name)),
            "row_no": monotonically_increasing_id(),
        }
        return project(
            split_codegen(validated_df.select(selected_columns), "run_id")
        ).withColumns(order_columns)

    def validate_source(source: AnySource) -> DataFrame:
        try:
            return stage(
                project_with_order_columns(source.check(read_source(source)), source),
                **ZSTD_WRITE_OPTIONS,
            )
        except Exception as error:
            log.exception("The source %s failed and gives no rows", source.name)
            failures[source.name] = headline(error)
            return project_with_order_columns(
                create_empty_df(spark, to_ddl(_VALIDATED_TYPES)), source
            )

    staged_dfs = run_concurrently(
        spark, *(partial(validate_source, source) for source in sources)
    )
    return union_all(_align_raw_column_types(staged_dfs)), {
        name: failures[name] for name in source_names if name in failures
    }


def _align_raw_column_types(dfs: Sequence[DataFrame]) -> Iterator[DataFrame]:
    """Cast fields of the ``scraped`` struct to string when their types differ across sources."""
    fields_per_df = [
        list(df.schema["scraped"].dataType) if "scraped" in df.columns else []
        for df in dfs
    ]
    type_counts = Counter(
        name
        for name, _ in {
            (field.name, field.dataType) for fields in fields_per_df for field in fields
        }
    )
    for df, fields in zip(dfs, fields_per_df, strict=True):
        for name in (field.name for field in fields if type_counts[field.name] > 1):
            df = df.withColumn(
                "scraped",
                col("scraped").withField(name, col("scraped")[name].cast("string")),
            )
        yield df
