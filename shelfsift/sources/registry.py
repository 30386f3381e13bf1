"""Pluggable dataset sources. Each defines its own reader, cleaning step, validation rules and deduplication key."""

import zlib
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, lit, map_from_arrays, raise_error, when

from shelfsift.functions.text import fingerprint_of
from shelfsift.operators.kinds import BOOK_SOURCE, QUOTE_SOURCE, Source
from shelfsift.operators.validation import (
    cleaned_row_rules,
    common_rules,
    rejection_reasons,
)
from shelfsift.schemas import CLEANED_TYPES
from shelfsift.sources.tables import create_empty_df, read_for_parsing


@dataclass(frozen=True)
class RecordSource:
    """Defines how a source's records are read, cleaned, validated and deduplicated.

    - ``read`` returns the raw rows, given a session and the job's input folder.
    - ``clean`` returns the rows with a non-null ``run_id`` and any of the canonical columns. Missing columns become
      null, and ``source`` is set to ``name``. It may add the ordering columns ``site_id``, ``page_num``, ``pos`` and
      ``record_id``, as well as ``cleaning_error``. Columns named ``raw_...`` are retained on rejected rows.
    - ``rules`` maps each rejection reason to a predicate that is true for the cleaned rows to reject.
    - ``identity`` lists the cleaned columns that form the fingerprint, ignoring case and punctuation.
      Records from two sources can be duplicates only if neither identity includes ``source``.
    """

    name: str
    read: Callable[[SparkSession, str], DataFrame]
    clean: Callable[[DataFrame], DataFrame] = lambda df: df
    rules: Callable[[], Mapping[str, Column]] = common_rules
    identity: Sequence[str] = ("source", "name_or_title")

    def check(self, raw_df: DataFrame) -> DataFrame:
        """Clean, validate and fingerprint raw rows without dropping any."""
        cleaned_df = self.clean(raw_df)
        actual_types = dict(cleaned_df.dtypes)
        cast_columns = {
            name: (col(name) if name in actual_types else lit(None)).cast(dtype)
            for name, dtype in CLEANED_TYPES.items()
            if actual_types.get(name) != dtype
        }
        run_id = coalesce(
            "run_id", raise_error(f"A record of the source {self.name} has no run_id")
        )
        records_df = cleaned_df.withColumns(
            {**cast_columns, "source": lit(self.name)}
        ).withColumn("run_id", run_id)
        derived_columns = {
            "reasons": rejection_reasons(self.rules()),
            "fingerprint": fingerprint_of(*self.identity),
        }
        return records_df.withColumns(derived_columns)

    @property
    def own_site(self) -> int:
        """The default site ID for records without one: a negative number derived deterministically from the name."""
        return -1 - zlib.crc32(self.name.encode())

    def as_asked_by(self, runs: Sequence[Row]) -> "RecordSource":
        """Return this source configured for the given ``crawl_runs`` rows. With no runs, the source is not read.

        Keeps only those runs' records, up to their page limits, with descriptions only where requested. Records without
        a page number pass any limit. Records without a site default to ``own_site`` so that their state can be tracked.
        """
        if not runs:
            return RecordSource(
                self.name, lambda spark, _: create_empty_df(spark, "run_id bigint")
            )

        def clean_for_runs(raw_df: DataFrame) -> DataFrame:
            cleaned_df = self.clean(raw_df)
            run_id, site_id, page_num, description = (
                (col(name) if name in cleaned_df.columns else lit(None)).cast(
                    CLEANED_TYPES[name]
                )
                for name in ("run_id", "site_id", "page_num", "description")
            )
            run_ids, page_limits = (
                [run[name] for run in runs] for name in ("run_id", "max_pages")
            )
            page_limit = map_from_arrays(
                lit(run_ids).cast("array<bigint>"), lit(page_limits).cast("array<int>")
            )[run_id]
            include_description = run_id.isin(
                [run["run_id"] for run in runs if run["with_details"]]
            )
            # Keep rows with a null run_id so that ``check`` raises an error for them.
            filtered_df = cleaned_df.filter(
                run_id.isin(run_ids) | run_id.isNull()
            ).filter(~(page_num > page_limit).eqNullSafe(True))
            resolved_site_id = coalesce(site_id, lit(self.own_site))
            return filtered_df.withColumns(
                {
                    "site_id": resolved_site_id,
                    "description": when(include_description, description),
                }
            )

        return replace(self, clean=clean_for_runs)


def _build_delivered_source(source: Source, *key_columns: str) -> RecordSource:
    read = partial(read_for_parsing, name=source.raw_table)
    return RecordSource(source.name, read, source.clean, cleaned_row_rules, key_columns)


DELIVERED_BOOKS = _build_delivered_source(BOOK_SOURCE, "source", "name_or_title")
DELIVERED_QUOTES = _build_delivered_source(
    QUOTE_SOURCE, "source", "author", "name_or_title"
)
DELIVERED_SOURCES = (DELIVERED_BOOKS, DELIVERED_QUOTES)


def get_source_names(sources: Sequence[RecordSource | Source]) -> list[str]:
    """Return the source names. Raises ValueError if there are none or any is duplicated, ignoring case."""
    names = [source.name for source in sources]
    if not names or max(Counter(name.lower() for name in names).values()) > 1:
        raise ValueError(
            f"Expected at least one source and no name twice, found {names}"
        )
    return names
