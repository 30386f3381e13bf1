"""Run options and library-specific Spark configuration."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfsift.schemas import SOURCE_NAMES

BOTH_SOURCES = "both"

MAX_GROUP_ROWS = "spark.shelfsift.maxGroupRows"
MAX_FILES_PER_BATCH = "spark.shelfsift.maxFilesPerBatch"


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per group in one task. Larger groups are split; this never affects results."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "100000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_files_per_batch(spark: SparkSession) -> int:
    """Return the maximum number of new files per table in a streaming micro-batch."""
    return int(spark.conf.get(MAX_FILES_PER_BATCH, "10000"))


@dataclass(frozen=True)
class RunOptions:
    """Overrides for the options recorded in ``crawl_runs``. None keeps the recorded value."""

    sources: str | None = None
    max_pages: int | None = None
    with_details: bool | None = None
    delay_ms: int | None = None
    retries: int | None = None

    def __post_init__(self) -> None:
        if self.sources not in (None, BOTH_SOURCES, *SOURCE_NAMES):
            raise ValueError(
                f"sources must be one of {(*SOURCE_NAMES, BOTH_SOURCES)}, not {self.sources!r}"
            )
        for name, minimum in (("max_pages", 1), ("delay_ms", 0), ("retries", 0)):
            value = getattr(self, name)
            if value is not None and value < minimum:
                raise ValueError(f"{name} must be at least {minimum}, not {value}")

    def apply(self, runs_df: DataFrame) -> DataFrame:
        """Return the ``crawl_runs`` table with the overrides applied."""
        return runs_df.withColumns(
            {
                name: lit(value)
                for name, value in asdict(self).items()
                if value is not None
            }
        )


def run_includes_source(source: Column) -> Column:
    """Return whether the run's ``sources`` option includes ``source``."""
    return (col("sources") == source) | (col("sources") == BOTH_SOURCES)


def get_sources_by_run(
    runs_df: DataFrame, source_names: Sequence[str] = SOURCE_NAMES
) -> dict[int, list[str]]:
    """Map each run ID to the sources selected by its ``sources`` option; 'both' selects all of them."""
    run_options = runs_df.select("run_id", "sources").collect()
    return {
        run_id: [name for name in source_names if sources in (name, BOTH_SOURCES)]
        for run_id, sources in run_options
    }


def within_page_limit(page_num: Column) -> Column:
    """Return whether a page is within the run's ``max_pages`` limit, if one is set."""
    return col("max_pages").isNull() | (page_num <= col("max_pages"))


def is_capped() -> Column:
    """Return whether the run has a page limit. A capped run counts as incomplete even if no pages were skipped."""
    return col("max_pages").isNotNull()
