"""Jobs that compute approximate results from sketches when exact computation is too expensive."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfsift.operators import sketches
from shelfsift.operators.kinds import BOOK_SOURCE, SOURCES, union_all
from shelfsift.operators.validation import is_valid
from shelfsift.plans.inputs import read_valid_records
from shelfsift.sources.state import read_state
from shelfsift.sources.tables import read_unseen_files
from shelfsift.sources.versions import publish
from shelfsift.workspace import materialize, write_table


def _update_summaries(
    spark: SparkSession,
    input_dir: str,
    folder: str,
    state_dir: str | None,
    summarize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Write a summary per input file and run, skipping files already summarized in ``state_dir``.

    Late-arriving rows are included whether they are in a new file or a new version of a file; a new version replaces
    that file's summaries for the runs it contains. Rows moved to a differently named file are double-counted in
    occurrence counts.
    """
    saved_summaries = (
        None if state_dir is None else spark.read.parquet(f"{state_dir}/summaries")
    )
    new_df = union_all(
        source.check(
            read_unseen_files(spark, input_dir, source.raw_table, saved_summaries)
        )
        for source in SOURCES
    )
    summaries = summarize(new_df.filter(is_valid()))
    if saved_summaries is not None:
        summaries = materialize(summaries)
        summaries = summaries.unionByName(
            saved_summaries.join(summaries, ["file", "run_id"], "left_anti")
        )
    return write_table(summaries, f"{folder}/summaries")


def approx_distinct_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Estimate per-run and cumulative distinct counts of fingerprints, URLs, categories, authors and tags.

    Publishes the ``summaries``. Pass the published directory as ``state_dir`` to add new runs and
    late-arriving rows without rereading processed files.
    """

    def summarize(valid_df: DataFrame) -> DataFrame:
        fields = "fingerprint", "source_url", "category", "author"
        return sketches.build_distinct_sketches(
            sketches.unpivot_values(valid_df, *fields, keys=sketches.SKETCH_KEY)
        )

    with publish(spark, output_dir, "approx_distinct_counts") as folder:
        return sketches.estimate_distinct_counts(
            _update_summaries(spark, input_dir, folder, state_dir, summarize)
        )


def approx_incremental_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Estimate added, retained and removed record counts for each pair of runs, using one sketch per run.

    Publishes the ``summaries``. Pass the published directory as ``state_dir`` to add new runs and
    late-arriving rows without rereading processed files.
    """
    with publish(spark, output_dir, "approx_incremental_counts") as folder:
        return sketches.estimate_overlaps(
            _update_summaries(
                spark, input_dir, folder, state_dir, sketches.set_summaries
            )
        )


def approx_price_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the 5th, 25th, 50th, 75th and 95th price percentiles per category over the valid books of all runs."""
    return sketches.estimate_price_quantiles(
        read_valid_records(spark, input_dir, [BOOK_SOURCE])
    )


def approx_frequent_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the fingerprints, authors and tags with a frequency of at least about 0.5% within their field."""
    return sketches.estimate_frequent_values(
        sketches.unpivot_values(
            read_valid_records(spark, input_dir), "fingerprint", "author"
        )
    )


def approx_seen_filter(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Publish the saved state as a Bloom ``filter`` and test every valid fingerprint for membership.

    ``maybe_seen`` is true for all known fingerprints, with a low false positive rate.
    """
    with publish(spark, output_dir, "approx_seen_filter") as folder:
        sketches.SeenFilter.of(read_state(spark, input_dir, state_dir)).save(
            f"{folder}/filter"
        )
    records = (
        read_valid_records(spark, input_dir).select("fingerprint", "source").distinct()
    )
    return sketches.SeenFilter.load(spark, f"{folder}/filter").check(records)
