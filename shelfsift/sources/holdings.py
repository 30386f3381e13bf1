"""Reconcile a scheduled job's current outputs, which span versions because each invocation publishes only its runs."""

from collections import defaultdict
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfsift.operators.kinds import union_all
from shelfsift.sources.exports import read_exported_run_sources
from shelfsift.sources.tables import create_empty_df, filter_by_runs
from shelfsift.sources.versions import get_latest_run_paths

# Maps each output of a run to the summary column that holds its row count.
_SUMMARY_COLUMN_BY_OUTPUT = {
    "dataset": "final_count",
    "new_records": "new_records",
    "rejected": "rejected",
    "duplicates": "duplicates_removed",
}
_CSV_OUTPUTS = ("dataset", "new_records")


def _read_output_rows(
    spark: SparkSession, job_dir: str, run_ids: Collection[int]
) -> DataFrame:
    """Return ``run_id`` and ``output`` for each readable record in the version holding the run's latest dataset."""
    run_ids_by_version = defaultdict(list)
    for run_id, path in get_latest_run_paths(
        spark, job_dir, "datasets", "dataset"
    ).items():
        if run_id in run_ids:
            run_ids_by_version[path.rsplit("/", 2)[0]].append(run_id)
    output_dfs = (
        filter_by_runs(
            read_exported_run_sources(
                spark, f"{version_path}/{name}", name in _CSV_OUTPUTS
            ),
            version_run_ids,
        ).withColumn("output", lit(name))
        for version_path, version_run_ids in run_ids_by_version.items()
        for name in _SUMMARY_COLUMN_BY_OUTPUT
    )
    return union_all(
        [
            create_empty_df(spark, "run_id bigint, source string, output string"),
            *output_dfs,
        ]
    ).drop("source")


def reconcile_output_counts(job_dir: str, summaries_df: DataFrame) -> DataFrame:
    """Compare ``rows_reported`` in the summaries with ``rows_found`` in ``job_dir``, per run and ``output``.

    Files superseded by reprocessing are not read. A run with no dataset directory counts as having zero rows.
    """
    run_ids = {run_id for (run_id,) in summaries_df.select("run_id").collect()}
    count_columns = [
        col(column).cast("bigint").alias(name)
        for name, column in _SUMMARY_COLUMN_BY_OUTPUT.items()
    ]
    reported_df = summaries_df.select("run_id", *count_columns).unpivot(
        "run_id", None, "output", "rows_reported"
    )
    actual_df = (
        _read_output_rows(summaries_df.sparkSession, job_dir, run_ids)
        .groupBy("run_id", "output")
        .count()
    )
    joined_df = reported_df.join(
        actual_df.withColumnRenamed("count", "rows_found"), ["run_id", "output"], "left"
    ).fillna(0)
    return joined_df.withColumn("reconciles", col("rows_reported") == col("rows_found"))
