"""Read and write user-facing exports: the twelve-column CSV and JSON reports."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit

from shelfsift.schemas import (
    CANONICAL_COLUMNS,
    CANONICAL_TYPES,
    LISTED_RECORD_TYPES,
    to_ddl,
)
from shelfsift.sources.tables import create_empty_df
from shelfsift.workspace import create_file, exists, materialize

# Escape quotes by doubling them, treat backslashes literally, and preserve whitespace and line breaks in fields.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(records_df: DataFrame, path: str) -> None:
    """Write the canonical columns as CSV. Nulls and empty strings both become empty fields."""
    records_df.select(CANONICAL_COLUMNS).write.csv(path, emptyValue="", **_CSV_OPTIONS)


def write_csv_per_run(records_df: DataFrame, path: str) -> None:
    """Write CSV partitioned by ``run_id``. Read in filename order, each run's records are sorted by ``ordinal``.

    ``records_df`` must be range-partitioned by run and ordinal, as returned by ``number_within_runs``.
    """
    sorted_df = records_df.sortWithinPartitions("run_id", "ordinal").select(
        "run_id", *CANONICAL_COLUMNS
    )
    sorted_df.write.partitionBy("run_id").csv(path, emptyValue="", **_CSV_OPTIONS)


def add_empty_runs(spark: SparkSession, path: str, run_ids: Iterable[int]) -> None:
    """Write a header-only CSV file for each run that ``write_csv_per_run`` had no records for."""
    for run_id in run_ids:
        if not exists(spark, f"{path}/run_id={run_id}"):
            create_file(
                spark,
                f"{path}/run_id={run_id}/part-00000.csv",
                ",".join(CANONICAL_COLUMNS) + "\n",
            )


def write_new_records(
    new_df: DataFrame, path: str, run_ids: Iterable[int], is_sorted: bool = False
) -> DataFrame:
    """Write a subset of the final records in the dataset layout, with a file for every run, and return that subset.

    Set ``is_sorted`` if the records are already partitioned as ``write_csv_per_run`` requires.
    """
    new_df = new_df.select("run_id", "fingerprint", "ordinal", *CANONICAL_COLUMNS)
    new_df = new_df if is_sorted else materialize(new_df.orderBy("run_id", "ordinal"))
    write_csv_per_run(new_df, path)
    add_empty_runs(new_df.sparkSession, path, run_ids)
    return new_df


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export. The read fails if a file's header does not match the canonical columns."""
    return spark.read.csv(
        path,
        schema=to_ddl(CANONICAL_TYPES),
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        **_CSV_OPTIONS,
    )


def read_exported_records(spark: SparkSession, path: str, is_csv: bool) -> DataFrame:
    """Return all readable records from a CSV dataset (as strings, plus ``run_id``) or from a Parquet table.

    The files are not assumed to be valid: a missing directory yields no records, and corrupt files and CSV rows
    without exactly twelve fields are skipped.
    """
    column_types = (
        {**dict.fromkeys(CANONICAL_COLUMNS, "string"), "run_id": "bigint"}
        if is_csv
        else LISTED_RECORD_TYPES
    )
    if not exists(spark, path):
        return create_empty_df(spark, to_ddl(column_types))
    reader = spark.read.option("ignoreCorruptFiles", True)
    if not is_csv:
        return reader.schema(to_ddl(column_types)).parquet(path)
    schema = to_ddl({**column_types, "malformed": "string"})
    parsed_df = reader.csv(
        path,
        schema=schema,
        multiLine=True,
        columnNameOfCorruptRecord="malformed",
        **_CSV_OPTIONS,
    )
    # Spark detects malformed rows only from the columns it parses, so reference them all to prevent column pruning.
    return parsed_df.filter(
        isnull("malformed") & coalesce(*CANONICAL_COLUMNS).isNotNull()
    ).drop("malformed")


def read_exported_run_sources(
    spark: SparkSession, path: str, is_csv: bool
) -> DataFrame:
    """Return the ``run_id`` and ``source`` of each record from ``read_exported_records``."""
    return read_exported_records(spark, path, is_csv).select("run_id", "source")


def write_json(documents: DataFrame, path: str) -> None:
    """Write the rows as JSON Lines, keeping null fields."""
    documents.write.json(path, ignoreNullFields=False)


def write_json_per_run(documents: DataFrame, path: str) -> None:
    """Write each run's row as a JSON document, partitioned by ``run_id`` and keeping null fields."""
    # Spark omits partition columns from data files, so copy run_id to keep it in the document.
    output_df = documents.select(col("run_id").alias("run"), "*")
    output_df.write.partitionBy("run_id").json(path, ignoreNullFields=False)


def write_report(documents: DataFrame, path: str, **listings: DataFrame) -> None:
    """Write each run's report to a new directory, as ``run_id=N/section=summary`` plus one section per listing.

    The summary is a single JSON document. Listings are written as JSON Lines, so they are never truncated.
    """
    for section, section_df in {"summary": documents, **listings}.items():
        output_df = section_df.select(
            col("run_id").alias("run"), "*", lit(section).alias("section")
        )
        output_df.write.partitionBy("run_id", "section").json(
            path, mode="append", ignoreNullFields=False
        )
