"""Readers for the input tables. Each is a file or folder named ``NAME.parquet`` in the input folder."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    substring_index,
    timestamp_micros,
    unix_micros,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfsift.operators.skew import make_lookup_joiner
from shelfsift.schemas import TABLES
from shelfsift.settings import get_max_files_per_batch
from shelfsift.workspace import exists, get_file_size, materialize

FILE_IDENTITY_COLUMNS = ["file", "stamp"]

# Spark reads a file up to this size into very few partitions, though parsing or cleaning it could use many more.
_SMALL_FILE_MAX_BYTES = 32 << 20
_MIN_BYTES_PER_TASK = 256 << 10


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{input_dir}/{name}.parquet")


def read_with_inferred_schema(
    spark: SparkSession, input_dir: str, name: str
) -> DataFrame:
    """Read a table with the schema inferred from its files, for jobs that validate that schema."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def _repartition_small_file(df: DataFrame, input_dir: str, name: str) -> DataFrame:
    """Repartition a single small file across the available cores. Other tables are returned unchanged."""
    spark = df.sparkSession
    size_bytes = get_file_size(spark, f"{input_dir}/{name}.parquet")
    if (
        size_bytes is None
        or not 2 * _MIN_BYTES_PER_TASK <= size_bytes <= _SMALL_FILE_MAX_BYTES
    ):
        return df
    return df.repartition(
        min(size_bytes // _MIN_BYTES_PER_TASK, spark.sparkContext.defaultParallelism)
    )


def read_for_parsing(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a table whose rows are expensive to process, repartitioning it if it is a single small file."""
    return _repartition_small_file(read_table(spark, input_dir, name), input_dir, name)


def filter_by_runs(df: DataFrame, run_ids: Sequence[int] | None) -> DataFrame:
    """Filter to ``run_ids``, or keep all rows if None. Unlike a join, this lets the scan skip other runs' files."""
    return df if run_ids is None else df.where(col("run_id").isin(list(run_ids)))


def create_local_df(
    spark: SparkSession, schema: str, rows: Sequence[tuple]
) -> DataFrame:
    """Create a small DataFrame, such as one row per run, as a local relation that needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    row_dicts = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(spark_schema)), spark_schema
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty."""
    return spark.createDataFrame([], schema).limit(0)


def read_if_present(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist yet, such as before the first run."""
    if exists(spark, f"{input_dir}/{name}.parquet"):
        return read_table(spark, input_dir, name)
    return create_empty_df(spark, TABLES[name])


def stream_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Stream a table's files as they arrive, using its declared schema."""
    reader = spark.readStream.schema(TABLES[name]).option(
        "maxFilesPerTrigger", get_max_files_per_batch(spark)
    )
    # The large maxFileAge ensures old files are not skipped. The glob lets the path be either a file or a folder.
    return reader.option("maxFileAge", "36500d").parquet(
        f"{input_dir}/{{{name}.parquet}}"
    )


def stream_for_parsing(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Stream a table whose rows are expensive to process, repartitioning it if it is a single small file."""
    return _repartition_small_file(
        stream_table(spark, input_dir, name), input_dir, name
    )


def file_identity(name: str) -> list[Column]:
    """Build the ``file`` (path within the input folder) and ``stamp`` (version hash) columns for a direct file scan."""
    relative_path = concat(
        lit(name), substring_index("_metadata.file_path", f"/{name}.parquet", -1)
    )
    version_hash = xxhash64("_metadata.file_size", "_metadata.file_modification_time")
    return [relative_path.alias("file"), version_hash.alias("stamp")]


def list_files(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """List the path, modification time and ``file_identity`` of a table's files without opening them."""
    files_df = spark.read.format("binaryFile").load(f"{input_dir}/{name}.parquet")
    return files_df.select(
        "_metadata.file_path", "_metadata.file_modification_time", *file_identity(name)
    )


def read_unseen_files(
    spark: SparkSession, input_dir: str, name: str, seen_df: DataFrame | None
) -> DataFrame:
    """Read the files not listed in ``seen_df``, adding the ``file_identity`` columns.

    If the new files fit in one batch, the scan is filtered by path and opens no others. Otherwise it opens every
    file at least as recent as the oldest new one, and a semi join selects the new rows.
    """
    df = read_table(spark, input_dir, name)
    columns = ["*", *file_identity(name)]
    if seen_df is None:
        return _repartition_small_file(df.select(columns), input_dir, name)
    unseen_df, max_files = list_files(spark, input_dir, name).join(
        seen_df, FILE_IDENTITY_COLUMNS, "left_anti"
    ), get_max_files_per_batch(spark)
    paths = [path for (path,) in unseen_df.select("file_path").take(max_files + 1)]
    if len(paths) <= max_files:
        return _repartition_small_file(
            df.where(col("_metadata.file_path").isin(paths)).select(columns),
            input_dir,
            name,
        )
    unseen_df = materialize(unseen_df)
    min_modified_at = timestamp_micros(
        lit(unseen_df.agg(unix_micros(F.min("file_modification_time"))).first()[0])
    )
    recent_df = df.where(
        col("_metadata.file_modification_time") >= min_modified_at
    ).select(columns)
    return make_lookup_joiner(
        unseen_df.select(FILE_IDENTITY_COLUMNS), FILE_IDENTITY_COLUMNS
    )(recent_df, "left_semi").select(recent_df.columns)
