"""Corpus table loading and DataFrame transformations shared across operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    desc,
    flatten,
    get,
    lit,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfsift.functions.binding import let
from shelfsift.llm.arrays import split_batches
from shelfsift.operators.ordering import first_per_group
from shelfsift.operators.skew import salted_join
from shelfsift.workspace import limit_arrow_batch_size, ship_library, stage

# At the default limit, the broadcast ids take about 100 MB.
MAX_BROADCAST_IDS_KEY = "spark.shelfsift.maxBroadcastIds"
_DEFAULT_BROADCAST_IDS = "2000000"


def read_corpus_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read ``NAME.parquet``, inferring the schema from its files."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid column name collisions. Null text becomes an empty string."""
    return docs.select(
        col("doc_id").cast("long"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )


def join_on_doc_id(df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join ``df`` to ``ids``, a narrow DataFrame with one row per ``doc_id``.

    Broadcasts ``ids`` if it is small enough, to avoid shuffling the text. Otherwise uses a salted join.
    """
    ids = stage(ids)
    if ids.count() <= int(
        df.sparkSession.conf.get(MAX_BROADCAST_IDS_KEY, _DEFAULT_BROADCAST_IDS)
    ):
        return df.join(broadcast(ids), "doc_id", how)
    return salted_join(df, ids, ["doc_id"], how)


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in ``ids``, preserving all columns."""
    packed = docs.select("doc_id", struct("*").alias("row"))
    return join_on_doc_id(packed, ids.select("doc_id"), "left_anti").select("row.*")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and deduplicate the rest by id, keeping the row whose text sorts last.

    Duplicate detection reads only the ids, and only rows with duplicate ids are shuffled.
    """
    docs = docs.where(col("doc_id").isNotNull())
    duplicate_ids = (
        docs.groupBy("doc_id").count().where(col("count") > 1).select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs
    duplicates = join_on_doc_id(
        docs.select("doc_id", struct("*").alias("row")), duplicate_ids, "left_semi"
    )
    deduplicated = first_per_group(
        duplicates, ["doc_id"], [desc("row.text"), to_json("row").desc()]
    )
    return exclude_ids(docs, duplicate_ids).union(deduplicated.select("row.*"))


def run_bounds(positions: Column) -> Column:
    """Return the start and exclusive end of each consecutive run in an array of sorted, distinct positions.

    For example, ``[3, 4, 9]`` gives ``[3, 5, 9, 10]``.
    """

    def compute_bounds(sorted_positions: Column) -> Column:
        def get_bounds_at(position: Column, index: Column) -> Column:
            is_run_start = ~get(sorted_positions, index - 1).eqNullSafe(position - 1)
            is_run_end = ~get(sorted_positions, index + 1).eqNullSafe(position + 1)
            return array(when(is_run_start, position), when(is_run_end, position + 1))

        return array_compact(flatten(transform(sorted_positions, get_bounds_at)))

    return let(positions, compute_bounds)


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema. Requires an active session, so it cannot run on executors."""
    return to_arrow_schema(StructType.fromDDL(schema))


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to executors and cap Arrow batches at 8 MB, unless the session already sets a size."""
    ship_library(spark)
    limit_arrow_batch_size(spark)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    text: str = "text",
    size: int = 1 << 20,
) -> DataFrame:
    """Apply ``func``, which returns a dict of columns, to batches of whole rows with about ``size`` bytes of text."""
    prepare_workers(df.sparkSession)
    output_schema = ddl_to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, text, size):
            yield pa.record_batch(func(batch), schema=output_schema)

    return df.mapInArrow(map_batches, schema)
