"""Detect hot keys and handle data skew with salted and broadcast joins."""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StructType

from shelfsift.settings import max_group_rows, get_shuffle_partitions
from shelfsift.workspace import materialize

# Splits are hash-partitioned across tasks, so several per task are needed to balance the load.
PIECES_PER_TASK = 4

_MIN_BUCKETS = 1024
_BROADCAST_BYTES = 1 << 20

# By default, a lookup table is broadcast up to 64 MB, measured as JSON.
_LOOKUP_BYTES_PER_GROUP_ROW = 640


@dataclass(frozen=True)
class HotKeys:
    """The hash ``bucket`` expression and the row count of each bucket that is too large for one task.

    Non-skewed keys that hash to the same bucket as a hot key are also treated as hot.
    """

    bucket: Column
    sizes: dict[int, int]

    @property
    def test(self) -> Column:
        """Whether a row is in a hot bucket."""
        return self.bucket.isin(*self.sizes)

    @property
    def rows(self) -> int:
        """The total row count across all hot buckets."""
        return sum(self.sizes.values())


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Detect hot keys in one pass over the key columns, returning None if there are none.

    Counts are partially aggregated before the shuffle, and the driver collects at most one row per bucket.
    """
    num_buckets = max(
        _MIN_BUCKETS, PIECES_PER_TASK * get_shuffle_partitions(df.sparkSession)
    )
    bucket = pmod(xxhash64(lit(0), *keys), lit(num_buckets)).cast("int")
    bucket_counts = df.groupBy(bucket).count()
    large_buckets = dict(
        bucket_counts.filter(col("count") > max_group_rows(df.sparkSession)).collect()
    )
    skew_threshold = PIECES_PER_TASK * sum(large_buckets.values()) / num_buckets
    hot_buckets = {
        bucket_id: size
        for bucket_id, size in large_buckets.items()
        if size > skew_threshold
    }
    return HotKeys(bucket, hot_buckets) if hot_buckets else None


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting each hot key of ``left`` in proportion to its row count.

    Adaptive query execution cannot split a hot key when the other side was just aggregated by that key.
    This join replicates right-side rows only for hot keys. Detecting them takes an extra pass over ``left``,
    or over ``sized_by`` if given, which should be cheaper to scan and have at least as many rows per key.
    """
    return salted_join_with_hot_keys(
        left,
        right,
        keys,
        how,
        find_hot_keys(left if sized_by is None else sized_by, keys),
    )


def salted_join_with_hot_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: HotKeys | None,
) -> DataFrame:
    """Perform a ``salted_join`` using hot keys already detected on some or all of the join columns."""
    if hot_keys is None:
        return left.join(right, list(keys), how)
    rows_per_salt = hot_keys.rows / (
        PIECES_PER_TASK * get_shuffle_partitions(left.sparkSession)
    )
    salt_counts = [ceil(size / rows_per_salt) for size in hot_keys.sizes.values()]
    num_salts = map_from_arrays(lit(list(hot_keys.sizes)), lit(salt_counts))[
        hot_keys.bucket
    ]
    row_salt = pmod(
        F.hash(*_hashable_parts(struct("*"), left.schema), spark_partition_id()),
        num_salts,
    )
    left = left.withColumn("_salt", when(hot_keys.test, row_salt).otherwise(0))
    # Align the join key types, since equal values of different types hash differently.
    keys_to_cast = (
        key
        for key in keys
        if right.schema[key].dataType.typeName() != left.schema[key].dataType.typeName()
    )
    for key in list(keys_to_cast):
        right = right.withColumn(key, col(key).try_cast(left.schema[key].dataType))
    right = right.withColumn(
        "_salt",
        explode(sequence(lit(0), when(hot_keys.test, num_salts - 1).otherwise(0))),
    )
    return left.join(right, [*keys, "_salt"], how).drop("_salt")


def _hashable_parts(value: Column, dtype: DataType) -> Iterator[Column]:
    """Yield the parts of ``value`` that Spark can hash, skipping maps, variants and arrays that contain them."""
    if not re.search(r"(?:^|[<:])(?:map<|variant\b)", dtype.simpleString()):
        yield value
    elif isinstance(dtype, StructType):
        for field in dtype:
            yield from _hashable_parts(value[field.name], field.dataType)


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast ``lookup`` to avoid shuffling ``df``, falling back to a salted join if ``lookup`` is too large."""
    return make_lookup_joiner(materialize(lookup), keys)(df, how)


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether a materialized ``lookup`` is small enough to broadcast."""
    size_bytes = lookup.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return size_bytes <= _LOOKUP_BYTES_PER_GROUP_ROW * max_group_rows(
        lookup.sparkSession
    )


def make_lookup_joiner(
    lookup: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame, str], DataFrame]:
    """Measure a materialized ``lookup`` once and return a reusable ``lookup_join`` function taking ``(df, how)``."""
    if fits_broadcast(lookup):
        return lambda df, how: df.join(broadcast(lookup), list(keys), how)
    return lambda df, how: salted_join(df, lookup, keys, how)


def filter_by_keys(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows of ``df`` whose keys appear in ``lookup`` (a left semi join)."""
    return lookup_join(df, lookup.select(*keys).distinct(), keys, "left_semi")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the file-based size estimate is small; otherwise let Spark choose the join strategy.

    Intended for tables with one row per run, where shuffling by run would put the other side in only a few tasks.
    """
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return broadcast(df) if int(size_bytes) <= _BROADCAST_BYTES else df


def join_runs(df: DataFrame, runs: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``df`` to ``runs``, which has one row per ``run_id`` and is broadcast if small."""
    return df.join(broadcast_if_small(runs), "run_id", how)
