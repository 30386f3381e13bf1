"""Ranking and running aggregates over skewed groups, where one group may hold much of the table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from shelfsift.operators.skew import PIECES_PER_TASK, find_hot_keys
from shelfsift.settings import max_group_rows, get_shuffle_partitions
from shelfsift.workspace import materialize

_SLICE = "_slice"
_UNSLICED = -1


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their rank in ``rank_col``.

    Spark applies the limit in each task before the shuffle (a partial ``WindowGroupLimit``), so
    a hot group shuffles at most ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group. As in ``top_per_group``, rows are pruned before the shuffle."""
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def number_rows(
    df: DataFrame, order_by: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Sort globally by ``keys`` and ``order_by``, and add a 1-based ``ordinal`` per group. Assumes few groups.

    Each task numbers its own range partition, then applies offsets from a table with at most one row per task
    plus one per group. The result is materialized and stays sorted, ready to be written in order.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    return _apply_partition_offsets(
        materialize(_with_partition_row_ids(sorted_df)), keys
    )


def number_sorted(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``ordinal`` as in ``number_rows`` to some or all rows of an already sorted and materialized DataFrame."""
    return _apply_partition_offsets(_with_partition_row_ids(df), keys)


def _with_partition_row_ids(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {_SLICE: spark_partition_id(), "_row": monotonically_increasing_id()}
    )


def _apply_partition_offsets(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    sizes = df.groupBy(*keys, _SLICE).agg(
        count("*").alias("size"), F.max("_row").alias("last_row")
    )
    last_ordinal = F.sum("size").over(Window.partitionBy(*keys).orderBy(_SLICE))
    offsets = materialize(
        sizes.select(*keys, _SLICE, (last_ordinal - col("last_row")).alias("_shift"))
    )
    joined = df.join(broadcast(offsets), [*keys, _SLICE], "left")
    return joined.select(
        *df.drop(_SLICE, "_row").columns, (col("_row") + col("_shift")).alias("ordinal")
    )


def number_within_runs(records: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Apply ``number_rows`` within each run."""
    return number_rows(records, order_by, ["run_id"])


@dataclass(frozen=True)
class OrderedGroups:
    """Skew-aware window functions that never process a hot group in a single task.

    Regular groups use a plain window. Hot groups are range-partitioned into slices by their sort order;
    each slice is windowed separately and then adjusted with aggregates of the other slices.
    Methods add a column and can be chained; ``rows`` returns the result.
    """

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_sliced: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        sized_by: DataFrame | None = None,
    ) -> "OrderedGroups":
        """Group by ``keys`` and sort ascending by ``order_by``, which must be unique within each group.

        Detecting hot groups takes an extra pass over ``df``, or over ``sized_by`` if given, which should
        be a cheaper DataFrame with at least as many rows in each group.
        """
        hot_keys = find_hot_keys(df if sized_by is None else sized_by, keys)
        if hot_keys is None:
            return cls(df, keys, order_by, is_sliced=False)
        spark = df.sparkSession
        num_tasks = min(
            get_shuffle_partitions(spark), hot_keys.rows // max_group_rows(spark) + 1
        )
        partitioned = df.filter(hot_keys.test).repartitionByRange(
            PIECES_PER_TASK * num_tasks, *keys, *order_by
        )
        # Range bounds are sampled, so materialize the slices to keep them stable across reads.
        hot_rows = materialize(partitioned.withColumn(_SLICE, spark_partition_id()))
        regular_rows = df.filter(~hot_keys.test).withColumn(_SLICE, lit(_UNSLICED))
        return cls(regular_rows.unionByName(hot_rows), keys, order_by, is_sliced=True)

    @classmethod
    def in_ranges(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "OrderedGroups":
        """Like ``of``, but range-partition all groups without checking their size. Best when there are few groups."""
        partitioned = df.repartitionByRange(*keys, *order_by)
        return cls(
            materialize(partitioned.withColumn(_SLICE, spark_partition_id())),
            keys,
            order_by,
            is_sliced=True,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far."""
        return self.frame.drop(_SLICE)

    def numbered(self, name: str) -> "OrderedGroups":
        """Add the 1-based row number within each group."""
        return self.running_sum(name, lit(1))

    def running_sum(self, name: str, value: Column) -> "OrderedGroups":
        """Add the running sum of ``value``, including the current row. ``value`` must not be null."""
        return self._add(
            name,
            F.sum(value).over(self._rows_so_far),
            F.sum(F.sum(value)).over(self._earlier_slices),
            lambda local, carry: local + coalesce(carry, lit(0)),
        )

    def running_max(self, name: str, value: Column) -> "OrderedGroups":
        """Add the running maximum of ``value``, including the current row."""
        carry = F.max(F.max(value)).over(self._earlier_slices)
        return self._add(name, F.max(value).over(self._rows_so_far), carry, greatest)

    def earlier_max(self, name: str, value: Column) -> "OrderedGroups":
        """Add the running maximum of ``value``, excluding the current row."""
        local = F.max(value).over(
            self._rows_so_far.rowsBetween(Window.unboundedPreceding, -1)
        )
        return self._add(
            name, local, F.max(F.max(value)).over(self._earlier_slices), greatest
        )

    def previous(self, name: str, columns: Sequence[str]) -> "OrderedGroups":
        """Add a struct of the previous row's ``columns``, or null for a group's first row."""
        values = struct(*columns)
        carry = lag(max_by(values, struct(*self.order))).over(
            self._all_slices.orderBy(_SLICE)
        )
        return self._add(
            name, lag(values).over(self._own_rows.orderBy(*self.order)), carry, coalesce
        )

    def overall(
        self, name: str, aggregate: Callable[[Column], Column], value: Column
    ) -> "OrderedGroups":
        """Add ``sum``, ``min`` or ``max`` of ``value`` over the row's whole group."""
        is_split = count("*").over(self._all_slices) > 1
        carry = when(is_split, aggregate(aggregate(value)).over(self._all_slices))
        return self._add(
            name,
            aggregate(value).over(self._own_rows),
            carry,
            lambda local, group_agg: coalesce(group_agg, local),
        )

    @property
    def _own_rows(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, *([_SLICE] if self.is_sliced else []))

    @property
    def _rows_so_far(self) -> WindowSpec:
        return self._own_rows.orderBy(*self.order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

    @property
    def _all_slices(self) -> WindowSpec:
        return Window.partitionBy("_group")

    @property
    def _earlier_slices(self) -> WindowSpec:
        return self._all_slices.orderBy(_SLICE).rowsBetween(
            Window.unboundedPreceding, -1
        )

    def _add(
        self,
        name: str,
        local: Column,
        carry: Column,
        combine: Callable[[Column, Column], Column],
    ) -> "OrderedGroups":
        df = self.frame.withColumn(name, local)
        if not self.is_sliced:
            return replace(self, frame=df)
        group_key = struct(lit(0), *self.keys)
        # Only groups that span a slice boundary have a carry-over value: at most two rows per slice.
        carries = (
            self.frame.filter(col(_SLICE) != _UNSLICED)
            .withColumn("_group", group_key)
            .groupBy("_group", _SLICE)
            .agg(carry.alias("_carried"))
            .filter(col("_carried").isNotNull())
            .withColumnRenamed(_SLICE, "_into")
        )
        joined = df.join(
            broadcast(carries),
            (col(_SLICE) == col("_into")) & (group_key == col("_group")),
            "left",
        )
        adjusted = joined.withColumn(name, combine(col(name), col("_carried")))
        return replace(self, frame=adjusted.drop("_group", "_into", "_carried"))
