"""Exact medians and means, computed without collecting a group's values into a single partition."""

from collections.abc import Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    floor,
    greatest,
    lit,
    log2,
    struct,
    when,
)

from shelfsift.functions.numbers import is_finite
from shelfsift.operators.ordering import OrderedGroups
from shelfsift.workspace import materialize


def with_middle_values(
    histogram: DataFrame, keys: Sequence[str], sized_by: DataFrame | None = None
) -> DataFrame:
    """Add each group's ``middle`` values to a histogram of ``value`` and ``count``, for use by ``median``.

    Null values are not ranked. The histogram is read twice unless ``sized_by`` is given (see ``OrderedGroups``).
    """
    value = col("value")
    weight = when(value.isNotNull(), col("count")).otherwise(0)
    groups = OrderedGroups.of(histogram, keys, ["value"], sized_by)
    ranked = (
        groups.running_sum("_reached", weight).overall("_total", F.sum, weight).rows
    )
    cumulative_count = col("_reached")
    total = col("_total")
    is_middle = (2 * cumulative_count >= total) & (
        2 * (cumulative_count - weight) <= total
    )
    return ranked.withColumn("middle", when(is_middle, value)).drop(
        "_reached", "_total"
    )


def median() -> Column:
    """Return an aggregate expression for the exact median over the output of ``with_middle_values``."""
    return F.min("middle") / 2 + F.max("middle") / 2


def _exact_mean(partial_sums: Column, count: Column) -> Column:
    """Sum the ``mantissa * 2 ** exponent`` terms and divide by the count, with no intermediate rounding."""

    @arrow_udf("double")
    def exact_mean(terms_per_group: pa.Array, counts: pa.Array) -> pa.Array:
        means = [
            (
                float(
                    sum(
                        Fraction(term["mantissa"] or 0)
                        * Fraction(2) ** term["exponent"]
                        for term in terms
                    )
                    / size
                )
                if size
                else None
            )
            for terms, size in zip(
                terms_per_group.to_pylist(), counts.to_pylist(), strict=True
            )
        ]
        return pa.array(means, pa.float64())

    return exact_mean(partial_sums, count)


def compute_exact_summary(
    df: DataFrame, keys: Sequence[str], value_column: Column
) -> DataFrame:
    """Compute ``rows``, ``values`` (the non-null count), ``min``, ``max``, ``mean`` and ``median`` per group.

    The mean and median are the doubles nearest to the exact results, regardless of row order. Every double is
    an integer mantissa times a power of two, so mantissas are summed per exponent, of which there are about 2,000.
    """
    histogram = materialize(df.groupBy(*keys, value_column.alias("value")).count())
    value, count = col("value"), col("count")
    finite_value = when(is_finite(value), value)
    exponent = greatest(floor(log2(F.abs(finite_value))) - 53, lit(-1074))
    mantissa = (
        (finite_value / F.pow(lit(2.0), exponent)).cast("bigint").cast("decimal(18,0)")
    )
    stats_by_exponent = (
        with_middle_values(histogram, keys)
        .groupBy(*keys, exponent.alias("exponent"), "middle")
        .agg(
            F.sum(count).alias("rows"),
            F.sum(when(value.isNotNull(), count)).alias("values"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
            F.sum(mantissa * count.cast("decimal(19,0)")).alias("mantissa"),
        )
    )
    exact_mean = _exact_mean(
        collect_list(struct("mantissa", "exponent")), F.sum("values")
    )
    # If any value is infinite or NaN, the mean equals the average of the minimum and maximum.
    midrange = F.min("min") / 2 + F.max("max") / 2
    return stats_by_exponent.groupBy(*keys).agg(
        coalesce(F.sum("rows"), lit(0)).alias("rows"),
        coalesce(F.sum("values"), lit(0)).alias("values"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        when(is_finite(midrange), exact_mean).otherwise(midrange).alias("mean"),
        median().alias("median"),
    )
