"""Helpers that bind an expensive expression so that Spark evaluates it once per row."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, which may reference it any number of times."""
    return transform(array(value), lambda bound: body(bound))[0]


def split_codegen(frame: DataFrame, column: str) -> DataFrame:
    """Exclude the last projection from whole-stage codegen so that each expression gets its own small method.

    Whole-stage codegen fuses a stage's expressions into one method, which the JVM JIT-compiles late if it is large,
    and never above 8,000 bytes. A projection containing a lambda is not fused, so this applies an identity lambda to
    ``column``, which should be cheap to evaluate. The rows are unchanged.
    """
    return frame.withColumn(column, let(col(column), lambda value: value))


def with_computed_columns(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add columns behind a predicate pushdown barrier so that downstream filters do not recompute them.

    Catalyst pushes a filter below a projection by inlining the projected expressions, so a regex
    would be re-evaluated for each reference. Filters on a generator's output cannot be pushed
    below it, and this generator yields exactly one row per input row.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return frame.select("*", inline(array(values)))
