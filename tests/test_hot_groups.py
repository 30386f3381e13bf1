"""Tests for the skew-handling operators that spread a hot key across multiple tasks."""

import random
import statistics
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, row_number, spark_partition_id, when
from shelfsift.operators.components import with_component
from shelfsift.operators.ordering import (
    OrderedGroups,
    first_per_group,
    number_within_runs,
)
from shelfsift.operators.skew import broadcast_if_small, find_hot_keys, salted_join
from shelfsift.operators.statistics import compute_exact_summary
from tests.model.compare import assert_same_rows
from tests.reading import rows_of


@pytest.fixture(scope="module")
def skewed(splitting_spark):
    """Skewed DataFrame: half the rows share one key, a quarter have a null key, and the rest are spread evenly."""
    key = when(col("id") % 2 == 0, -1).when(col("id") % 4 == 1, col("id") % 997)
    value = when(col("id") % 5 > 0, F.hash("id") % 100)
    return splitting_spark.range(4000).select(
        "id", key.alias("key"), value.alias("value")
    )


def max_partition_row_count(df):
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


def test_finds_hot_keys_only_in_skewed_data(skewed):
    assert find_hot_keys(skewed.limit(500), ["id"]) is None
    assert skewed.filter(
        ~find_hot_keys(skewed, ["key"]).test
        & (col("key").isNull() | (col("key") == -1))
    ).isEmpty()


def test_ordered_groups_match_window_functions(skewed):
    value = col("value")
    group_window = Window.partitionBy("key")
    ordered_window = group_window.orderBy("id")
    groups = (
        OrderedGroups.of(skewed, ["key"], ["id"])
        .numbered("n")
        .running_max("peak", value - col("n"))
        .earlier_max("earlier", value)
        .previous("before", ["value"])
        .overall("least", F.min, value)
    )
    expected_df = skewed.withColumn("n", row_number().over(ordered_window)).withColumns(
        {
            "peak": F.max(value - col("n")).over(ordered_window),
            "earlier": F.max(value).over(
                ordered_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "before": lag(value).over(ordered_window),
            "least": F.min(value).over(group_window),
        }
    )
    assert_same_rows(
        rows_of(groups.rows.withColumn("before", col("before.value"))),
        rows_of(expected_df),
    )


def test_hot_group_is_split_into_slices(skewed):
    sliced_df = OrderedGroups.of(skewed, ["key"], ["id"]).frame
    assert (
        max(
            row["count"] for row in sliced_df.groupBy("key", "_slice").count().collect()
        )
        < 1200
    )


def test_first_per_group_reduces_rows_before_shuffle(skewed, capsys):
    first_per_group(skewed, ["key"], ["id"]).explain()
    assert "Partial" in capsys.readouterr().out.split("Exchange")[1]


def test_ordinals_are_consecutive_across_partitions(skewed):
    numbered_df = number_within_runs(skewed.withColumn("run_id", col("id") % 3), ["id"])
    assert [(row["id"], row["ordinal"]) for row in numbered_df.collect()] == [
        (n, n // 3 + 1) for run_id in range(3) for n in range(run_id, 4000, 3)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    counts_df = skewed.filter(col("key") % 3 != 0).groupBy("key").count()
    assert_same_rows(
        rows_of(salted_join(skewed, counts_df, ["key"], how)),
        rows_of(skewed.join(counts_df, "key", how)),
    )


def test_salted_join_spreads_hot_key_across_partitions(skewed):
    hot_df = skewed.filter(col("key") == -1)
    assert (
        max_partition_row_count(
            salted_join(hot_df, hot_df.groupBy("key").count().hint("merge"), ["key"])
        )
        < 2000
    )


def test_broadcasts_only_small_dataframes(spark):
    small_df = spark.range(10)
    large_df = spark.range(10**9)
    assert broadcast_if_small(small_df) is not small_df
    assert broadcast_if_small(large_df) is large_df


def test_mean_and_median_are_exact(splitting_spark):
    rng = random.Random(3)
    groups = {
        n: [round(rng.uniform(-5, 90), 2) for _ in range(n)] for n in range(1, 60)
    }
    groups |= {
        100: [1e300, 1.0, -1e300],
        101: [1.7e308, 1.7e308],
        102: [0.0, 1e-310, 4.0, 2.0**-1000],
    }
    df = splitting_spark.createDataFrame(
        [(n, x) for n in groups for x in [*groups[n], None]], "n int, x double"
    )
    actual = {
        row["n"]: (row["mean"], row["median"])
        for row in compute_exact_summary(df, ["n"], col("x")).collect()
    }
    exact = {n: list(map(Fraction, doubles)) for n, doubles in groups.items()}
    assert actual == {
        n: (float(statistics.mean(xs)), float(statistics.median(xs)))
        for n, xs in exact.items()
    }


def test_infinite_value_makes_mean_infinite(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (float("inf"),)], "x double")
    assert tuple(
        compute_exact_summary(df, [], col("x")).select("mean", "median").first()
    ) == (float("inf"), 2.0)


def test_connected_components_handle_long_chains_and_large_stars(splitting_spark):
    chain_edges = [(f"chain {n // 2}", f"link {(n + 1) // 2}") for n in range(200)]
    star_edges = [(f"star {n}", "hub") for n in range(100)]
    df = splitting_spark.createDataFrame(
        [*chain_edges, *star_edges, ("one 1", None), ("two 1", None)],
        "member string, link string",
    )
    actual = {
        (row["member"].split()[0], row["component"])
        for row in with_component(df, "member", "link").collect()
    }
    assert len(actual) == len({component for _, component in actual}) == 4


def test_salted_join_supports_map_columns_and_narrower_key_types(splitting_spark):
    df = splitting_spark.range(100).selectExpr(
        "0 AS key", "map(1, id) AS notes", "(id, array(map(id, 1))) AS nested"
    )
    assert salted_join(df, splitting_spark.range(1).toDF("key"), ["key"]).count() == 100
