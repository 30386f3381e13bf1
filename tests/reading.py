"""Helpers for reading published files without Spark and evaluating column expressions on sample values."""

import csv
import json
from pathlib import Path

import pyarrow.dataset as ds
from pyspark.sql.functions import col

from shelfsift.sources.versions import get_latest_output_path


def get_published_path(spark, output_dir, job):
    return Path(
        get_latest_output_path(spark, str(output_dir), job).removeprefix("file:")
    )


def read_csv_lines(directory):
    """Return each CSV file's header and all data rows, in file name order."""
    headers, rows = [], []
    for path in sorted(directory.glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            header, *file_rows = csv.reader(file)
        headers.append(header)
        rows += file_rows
    return headers, rows


def read_json_lines(directory):
    return [
        json.loads(line)
        for path in sorted(directory.glob("*.json"))
        for line in path.read_bytes().splitlines()
    ]


def listing(report_dir, run_id, section):
    return read_json_lines(report_dir / f"run_id={run_id}" / f"section={section}")


def read_report(report_dir, run_id):
    (document,) = read_json_lines(report_dir / f"run_id={run_id}") or listing(
        report_dir, run_id, "summary"
    )
    assert document.pop("run") == run_id
    return document


def read_parquet_rows(directory):
    return ds.dataset(directory, partitioning="hive").to_table().to_pylist()


def rows_of(df):
    return df.toArrow().to_pylist()


def evaluate_column_function(spark, function, values, data_type="string"):
    """Apply a column function to each value or tuple of arguments and return the results."""
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    names = [f"argument_{n}" for n in range(len(rows[0]))]
    df = spark.createDataFrame(rows, ", ".join(f"{name} {data_type}" for name in names))
    return (
        df.select(function(*map(col, names)).alias("result"))
        .toArrow()["result"]
        .to_pylist()
    )


def assert_column_results(spark, function, expected, data_type="string"):
    """Check a column function against a mapping of inputs to expected results."""
    assert (
        dict(
            zip(
                expected,
                evaluate_column_function(spark, function, list(expected), data_type),
                strict=True,
            )
        )
        == expected
    )
