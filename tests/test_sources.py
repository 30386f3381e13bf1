"""Tests for user-defined sources and for reconciling a dataset against its written output."""

import json
import shutil
from collections import Counter

import pytest
from pyspark.sql.functions import col, create_map, lit, trim, when

from shelfsift.operators.duplicates import split_duplicates
from shelfsift.plans.audits import audit_output_folder
from shelfsift.plans.datasets import final_dataset
from shelfsift.sources.registry import DELIVERED_BOOKS, DELIVERED_QUOTES, RecordSource
from shelfsift.sources.tables import create_local_df
from tests.awkward import write_tables
from tests.model import records
from tests.model.compare import assert_same_rows
from tests.model.world import (
    get_values,
    column,
    filter_by_source,
    order_by,
    select_fields,
)
from tests.reading import (
    read_csv_lines,
    read_parquet_rows,
    get_published_path,
    read_report,
    rows_of,
)


def read_films(spark, _):
    rows = [
        (3, " Up ", 9, 1),
        (1, "UP!", 8, 2),
        (2, "Heat", 0, 3),
        (4, "Up", 7, 4),
        (4, "Up", 7, 4),
    ]
    return create_local_df(
        spark, "record_id int, raw_name string, raw_price int, raw_tags int", rows
    )


def clean_films(raw):
    year = when(col("raw_tags") < 4, 2009).otherwise(1976)
    cleaned_columns = {
        "name_or_title": trim("raw_name"),
        "price": col("raw_price"),
        "year": year,
    }
    return raw.withColumns(
        {**cleaned_columns, "run_id": lit(1), "notes": create_map(lit("a"), lit(1))}
    )


FILMS_SOURCE = RecordSource(
    "Bo's films.v2",
    read_films,
    clean_films,
    lambda: {"free": col("price") == 0},
    ("name_or_title", "year"),
)


def unreachable(spark, input_dir):
    raise ConnectionError("made-up outage")


def test_builds_dataset_from_custom_source_list(spark, awkward, tmp_path):
    failing_sources = [
        RecordSource("down", unreachable),
        RecordSource("timeless", read_films),
    ]
    mirror_source = RecordSource(
        "mirror", read_films, clean_films, dict, FILMS_SOURCE.identity
    )
    sources = [
        DELIVERED_QUOTES,
        FILMS_SOURCE,
        *failing_sources,
        DELIVERED_BOOKS,
        mirror_source,
    ]
    dataset_df = final_dataset(spark, awkward.input_dir, str(tmp_path), sources)
    rows = order_by(rows_of(dataset_df.filter("run_id = 1")), "ordinal")
    books, quotes = (
        filter_by_source(awkward.world.final_of(1).values(), name)
        for name in ("books", "quotes")
    )
    films = [
        {"source": FILMS_SOURCE.name, "record_id": record_id} for record_id in (1, 4)
    ]
    expected = [*quotes, *films, *books, {"source": "mirror", "record_id": 2}]
    assert [get_values(row, "source record_id") for row in rows] == [
        get_values(row, "source record_id") for row in expected
    ]
    assert column(rows, "ordinal") == list(range(1, len(rows) + 1))

    published_dir = get_published_path(spark, tmp_path, "final_dataset")
    assert [
        line[0] for line in read_csv_lines(published_dir / "dataset" / "run_id=1")[1]
    ] == column(rows, "source")
    report = read_report(published_dir / "report", 1)
    assert list(report["per_source"]) == [source.name for source in sources]
    counts = {
        "collected": 5,
        "cleaned": 5,
        "rejected": 1,
        "duplicates_removed": 2,
        "final_count": 2,
    }
    assert report["per_source"][FILMS_SOURCE.name] == counts | {
        "reconciles": True,
        "rejected_by_reason": {"free": 1},
    }
    assert report["totals"]["reconciles"]
    assert (
        report["failed_sources"]["down"] == "made-up outage"
        and "run_id" in report["failed_sources"]["timeless"]
    )
    (rejected,) = filter_by_source(
        read_parquet_rows(published_dir / "rejected"), FILMS_SOURCE.name
    )
    assert select_fields(rejected["scraped"], "raw_name raw_tags") == {
        "raw_name": "Heat",
        "raw_tags": "3",
    }


@pytest.mark.parametrize("sources", [[], [FILMS_SOURCE, FILMS_SOURCE]])
def test_rejects_empty_source_list_or_duplicate_names(spark, sources):
    with pytest.raises(ValueError, match="no name twice"):
        final_dataset(spark, "unread", sources=sources)


def test_empty_tables_produce_empty_auditable_dataset(spark, tmp_path):
    input_dir = write_tables(tmp_path)
    assert final_dataset(spark, input_dir, input_dir).isEmpty()
    published_dir = get_published_path(spark, tmp_path, "final_dataset")
    assert json.loads((published_dir / "status.json").read_text()) == {
        "succeeded": False,
        "failed_sources": {},
    }
    assert audit_output_folder(spark, input_dir, str(published_dir)).isEmpty()


def test_run_with_all_rows_rejected_reconciles_but_does_not_succeed(spark, tmp_path):
    assert final_dataset(
        spark, "unread", str(tmp_path), [RecordSource("films", read_films, clean_films)]
    ).isEmpty()
    report = read_report(
        get_published_path(spark, tmp_path, "final_dataset") / "report", 1
    )
    assert (
        report["succeeded"],
        *get_values(report["totals"], "rejected reconciles"),
    ) == (False, 5, True)


def test_rows_dropped_before_write_fail_reconciliation(
    spark, awkward, tmp_path, monkeypatch
):
    def lossy_split_duplicates(valid):
        final_df, duplicates_df = split_duplicates(valid)
        return final_df.filter("run_id <> 1 OR ordinal <> 1"), duplicates_df.filter(
            "run_id <> 2 OR source <> 'quotes'"
        )

    monkeypatch.setattr(
        "shelfsift.plans.harvest.split_duplicates", lossy_split_duplicates
    )
    final_dataset(spark, awkward.input_dir, str(tmp_path))
    report_dir = get_published_path(spark, tmp_path, "final_dataset") / "report"
    reports = {run_id: read_report(report_dir, run_id) for run_id in (1, 2, 4)}
    reconciles_by_run = {
        run_id: [
            section["reconciles"]
            for section in (*report["per_source"].values(), report["totals"])
        ]
        for run_id, report in reports.items()
    }
    assert reconciles_by_run == {
        1: [False, True, False],
        2: [True, False, False],
        4: [True, True, True],
    }


def test_audit_of_intact_output_matches_source_reconciliation(spark, awkward):
    audit_rows = rows_of(
        audit_output_folder(
            spark, awkward.input_dir, str(awkward.files("final_dataset"))
        )
    )
    column_mapping = {
        "rejected_written": "rejected",
        "duplicates_written": "duplicates_removed",
        "final_written": "final_count",
    }
    expected = [
        select_fields(
            row,
            "run_id source collected reconciles",
            unaccounted=0,
            **{new: row[old] for new, old in column_mapping.items()},
        )
        for row in records.source_reconciliation(awkward.world)
    ]
    assert_same_rows(audit_rows, expected)


def test_audit_detects_missing_duplicate_and_corrupt_files_without_modifying_output(
    spark, awkward, tmp_path
):
    world, copy_dir = awkward.world, tmp_path / "copy"
    shutil.copytree(
        awkward.files("final_dataset"),
        copy_dir,
        ignore=shutil.ignore_patterns("run_id=1", "rejected"),
    )
    for path in list((copy_dir / "dataset" / "run_id=2").glob("*.csv")):
        shutil.copy(path, path.with_name(f"again-{path.name}"))
    (copy_dir / "duplicates" / "part-stray.parquet").write_text(
        "deliberately not Parquet"
    )
    with next((copy_dir / "dataset" / "run_id=4").glob("*.csv")).open("a") as file:
        file.write("books,deliberately cut off")
    files_before = {
        path: path.read_bytes() for path in copy_dir.rglob("*") if path.is_file()
    }

    audit_rows = rows_of(
        audit_output_folder(spark, awkward.input_dir, str(copy_dir), str(tmp_path))
    )
    rejected = [row for row in world.checked if row["reasons"]]
    expected_unaccounted = Counter(
        get_values(row, "run_id source")
        for row in [*rejected, *world.final_of(1).values()]
    )
    expected_unaccounted.subtract(
        get_values(row, "run_id source") for row in world.final_of(2).values()
    )
    assert all(
        row["unaccounted"] == expected_unaccounted[get_values(row, "run_id source")]
        for row in audit_rows
        if row["source"] != "total"
    )
    assert all(row["reconciles"] == (row["unaccounted"] == 0) for row in audit_rows)
    report = read_report(
        get_published_path(spark, tmp_path, "audit_output_folder") / "report", 1
    )
    assert not report["reconciles"] and report["counts"]["total"]["final_written"] == 0
    assert {
        path: path.read_bytes() for path in copy_dir.rglob("*") if path.is_file()
    } == files_before
