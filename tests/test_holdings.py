"""Tests for auditing the files published across multiple invocations of a scheduled job."""

from pathlib import Path

import pytest

from shelfsift.plans.whole_runs import audit_finished_runs, delivered_run
from shelfsift.sources.versions import get_latest_run_paths
from tests.awkward import run, write_tables
from tests.model.world import get_values
from tests.reading import rows_of
from tests.test_extra_sources import FILMS, make_films_source


def test_audit_reports_corrupt_file_until_run_is_reprocessed(spark, tmp_path):
    input_dir = write_tables(tmp_path, crawl_runs=[run(1), run(2)])
    output_dir = f"{tmp_path}/out"

    def run_job(**options):
        delivered_run(
            spark,
            input_dir,
            output_dir,
            use_store=False,
            extra_sources=[make_films_source(FILMS)],
            **options,
        )

    def run_audit(**options):
        rows = rows_of(
            audit_finished_runs(spark, "unread", scheduled_dir=output_dir, **options)
        )
        mismatches = {
            get_values(row, "run_id output rows_reported rows_found")
            for row in rows
            if not row["reconciles"]
        }
        return len(rows), mismatches

    run_job()
    dataset_dir = Path(
        get_latest_run_paths(spark, output_dir, "delivered_run/datasets", "dataset")[
            2
        ].removeprefix("file:")
    )
    for path in (
        *dataset_dir.glob("*.csv"),
        *dataset_dir.parents[1].glob("rejected/*.parquet"),
    ):
        path.write_text("deliberately spoiled")
    assert run_audit() == (8, {(1, "rejected", 1, 0), (2, "dataset", 2, 0)})
    assert run_audit(from_run=2) == (4, {(2, "dataset", 2, 0)})
    run_job(redo_from=1, max_runs=1)
    assert run_audit() == (8, {(2, "dataset", 2, 0)})


def test_audit_rejects_directory_without_runs(spark, tmp_path):
    with pytest.raises(ValueError, match="no run"):
        audit_finished_runs(spark, "unread", scheduled_dir=str(tmp_path))
