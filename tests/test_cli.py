"""Tests for the command-line interface and its settings."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from shelfsift import cli
from shelfsift.settings import RunOptions
from shelfsift.workspace import get_shared_folder
from tests.awkward import write_tables
from tests.model.world import column
from tests.reading import read_csv_lines, read_parquet_rows


def parse_job_arguments(*args):
    return cli.build_job_kwargs(cli.build_parser().parse_args(args))


def test_option_precedence_is_cli_then_environment_then_default(monkeypatch):
    monkeypatch.setenv("SHELFSIFT_INPUT_DIR", "tables")
    monkeypatch.setenv("SHELFSIFT_MAX_PAGES", "9")
    monkeypatch.setenv("SHELFSIFT_RETRIES", "1")
    job_kwargs = parse_job_arguments(
        "live_site_crawl", "--max-pages", "2", "--with-details", "--timeout", "3"
    )
    assert job_kwargs["input_dir"] == "tables"
    assert job_kwargs["options"] == RunOptions(
        max_pages=2, retries=1, with_details=True
    )
    assert job_kwargs["client"].timeout_seconds == 3


@pytest.mark.parametrize(
    "words",
    [
        "final_dataset",
        "final_dataset --input-dir x --sources books",
        "crawl_to_dataset --input-dir x --max-pages 0",
        "live_site_crawl --input-dir x --timeout 0",
        "external_database_upsert --input-dir x",
    ],
)
def test_rejects_invalid_options_before_spark_starts(words):
    with pytest.raises(SystemExit, match="2"):
        cli.main(words.split())


def test_publishes_result_of_job_that_writes_no_files(spark, awkward, tmp_path):
    assert (
        cli.main(
            [
                "rating_distribution",
                "--input-dir",
                awkward.input_dir,
                "--output-dir",
                str(tmp_path),
            ],
            spark,
        )
        == 0
    )
    assert column(
        read_parquet_rows(tmp_path / "rating_distribution/v000001/result"), "rating"
    ) == [1, 2, 3, 4, 5]


def test_cli_options_override_run_options(spark, awkward, tmp_path):
    dir_args = ["--input-dir", awkward.input_dir, "--output-dir", str(tmp_path)]
    assert (
        cli.main(["partial_run_dataset", *dir_args, "--sources", "quotes"], spark) == 0
    )
    _, rows = read_csv_lines(tmp_path / "partial_run_dataset/v000001/dataset/run_id=4")
    assert {row[0] for row in rows} == {"quotes"}


def test_empty_dataset_returns_failure_exit_code(spark, tmp_path):
    assert (
        cli.main(["final_dataset", "--input-dir", write_tables(tmp_path)], spark) == 1
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [job for job in cli.JOBS if f"`{job}`" not in readme] == []
