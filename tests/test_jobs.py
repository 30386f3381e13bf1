"""Compare each job with its brute-force reference on the edge-case and sample tables, and with its SQL equivalent."""

from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pytest

from shelfsift.statements import load_statements
from tests.conftest import SELF_CONTAINED_JOBS
from tests.model.compare import assert_job_is_right, assert_same_rows


@pytest.fixture(scope="module", params=["awkward", "sample"])
def runs(request):
    runner = request.getfixturevalue(request.param)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    runner.start(
        params["job"]
        for params in selected_params
        if params.get("runs") == request.param
    )
    return runner


@pytest.mark.parametrize("job", SELF_CONTAINED_JOBS)
def test_job_matches_brute_force_reference(runs, job):
    rows = runs.rows(job)
    assert rows
    assert_job_is_right(job, runs.world, rows)


@pytest.mark.parametrize("job", load_statements())
def test_job_matches_sql_equivalent(sample, job):
    connection = duckdb.connect()
    for table_path in Path(sample.input_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    result = connection.sql(load_statements()[job])

    def localize_to_utc(value):
        return (
            value.replace(tzinfo=timezone.utc) if isinstance(value, datetime) else value
        )

    expected = [
        dict(zip(result.columns, map(localize_to_utc, row), strict=True))
        for row in result.fetchall()
    ]
    assert_same_rows(sample.rows(job), expected)
