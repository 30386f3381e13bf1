"""Tests for writing per-site state files, including sites too large for a single task."""

import json

from pyspark.sql import DataFrameWriter

from shelfsift.sources.state import write_state
from shelfsift.sources.tables import create_local_df


def test_write_state_shuffles_once_without_materializing_for_small_sites(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(DataFrameWriter, "json", lambda writer, _: writer._df.explain())
    write_state(
        spark.range(9).selectExpr(
            "id % 3 AS site_id", "sha2(string(id), 256) AS fingerprint"
        ),
        str(tmp_path),
    )
    physical_plan = capsys.readouterr().out
    assert physical_plan.count("Exchange") == 1
    assert "ExistingRDD" not in physical_plan


def test_writes_sorted_distinct_fingerprints_for_large_small_empty_and_null_sites(
    splitting_spark, tmp_path
):
    large_site_keys = [f"{number:064x}" for number in range(25)]
    small_site_keys = ["0" * 64, "Z", "f" * 64, "é"]
    rows = [
        *((1, key) for key in large_site_keys),
        *((2, key) for key in small_site_keys),
        (1, None),
        (3, None),
        (None, "a"),
    ]
    state_df = create_local_df(
        splitting_spark, "site_id bigint, fingerprint string", rows[::-1] * 2
    )
    write_state(state_df, f"{tmp_path}/state", part_size=20)
    lines = [
        json.loads(line)
        for path in tmp_path.glob("state/*.json")
        for line in path.read_text().splitlines()
    ]
    assert len(lines) == 5
    assert {
        (line.get("site_id"), line["part"], line["parts"]): line["fingerprints"]
        for line in lines
    } == {
        (1, 0, 2): large_site_keys[:20],
        (1, 1, 2): large_site_keys[20:],
        (2, 0, 1): small_site_keys,
        (3, 0, 1): [],
        (None, 0, 1): ["a"],
    }
