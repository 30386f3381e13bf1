"""Tests for separating first occurrences from duplicates while sorting a dataset."""

import pytest

from shelfsift.operators import duplicates
from shelfsift.schemas import LISTED_RECORD_TYPES, to_ddl
from shelfsift.settings import MAX_GROUP_ROWS
from shelfsift.sources.tables import create_local_df
from shelfsift.workspace import materialize


@pytest.mark.parametrize(
    ("max_group_rows", "marks_are_sorted"), [("100000", False), ("0", True)]
)
def test_duplicate_markers_are_unioned_into_sort_only_when_too_large_to_broadcast(
    spark, monkeypatch, capsys, max_group_rows, marks_are_sorted
):
    session, materialized_dfs = spark.newSession(), []
    session.conf.set(MAX_GROUP_ROWS, max_group_rows)
    monkeypatch.setattr(
        duplicates,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    rows = [
        (
            1,
            str(index % key_count),
            1,
            1,
            index,
            index,
            source,
            *[None] * 11,
            source_no,
            (index % 2 << 33) + index,
        )
        for source_no, (source, key_count) in enumerate(
            {"books": 70, "quotes": 100}.items()
        )
        for index in range(130)
    ]
    valid_df = create_local_df(
        session,
        f"{to_ddl(LISTED_RECORD_TYPES)}, source_no int, row_no bigint",
        rows[::-1],
    )
    deduplicated_df, duplicates_df = duplicates.split_duplicates(valid_df)
    expected = [
        ("books" if index < 70 else "quotes", index, index + 1) for index in range(100)
    ]
    assert (
        deduplicated_df.select("source", "record_id", "ordinal").collect() == expected
    )
    assert duplicates_df.count() == 160
    materialized_dfs[-1].explain()
    assert ("Union" in capsys.readouterr().out) == marks_are_sorted
