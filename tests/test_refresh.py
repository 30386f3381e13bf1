"""End-to-end tests of four weekly runs over one small site, from page captures to the state and the record table."""

import pytest

from shelfsift.plans.whole_runs import complete_run
from shelfsift.settings import RunOptions
from shelfsift.sources.record_store import RecordStore
from tests.awkward import (
    START,
    pager_markup,
    quote_markup,
    run,
    make_site,
    write_tables,
)
from tests.reading import read_csv_lines

# The quotes on each run's two pages. In the second run, the second page fails.
PAGES = {1: ("AB", "C"), 2: ("AD", None), 3: ("AD", "C"), 4: ("AD", "B")}


def captures():
    for run_id, pages in PAGES.items():
        for index, (path, next_path) in enumerate(
            (("/", "/page/2/"), ("/page/2/", None))
        ):
            html = pages[index] and "".join(
                quote_markup(text, "Bo") for text in pages[index]
            ) + pager_markup(next_path)
            metadata = {
                "run_id": run_id,
                "site_id": 1,
                "host": "s1.test",
                "url": f"https://s1.test{path}",
            }
            yield metadata | {
                "capture_id": 2 * run_id + index,
                "fetched_at": START,
                "status": 200,
                "html": html,
            }


@pytest.fixture
def folder(tmp_path):
    tables = {
        "crawl_runs": list(map(run, PAGES)),
        "sites": [make_site(1, "quotes")],
        "page_captures": list(captures()),
    }
    return write_tables(tmp_path, **tables)


@pytest.mark.parametrize("into_database", [False, True])
def test_records_from_failed_page_are_not_new_in_later_runs(
    spark, database_url, into_database, folder, tmp_path
):
    summaries_df = complete_run(
        spark, folder, folder, database_url=database_url if into_database else None
    ).orderBy("run_id")
    metrics = summaries_df.select(
        "had_failures", "new_records", "no_longer_present", "inserted", "updated"
    ).collect()
    assert metrics == [
        (False, 3, 0, 3, 0),
        (True, 1, 2, 1, 1),
        (False, 1, 1, 0, 3),
        (False, 1, 1, 0, 3),
    ]
    new_records_dir = tmp_path / "complete_run/datasets/v000001/new_records"
    exported = [
        read_csv_lines(new_records_dir / f"run_id={run_id}")[1] for run_id in PAGES
    ]
    assert ["".join(line[1] for line in lines) for lines in exported] == [
        "ABC",
        "D",
        "D",
        "B",
    ]


def test_trial_run_does_not_modify_state_or_record_table(spark, folder, tmp_path):
    summaries_df = complete_run(
        spark,
        folder,
        folder,
        RunOptions(max_pages=1),
        resume=False,
        save_checkpoints=False,
    )
    metrics = summaries_df.select(
        "final_count", "new_records", "status", "stored_rows"
    ).collect()
    assert set(metrics) == {(2, 0, "disabled", 0)}
    assert {path.name for path in (tmp_path / "complete_run").iterdir()} == {
        "datasets",
        "reports",
    }


def test_interrupted_load_keeps_datasets_and_does_not_update_state(
    spark, folder, tmp_path, monkeypatch
):
    def interrupt_load(*args, **kwargs):
        raise InterruptedError

    monkeypatch.setattr(RecordStore, "load", interrupt_load)
    with pytest.raises(InterruptedError):
        complete_run(
            spark,
            folder,
            folder,
            obey_robots=False,
            resume=False,
            save_checkpoints=False,
        )
    assert (tmp_path / "complete_run/datasets/v000001/_COMMITTED").exists()
    assert not (tmp_path / "complete_run/states").exists()
