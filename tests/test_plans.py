"""Tests for the physical plan properties that the jobs need to scale to large tables."""

import re

import pytest

from shelfsift.cli import JOBS
from shelfsift.operators import walks
from shelfsift.operators.accounting import reconcile_runs
from shelfsift.operators.duplicates import sort_and_flag_duplicates
from shelfsift.operators.kinds import BOOK_SOURCE
from shelfsift.operators.validation import is_valid
from shelfsift.plans.harvest import ingest_sources
from shelfsift.plans.inputs import (
    read_failed_pages,
    read_raw_records,
    apply_run_options,
)
from shelfsift.sources.record_store import RecordStore
from shelfsift.sources.registry import DELIVERED_SOURCES
from shelfsift.sources.tables import read_table

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
HUGE_METHOD_LIMIT = 8000


@pytest.fixture
def plan(sample, capsys):
    def explain_job(job, mode="formatted"):
        result_df = JOBS[job](sample.spark, sample.input_dir)
        capsys.readouterr()
        result_df.explain(mode)
        return capsys.readouterr().out

    return explain_job


@pytest.mark.parametrize(("job", "arrow_steps"), {"compare_runs": 0}.items())
def test_plan_has_only_expected_python_udfs_and_equi_joins(plan, job, arrow_steps):
    nodes = re.findall(
        r"(?m)^\(\d+\) (\w*(?:Python|Arrow|Cartesian|NestedLoop)\w*)", plan(job)
    )
    assert nodes == ["ArrowEvalPython"] * arrow_steps


def capture_explain_output(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def parse_shuffles(physical_plan):
    """Return the partitioning and input columns of each shuffle in a formatted plan."""
    exchanges = re.findall(
        r"(?m)^\(\d+\) Exchange\nInput \[\d+\]: (.*)\nArguments: (.*)", physical_plan
    )
    return [
        (partitioning, set(re.findall(r"(\w+)#", columns)))
        for columns, partitioning in exchanges
    ]


@pytest.fixture(scope="module")
def checked(sample):
    return ingest_sources(sample.spark, sample.input_dir, DELIVERED_SOURCES).checked


def test_reconciliation_reads_only_four_staged_columns(checked, capsys):
    read_schemas = "".join(
        re.findall(
            "ReadSchema: (.*)", capture_explain_output(reconcile_runs(checked), capsys)
        )
    )
    assert set(re.findall(r"(\w+):", read_schemas)) == {
        "run_id",
        "source",
        "reasons",
        "fingerprint",
    }


def test_deduplication_shuffles_full_records_only_once(checked, capsys):
    shuffles = parse_shuffles(
        capture_explain_output(
            sort_and_flag_duplicates(checked.filter(is_valid())), capsys
        )
    )
    has_full_records = {
        partitioning.partition("(")[0]: "name_or_title" in columns
        for partitioning, columns in shuffles
    }
    assert len(shuffles) == 2
    assert has_full_records == {"hashpartitioning": False, "rangepartitioning": True}


def test_record_table_is_not_shuffled_on_load_or_read(sample, checked, capsys):
    sample.rows("upsert_record_store")
    store = RecordStore(
        sample.spark, f"{sample.output_dir}/upsert_record_store/records"
    )
    assert not parse_shuffles(capture_explain_output(store.read(), capsys))
    physical_plan = capture_explain_output(store.first_holders(checked), capsys)
    assert "Bucketed: true" in physical_plan
    assert [
        columns
        for _, columns in parse_shuffles(physical_plan)
        if "fingerprint" in columns
    ] == [{"fingerprint", "holder"}]


def test_run_id_filter_is_pushed_down_to_scans(sample, capsys):
    spark, input_dir = sample.spark, sample.input_dir
    raw_df = read_raw_records(spark, input_dir, BOOK_SOURCE)
    runs_df = read_table(spark, input_dir, "crawl_runs")
    for df in (
        apply_run_options(raw_df, BOOK_SOURCE, runs_df, [5, 6]),
        read_failed_pages(spark, input_dir, [5, 6]),
    ):
        scans = re.findall(
            r"(?:raw_books|fetch_log)\.parquet\]\n(.*)",
            capture_explain_output(df, capsys),
        )
        assert scans and all("In(run_id, [5,6])" in filters for filters in scans)


def test_pagination_reads_only_link_columns_of_parsed_pages(sample, capsys):
    tables = [
        read_table(sample.spark, sample.input_dir, name)
        for name in ("page_captures", "sites", "crawl_runs")
    ]
    pages_df = walks.parse_linked_pages(tables[0], books=BOOK_SOURCE.extract())
    steps_df = walks.walk(
        pages_df, walks.listing_starts(walks.get_captured_crawls(*tables))
    )
    read_schemas = "".join(
        re.findall("ReadSchema: (.*)", capture_explain_output(steps_df, capsys))
    )
    assert set(re.findall(r"(\w+):", read_schemas)) == {
        "run_id",
        "site_id",
        "url",
        "next_url",
    }


def test_unused_columns_are_pruned(plan):
    read_schemas = "".join(re.findall("ReadSchema: .*", plan("rejection_reasons")))
    assert "price_raw" in read_schemas
    assert not re.search("description_raw|availability_raw|tags_raw", read_schemas)


def test_filters_and_joins_do_not_duplicate_cleaning_expressions(plan):
    physical_plan = plan("price_changes")
    assert physical_plan.count("format_number(") == 1
    assert physical_plan.count("sha2(") == 1


def test_generated_cleaning_code_stays_below_jit_limit(plan):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan("clean_books", "codegen")
    )
    assert 0 < max(map(int, method_sizes)) < HUGE_METHOD_LIMIT
