"""Jobs that depend on an external system: the live sites or a relational database."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    max_by,
    shiftleft,
    struct,
    timestamp_seconds,
)

from shelfsift.operators.duplicates import DEDUP_KEY
from shelfsift.operators.frontier import (
    FRONTIER_SCHEMA,
    REQUEST_KEY,
    initial_frontier,
    next_frontier,
    robots_frontier,
)
from shelfsift.operators.ordering import number_within_runs
from shelfsift.operators.robots import apply_rules, get_applicable_rules
from shelfsift.operators.walks import ROBOTS
from shelfsift.plans.inputs import read_final_records
from shelfsift.schemas import CANONICAL_COLUMNS, SOURCE_NAMES, TABLES, to_ddl
from shelfsift.settings import BOTH_SOURCES, RunOptions
from shelfsift.sources.database import load_into_database
from shelfsift.sources.tables import create_empty_df, read_table
from shelfsift.sources.versions import ChangeTable, publish
from shelfsift.sources.web import ATTEMPT_TYPES, WebClient, fetch_with_rate_limit
from shelfsift.workspace import get_job_folder, materialize, write_table

# Number of low bits of an attempt ID that hold its ordinal within the run. The high bits hold the run ID.
_ID_BITS = 40


def _get_latest_robots_files(attempts: DataFrame) -> DataFrame:
    latest_response = max_by(
        struct("status", col("html").alias("body")), "attempt_no"
    ).alias("last")
    return (
        attempts.filter(col("purpose") == ROBOTS)
        .groupBy("site_id")
        .agg(latest_response)
        .select("site_id", "last.*")
    )


def _build_input_tables(
    attempts: DataFrame, sites: DataFrame, runs: DataFrame, ended: float
) -> dict[str, DataFrame]:
    row_id = shiftleft("run_id", _ID_BITS) + col("ordinal")
    attempts = number_within_runs(
        attempts, ["requested_at", "site_id", "url", "purpose", "attempt_no"]
    ).withColumns(
        {"attempt_id": row_id, "capture_id": row_id, "fetched_at": col("requested_at")}
    )
    return {
        "fetch_log": attempts,
        "page_captures": attempts.filter(col("purpose") != ROBOTS),
        "robots_files": _get_latest_robots_files(attempts),
        "sites": sites,
        "crawl_runs": runs.withColumn("ended_at", timestamp_seconds(lit(ended))),
    }


def live_site_crawl(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: RunOptions = RunOptions(),
    client: WebClient = WebClient(),
) -> DataFrame:
    """Crawl the live sites for the latest run, respecting rate limits and robots.txt rules.

    All sites are crawled together, one page per wave. Each wave is committed, so a call with the same
    ``output_dir`` resumes after the last one. The published folder contains ``page_captures``, ``fetch_log``,
    ``robots_files``, ``sites`` and ``crawl_runs``, and serves as the ``input_dir`` of the other jobs. Returns the
    fetch log.
    """
    runs = (
        options.apply(read_table(spark, input_dir, "crawl_runs"))
        .orderBy(desc("run_id"))
        .limit(1)
    )
    sites = read_table(spark, input_dir, "sites")
    run = runs.first()
    if run is None:
        raise ValueError("crawl_runs has no run to crawl")
    requested_sources = (
        SOURCE_NAMES if run["sources"] == BOTH_SOURCES else [run["sources"]]
    )
    crawls = sites.filter(col("source").isin(*requested_sources)).withColumn(
        "run_id", lit(run["run_id"]).cast("bigint")
    )
    folder = get_job_folder(spark, output_dir, "live_site_crawl")
    run_dir = f"{folder}/run-{run['run_id']}"
    frontier_table = ChangeTable(spark, f"{run_dir}/due", FRONTIER_SCHEMA)
    attempts_table = ChangeTable(
        spark,
        f"{run_dir}/attempts",
        f"{FRONTIER_SCHEMA}, host string, {to_ddl(ATTEMPT_TYPES)}",
    )

    def fetch_and_commit(requests: DataFrame, label: str) -> DataFrame:
        return attempts_table.commit(
            fetch_with_rate_limit(requests, client, run["delay_ms"], run["retries"]),
            label,
        )

    rules = materialize(
        get_applicable_rules(
            _get_latest_robots_files(fetch_and_commit(robots_frontier(crawls), ROBOTS))
        )
    )
    frontier = initial_frontier(crawls)
    for wave in count(1):
        if run["max_pages"] is not None:
            frontier = frontier.filter(
                col("page_num").isNull() | (col("page_num") <= run["max_pages"])
            )
        frontier = frontier_table.commit(
            frontier.join(frontier_table.read(), REQUEST_KEY, "left_anti"),
            f"wave-{wave}",
        )
        if frontier.isEmpty():
            break
        attempts = fetch_and_commit(
            apply_rules(frontier, rules).filter("allowed").select(frontier.columns),
            f"wave-{wave}",
        )
        frontier = next_frontier(frontier, attempts, run["with_details"])

    tables = _build_input_tables(attempts_table.read(), sites, runs, ended=client.now())
    with publish(spark, folder, "tables") as tables_dir:
        for name, df in tables.items():
            write_table(
                df.select(create_empty_df(spark, TABLES[name]).columns),
                f"{tables_dir}/{name}.parquet",
            )
    return read_table(spark, tables_dir, "fetch_log")


def external_database_upsert(
    spark: SparkSession, input_dir: str, database_url: str
) -> DataFrame:
    """Upsert each run's dataset into the ``records`` table of a JDBC database, one transaction per run.

    Creates the table and its index if they do not exist. Returns the result of each load.
    """
    final_records = materialize(
        read_final_records(spark, input_dir).select(*DEDUP_KEY, *CANONICAL_COLUMNS)
    )
    return load_into_database(
        final_records, read_table(spark, input_dir, "crawl_runs"), database_url
    ).drop("is_settled")
