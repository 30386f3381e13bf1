"""Shared test fixtures: a local Spark session and job results cached per input dataset."""

import inspect
import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from shelfsift.cli import JOBS
from shelfsift.plans import outside
from shelfsift.session import build_session
from shelfsift.settings import MAX_GROUP_ROWS
from shelfsift.sources.versions import get_latest_output_path
from tests.awkward import EdgeCaseTableBuilder, write_tables
from tests.model.world import World

# Jobs that depend only on the input tables.
SELF_CONTAINED_JOBS = [
    name
    for name, job in JOBS.items()
    if job.__module__ != outside.__name__
    and "audited_dir" not in inspect.signature(job).parameters
]

# These jobs write to the output folder of ``delivered_run``, which may be running concurrently.
SHARED_FOLDER_JOBS = ("delivered_backlog", "reopen_late_runs", "partner_run")

# Query planning dominates runtime on tables this small, so run several jobs concurrently.
MAX_CONCURRENT_JOBS = 6


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.ui.explainMode": "simple",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def splitting_spark(spark):
    """Create a session with a hot-key threshold of 12 rows, so that small tables exercise skew handling.

    Its time zone switches to daylight saving time within the time range of the edge-case tables.
    """
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS, "12")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "Europe/London")
    return session


@pytest.fixture(scope="session")
def pool():
    executor = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield executor
    executor.shutdown(cancel_futures=True)


class CachedJobRunner:
    """Runs each job at most once on an input folder and caches its result rows and output files."""

    def __init__(self, spark, pool, input_dir, output_dir):
        self.spark = spark
        self.input_dir = input_dir
        self.output_dir = str(output_dir)
        self.world = World(input_dir)
        self._pool, self._started = pool, {}

    def start(self, jobs):
        for job in jobs:
            if job not in self._started:
                self._started[job] = self._pool.submit(self._run, job)

    def rows(self, job):
        self.start([job])
        return self._started[job].result()

    def files(self, job, subfolder=""):
        """Return the latest published output path for the job or one of its subfolders."""
        self.rows(job)
        return Path(
            get_latest_output_path(
                self.spark, self.output_dir, f"{job}/{subfolder}"
            ).removeprefix("file:")
        )

    def _run(self, job):
        writes_output = "output_dir" in inspect.signature(JOBS[job]).parameters
        output_dir = (
            f"{self.output_dir}/{job}" if job in SHARED_FOLDER_JOBS else self.output_dir
        )
        result = JOBS[job](
            self.spark,
            self.input_dir,
            **({"output_dir": output_dir} if writes_output else {}),
        )
        return result.toArrow().to_pylist()


@pytest.fixture(scope="session")
def awkward_tables():
    return EdgeCaseTableBuilder(seed=1).tables()


@pytest.fixture(scope="session")
def awkward(splitting_spark, pool, awkward_tables, tmp_path_factory):
    input_dir = write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables)
    return CachedJobRunner(
        splitting_spark, pool, input_dir, tmp_path_factory.mktemp("output")
    )


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def sample(spark, pool, sample_dir, tmp_path_factory):
    return CachedJobRunner(spark, pool, sample_dir, tmp_path_factory.mktemp("output"))


@pytest.fixture
def database_url(spark, tmp_path):
    """Return the JDBC URL of a new in-memory Derby database in the Spark JVM."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
