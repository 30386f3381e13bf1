"""Atomic output: each write goes to a new numbered folder and becomes visible once its commit marker exists.

Nothing is overwritten, renamed or deleted, so this also works on object stores. An interrupted job
leaves only an uncommitted folder, which readers ignore. Only one job may write to a folder at a time.
"""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfsift.schemas import VERSION_COLUMN
from shelfsift.sources.tables import create_empty_df
from shelfsift.workspace import (
    create_file,
    exists,
    get_job_folder,
    glob_paths,
    read_file,
)

log = logging.getLogger(__name__)

COMMIT_MARKER = "_COMMITTED"
MERGED = "merged"

_METADATA_FILE = "_NOTE"
_VERSION_FOLDER_GLOB = "v[0-9][0-9]*"


@dataclass(frozen=True, order=True)
class Version:
    """A single write, stored in a folder such as ``v000003`` or, with a label, ``v000003-run-7``."""

    number: int
    label: str
    path: str

    @classmethod
    def at(cls, path: str) -> "Version":
        number, _, label = path.rsplit("/", 1)[1].removeprefix("v").partition("-")
        return cls(int(number), label, path)


class VersionedFolder:
    """A folder of versions; ``versions`` lists the committed ones, oldest first."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        commit_markers = glob_paths(
            spark, f"{path}/{_VERSION_FOLDER_GLOB}/{COMMIT_MARKER}"
        )
        self.versions = sorted(
            Version.at(marker.removesuffix(f"/{COMMIT_MARKER}"))
            for marker in commit_markers
        )
        version_folders = glob_paths(spark, f"{path}/{_VERSION_FOLDER_GLOB}")
        self._last_number = max(
            (Version.at(folder).number for folder in version_folders), default=0
        )

    def labelled(self, label: str) -> list[Version]:
        """Return the committed versions with the given label."""
        return [version for version in self.versions if version.label == label]

    @contextmanager
    def new_version(self, label: str = "") -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block exits without an error."""
        self._last_number += 1
        version = Version.at(
            f"{self.path}/v{self._last_number:06d}{'-' if label else ''}{label}"
        )
        yield version
        create_file(self.spark, f"{version.path}/{COMMIT_MARKER}")
        self.versions.append(version)
        log.info("Published %s", version.path)


@contextmanager
def publish(spark: SparkSession, output_dir: str | None, job: str) -> Iterator[str]:
    """Yield a folder whose contents atomically replace the job's previous output."""
    with VersionedFolder(
        spark, get_job_folder(spark, output_dir, job)
    ).new_version() as version:
        yield version.path


def get_latest_output_path(
    spark: SparkSession, output_dir: str, job: str
) -> str | None:
    """Return the path of the job's latest committed output, or None if it has never completed."""
    versions = VersionedFolder(spark, get_job_folder(spark, output_dir, job)).versions
    return versions[-1].path if versions else None


def get_latest_run_paths(
    spark: SparkSession, output_dir: str, job: str, subfolder: str
) -> dict[int, str]:
    """Return each run's latest committed ``subfolder/run_id=N`` partition, for jobs that publish only new runs."""
    versions = VersionedFolder(spark, get_job_folder(spark, output_dir, job)).versions
    folders = (
        folder
        for version in versions
        for folder in glob_paths(spark, f"{version.path}/{subfolder}/run_id=*")
    )
    return {int(folder.rpartition("=")[2]): folder for folder in folders}


class ChangeTable(VersionedFolder):
    """A Parquet table stored as a change log, so the cost of a commit depends only on its own rows.

    ``merge`` reduces rows from multiple versions, identified by ``VERSION_COLUMN``, to the table's
    current rows; without it the table is append-only. After ``merge_every`` commits the table is
    compacted into a snapshot, which later reads start from.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        merge_every: int = 16,
    ) -> None:
        super().__init__(spark, path)
        self._schema = f"{schema}, {VERSION_COLUMN} int"
        self._merge = merge
        self._merge_every = merge_every

    def commit(
        self, changes_df: DataFrame, label: str, metadata: str = ""
    ) -> DataFrame:
        """Atomically commit the changes and return them as written. They must not need merging with each other.

        Idempotent per label: a replayed run or batch writes nothing and returns the originally committed rows.
        Any ``metadata`` is stored in the same commit.
        """
        if not self.labelled(label):
            if self._merge and len(self._since_merge()) > self._merge_every:
                self.write_merged(self.read())
            self._write(changes_df, label, metadata)
        return self.rows_of(self.labelled(label)).drop(VERSION_COLUMN)

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the current table. ``key_filter`` runs before the merge and must keep all or none of a key's rows."""
        df = key_filter(self.changes())
        return (
            self._merge(df) if self._merge and len(self._since_merge()) > 1 else df
        ).drop(VERSION_COLUMN)

    def write_merged(self, df: DataFrame, metadata: str = "") -> None:
        """Commit a full snapshot of the table, such as the result of ``read``, for later reads to start from."""
        self._write(df, MERGED, metadata)

    def changes(self) -> DataFrame:
        """Return the rows that ``read`` would merge."""
        return self.rows_of(self._since_merge())

    def history(self) -> DataFrame:
        """Return every change as originally committed, regardless of later compactions."""
        return self.rows_of(
            [version for version in self.versions if version.label != MERGED]
        )

    def note_of(self, version: Version) -> str:
        """Return a version's commit metadata, or an empty string if it has none."""
        path = f"{version.path}/{_METADATA_FILE}"
        return read_file(self.spark, path) if exists(self.spark, path) else ""

    def rows_of(self, versions: list[Version]) -> DataFrame:
        """Read the unmerged rows of the given versions."""
        if not versions:
            return create_empty_df(self.spark, self._schema)
        return self.spark.read.schema(self._schema).parquet(
            *(version.path for version in versions)
        )

    def _since_merge(self) -> list[Version]:
        snapshot_number = max(
            (version.number for version in self.versions if version.label == MERGED),
            default=0,
        )
        return [
            version for version in self.versions if version.number >= snapshot_number
        ]

    def _write(self, df: DataFrame, label: str, metadata: str = "") -> None:
        with self.new_version(label) as version:
            self._save(df.withColumn(VERSION_COLUMN, lit(version.number)), version)
            if metadata:
                create_file(self.spark, f"{version.path}/{_METADATA_FILE}", metadata)

    def _save(self, df: DataFrame, version: Version) -> None:
        df.write.parquet(version.path)
