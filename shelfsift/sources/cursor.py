"""Track a scheduled job's progress so that each invocation resumes after the last processed run."""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfsift.sources.versions import Version, VersionedFolder
from shelfsift.workspace import create_file, exists, read_file, write_table

_CURSOR_FILE = "_CURSOR"


@dataclass(frozen=True)
class Cursor:
    """The last processed run and the state directory as of that run. Both are None before the first run."""

    last_run: int | None = None
    state_dir: str | None = None

    def is_before(self, run_id: int) -> bool:
        """Return whether the run has yet to be processed."""
        return self.last_run is None or self.last_run < run_id

    def later_runs(self) -> Column:
        """Return a predicate for unprocessed runs that can be pushed down to the scan."""
        return lit(True) if self.last_run is None else col("run_id") > self.last_run

    def save(self, spark: SparkSession, directory: str) -> None:
        """Save the cursor in ``directory``. Omit ``state_dir`` if it is that directory, so it can be relocated."""
        payload = {
            name: value for name, value in asdict(self).items() if value != directory
        }
        create_file(spark, f"{directory}/{_CURSOR_FILE}", json.dumps(payload))

    @classmethod
    def saved_in(cls, spark: SparkSession, directory: str) -> "Cursor":
        """Load the cursor from ``directory``. State without a cursor file is treated as having processed no runs."""
        path = f"{directory}/{_CURSOR_FILE}"
        return cls(
            **{
                "state_dir": directory,
                **(json.loads(read_file(spark, path)) if exists(spark, path) else {}),
            }
        )


class Progress:
    """Store each invocation's final commit: the cursor to resume from and the summaries of all runs so far."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._calls = VersionedFolder(spark, path)

    def cursor(
        self, state_dir: str | None = None, redo_from: int | None = None
    ) -> Cursor:
        """Return the latest cursor, or the latest one before run ``redo_from`` if given.

        ``state_dir`` overrides the cursor's state. Runs already included in that state also count as processed.
        """
        saved_cursors = (
            Cursor.saved_in(self._spark, version.path)
            for version in reversed(self._calls.versions)
        )
        job_cursor = next(
            (
                cursor
                for cursor in saved_cursors
                if redo_from is None or cursor.is_before(redo_from)
            ),
            Cursor(),
        )
        if state_dir is None:
            return job_cursor
        state_cursor = Cursor.saved_in(self._spark, state_dir)
        return Cursor(
            max({job_cursor.last_run, state_cursor.last_run} - {None}, default=None),
            state_cursor.state_dir,
        )

    def rewind(self, run_id: int) -> Cursor:
        """Rewind to reprocess a run, the other runs from its invocation and all later runs. Return the new cursor.

        The rewind is a separate commit, so the runs stay pending if reprocessing is interrupted, and a later rewind
        cannot land on state that reprocessing has superseded.
        """
        cursor = self.cursor(redo_from=run_id)
        if cursor != self.cursor():
            self.record(cursor, self.summaries())
        return cursor

    def summaries(self) -> DataFrame | None:
        """Return the latest summary of every processed run, or None before the first invocation."""
        return (
            self._summaries_of(self._calls.versions[-1])
            if self._calls.versions
            else None
        )

    def record(self, cursor: Cursor, summaries_df: DataFrame) -> DataFrame:
        """Commit an invocation's cursor and run summaries, and return the summaries of all runs."""
        if (previous_df := self.summaries()) is not None:
            summaries_df = summaries_df.unionByName(
                previous_df.join(summaries_df, "run_id", "left_anti")
            )
        with self._calls.new_version() as version:
            written_df = write_table(
                summaries_df.coalesce(1), f"{version.path}/summaries"
            )
            cursor.save(self._spark, version.path)
        return written_df

    def _summaries_of(self, version: Version) -> DataFrame:
        return self._spark.read.parquet(f"{version.path}/summaries")
