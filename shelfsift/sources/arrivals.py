"""Detect late-arriving rows for runs that a scheduled job has already processed.

Each run is tracked per table by its row count and a checksum (the sum of its row ID hashes). These stats are additive
and stored per file, so a snapshot opens only new files, reads two of their columns, and is unaffected by compaction.
A custom source may not be file-based, so it is scanned in full, pruned to what its ordering and identity columns need.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from shelfsift.errors import headline
from shelfsift.operators.kinds import union_all
from shelfsift.schemas import CRAWL_ORDER
from shelfsift.sources.cursor import Cursor, Progress
from shelfsift.sources.registry import RecordSource
from shelfsift.sources.tables import (
    FILE_IDENTITY_COLUMNS,
    create_empty_df,
    list_files,
    create_local_df,
    read_table,
    read_unseen_files,
)
from shelfsift.sources.versions import VersionedFolder
from shelfsift.workspace import run_concurrently, stage, write_table

log = logging.getLogger(__name__)

# Row ID column of each table. Rows with the same ID are duplicates.
_ROW_ID_COLUMNS = {
    "raw_books": "record_id",
    "raw_quotes": "record_id",
    "fetch_log": "attempt_id",
    "page_captures": "capture_id",
}

_TABLE_STATS_SCHEMA = (
    "run_id bigint, table_name string, row_count bigint, digest decimal(38,0)"
)
_FILE_STATS_SCHEMA = f"file string, stamp bigint, {_TABLE_STATS_SCHEMA}"
_ARRIVAL_STATUS_SCHEMA = "run_id bigint, table_name string, status string, rows_handled bigint, rows_now bigint, is_due boolean"

_RunTableKey = tuple[int, str]


@dataclass(frozen=True)
class _Extent:
    rows: int = 0
    digest: int = 0

    def since(self, previous: "_Extent") -> str:
        return (
            "unchanged"
            if self == previous
            else "grown" if self.rows > previous.rows else "lost_rows"
        )


class ArrivalTracker:
    """Track per-run stats of the input ``tables`` and ``sources`` for the job that owns ``progress``.

    A source is tracked as the table ``source:NAME``. Its stats are carried forward when a check omits it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tables: Sequence[str],
        progress: Progress,
        sources: Sequence[RecordSource] = (),
    ) -> None:
        self._spark, self._progress = spark, progress
        self._sources = {f"source:{source.name}": source for source in sources}
        self._tables = [*tables, *self._sources]
        self._stocks = VersionedFolder(spark, path)

    def reopen(self, input_dir: str) -> DataFrame:
        """Snapshot the input stats and rewind the job's cursor to before the first processed run with late rows.

        Returns one row per run and table. ``status`` is 'waiting' for an unprocessed run, otherwise 'unchanged',
        'grown' or 'lost_rows'. The cursor never rewinds past a run that has lost rows, because its outputs could not
        be rebuilt, so an earlier run may have grown without being due for reprocessing. An unreadable table keeps its
        previous stats, and the first snapshot treats all processed runs as unchanged.

        The snapshot is committed after the cursor and before the runs are processed. An interruption at any point, or
        a row arriving in the meantime, can therefore cause reprocessing but never a missed row.
        """
        run_ids = sorted(
            run_id
            for (run_id,) in read_table(self._spark, input_dir, "crawl_runs")[
                ["run_id"]
            ].collect()
        )
        keys = [(run_id, name) for run_id in run_ids for name in self._tables]
        initial_cursor = self._progress.cursor()
        with self._stocks.new_version() as version:
            stats_dfs = run_concurrently(
                self._spark,
                *(partial(self._stock, input_dir, name) for name in self._tables),
            )
            file_stats_df = union_all(
                [*stats_dfs, self._unwatched("files", _FILE_STATS_SCHEMA)]
            )
            current_stats = _aggregate_table_stats(
                write_table(file_stats_df, f"{version.path}/files"), keys
            )
            previous_stats = (
                _aggregate_table_stats(self._saved("runs", _TABLE_STATS_SCHEMA), keys)
                if self._stocks.versions
                else current_stats
            )
            processed_stats = {
                key: previous_stats[key]
                for key in keys
                if not initial_cursor.is_before(key[0])
            }
            statuses = {
                key: current_stats[key].since(stats)
                for key, stats in processed_stats.items()
            }
            cursor = self._rewound(statuses)
            stats_to_save = {
                key: (
                    current_stats[key]
                    if cursor.is_before(key[0])
                    else processed_stats[key]
                )
                for key in keys
            }
            stats_rows = [
                (*key, stats.rows, stats.digest) for key, stats in stats_to_save.items()
            ]
            run_stats_df = create_local_df(
                self._spark, _TABLE_STATS_SCHEMA, stats_rows
            ).union(self._unwatched("runs", _TABLE_STATS_SCHEMA))
            write_table(run_stats_df.coalesce(1), f"{version.path}/runs")

        def build_status_row(key: _RunTableKey) -> tuple:
            status_and_count = (
                (statuses[key], processed_stats[key].rows)
                if key in processed_stats
                else ("waiting", None)
            )
            return (
                *key,
                *status_and_count,
                current_stats[key].rows,
                cursor.is_before(key[0]),
            )

        return create_local_df(
            self._spark, _ARRIVAL_STATUS_SCHEMA, list(map(build_status_row, keys))
        )

    def _rewound(self, statuses: dict[_RunTableKey, str]) -> Cursor:
        runs_with_lost_rows = [
            run_id for (run_id, _), status in statuses.items() if status == "lost_rows"
        ]
        for run_id in sorted(
            {run_id for (run_id, _), status in statuses.items() if status == "grown"}
        ):
            if not any(
                map(
                    self._progress.cursor(redo_from=run_id).is_before,
                    runs_with_lost_rows,
                )
            ):
                return self._progress.rewind(run_id)
            log.warning(
                "Run %s has late rows, but stays finished because run %s has lost rows",
                run_id,
                max(runs_with_lost_rows),
            )
        return self._progress.cursor()

    def _stock(self, input_dir: str, name: str) -> DataFrame:
        """Return a table's current stats per file and run, falling back to its previous stats if it is unreadable."""
        previous_stats_df = self._saved("files", _FILE_STATS_SCHEMA).filter(
            col("table_name") == name
        )
        try:
            if name in self._sources:
                return stage(self._source_extents(input_dir, name))
            new_stats_df = _compute_file_stats(
                read_unseen_files(self._spark, input_dir, name, previous_stats_df),
                name,
                _ROW_ID_COLUMNS[name],
            )
            return stage(
                previous_stats_df.join(
                    list_files(self._spark, input_dir, name),
                    FILE_IDENTITY_COLUMNS,
                    "left_semi",
                ).unionByName(new_stats_df)
            )
        except Exception as error:
            log.warning("No stock was taken of %s: %s", name, headline(error))
            return previous_stats_df

    def _source_extents(self, input_dir: str, name: str) -> DataFrame:
        source = self._sources[name]
        source_df = source.check(source.read(self._spark, input_dir))
        placeholder_file_columns = lit(name).alias("file"), lit(0).cast("bigint").alias(
            "stamp"
        )
        row_id = xxhash64(*CRAWL_ORDER, *source.identity).alias("row_id")
        return _compute_file_stats(
            source_df.select(*placeholder_file_columns, "run_id", row_id),
            name,
            "row_id",
        )

    def _unwatched(self, subdir: str, schema: str) -> DataFrame:
        return self._saved(subdir, schema).filter(~col("table_name").isin(self._tables))

    def _saved(self, subdir: str, schema: str) -> DataFrame:
        if not self._stocks.versions:
            return create_empty_df(self._spark, schema)
        return self._spark.read.schema(schema).parquet(
            f"{self._stocks.versions[-1].path}/{subdir}"
        )


def _compute_file_stats(df: DataFrame, name: str, row_id_column: str) -> DataFrame:
    digest = F.sum(xxhash64(row_id_column).cast("decimal(28,0)")).alias("digest")
    return df.groupBy(
        *FILE_IDENTITY_COLUMNS, "run_id", lit(name).alias("table_name")
    ).agg(count("*").alias("row_count"), digest)


def _aggregate_table_stats(
    stats_df: DataFrame, keys: Sequence[_RunTableKey]
) -> dict[_RunTableKey, _Extent]:
    """Sum the row counts and checksums for each of the given (run, table) keys."""
    filtered_df = stats_df.filter(col("run_id").isin(*{run_id for run_id, _ in keys}))
    totals = (
        filtered_df.groupBy("run_id", "table_name")
        .agg(F.sum("row_count"), F.sum("digest"))
        .collect()
    )
    stats_by_key = {
        (run_id, name): _Extent(row_count, int(digest or 0))
        for run_id, name, row_count, digest in totals
    }
    return {key: stats_by_key.get(key, _Extent()) for key in keys}
