"""A bucketed change table that can be joined or grouped on its key without being shuffled.

Spark reads bucketing metadata only from its catalog, so the table is registered as an external table with one partition
per version. The catalog entry can be derived entirely from the directory, and any session recreates it if missing.
"""

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfsift.functions.text import pack_fingerprint, unpack_fingerprint
from shelfsift.settings import max_group_rows, get_shuffle_partitions
from shelfsift.sources.versions import ChangeTable, Version
from shelfsift.workspace import ZSTD_WRITE_OPTIONS, create_file, qualify_path, read_file

_BUCKETS_FILE = "_BUCKETS"

# By default, new buckets target 100,000 rows until there is one per core, then grow to at most two million rows.
_BUCKET_ROWS_PER_GROUP_ROW = 20

# Rebucket the table once it needs this many times its current bucket count.
_BUCKET_GROWTH_FACTOR = 4


class BucketedTable(ChangeTable):
    """Versions since the last merge share the same bucketing on a string ``key``, with at most one file per bucket."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        merge: Callable[[DataFrame], DataFrame],
    ) -> None:
        super().__init__(spark, qualify_path(spark, path), schema, merge)
        self._key, self._rows_to_come = key, 0
        self.buckets = (
            int(read_file(spark, f"{self.versions[-1].path}/{_BUCKETS_FILE}"))
            if self.versions
            else None
        )

    def dealt_alike(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to match the table's buckets ahead of a join. ``df`` must not contain hot keys."""
        key = unpack_fingerprint(self._key)
        return (
            df.withColumn(self._key, pack_fingerprint(self._key))
            .repartition(self.buckets, key)
            .withColumn(self._key, key)
        )

    def expect(self, row_count: int) -> None:
        """If the table does not exist yet, size it for ``row_count`` more rows, adding at most one bucket per core."""
        parallelism = min(
            self.spark.sparkContext.defaultParallelism,
            get_shuffle_partitions(self.spark),
        )
        self._rows_to_come = min(row_count, parallelism * max_group_rows(self.spark))

    def make_room(self, row_count: int) -> None:
        """Rewrite the table with more buckets if it has too few for ``row_count`` rows."""
        if self._buckets_for(row_count) >= _BUCKET_GROWTH_FACTOR * self.buckets:
            merged_df = self.read()
            previous_buckets = self.buckets
            self.buckets = self._buckets_for(row_count)
            try:
                self.write_merged(merged_df)
            except BaseException:
                self.buckets = previous_buckets
                raise

    def changes(self) -> DataFrame:
        """Return the rows that ``read`` would merge, preserving their bucketing."""
        paths_by_folder = {
            version.path.rpartition("/")[2]: version.path
            for version in self._since_merge()
        }
        if not paths_by_folder:
            return super().changes()
        table_name = f"shelfsift_{hashlib.sha256(repr((self.path, self._schema, self.buckets)).encode()).hexdigest()[:32]}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({self._schema}, folder string) USING parquet PARTITIONED BY (folder) "
            f"CLUSTERED BY ({self._key}) INTO {self.buckets} BUCKETS LOCATION {_quote_sql_string(self.path)}"
        )
        partition_specs = (
            f"PARTITION (folder = {_quote_sql_string(folder)}) LOCATION {_quote_sql_string(path)}"
            for folder, path in paths_by_folder.items()
        )
        self.spark.sql(
            f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partition_specs)}"
        )
        return (
            self.spark.table(table_name)
            .filter(col("folder").isin(*paths_by_folder))
            .drop("folder")
        )

    def _buckets_for(self, row_count: int) -> int:
        parallelism = min(
            self.spark.sparkContext.defaultParallelism,
            get_shuffle_partitions(self.spark),
        )
        group_count = row_count // max_group_rows(self.spark) + 1
        return max(
            min(parallelism, group_count), -(-group_count // _BUCKET_ROWS_PER_GROUP_ROW)
        )

    def _save(self, df: DataFrame, version: Version) -> None:
        self.buckets = self.buckets or self._buckets_for(
            df.count() + self._rows_to_come
        )
        table_name = f"shelfsift_{uuid.uuid4().hex}"
        writer = (
            self.dealt_alike(df)
            .write.bucketBy(self.buckets, self._key)
            .sortBy(self._key)
        )
        writer.saveAsTable(
            table_name, "parquet", path=version.path, **ZSTD_WRITE_OPTIONS
        )
        # The table is external, so dropping it removes the catalog entry but keeps the data files.
        df.sparkSession.sql(f"DROP TABLE {table_name}")
        create_file(self.spark, f"{version.path}/{_BUCKETS_FILE}", str(self.buckets))


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
