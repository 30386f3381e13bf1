"""Upsert records into an external relational database over JDBC."""

import logging
import re
import uuid
from collections.abc import Collection, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size, timestamp_micros, unix_micros

from shelfsift.errors import SPARK_ERRORS, headline
from shelfsift.operators.storing import to_table_schema, schema_violations
from shelfsift.schemas import STORED_COLUMNS, STORED_TYPES
from shelfsift.sources.tables import create_local_df

log = logging.getLogger(__name__)

TABLE = "records"

_REQUIRED_COLUMNS = (
    "fingerprint",
    "source",
    "name_or_title",
    "source_url",
    "first_seen_at",
    "last_seen_at",
)
_STANDARD_TYPES = {"string": "CLOB", "timestamp": "TIMESTAMP"}
_POSTGRESQL_TYPES = {"string": "TEXT", "timestamp": "TIMESTAMPTZ"}
_KEY_TYPE = "VARCHAR(64)"
_PASSWORD_PATTERN = re.compile(r"://[^/:@]*:([^/]+)@|password=([^;&]+)", re.IGNORECASE)


class DatabaseError(RuntimeError):
    """Raised when a load fails without changing any data. Passwords are redacted from the message."""


def redact_passwords(text: str, url: str) -> str:
    """Return ``text`` with every password from the JDBC ``url`` masked."""
    for match in _PASSWORD_PATTERN.finditer(url):
        text = text.replace(match.group(1) or match.group(2), "***")
    return text


class Database:
    """JDBC sink for the ``records`` table. The JDBC driver must be on Spark's classpath.

    Executors write to a staging table in parallel, and a single transaction then merges it into the
    target table. Loads are therefore atomic for readers, and duplicates from task retries are harmless.
    """

    def __init__(
        self, spark: SparkSession, url: str, max_connections: int = 16
    ) -> None:
        self._spark = spark
        self._url = url
        self._connections = max_connections
        self._is_postgresql = url.startswith("jdbc:postgresql:")
        dialect_types = _POSTGRESQL_TYPES if self._is_postgresql else _STANDARD_TYPES
        self._types = {
            name: dialect_types.get(spark_type, spark_type.upper())
            for name, spark_type in STORED_TYPES.items()
        }
        self._types |= {"fingerprint": _KEY_TYPE, "source": _KEY_TYPE}

    def upsert(self, records_df: DataFrame) -> tuple[int, int]:
        """Upsert record table rows by fingerprint and return the inserted and updated row counts."""
        staging_table = f"{TABLE}_staging_{uuid.uuid4().hex}"
        try:
            writer = records_df.select(STORED_COLUMNS).write.option(
                "numPartitions", self._connections
            )
            writer.option("createTableColumnTypes", f"fingerprint {_KEY_TYPE}").jdbc(
                self._url, staging_table
            )
            try:
                return self._move_into_place(staging_table)
            finally:
                with self._transaction() as statement:
                    statement.execute(f"DROP TABLE {staging_table}")
        except SPARK_ERRORS as error:
            message = f"Upsert into {self._url} failed: {headline(error)}"
            raise DatabaseError(redact_passwords(message, self._url)) from None

    def creating_statements(self) -> list[str]:
        """Return the DDL statements that create the table and its index."""
        column_definitions = ", ".join(
            f'"{name}" {sql_type}{" NOT NULL" * (name in _REQUIRED_COLUMNS)}'
            for name, sql_type in self._types.items()
        )
        return [
            f'CREATE TABLE {TABLE} ({column_definitions}, PRIMARY KEY ("fingerprint"))',
            f'CREATE INDEX {TABLE}_by_source ON {TABLE} ("source")',
        ]

    def merging_statements(self, staging_table: str) -> list[str]:
        """Return the SQL that upserts from a staging table, preserving ``first_seen_at`` for existing records."""
        column_names = ", ".join(f'"{name}"' for name in self._types)
        select_list = ", ".join(
            f'CAST("{name}" AS {sql_type})' for name, sql_type in self._types.items()
        )
        if self._is_postgresql:
            insert_sql = f"INSERT INTO {TABLE} ({column_names}) SELECT DISTINCT {select_list} FROM {staging_table}"
            update_columns = (
                name
                for name in STORED_COLUMNS
                if name not in ("fingerprint", "first_seen_at")
            )
            assignments = ", ".join(
                f'"{name}" = excluded."{name}"' for name in update_columns
            )
            return [
                f'{insert_sql} ON CONFLICT ("fingerprint") DO UPDATE SET {assignments}'
            ]
        first_seen_sql = f'SELECT known."first_seen_at" FROM {TABLE} known WHERE known."fingerprint" = {staging_table}."fingerprint"'
        # CLOB columns cannot be compared, so use an identity column to deduplicate rows from task retries.
        dedup_ids_sql = (
            f'SELECT MIN(arrival) FROM {staging_table} GROUP BY "fingerprint"'
        )
        return [
            f"ALTER TABLE {staging_table} ADD COLUMN arrival BIGINT GENERATED ALWAYS AS IDENTITY",
            f'UPDATE {staging_table} SET "first_seen_at" = COALESCE(({first_seen_sql}), "first_seen_at")',
            f'DELETE FROM {TABLE} WHERE "fingerprint" IN (SELECT "fingerprint" FROM {staging_table})',
            f"INSERT INTO {TABLE} ({column_names}) SELECT {select_list} FROM {staging_table} WHERE arrival IN ({dedup_ids_sql})",
        ]

    def _move_into_place(self, staging_table: str) -> tuple[int, int]:
        with self._transaction() as statement:
            connection = statement.getConnection()
            metadata = connection.getMetaData()
            schema = connection.getSchema()
            if not any(
                metadata.getTables(None, schema, name, None).next()
                for name in (TABLE, TABLE.upper())
            ):
                for sql in self.creating_statements():
                    statement.execute(sql)
            counts = statement.executeQuery(
                'SELECT COUNT(*), COUNT(known."fingerprint") '
                f'FROM (SELECT DISTINCT "fingerprint" FROM {staging_table}) offered '
                f'LEFT JOIN {TABLE} known ON known."fingerprint" = offered."fingerprint"'
            )
            counts.next()
            staged_count = counts.getLong(1)
            updated_count = counts.getLong(2)
            for sql in self.merging_statements(staging_table):
                statement.execute(sql)
        return staged_count - updated_count, updated_count

    @contextmanager
    def _transaction(self) -> Iterator:
        with closing(
            self._spark._jvm.java.sql.DriverManager.getConnection(self._url)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
            except BaseException:
                connection.rollback()
                raise
            connection.commit()


def load_into_database(
    final_df: DataFrame,
    runs_df: DataFrame,
    database_url: str,
    disabled_run_ids: Collection[int] = (),
) -> DataFrame:
    """Upsert the materialized ``final_df`` one run at a time. A failed load is reported without aborting the rest.

    ``is_settled`` is true for a run unless its load failed with a potentially transient error.
    """
    database = Database(final_df.sparkSession, database_url)
    results = []
    for run_id, started_at_us in sorted(
        runs_df.select("run_id", unix_micros("started_at")).collect()
    ):
        if run_id in disabled_run_ids:
            results.append((run_id, "disabled", None, None, None, True))
            continue
        records_df = final_df.filter(col("run_id") == run_id)
        has_violations = not records_df.filter(size(schema_violations()) > 0).isEmpty()
        try:
            if has_violations:
                raise DatabaseError(
                    "A record has a price or rating that the table cannot hold"
                )
            counts = database.upsert(
                to_table_schema(records_df, timestamp_micros(lit(started_at_us)))
            )
            results.append((run_id, "success", *counts, None, True))
        except DatabaseError as error:
            log.error("Run %s was not loaded: %s", run_id, error)
            results.append((run_id, "failed", None, None, str(error), has_violations))
    schema = "run_id bigint, status string, inserted bigint, updated bigint, error string, is_settled boolean"
    return create_local_df(final_df.sparkSession, schema, results)
