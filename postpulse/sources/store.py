"""Storage for the analyzer's four result tables."""

from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import DataFrame

from postpulse.functions.times import UNKNOWN_TIME, unknown_time
from postpulse.operators.analysis import ResultTables
from postpulse.operators.frames import conform_to_schema
from postpulse.operators.upkeep import get_time_column
from postpulse.schemas import RESULT_TABLES
from postpulse.session import run_in_parallel
from postpulse.sources.folders import Folder
from postpulse.sources.logs import ROWS_PER_FILE, AppendLog


def validate_table_prefix(prefix: str) -> str:
    """Validate and return a table name prefix, which lets multiple topics share a folder or database."""
    if not f"{prefix}table".isidentifier() or prefix.startswith("_"):
        raise ValueError(f"{prefix!r} cannot start a table name")
    return prefix


class ResultStore(ABC):
    """A store for the append-only statuses, hashtags, terms and summary tables.

    Appends are idempotent per table and batch name, so a job that failed between two writes can safely be
    retried. A ``bulk`` batch is one that may span a large range of historical data.
    """

    @abstractmethod
    def create_tables(self) -> None:
        """Create any missing tables."""

    @abstractmethod
    def read_table(self, table: str) -> DataFrame:
        """Read all rows of a table."""

    @abstractmethod
    def holds_only(self, batch_name: str, among: str = "") -> bool:
        """Return whether no batch with the prefix ``among``, other than ``batch_name``, has added rows."""

    @abstractmethod
    def _append(self, table: str, batch_name: str, df: DataFrame, bulk: bool) -> None:
        """Append rows that match the declared schema, unless the table already contains the batch."""

    def append(
        self, table: str, batch_name: str, df: DataFrame, bulk: bool = False
    ) -> None:
        """Append a batch to one table. A missing ``status_time`` column defaults to ``UNKNOWN_TIME``."""
        self._append(
            table,
            batch_name,
            conform_to_schema(
                df, RESULT_TABLES[table], {"status_time": unknown_time()}
            ),
            bulk,
        )

    def append_all(
        self, batch_name: str, tables: ResultTables, bulk: bool = False
    ) -> None:
        """Append a batch to all four tables. The summary is written last, marking the batch as complete."""
        *detail_writes, write_summary = [
            partial(self.append, name, batch_name, df, bulk)
            for name, df in tables.items()
        ]
        run_in_parallel(tables.summary.sparkSession, detail_writes)
        write_summary()

    def read(self) -> ResultTables:
        return ResultTables(
            **{table: self.read_table(table) for table in RESULT_TABLES}
        )

    def read_with_days(self) -> ResultTables:
        """Read the tables for ``filter_date_range``. Day-partitioned stores add the partition column for pruning."""
        return self.read()


class ParquetStore(ResultStore):
    """Stores the result tables as compacted, day-partitioned logs named ``<prefix>statuses`` and so on."""

    def __init__(
        self, folder: Folder, prefix: str = "", rows_per_file: int = ROWS_PER_FILE
    ):
        self.folder = folder
        prefix = validate_table_prefix(prefix)
        self._logs = {
            table: AppendLog(
                folder / f"{prefix}{table}",
                schema,
                get_time_column(table),
                rows_per_file=rows_per_file,
            )
            for table, schema in RESULT_TABLES.items()
        }

    def create_tables(self) -> None:
        for table, log in self._logs.items():
            if log.folder.names() and not log.journal.exists():
                raise ValueError(
                    f"{log.folder} holds something other than a result table"
                )
            schema_file = log.folder / "_columns.sql"
            schema_file.publish(
                lambda staging: staging.write_text(self._columns(table))
            )
            if schema_file.read_text() != self._columns(table):
                raise ValueError(f"{log.folder} holds a table with other columns")
            log.journal.create()

    @staticmethod
    def _columns(table: str) -> str:
        column_ddl = "status_time timestamp"
        return RESULT_TABLES[table].replace(
            column_ddl, f"{column_ddl} DEFAULT TIMESTAMP '{UNKNOWN_TIME}Z'"
        )

    def register(self, prefix: str) -> None:
        """Register the tables' journals in the session catalog as ``<prefix>statuses`` and so on, for SQL access."""
        self.create_tables()
        for table, log in self._logs.items():
            location = log.journal.path.replace("\\", "\\\\").replace("'", "\\'")
            self.folder.spark.sql(
                f"""CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self._columns(table)})
                    USING parquet OPTIONS (recursiveFileLookup true) LOCATION '{location}'""",
                args={"name": prefix + table},
            )

    def holds_only(self, batch_name: str, among: str = "") -> bool:
        return all(
            name == batch_name
            for log in self._logs.values()
            for name in log.batches()
            if name.startswith(among)
        )

    def _append(self, table: str, batch_name: str, df: DataFrame, bulk: bool) -> None:
        if not self._logs[table].has(batch_name):
            self._logs[table].append(batch_name, df, by_day=bulk)

    def _existing(self, table: str) -> AppendLog:
        log = self._logs[table]
        if not log.journal.exists():
            raise FileNotFoundError(f"there is no table at {log.folder}")
        return log

    def read_table(self, table: str) -> DataFrame:
        return self._existing(table).read()

    def read_with_days(self) -> ResultTables:
        return ResultTables(
            **{table: self._existing(table).read_with_days() for table in RESULT_TABLES}
        )

    def follow(self) -> ResultTables:
        """Stream each table's rows as they are appended. Compaction never re-emits a row."""
        return ResultTables(
            **{table: log.read(streaming=True) for table, log in self._logs.items()}
        )

    def superseded(self) -> list[Folder]:
        """Return the obsolete folders left by earlier runs."""
        return [part for log in self._logs.values() for part in log.superseded()]
