"""Tables whose changes count only once they are recorded, all of a change at once.

Every write goes to a new folder, and nothing is overwritten.  A record then names the
folders that make up each table of the set.  Readers follow the latest record, so a
write that stops at any point changes nothing, and a rerun starts from the same state.
Of two writers at the same time only one can record its change; the other fails.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barlake.sinks.files import create_text, names, read_text

# Records are kept in folders of so many, so that finding the latest lists few names.
RECORDS_PER_FOLDER = 1000


class ChangedMeanwhile(RuntimeError):
    """Another writer recorded a change of the same tables first."""


class UnrecordedRows(RuntimeError):
    """A folder holds files that no record of these tables names."""


@dataclass(frozen=True)
class State:
    """What the tables consist of: their folders, and ``notes`` of the writers."""

    number: int = 0
    tables: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, object] = field(default_factory=dict)


@dataclass(frozen=True)
class TableSet:
    """The tables under ``root``, which change together."""

    root: str

    def _path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def state(self, spark: SparkSession) -> State:
        """The latest record; number 0 before the first."""
        log = self._path("_records")
        folders = names(spark, log)
        if not folders:
            return State()
        latest = f"{log}/{folders[-1]}/{names(spark, f'{log}/{folders[-1]}')[-1]}"
        return State(**json.loads(read_text(spark, latest)))

    def read(
        self, spark: SparkSession, table: str, schema: StructType, parts: set[str] | None = None, state: State | Change | None = None
    ) -> DataFrame:
        """Rows of a table, by default the current ones; of those written in parts, only the named ``parts``."""
        folders = (state or self.state(spark)).tables.get(table, [])
        if parts is not None:
            folders = [f for f in folders if f.rpartition("=")[2] in parts]
        if not folders:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*[self._path(f) for f in folders])

    def parts(self, spark: SparkSession, table: str) -> set[str]:
        """Values of the column by whose parts the table is stored."""
        return {folder.rpartition("=")[2] for folder in self.state(spark).tables.get(table, [])}

    def change(self, spark: SparkSession) -> Change:
        return Change(self, spark, self.state(spark))

    def refuse_unrecorded(self, spark: SparkSession, *tables: str) -> None:
        """Fail where a table's folder holds files of another layout, which would be ignored."""
        for table in tables:
            if any(name.endswith(".parquet") for name in names(spark, self._path(table))):
                raise UnrecordedRows(f"{self._path(table)} holds rows without a record; load them under another root")


class Change:
    """Writes to several tables of a set, which all take effect with ``record``."""

    def __init__(self, tables: TableSet, spark: SparkSession, before: State):
        self.set, self.spark, self.before = tables, spark, before
        self.tables = {name: list(folders) for name, folders in before.tables.items()}
        self.notes = dict(before.notes)

    def _write(self, table: str, rows: DataFrame, part: str | None, tasks: int | None = None) -> list[str]:
        folder = f"{table}/change={self.before.number + 1}-{uuid.uuid4().hex[:12]}"
        path = self.set._path(folder)
        if part is None:
            rows.write.mode("errorifexists").parquet(path)
            return [folder]
        dealt = rows.repartition(part) if tasks is None else rows.repartition(tasks, part)
        dealt.write.mode("errorifexists").partitionBy(part).parquet(path)
        return [f"{folder}/{name}" for name in names(self.spark, path) if name.startswith(f"{part}=")]

    def append(self, table: str, rows: DataFrame, part: str | None = None, tasks: int | None = None) -> None:
        """Add rows; ``part`` names a column by whose values they can later be read and replaced.

        Many parts are written faster by a given number of ``tasks``; by default Spark goes by size.
        """
        self.tables.setdefault(table, []).extend(self._write(table, rows, part, tasks))

    def replace(self, table: str, rows: DataFrame, part: str | None = None, parts: set[str] | None = None) -> None:
        """Put rows in the place of all before, or of those in the named ``parts``."""
        kept = [f for f in self.tables.get(table, []) if parts is not None and f.rpartition("=")[2] not in parts]
        self.tables[table] = kept + self._write(table, rows, part)

    def clear(self, table: str) -> None:
        self.tables[table] = []

    def record(self) -> int:
        """Let all writes take effect; returns the number of the record."""
        number = self.before.number + 1
        state = State(number, self.tables, self.notes)
        folder = f"{self.set._path('_records')}/{number // RECORDS_PER_FOLDER:06d}"
        if not create_text(self.spark, f"{folder}/{number % RECORDS_PER_FOLDER:03d}.json", json.dumps(state.__dict__)):
            raise ChangedMeanwhile(f"{self.set.root} was changed by another writer; run the load again")
        return number
