"""Named Parquet tables under one root folder, with atomic multi-table commits.

Each write goes to a new folder, and a small versioned commit file lists the current folders.
Nothing is overwritten, so a failed job leaves the last commit readable. Incremental writes store
only their own rows and never change the schema; `compaction` merges them into the base files.
"""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from posixpath import basename
from typing import Literal, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dockledger.operators.joins import skew_join
from dockledger.operators.sieves import should_prefilter, key_hash, might_contain
from dockledger.operators.stacking import union_by_name
from dockledger.sources.catalog import refresh_tracked_views
from dockledger.sources.files import Location, write_parquet
from dockledger.sources.scratch import create_scratch_folder

# Write folders are named <commit version>-<write number within the table>-<unique suffix>.
_WRITE_NUMBER = (
    "int(split_part(split_part(_metadata.file_path, '/', -2), '-', 2)) AS _write"
)


class Write(NamedTuple):
    kind: Literal["append", "upsert", "delete"]
    folder: str


@dataclass(frozen=True)
class Table:
    """Table metadata: the schema, writes (oldest first) and ``key`` for upserts and deletes."""

    schema: StructType
    writes: tuple[Write, ...] = ()
    key: tuple[str, ...] = ()

    def to_json(self, root: str) -> dict:
        """Serialize with relative paths where possible, so that the lake can be moved or copied."""
        writes = [
            (kind, folder.removeprefix(f"{root}/")) for kind, folder in self.writes
        ]
        return {"writes": writes, "key": self.key, "schema": self.schema.jsonValue()}

    @classmethod
    def from_json(cls, entry: dict, root: str) -> "Table":
        writes = (
            Write(kind, folder if ":/" in folder else f"{root}/{folder}")
            for kind, folder in entry["writes"]
        )
        return cls(
            StructType.fromJson(entry["schema"]), tuple(writes), tuple(entry["key"])
        )


class Lake(Mapping[str, DataFrame]):
    """The tables at the latest commit under ``root``, plus this instance's uncommitted writes.

    ``notes`` holds small JSON metadata values committed with the tables, such as job progress.
    A lake supports one writer at a time; a commit from a stale writer fails.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(Location(spark, root))
        self.version = self._newest_version()
        state = (
            json.loads(self._commit_file(self.version).read_text())
            if self.version
            else {}
        )
        self.notes: dict = state.get("notes", {})
        entries = state.get("tables", {})
        self._tables = {
            name: Table.from_json(entry, self.root) for name, entry in entries.items()
        }
        self._committed = dict(self._tables)

    def __getitem__(self, name: str) -> DataFrame:
        table = self._tables[name]
        read_parquet = (
            self.spark.read.schema(table.schema)
            .option("recursiveFileLookup", True)
            .parquet
        )
        if not table.key:
            return read_parquet(*self.folders(name))

        def read_incremental_writes(exclude_kind: str) -> list[DataFrame]:
            folders = [
                write.folder for write in table.writes[1:] if write.kind != exclude_kind
            ]
            return (
                [read_parquet(*folders).selectExpr("*", _WRITE_NUMBER)]
                if folders
                else []
            )

        base_df = read_parquet(table.writes[0].folder).selectExpr("*", "0 AS _write")
        row_versions = union_by_name(
            [base_df, *read_incremental_writes(exclude_kind="delete")]
        )
        changes_df = union_by_name(read_incremental_writes(exclude_kind="append"))
        latest_writes = changes_df.groupBy(*table.key).agg(
            F.max("_write").alias("_newest")
        )
        unchanged_dfs = []
        if should_prefilter(base_df, changes_df):
            maybe_changed = might_contain(
                row_versions,
                table.key,
                changes_df.select(key_hash(changes_df, table.key)),
            )
            unchanged_dfs = [row_versions.filter(~maybe_changed)]
            row_versions = row_versions.filter(maybe_changed)
        joined_df = skew_join(
            row_versions, latest_writes, table.key, "left", nulls_match=True
        )
        current_df = joined_df.filter("_write >= coalesce(_newest, 0)").drop("_newest")
        return union_by_name([current_df, *unchanged_dfs]).drop("_write")

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(list(self._tables))

    def __len__(self) -> int:
        return len(self._tables)

    def select(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Return a snapshot of the named tables, unaffected by later writes."""
        return {name: self[name] for name in names}

    def describe(self, name: str) -> Table:
        """Return a table's metadata."""
        return self._tables[name]

    def folders(self, name: str) -> list[str]:
        """Return a table's data folders."""
        return [write.folder for write in self._tables[name].writes]

    def replace(self, name: str, df: DataFrame) -> None:
        """Create or replace a table with the contents of ``df``."""
        self.attach(name, self._write(name, df), df.schema)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table, creating it if needed, and return the new rows as stored."""
        return self._change(name, "append", df)

    def upsert(self, name: str, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Upsert ``df``, replacing all stored rows that match on ``key_cols`` (null-safe).

        Uses merge-on-read: only the changes are written, and readers filter out superseded rows.
        """
        return (
            self._change(name, "upsert", df, key_cols)
            if name in self
            else self.append(name, df)
        )

    def delete(self, name: str, keys_df: DataFrame) -> None:
        """Delete the stored rows that match a row of ``keys_df`` on all of its columns."""
        if name in self:
            self._change(name, "delete", keys_df.distinct(), keys_df.columns)

    def drop(self, name: str) -> None:
        """Unregister a table if it exists, without deleting its files."""
        self._tables.pop(name, None)

    def attach(self, name: str, folder: str, schema: StructType) -> None:
        """Create or replace a table from the existing Parquet files under ``folder``."""
        self._tables[name] = Table(
            schema, (Write("append", str(Location(self.spark, folder))),)
        )

    def adopt(self, source_lake: "Lake", names: Iterable[str]) -> None:
        """Shallow clone the named tables from ``source_lake``, without copying their files."""
        self._tables.update({name: source_lake._tables[name] for name in names})

    def commit(self) -> None:
        """Commit pending writes and ``notes``, publishing them to new readers and tracked views."""
        tables = {
            name: table.to_json(self.root) for name, table in self._tables.items()
        }
        state = json.dumps({"tables": tables, "notes": self.notes})
        self._commit_file(self.version + 1).create_text(state)
        self.version += 1
        previous_tables, self._committed = self._committed, dict(self._tables)
        refresh_tracked_views(
            self,
            (name for name in self if self._tables[name] != previous_tables.get(name)),
        )

    def reopen(self) -> "Lake":
        """Return a new instance of this lake at its latest commit."""
        return Lake(self.spark, self.root)

    def superseded_folders(self, *dependent_lakes: "Lake") -> list[str]:
        """List the folders written up to the last commit that no table references anymore.

        ``dependent_lakes`` have cloned tables from this lake via `adopt`. Nothing is deleted: the
        lake's owner decides how long to retain old folders for active readers.
        """
        lakes = (self, *dependent_lakes)
        # Compare by unique folder name, since another lake may use a different path to this one.
        referenced_names = {
            basename(path)
            for lake in lakes
            for name in lake
            for path in lake.folders(name)
        }
        write_folders = Location(
            self.spark, f"{self.root}/[!_]*/{'[0-9]' * 8}-*"
        ).matches()
        return sorted(
            folder
            for folder in write_folders
            if basename(folder) not in referenced_names
            and int(basename(folder)[:8]) <= self.version
        )

    def _write(self, name: str, df: DataFrame, write_number: int = 0) -> str:
        folder = f"{self.root}/{name}/{self.version + 1:08d}-{write_number}-{uuid4().hex[:12]}"
        write_parquet(df, folder)
        return folder

    def _change(
        self, name: str, kind: str, df: DataFrame, key_cols: Sequence[str] = ()
    ) -> DataFrame:
        table = self._tables.get(name, Table(df.schema))
        if key_cols and table.key and set(key_cols) != set(table.key):
            raise ValueError(
                f"{name} has changes by {table.key}; compact it to use another key"
            )
        required_cols = key_cols if kind == "delete" else table.schema.names
        expected_fields = {
            field.simpleString()
            for field in table.schema
            if field.name in required_cols
        }
        actual_fields = {field.simpleString() for field in df.schema}
        if expected_fields != actual_fields:
            raise TypeError(
                f"{name} holds {sorted(expected_fields - actual_fields)}, not {sorted(actual_fields - expected_fields)}"
            )
        write = Write(kind, self._write(name, df, len(table.writes)))
        self._tables[name] = Table(
            table.schema, (*table.writes, write), tuple(key_cols) or table.key
        )
        return self.spark.read.schema(df.schema).parquet(write.folder)

    def _commit_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.root}/_commits/{version:08d}.json")

    def _newest_version(self) -> int:
        """Find the latest commit version by exponential search.

        Versions are contiguous, so no directory listing is needed.
        """
        version, stride = 0, 1
        while stride:
            if self._commit_file(version + stride).exists():
                version += stride
                stride *= 2
            else:
                stride //= 2
        return version


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake on shared storage for the lifetime of the application."""
    return Lake(spark, create_scratch_folder(spark))
