"""A versioned store of Parquet tables with atomic multi-table commits.

A transaction writes its data to new folders, then commits one numbered manifest listing the folders
of every table. Readers use the latest manifest, so a job that fails midway leaves the previous version
readable, and no files are ever overwritten or deleted. A store supports only one writer at a time.

    <store>/_manifests/0000000002.json
    <store>/<table>/<random name>/[partition=<name>/]part-*.parquet
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payrisk.sources.concurrency import run_concurrently
from payrisk.sources.files import Folder

_PARTITION = "partition"


class MissingTableError(LookupError):
    """The requested store or table does not exist."""


@dataclass(frozen=True)
class _ManifestEntry:
    """A table's schema and data folders, keyed by partition name or, if unpartitioned, by write order."""

    schema: dict
    folders: dict[str, str]
    partitioned: bool = False


class Version:
    """A snapshot of the store as of one manifest, isolated from later commits."""

    def __init__(
        self, spark: SparkSession, path: str, number: int, manifest: dict
    ) -> None:
        self.number = number
        self.position: int | None = manifest.get("position")
        self._spark = spark
        self._path = path
        self._entries = {
            table: _ManifestEntry(**entry)
            for table, entry in manifest.get("tables", {}).items()
        }
        self._attachments: dict[str, str] = manifest.get("attachments", {})

    def __contains__(self, table: str) -> bool:
        return table in self._entries

    @property
    def tables(self) -> list[str]:
        """The table names, sorted."""
        return sorted(self._entries)

    @property
    def folders(self) -> set[str]:
        """The folders referenced by this version, relative to the store root."""
        table_folders = (
            folder
            for entry in self._entries.values()
            for folder in entry.folders.values()
        )
        return {*table_folders, *self._attachments.values()}

    def has_reached(self, position: int) -> bool:
        """Return whether the input at this position, such as a batch id, has already been merged."""
        return self.position is not None and self.position >= position

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, or only the given partitions, as a plain Parquet scan."""
        if table not in self:
            raise MissingTableError(f"{self._path} holds no table {table!r}")
        entry = self._entries[table]
        if partitions is not None and not entry.partitioned:
            raise ValueError(f"the table {table!r} of {self._path} has no partitions")
        names = (
            entry.folders
            if partitions is None
            else sorted(entry.folders.keys() & set(partitions))
        )
        folders = (f"{self._path}/{entry.folders[name]}" for name in names)
        return self._spark.read.schema(StructType.fromJson(entry.schema)).parquet(
            *folders
        )

    def read_or_empty(
        self,
        table: str,
        template_df: DataFrame,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the table if it exists, otherwise return an empty DataFrame with the schema of ``template_df``."""
        return (
            self.read(table, partitions)
            if table in self
            else template_df.filter(F.lit(False))
        )

    def attachment(self, name: str) -> str:
        """Return the path of a stored non-table artifact, such as a fitted model."""
        return f"{self._path}/{self._attachments[name]}"


class Draft(Version):
    """The next, uncommitted version. Its writes are visible only through the draft itself."""

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Create or overwrite the table and return its rows, read back from storage."""
        self._entries[table] = _ManifestEntry(
            _nullable_schema_json(rows), {"0": self._write(table, rows)}
        )
        return self.read(table)

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows as a new folder. To compact the folders, replace the table with its own rows."""
        entry = self._entry(table, rows, partitioned=False)
        entry.folders[str(len(entry.folders))] = self._write(
            table, rows.to(StructType.fromJson(entry.schema))
        )

    def replace_partitions(
        self,
        table: str,
        rows: DataFrame,
        partition_expr: Column,
        names: Collection[str] | None = None,
    ) -> None:
        """Overwrite the named partitions (all by default). Every row must belong to one of them.

        ``partition_expr`` gives each row's partition as a plain name. Partitions left empty are dropped.
        """
        if names is None:
            self._entries.pop(table, None)
        entry = self._entry(table, rows, partitioned=True)
        output_df = rows.to(StructType.fromJson(entry.schema)).withColumn(
            _PARTITION, partition_expr
        )
        folder = self._write(table, output_df.hint("rebalance", _PARTITION), _PARTITION)
        for name in names or ():
            entry.folders.pop(name, None)
        for child_name in Folder(self._spark, f"{self._path}/{folder}").names():
            if child_name.startswith(f"{_PARTITION}="):
                entry.folders[child_name.partition("=")[2]] = f"{folder}/{child_name}"

    def attach(self, name: str) -> str:
        """Register an attachment and return a new path to save it to."""
        self._attachments[name] = _new_folder_path(name)
        return self.attachment(name)

    def manifest(self) -> dict:
        """Build the manifest used to commit this draft."""
        tables = {table: asdict(entry) for table, entry in self._entries.items()}
        return {
            "position": self.position,
            "tables": tables,
            "attachments": self._attachments,
        }

    def _entry(self, table: str, rows: DataFrame, partitioned: bool) -> _ManifestEntry:
        entry = self._entries.setdefault(
            table, _ManifestEntry(_nullable_schema_json(rows), {}, partitioned)
        )
        if entry.partitioned != partitioned:
            raise ValueError(
                f"the table {table!r} of {self._path} is laid out for another kind of write"
            )
        return entry

    def _write(
        self, table: str, rows: DataFrame, partition_by: str | None = None
    ) -> str:
        folder = _new_folder_path(table)
        rows.write.parquet(f"{self._path}/{folder}", partitionBy=partition_by)
        return folder


class TableStore:
    """A folder of named tables: a report, a snapshot or the state of a streaming job."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._manifests = self._folder("_manifests")
        self._newest_seen = 0

    def current(self) -> Version:
        """Return the latest version, which is empty if nothing has been committed."""
        return Version(self.spark, self.path, *self._newest_manifest())

    def read(self, table: str) -> DataFrame:
        """Read a table from the latest version."""
        return self.current().read(table)

    @contextmanager
    def change(self, position: int | None = None) -> Iterator[Draft]:
        """Yield a draft and commit its writes atomically if the block exits without an error.

        ``position`` records how far the input has been merged and is committed together with the data.
        """
        number, manifest = self._newest_manifest()
        draft = Draft(self.spark, self.path, number + 1, manifest)
        if position is not None:
            draft.position = position
        yield draft
        self._manifests.create_text(
            _manifest_name(draft.number), json.dumps(draft.manifest())
        )

    def replace(self, tables: Mapping[str, DataFrame]) -> Version:
        """Create or overwrite the given tables in one commit, leaving other tables unchanged."""
        with self.change() as draft:
            run_concurrently(lambda table: draft.replace(table, tables[table]), tables)
        return self.current()

    def superseded_folders(self) -> list[str]:
        """List unreferenced paths from old or failed writes. They can be deleted while no job is using the store."""
        referenced = self.current().folders
        ancestors = {
            str(parent)
            for folder in referenced
            for parent in PurePosixPath(folder).parents[:-1]
        }
        candidates = (
            f"{parent}/{name}"
            for parent in ancestors
            for name in self._folder(parent).names()
            if name[0] != "_"
        )
        return sorted(
            f"{self.path}/{folder}"
            for folder in candidates
            if folder not in referenced and folder not in ancestors
        )

    def _folder(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def _newest_manifest(self) -> tuple[int, dict]:
        # Manifests are numbered without gaps, so a long-running job lists the folder only once.
        number = self._newest_seen or max(
            map(_manifest_number, self._manifests.names()), default=0
        )
        while self._manifests.holds(_manifest_name(number + 1)):
            number += 1
        self._newest_seen = number
        return number, (
            json.loads(self._manifests.read_text(_manifest_name(number)))
            if number
            else {}
        )


def validate_folder_name(name: str) -> str:
    """Return ``name`` if it is a valid folder name, otherwise raise ``ValueError``."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", name):
        raise ValueError(f"{name!r} must be made of letters, digits, '_' and '-'")
    return name


def _new_folder_path(name: str) -> str:
    return f"{validate_folder_name(name)}/{uuid.uuid4().hex}"


def _manifest_name(number: int) -> str:
    return f"{number:010d}.json"


def _manifest_number(name: str) -> int:
    return int(name.removesuffix(".json"))


def _nullable_schema_json(rows: DataFrame) -> dict:
    return rows.schema.toNullable().jsonValue()
