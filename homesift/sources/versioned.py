"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder empties it first, so an interrupted job leaves nothing to read. Instead, each
write goes to a new folder under ``data/`` and is committed by a small numbered manifest under ``_versions/``
that lists the table's folders. Nothing is overwritten. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from homesift.columns import quoted
from homesift.sources.files import Folder

Check = Callable[[DataFrame], None]

FOLDERS_PER_MERGE = 16


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a table.

    ``folders`` maps each data folder to the number of appends it contains, ``tag`` identifies the run,
    delivery or batch that produced the snapshot, and ``layout`` records the keys of a keyed table for readers.
    """

    number: int
    schema: dict
    folders: dict[str, int]
    tag: str | None
    layout: dict | None


class VersionedTable:
    """A Parquet table whose readers only see committed writes."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._versions = Folder(spark, f"{self.path}/_versions")
        self._data = Folder(spark, f"{self.path}/data")
        self.head = self._find_head()
        self.layout: dict | None = None

    @property
    def tag(self) -> str | None:
        return self.head.tag if self.head else None

    @property
    def folders(self) -> dict[str, int]:
        return dict(self.head.folders) if self.head else {}

    @property
    def paths(self) -> list[str]:
        """The data folder paths of the latest committed version."""
        return [f"{self.path}/data/{name}" for name in self.folders]

    @property
    def next_number(self) -> int:
        return self.head.number + 1 if self.head else 1

    def version(self, number: int) -> Version:
        return Version(
            **json.loads(self._versions.read_text(_version_filename(number)))
        )

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        return self._scan(self.folders, self._schema())

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        check: Check | None = None,
        tag: str | None = None,
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and return the rows, read back from storage.

        ``check`` validates the written files before they are visible to readers; raising aborts the commit.
        """
        folder = self._write(df, partition_by)
        written_df = self._scan([folder], df.schema)
        if check:
            check(written_df)
        self._commit(df.schema, {folder: 0}, tag)
        return written_df

    def append(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Append rows and return only those rows, read back from storage.

        Uses tiered compaction: once ``FOLDERS_PER_MERGE`` folders have the same append count, they are merged.
        For a long-running stream, both the folder count and the rewrites per row grow logarithmically.
        """
        new_folder = self._write(df)
        folders, n_appends = {**self.folders, new_folder: 1}, 1
        while (
            len(tier := [name for name in folders if folders[name] == n_appends])
            >= FOLDERS_PER_MERGE
        ):
            merged_folder = self._write(self._merge(self._scan(tier, df.schema)))
            folders[merged_folder] = n_appends = sum(folders.pop(name) for name in tier)
        self._commit(df.schema, folders, tag)
        return self._scan([new_folder], df.schema)

    def undo(self, tag: str) -> None:
        """Roll back the latest consecutive versions tagged ``tag``, if there are any."""
        previous = self._before(tag)
        if previous is not self.head:
            self._commit(
                self._schema(),
                previous.folders if previous else {},
                previous and previous.tag,
            )

    def unused_folders(self) -> list[str]:
        """List the folders of superseded and aborted writes, for a retention policy to delete while no job runs.

        Folders that ``undo`` still needs for a rollback are excluded.
        """
        retained_versions = [self.head, self._before(self.tag) if self.tag else None]
        used_folders = {
            name.split("/")[0]
            for version in retained_versions
            if version
            for name in version.folders
        }
        return [
            f"{self._data.path}/{name}"
            for name in self._data.names()
            if name not in used_folders
        ]

    def release_unused(self) -> list[str]:
        """Delete the unused folders written by this application and return the remaining unused ones."""
        return [
            path
            for path in self.unused_folders()
            if not self._data.discard(path.rpartition("/")[2])
        ]

    def _before(self, tag: str) -> Version | None:
        version = self.head
        while version and version.tag == tag:
            version = self.version(version.number - 1) if version.number > 1 else None
        return version

    def _merge(self, rows: DataFrame) -> DataFrame:
        """Return the rows to retain when appended folders are compacted into one."""
        return rows

    def _find_head(self) -> Version | None:
        """Find the latest version by exponential search. Version numbers have no gaps, so no listing is needed."""
        latest, step = 0, 1
        while step:
            if self._versions.has(_version_filename(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return self.version(latest) if latest else None

    def _schema(self) -> StructType:
        if self.head is None:
            raise FileNotFoundError(f"{self.path} has no finished version")
        return StructType.fromJson(self.head.schema)

    def _scan(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        paths = [f"{self.path}/data/{name}" for name in folders]
        df = self.spark.read.schema(schema).parquet(*paths)
        return (
            df if df.columns == schema.names else df.select(*map(quoted, schema.names))
        )

    def _write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        folder = self._data.new_entry(str(self.next_number))
        df.write.parquet(
            f"{self.path}/data/{folder}", partitionBy=list(partition_by) or None
        )
        return folder

    def _write_parts(self, df: DataFrame, name: str, label: Column) -> list[str]:
        """Write one ``name=label`` partition per label value, so later versions can keep or drop each separately."""
        folder = self._write(df.withColumn(name, label), [name])
        entries = Folder(self.spark, f"{self._data.path}/{folder}").names()
        return [
            f"{folder}/{entry}" for entry in entries if entry.startswith(f"{name}=")
        ]

    def _commit(
        self, schema: StructType, folders: dict[str, int], tag: str | None
    ) -> None:
        version = Version(
            self.next_number, schema.jsonValue(), folders, tag, self.layout
        )
        self._versions.create_text(
            _version_filename(version.number), json.dumps(asdict(version))
        )
        self.head = version


class YearPartitionedTable(VersionedTable):
    """A table partitioned by year (``rok``), where a write overwrites only the specified partitions."""

    def read_years(self, years: Collection[int | None]) -> DataFrame:
        return self._scan(
            [name for name in self.folders if _parse_partition_year(name) in years],
            self._schema(),
        )

    def replace_years(
        self,
        df: DataFrame,
        years: Collection[int | None] | None = None,
        tag: str | None = None,
    ) -> None:
        """Overwrite the given year partitions (by default, all) with ``df``. Years with no rows are dropped."""
        new_partitions = self._write_parts(
            df, "year", F.coalesce(F.col("rok").cast("string"), F.lit("unknown"))
        )
        retained_partitions = [
            name
            for name in self.folders
            if years is not None and _parse_partition_year(name) not in years
        ]
        self._commit(
            df.schema, dict.fromkeys(retained_partitions + new_partitions, 0), tag
        )

    def years_changed_since(self, number: int) -> set[int | None]:
        return {
            _parse_partition_year(name)
            for name in self.folders.keys() ^ self.version(number).folders.keys()
        }


def is_versioned(spark: SparkSession, path: str) -> bool:
    """Return whether a path holds a versioned table, committed or not, rather than plain Parquet."""
    return Folder(spark, path).has("data")


def _version_filename(number: int) -> str:
    return f"{number:010d}.json"


def _parse_partition_year(folder: str) -> int | None:
    partition_value = folder.rpartition("=")[2]
    return None if partition_value == "unknown" else int(partition_value)
