"""Append-only Parquet tables that an incremental job updates one batch at a time.

Each batch adds one directory, ``NUMBER_LABEL/TABLE/part_date=DATE/``, containing only the rows it inserts
or updates. The directory is committed with a single rename, so a batch is atomic across its tables, and its
label lets a resumed run skip it. Nothing is overwritten or deleted. Concurrent writers are not supported.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mealgrid.operators.ranking import first_per_group
from mealgrid.operators.sizing import is_small
from mealgrid.sources import files
from mealgrid.sources.literals import create_literal_table

_SNAPSHOT_PREFIX = "snapshot-"
_DATE_PARTITION_COLUMN = "part_date"


@dataclass(frozen=True)
class StoredTable:
    """A table's name, schema and storage layout.

    Without a ``key``, rows are only appended. With one, the current row for a key has the highest
    ``version``, by default the one written last. ``dated_by`` is a SQL expression for the partition date,
    which must be non-null and the same in all versions of a row. Partitions are read and compacted
    independently. Files are sorted by ``sorted_by`` so that filters on those columns skip most Parquet pages.
    """

    name: str
    schema: str
    key: Sequence[str] = ()
    version: Sequence[str] = ("batch_number",)
    dated_by: str | None = None
    sorted_by: Sequence[str] = ()

    @property
    def stored_schema(self) -> StructType:
        """The file schema: the table's columns plus the number of the batch that wrote the row."""
        return StructType.fromDDL(f"{self.schema}, batch_number int")


class WriteResult(NamedTuple):
    """A DataFrame over the rows that a batch wrote to a table, and their partition dates if it is partitioned."""

    rows: DataFrame
    dates: list[date]


class Batch:
    """Writer for the staging directory of an uncommitted batch."""

    def __init__(self, folder: str, number: int):
        self._folder = folder
        self._number = number

    def write(self, table: StoredTable, rows: DataFrame) -> WriteResult:
        """Write this batch's rows to a table, dropping extra columns. A keyed table expects one row per key."""
        spark = rows.sparkSession
        path = f"{self._folder}/{table.name}"
        _write(table, rows.withColumn("batch_number", F.lit(self._number)), path)
        dates = [
            day
            for name in files.children(spark, path)
            if (day := _parse_partition_date(name))
        ]
        return WriteResult(_read(spark, table, [path]).drop("batch_number"), dates)


class _Part(NamedTuple):
    """A data directory and its compaction level. Batches are level 0; a snapshot supersedes earlier, lower levels."""

    level: int
    path: str


class Store:
    """Read, write and compact the batches under one root directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        # Reject the layout without date partitions: its batches would appear merged but its tables would read as empty.
        if files.glob_paths(spark, folder, "0000000[01]_*/*/_dates_*"):
            raise ValueError(
                f"{folder} has tables without date folders; build them anew in another folder"
            )

    def _batches(self) -> list[str]:
        return [
            name
            for name in files.children(self.spark, self.folder)
            if name[0].isdigit()
        ]

    def _next_number(self) -> int:
        return max((int(name.split("_")[0]) + 1 for name in self._batches()), default=0)

    def labels(self) -> dict[str, int]:
        """Map the label of each committed batch to its batch number, excluding snapshots."""
        names = (name.split("_", 1) for name in self._batches())
        return {
            label: int(number)
            for number, label in names
            if not label.startswith(_SNAPSHOT_PREFIX)
        }

    @contextmanager
    def new_batch(self, label: str) -> Iterator[Batch]:
        """Yield a new batch and commit it atomically if the block exits without an error."""
        if not label.replace("-", "").isalnum() or label.startswith(_SNAPSHOT_PREFIX):
            raise ValueError(
                f"{label!r} cannot label a batch; use letters, digits and hyphens"
            )
        number = self._next_number()
        with files.appearing_at_once(
            self.spark, self.folder, f"{number:08d}_{label}"
        ) as staging_dir:
            yield Batch(staging_dir, number)

    def _folders(self, table: StoredTable) -> list[str]:
        partition_glob = f"/{_DATE_PARTITION_COLUMN}=*" if table.dated_by else ""
        return files.glob_paths(
            self.spark, self.folder, f"[0-9]*/{table.name}{partition_glob}"
        )

    def _current_parts(self, table: StoredTable) -> dict[date | None, list[_Part]]:
        """Return the active parts for each partition date, oldest first. An unpartitioned table uses the key None."""
        parts_by_date = defaultdict(list)
        for path in self._folders(table):
            label = path.split("/")[-3 if table.dated_by else -2].split("_", 1)[1]
            level = (
                int(label.removeprefix(_SNAPSHOT_PREFIX))
                if label.startswith(_SNAPSHOT_PREFIX)
                else 0
            )
            day = _parse_partition_date(path.rpartition("/")[2])
            parts_by_date[day] = [
                *(part for part in parts_by_date[day] if part.level >= level),
                _Part(level, path),
            ]
        return parts_by_date

    def read(
        self,
        table: StoredTable,
        *,
        dates: Collection[date] | None = None,
        where: Column | None = None,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Return the table's current rows, with the ``batch_number`` that wrote each.

        ``like`` filters the table with a null-safe semi join on all of ``like``'s columns.
        All three filters apply before deduplication by version, so none may match an old version of
        a row while excluding the current one.
        """
        partitions = [
            parts
            for day, parts in self._current_parts(table).items()
            if dates is None or day in dates
        ]
        rows = _read(
            self.spark, table, [part.path for parts in partitions for part in parts]
        )
        if where is not None:
            rows = rows.where(where)
        if like is not None:
            rows = _join_on_all_columns(rows, like, "left_semi")
        delta_paths = [part.path for parts in partitions for part in parts[1:]]
        return (
            self._current_versions(table, rows, delta_paths)
            if table.key and delta_paths
            else rows
        )

    def _current_versions(
        self, table: StoredTable, rows: DataFrame, delta_paths: list[str]
    ) -> DataFrame:
        """Deduplicate to the latest version per key, avoiding a full shuffle of a large table with few changes."""
        if is_small(rows) or not is_small(
            changed_keys := _read(self.spark, table, delta_paths).select(*table.key)
        ):
            return _get_latest_versions(table, rows)
        latest_changed_rows = _get_latest_versions(
            table, _join_on_all_columns(rows, changed_keys, "left_semi")
        )
        return _join_on_all_columns(rows, changed_keys, "left_anti").unionByName(
            latest_changed_rows
        )

    def unseen(
        self,
        table: StoredTable,
        rows: DataFrame,
        dates: Collection[date],
        where: Column | None = None,
    ) -> DataFrame:
        """Return the ``rows`` not yet in the table. All input rows must fall on ``dates`` and satisfy ``where``."""
        # Semi join the table down to the matching rows first so that a small batch can be broadcast.
        existing_rows = self.read(table, dates=dates, where=where, like=rows)
        return _join_on_all_columns(
            rows, existing_rows.select(*rows.columns), "left_anti"
        )

    def compact(self, tables: Sequence[StoredTable], most_parts: int) -> None:
        """Compact a partition's parts into one at the next level when a level has more than ``most_parts``.

        Partitions that receive no rows are not rewritten, and a row is rewritten only once per level.
        """
        for table in tables:
            paths_by_level = defaultdict(list)
            for parts in self._current_parts(table).values():
                levels = [part.level for part in parts]
                # Compaction can cascade: the merged part may push the next level over the limit too.
                target_level = next(
                    level
                    for level in count()
                    if levels.count(level) + bool(level) <= most_parts
                )
                if target_level:
                    paths_by_level[target_level] += [
                        part.path for part in parts if part.level < target_level
                    ]
            for level, paths in paths_by_level.items():
                rows = _read(self.spark, table, paths)
                name = f"{self._next_number():08d}_{_SNAPSHOT_PREFIX}{level}"
                with files.appearing_at_once(
                    self.spark, self.folder, name
                ) as staging_dir:
                    _write(
                        table,
                        _get_latest_versions(table, rows) if table.key else rows,
                        f"{staging_dir}/{table.name}",
                    )

    def superseded(self, table: StoredTable) -> list[str]:
        """List the table's directories that are no longer read, which a retention policy may delete."""
        active_paths = {
            part.path for parts in self._current_parts(table).values() for part in parts
        }
        return [path for path in self._folders(table) if path not in active_paths]


def _parse_partition_date(folder_name: str) -> date | None:
    column, _, value = folder_name.partition("=")
    return date.fromisoformat(value) if column == _DATE_PARTITION_COLUMN else None


def _read(spark: SparkSession, table: StoredTable, paths: list[str]) -> DataFrame:
    if not paths:
        return create_literal_table(spark, [], table.stored_schema)
    return spark.read.schema(table.stored_schema).parquet(
        *paths, recursiveFileLookup=True
    )


def _write(table: StoredTable, rows: DataFrame, path: str) -> None:
    rows = rows.to(table.stored_schema)
    if table.dated_by:
        # Rebalancing writes a small date partition as one file and splits a large one across many tasks.
        rebalanced = rows.withColumn(
            _DATE_PARTITION_COLUMN, F.expr(table.dated_by)
        ).hint("rebalance", _DATE_PARTITION_COLUMN)
        rebalanced.sortWithinPartitions(
            _DATE_PARTITION_COLUMN, *table.sorted_by
        ).write.partitionBy(_DATE_PARTITION_COLUMN).parquet(path)
    else:
        (
            rows.sortWithinPartitions(*table.sorted_by) if table.sorted_by else rows
        ).write.parquet(path)


def _get_latest_versions(table: StoredTable, rows: DataFrame) -> DataFrame:
    return first_per_group(
        rows, table.key, [F.desc_nulls_last(column) for column in table.version]
    )


def _join_on_all_columns(rows: DataFrame, other: DataFrame, how: str) -> DataFrame:
    join_condition = " AND ".join(
        f"mine.{column} <=> other.{column}" for column in other.columns
    )
    return rows.alias("mine").join(other.alias("other"), F.expr(join_condition), how)
