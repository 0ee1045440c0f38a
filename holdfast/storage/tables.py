"""Parquet tables with atomic commits, so readers never see a partial write.

Spark's overwrite mode deletes existing data before writing, so a failure in between loses the table.
Instead, each write goes to a new ``revision=<n>`` directory and is committed with an empty marker file
once complete. Nothing is deleted; ``superseded`` lists the directories that are no longer needed.
Each table supports one writer at a time.
"""

import re
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from holdfast.buckets import read_bucketed_table, write_bucketed_table
from holdfast.filesystem import HadoopPath
from holdfast.operators.ordering import top_n_per_group
from holdfast.runtime import create_local_df, union_all, working_tables, write_parquet
from holdfast.schemas import STRING

# Compact a table when a read would have to merge more than this many revisions.
MAX_LIVE_REVISIONS = 16

_REVISION_DIR_PATTERN = re.compile(r"revision=(\d+)")
_COMMIT_MARKER_PATTERN = re.compile(r"_published-(\d+)-(?:(append)|replace(\d*))-(.*)")

# Characters that Spark escapes in partition directory names.
_ESCAPED_CHARS_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


class Revision(NamedTuple):
    """A committed write that supersedes earlier revisions numbered ``first`` or higher.

    The label identifies the write, for example by run ID or batch ID.
    """

    number: int
    folder: str
    first: int
    label: str


class RevisionLog:
    """A directory of numbered revisions, of which only the committed ones are visible.

    The directory listing is cached and refreshed only when another writer has started a write, so the
    cost of a streaming write does not grow with the number of previous writes.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._lock = threading.Lock()
        self._live: list[Revision] | None = None
        self._by_label: dict[str, list[Revision]] = {}
        self._last_begun = 0

    def live(self) -> list[Revision]:
        """Return the committed revisions that have not been superseded, oldest first."""
        with self._lock:
            if (
                self._live is None
                or self._begun(self._live[-1].number + 1 if self._live else 1).exists()
            ):
                self._list()
            return list(self._live)

    def labelled(self, label: str) -> list[Revision]:
        """Return all revisions committed with the given label, including superseded ones, oldest first."""
        self.live()
        with self._lock:
            return list(self._by_label.get(label, ()))

    def exists(self) -> bool:
        """Return whether any revision has been committed."""
        return bool(self.live())

    @contextmanager
    def writing(
        self, label: str = "", replacing_from: int | None = None
    ) -> Iterator[str]:
        """Yield a new revision directory and commit it if the block exits without an error."""
        self.live()
        number = self._last_begun = self._last_begun + 1
        self._begun(number).touch()
        yield self._folder(number)
        mode = "append" if replacing_from is None else f"replace{replacing_from or ''}"
        marker = f"_published-{number}-{mode}-{quote(label, safe='')}"
        with self._lock:
            HadoopPath(self.spark, f"{self.path}/{marker}").touch()
            self._note(self._revision(_COMMIT_MARKER_PATTERN.fullmatch(marker)))

    def _list(self) -> None:
        names = HadoopPath(self.spark, self.path).names()
        self._live, self._by_label, self._last_begun = (
            [],
            {},
            max(_numbers(names), default=0),
        )
        for revision in sorted(
            map(
                self._revision,
                filter(None, map(_COMMIT_MARKER_PATTERN.fullmatch, names)),
            )
        ):
            self._note(revision)

    def _revision(self, marker_match: re.Match) -> Revision:
        number, is_append, first, label = marker_match.groups()
        return Revision(
            int(number),
            self._folder(int(number)),
            int(number if is_append else first or 0),
            unquote(label),
        )

    def _note(self, revision: Revision) -> None:
        while self._live and self._live[-1].number >= revision.first:
            self._live.pop()
        self._live.append(revision)
        if revision.label:
            self._by_label.setdefault(revision.label, []).append(revision)

    def _begun(self, number: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/_begun/{number}")

    def _folder(self, number: int) -> str:
        return f"{self.path}/revision={number}"

    def _scan(self, folders: Sequence[str], schema: StructType | None) -> DataFrame:
        if not folders:
            if schema is None:
                raise FileNotFoundError(f"Nothing has been stored in {self.path}.")
            return create_local_df(self.spark, [], schema)
        reader = self.spark.read.option("basePath", self.path)
        return (reader if schema is None else reader.schema(schema)).parquet(*folders)


class Table(RevisionLog):
    """A table that supports full overwrites and appends. With a schema, it reads as empty before the first write.

    If appended rows are updates, ``combine`` merges any consecutive revisions into the equivalent of a single one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        super().__init__(spark, path)
        self.schema = schema
        self._combine = combine

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes."""
        return self.rows_of(self.live())

    def rows_of(self, revisions: Sequence[Revision]) -> DataFrame:
        """Read and merge the given revisions."""
        rows = self._scan(
            [revision.folder for revision in revisions], self.schema
        ).drop("revision")
        return self._combine(rows) if len(revisions) > 1 else rows

    def replace(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table and return the written rows."""
        return self.write(rows, label, replacing_from=0)

    def append(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Append rows and return them as stored. Idempotent per label: an already committed label skips the write."""
        existing_revisions = self.labelled(label)
        return (
            self.rows_of(existing_revisions)
            if existing_revisions
            else self.write(rows, label)
        )

    def write(
        self, rows: DataFrame, label: str = "", replacing_from: int | None = None
    ) -> DataFrame:
        """Commit a new revision, even if the label already exists, and return the written rows."""
        self.schema = self.schema or rows.schema
        with self.writing(label, replacing_from) as folder:
            return self._store(
                (
                    rows
                    if rows.columns == self.schema.names
                    else rows.select(self.schema.names)
                ),
                folder,
            )

    def compact(self) -> None:
        """Merge the most recent revisions into one if there are more than ``MAX_LIVE_REVISIONS``.

        Compaction is size-tiered: a revision larger than all later ones combined is left as is. Small
        updates therefore don't rewrite a large table, and each row is rewritten only O(log n) times.
        """
        revisions = self.live()
        if len(revisions) > MAX_LIVE_REVISIONS:
            sizes = [
                HadoopPath(self.spark, revision.folder).size() for revision in revisions
            ]
            start = next(
                (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
                len(revisions) - 2,
            )
            self.write(
                self.rows_of(revisions[start:]), replacing_from=revisions[start].number
            )

    def superseded(self) -> list[str]:
        """Return the directories of superseded or incomplete revisions, which new readers never open."""
        live_numbers = {revision.number for revision in self.live()}
        stale_numbers = (
            set(_numbers(HadoopPath(self.spark, self.path).names())) - live_numbers
        )
        return [
            self._folder(number)
            for number in sorted(stale_numbers)
            if number < max(live_numbers, default=0)
        ]

    def _store(self, rows: DataFrame, folder: str) -> DataFrame:
        return write_parquet(rows, folder)


class KeyedTable(Table):
    """A table with one row per key, where appends act as upserts.

    Uses merge-on-read: updates write only the changed rows, and readers select the latest row per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | None = None,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys present in ``only``."""
        return self.rows_of(self.live(), only)

    def rows_of(
        self, revisions: Sequence[Revision], only: DataFrame | None = None
    ) -> DataFrame:
        rows = self._all_versions(revisions, only)
        columns = [
            name for name in (self.schema or rows.schema).names if name != "revision"
        ]
        if len(revisions) > 1:
            rows = top_n_per_group(
                rows, self.keys, [F.col("revision").cast("long").desc()]
            )
        return rows.select(*columns)

    def _all_versions(
        self, revisions: Sequence[Revision], only: DataFrame | None
    ) -> DataFrame:
        rows = self._scan([revision.folder for revision in revisions], self.schema)
        return (
            rows
            if only is None
            else rows.join(only.select(*self.keys), self.keys, "left_semi")
        )


class BucketedTable(KeyedTable):
    """A keyed table bucketed by its single key column. Lookups shuffle only the lookup keys, not the stored rows."""

    def _all_versions(
        self, revisions: Sequence[Revision], only: DataFrame | None
    ) -> DataFrame:
        def read_revision(revision: Revision) -> DataFrame:
            rows = read_bucketed_table(
                self.spark, revision.folder, *self.keys, self.schema
            )
            if only is not None:
                rows = rows.join(
                    only.select(*self.keys).hint("shuffle_hash"), self.keys, "left_semi"
                )
            return rows.withColumn("revision", F.lit(revision.number))

        return (
            union_all(map(read_revision, revisions))
            if revisions
            else self._scan([], self.schema)
        )

    def _store(self, rows: DataFrame, folder: str) -> DataFrame:
        with working_tables(self.spark) as materialize:
            return write_bucketed_table(materialize(rows), folder, *self.keys)


class PartitionedTable(RevisionLog):
    """A table whose partitions, such as runs or dates, can be overwritten independently."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        column: str,
        kind: DataType = STRING,
        schema: StructType | None = None,
    ):
        """``schema`` excludes the partition column."""
        super().__init__(spark, path)
        self.column = StructField(column, kind)
        self.schema = schema

    def folders(self) -> dict[str, str]:
        """Map each partition value, as a string, to its current directory."""
        return dict(self._partitions())

    def folder(self, value: str) -> str | None:
        """Return the current directory of one partition without listing the others."""
        for revision in reversed(self.live()):
            folder = self._partition(revision.folder, value)
            if (
                revision.label == value
                if revision.label
                else HadoopPath(self.spark, folder).exists()
            ):
                return folder
        return None

    def read(self, value: str | None = None) -> DataFrame:
        """Read one partition, excluding the partition column. Defaults to the maximum partition value."""
        folder = self.folder(
            max(self.folders(), default="") if value is None else value
        )
        return self._scan([folder] if folder else [], self.schema).drop(
            "revision", self.column.name
        )

    def read_all(self) -> DataFrame:
        """Read all partitions, including the partition column."""
        schema = self.schema and StructType([self.column, *self.schema])
        rows = self._scan(list(self.folders().values()), schema)
        data_columns = [
            name for name in rows.columns if name not in ("revision", self.column.name)
        ]
        return rows.select(
            F.col(self.column.name).cast(self.column.dataType), *data_columns
        )

    def replace(self, value: str, rows: DataFrame) -> DataFrame:
        """Overwrite one partition and return the written rows."""
        with self.writing(value) as folder:
            return write_parquet(rows, self._partition(folder, value))

    def replace_many(
        self, rows: DataFrame, values: Sequence[str] = (), then_by: Sequence[str] = ()
    ) -> DataFrame:
        """Atomically overwrite the partitions present in ``rows`` and return the written rows.

        Partitions listed in ``values`` are overwritten even if they receive no rows. ``then_by`` lists
        the subpartition columns.
        """
        with self.writing() as folder:
            rows.write.partitionBy(self.column.name, *then_by).parquet(folder)
            for value in values:
                HadoopPath(self.spark, self._partition(folder, value)).make_folder()
        return self.spark.read.schema(rows.schema).parquet(folder).select(*rows.columns)

    def superseded(self) -> list[str]:
        """Return the partition directories superseded by later writes."""
        current_folders = self.folders()
        return [
            folder
            for value, folder in self._partitions()
            if current_folders[value] != folder
        ]

    def _partition(self, folder: str, value: str) -> str:
        escaped = _ESCAPED_CHARS_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", value
        )
        return f"{folder}/{self.column.name}={escaped}"

    def _partitions(self) -> Iterator[tuple[str, str]]:
        prefix = f"{self.column.name}="
        for revision in self.live():
            if revision.label:
                yield revision.label, self._partition(revision.folder, revision.label)
                continue
            for name in HadoopPath(self.spark, revision.folder).names():
                if name.startswith(prefix):
                    yield unquote(
                        name.removeprefix(prefix)
                    ), f"{revision.folder}/{name}"


def _numbers(names: Sequence[str]) -> Iterator[int]:
    return (
        int(match[1]) for match in map(_REVISION_DIR_PATTERN.fullmatch, names) if match
    )
