"""Parquet tables that support safe overwrites and retries.

Every write goes to a new numbered folder, ``commit=<number>_<token>``, and is committed once Spark writes its
``_SUCCESS`` marker. Failed writes are never visible, and a table can be overwritten from its own contents.
Superseded commits are archived under ``_history``, which Parquet readers skip, so reading the table's folder returns
only its current rows and no stored data is ever deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Container, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slopewise.storage.folders import unique_folder_path, make_folder, glob_paths, move

Schema = StructType | str | None

_COMMIT_MARKER_PATTERN = re.compile(
    r"(?P<folder>.*/commit=(?P<number>\d+)_\w+)/_SUCCESS"
)


class Table:
    """A table stored as a folder of numbered commits.

    If ``schema`` is given, a table with no commits reads as empty. Otherwise the schema comes from the last
    write, or is inferred from the stored files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)
        self._schema = schema

    def commits(self) -> dict[int, str]:
        """Return the folders of completed commits, keyed by commit number, oldest first."""
        markers = map(
            _COMMIT_MARKER_PATTERN.fullmatch,
            glob_paths(self.spark, f"{self.path}/commit=*/_SUCCESS"),
        )
        return {int(marker["number"]): marker["folder"] for marker in markers if marker}

    def _has(self, number: int, commits: Collection[int]) -> bool:
        return number in commits

    def _commit(self, rows: DataFrame, number: int | None) -> None:
        commits = self.commits()
        if number is None:
            number = max(commits, default=-1) + 1
        self._schema = rows.schema
        if self._has(number, commits):
            return
        folder = f"{self.path}/commit={number:010d}_{uuid.uuid4().hex[:12]}"
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(folder, partitionBy=self.partition_by or None)

    def _load(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            if self._schema is None:
                raise FileNotFoundError(f"nothing has been written to {self.path}")
            return self.spark.createDataFrame([], self._schema).limit(0)
        reader = self.spark.read.option("basePath", self.path)
        if self._schema is not None:
            reader = reader.schema(self._schema)
        return reader.parquet(*folders).drop("commit")


class SnapshotTable(Table):
    """A table whose latest commit is a full snapshot of its contents."""

    def _has(self, number: int, commits: Collection[int]) -> bool:
        return number <= max(commits, default=-1)

    def read(self) -> DataFrame:
        """Read the latest snapshot. The DataFrame is valid until the table is overwritten."""
        return self._load(list(self.commits().values())[-1:])

    def replace(self, rows: DataFrame, number: int | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and read it back. The write is skipped for a repeated commit ``number``."""
        self._commit(rows, number)
        *_, latest_folder = self.commits().values()
        for folder in glob_paths(self.spark, f"{self.path}/commit=[0-9]*_*"):
            if folder != latest_folder:
                make_folder(self.spark, f"{self.path}/_history")
                move(
                    self.spark,
                    folder,
                    f"{self.path}/_history/{folder.rpartition('/')[2]}",
                )
        return self._load([latest_folder])

    def upsert(
        self, updates_df: DataFrame, key: str, number: int | None = None
    ) -> DataFrame:
        """Update the rows that match ``updates_df`` on ``key`` and insert the new ones. This is idempotent.

        Keys must be unique in ``updates_df``, and the resulting table has its columns.
        """
        if not self.commits():
            return self.replace(updates_df, number)
        target_df = self.read().select(key, F.struct(*updates_df.columns).alias("old"))
        source_df = updates_df.select(key, F.struct("*").alias("new"))
        merged_df = source_df.join(target_df, key, "full").select(
            F.coalesce("new", "old").alias("row")
        )
        return self.replace(merged_df.select("row.*"), number)


class LogTable(Table):
    """An append-only table that is the union of its commits."""

    def read(self, commit_numbers: Container[int] | None = None) -> DataFrame:
        """Read all commits, or only those in ``commit_numbers``."""
        commits = self.commits().items()
        return self._load(
            [
                folder
                for number, folder in commits
                if commit_numbers is None or number in commit_numbers
            ]
        )

    def append(self, rows: DataFrame, number: int | None = None) -> None:
        """Append rows. The write is skipped for a repeated commit ``number``, which makes retries idempotent."""
        self._commit(rows, number)


class Workspace:
    """The output folder for one job's tables: ``root`` if given, otherwise a new shared folder."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/") if root else unique_folder_path(spark, "job")

    def path(self, name: str) -> str:
        """Return the path of a table or folder in this workspace."""
        return f"{self.root}/{name}"

    def table(
        self, name: str, schema: Schema = None, partition_by: Sequence[str] = ()
    ) -> SnapshotTable:
        """Return the snapshot table with the given name."""
        return SnapshotTable(self.spark, self.path(name), schema, partition_by)

    def log(
        self, name: str, schema: Schema = None, partition_by: Sequence[str] = ()
    ) -> LogTable:
        """Return the append-only table with the given name."""
        return LogTable(self.spark, self.path(name), schema, partition_by)
