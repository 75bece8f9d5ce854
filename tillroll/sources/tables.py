"""Parquet tables with atomic commits, which stay readable if a job fails mid-write.

Overwriting a Parquet folder deletes the old rows before the new ones exist, and cannot read the data it
replaces. Instead, every write goes to a new folder, and a small commit file, written last, lists the folders
that make up the table. Nothing is deleted: :meth:`Table.retired_folders` lists what retention may remove.
Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Callable, Collection, Mapping
from copy import copy
from dataclasses import asdict, dataclass, replace
from functools import reduce
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.times import month_label_sql
from tillroll.operators.skew import lookup_join
from tillroll.sources import files
from tillroll.sources.scratch import releasing_shuffles

CommitMetadata = Mapping[str, Any]

# Newer folders are compacted with an older one once their total size reaches this fraction of its size.
COMPACTION_THRESHOLD = 0.5
# Lookups of up to this many keys use a filter pushed down to Parquet's indexes; larger ones use a join.
FILTERED_KEYS = 500


@dataclass(frozen=True)
class Commit:
    """A complete table snapshot. ``note`` holds the commit metadata supplied by writers.

    If ``key`` is set, rows in later folders override rows with the same key in earlier folders.
    """

    version: int
    schema: dict[str, Any]
    folders: list[str]
    note: dict[str, Any]
    key: str | None = None


class Table:
    """A Parquet table with atomic overwrite, append and upsert operations."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._compression: str | None = None

    def packed(self) -> Self:
        """Return a table handle that writes with Zstandard, for bulk stages with repeated names and vectors."""
        compressed_table = copy(self)
        compressed_table._compression = "zstd"
        return compressed_table

    def last_commit(self) -> Commit | None:
        """Return the latest commit, or ``None`` if nothing has been committed yet."""
        path = files.last_glob_match(self.spark, f"{self.path}/_commits/*.json")
        return (
            Commit(**json.loads(files.read_bytes(self.spark, path))) if path else None
        )

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.last_commit() is not None

    def note(self) -> dict[str, Any]:
        """Return the accumulated commit metadata, with later values overriding earlier ones."""
        commit = self.last_commit()
        return commit.note if commit else {}

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._scan(self._current())

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read the current rows that match the single-column ``keys_df`` on the column of the same name."""
        (key,), keys_df = keys_df.columns, keys_df.distinct()
        key_values = [value for (value,) in keys_df.take(FILTERED_KEYS + 1)]
        if len(key_values) <= FILTERED_KEYS:
            return self.read().filter(F.col(key).isin(key_values))
        return lookup_join(self.read(), keys_df, key, "left_semi")

    def replace(self, df: DataFrame, note: CommitMetadata | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the new snapshot."""
        return self._commit(df, note, keep=lambda folder: False)

    def append(self, df: DataFrame, note: CommitMetadata | None = None) -> DataFrame:
        """Append ``df`` and return the new snapshot."""
        return self._commit(df, note, keep=lambda folder: True)

    def upsert(
        self,
        df: DataFrame,
        key: str,
        note: CommitMetadata | None = None,
        removed: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert ``df`` by ``key``, a column name or SQL expression, and return the new snapshot.

        All existing rows with a matching key are replaced, and those whose key is in the single-column DataFrame
        ``removed`` are deleted. Null keys never match. Only the changes are written, as a new delta folder.
        Folders of similar size are compacted, which keeps the folder count low and rewrites each row a
        logarithmic number of times.
        """
        previous = self.last_commit()
        if previous and previous.key != key and len(previous.folders) > 1:
            raise ValueError(
                f"{self.path} has several folders and is not keyed by {key}; replace it first"
            )
        commit = replace(self._next(df, note), key=key)
        if previous and removed is not None:
            df = df.unionByName(
                removed.toDF("_removed").dropna().distinct(), allowMissingColumns=True
            )
        folders = [*commit.folders, self._write_sorted(df, commit)]
        sizes = [
            files.total_bytes(self.spark, f"{self.path}/{folder}") for folder in folders
        ]
        for start in range(len(folders) - 1):
            if sum(sizes[start + 1 :]) >= COMPACTION_THRESHOLD * sizes[start]:
                merged = self._overlay(commit, folders[start:])
                folders[start:] = [
                    self._write_sorted(
                        merged if start else merged.filter("_removed IS NULL"), commit
                    )
                ]
                break
        return self._publish(replace(commit, folders=folders))

    def retired_folders(self) -> list[str]:
        """List folders from superseded or failed writes that the current snapshot does not reference."""
        commit = self.last_commit()
        referenced = (
            {folder.partition("/")[0] for folder in commit.folders} if commit else set()
        )
        names = files.list_entry_names(self.spark, self.path)
        return [
            f"{self.path}/{name}"
            for name in names
            if name.startswith("write-") and name not in referenced
        ]

    def _current(self) -> Commit:
        commit = self.last_commit()
        if commit is None:
            raise FileNotFoundError(f"no finished write in {self.path}")
        return commit

    def _next(self, df: DataFrame, note: CommitMetadata | None) -> Commit:
        """Build the next commit, carrying over the previous commit's folders and key."""
        previous = self.last_commit() or Commit(0, {}, [], {})
        metadata = {**previous.note, **(note or {})}
        return replace(
            previous,
            version=previous.version + 1,
            schema=df.schema.jsonValue(),
            note=metadata,
        )

    def _commit(
        self, df: DataFrame, note: CommitMetadata | None, keep: Callable[[str], bool]
    ) -> DataFrame:
        commit = self._next(df, note)
        retained = list(filter(keep, commit.folders))
        if retained and commit.key:
            raise ValueError(f"{self.path} is keyed by {commit.key}; upsert into it")
        return self._publish(
            replace(
                commit,
                folders=retained + self._write(df, _generate_folder_name(commit)),
                key=None,
            )
        )

    def _publish(self, commit: Commit) -> DataFrame:
        files.create_text(
            self.spark,
            f"{self.path}/_commits/{commit.version:08d}.json",
            json.dumps(asdict(commit)),
        )
        return self._scan(commit)

    def _write(self, df: DataFrame, folder: str) -> list[str]:
        with releasing_shuffles(df.sparkSession):
            df.write.parquet(f"{self.path}/{folder}", compression=self._compression)
        return [folder]

    def _write_sorted(self, df: DataFrame, commit: Commit) -> str:
        """Write a folder of files sorted by key, so key lookups read only a few Parquet pages."""
        (folder,) = self._write(
            df.sortWithinPartitions(F.expr(commit.key)), _generate_folder_name(commit)
        )
        return folder

    def _scan(self, commit: Commit) -> DataFrame:
        if commit.key and len(commit.folders) > 1:
            return (
                self._overlay(commit, commit.folders)
                .filter("_removed IS NULL")
                .drop("_removed")
            )
        reader = self.spark.read.schema(StructType.fromJson(commit.schema))
        return reader.parquet(*(f"{self.path}/{folder}" for folder in commit.folders))

    def _overlay(self, commit: Commit, folders: list[str]) -> DataFrame:
        """Merge ``folders``, keeping the rows and ``_removed`` tombstones that no later folder overrides."""
        template_df = self._scan(replace(commit, folders=folders[-1:]))
        reader = self.spark.read.schema(
            template_df.withColumn("_removed", F.expr(commit.key)).schema
        )
        key = F.coalesce(F.expr(commit.key), "_removed")
        *older, latest = (
            reader.parquet(f"{self.path}/{folder}").withColumn("_key", key)
            for folder in folders
        )
        visible_dfs = [latest]
        newer_keys = latest.select("_key")
        for folder_df in reversed(older):
            # Deduplicating the keys as structs forces a new shuffle for the join, so AQE can split skewed partitions.
            distinct_keys = (
                newer_keys.select(F.struct("_key").alias("boxed"))
                .distinct()
                .select("boxed._key")
            )
            visible_dfs.append(folder_df.join(distinct_keys, "_key", "left_anti"))
            newer_keys = newer_keys.union(folder_df.select("_key"))
        return reduce(DataFrame.unionByName, visible_dfs).drop("_key")


class write_parquet_stage(Table):
    """A partitioned table with one folder per partition, so updates rewrite only the affected partitions.

    ``part_sql`` computes a row's partition value. It is stored with the table, and the stored expression takes
    precedence when the table is reopened, so partition assignment stays stable.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_column: str, part_sql: str
    ) -> None:
        super().__init__(spark, path)
        self.part_name = partition_column
        self.part_sql = self.note().get("part_sql", part_sql)

    @classmethod
    def by_month(cls, spark: SparkSession, path: str, column: str) -> Self:
        """Return a table partitioned by calendar month of ``column``, with a separate partition for nulls."""
        return cls(spark, path, "month", month_label_sql(column))

    def parts(self) -> list[str]:
        """Return the sorted values of all non-empty partitions."""
        commit = self.last_commit()
        return (
            sorted({_parse_partition_value(folder) for folder in commit.folders})
            if commit
            else []
        )

    def parts_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values in ``df``, bounded by the table's possible partition count."""
        return {
            value
            for (value,) in df.selectExpr(f"cast({self.part_sql} AS string)")
            .distinct()
            .collect()
        }

    def read_parts(self, partitions: Collection[str]) -> DataFrame:
        """Read the current rows of ``partitions`` without listing files in other folders."""
        commit = self._current()
        return self._scan(
            replace(
                commit,
                folders=[
                    folder
                    for folder in commit.folders
                    if _parse_partition_value(folder) in partitions
                ],
            )
        )

    def replace_parts(
        self,
        df: DataFrame,
        partitions: Collection[str],
        note: CommitMetadata | None = None,
    ) -> DataFrame:
        """Overwrite ``partitions`` with ``df``, whose rows must belong to them. Those with no new rows are emptied."""
        return self._commit(
            df,
            note,
            keep=lambda folder: _parse_partition_value(folder) not in partitions,
        )

    def _write(self, df: DataFrame, folder: str) -> list[str]:
        # Rebalancing keeps the file count low while letting multiple tasks write a skewed partition.
        rebalanced = df.withColumn(self.part_name, F.expr(self.part_sql)).hint(
            "rebalance", self.part_name
        )
        rebalanced.write.partitionBy(self.part_name).parquet(
            f"{self.path}/{folder}", compression=self._compression
        )
        names = files.list_entry_names(self.spark, f"{self.path}/{folder}")
        return [
            f"{folder}/{name}"
            for name in names
            if name.startswith(f"{self.part_name}=")
        ]

    def _commit(
        self, df: DataFrame, note: CommitMetadata | None, keep: Callable[[str], bool]
    ) -> DataFrame:
        return super()._commit(df, {**(note or {}), "part_sql": self.part_sql}, keep)


def parquet_stage(df: DataFrame, base_dir: str, name: str) -> DataFrame:
    """Overwrite the staging table ``name`` under ``base_dir`` and read it back for the next stage."""
    return Table(df.sparkSession, f"{base_dir}/{name}").replace(df)


def _generate_folder_name(commit: Commit) -> str:
    return f"write-{commit.version:08d}-{uuid.uuid4().hex[:8]}"


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
