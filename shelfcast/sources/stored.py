"""Output tables with atomic commits.

Spark's built-in overwrite deletes before it writes, so a failure in between loses the table, and a
job cannot read the table it replaces. Here Spark always writes to a new subdirectory, and a small
commit file then lists the subdirectories that make up the table:

    <folder>/data/write=<token>/[<partition>=<value>/]part-*
    <folder>/_commits/00000001.json

A failure before the commit leaves the previous version intact. An append or upsert writes only its
own rows, and reads resolve each key to its latest write (merge-on-read). Writes of similar size are
periodically compacted, so both their number and the write amplification grow only logarithmically
with table size.

A `StoredTable` deletes its own superseded writes after a grace period, but never deletes data
written by another run. Only one application may write to a table at a time.
"""

import threading
from collections.abc import Callable, Iterable, Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.sources import csv_files, files
from shelfcast.sources.literals import create_small_df
from shelfcast.sources.schemas import BOOLEAN, TEXT, schema_of

# Compact once this many of the most recent writes are of similar size.
WRITES_PER_MERGE = 8

# Retain superseded writes for this many commits, for readers still on an older version.
GRACE_COMMITS = 16

# The write a row belongs to, and whether the row is a tombstone marking its key as deleted.
_METADATA_SCHEMA = schema_of(write=TEXT, _cleared=BOOLEAN)


def _partition_value(path: str) -> str:
    return path.rpartition("=")[2]


def _partition_name(path: str) -> str:
    return path.partition("/")[2]


def _write_name(path: str) -> str:
    return path.partition("/")[0]


class StoredTable:
    """A Parquet, CSV or text table stored in a directory.

    Partition overwrites operate on the first `partition_by` column. Its values must be numbers or
    simple strings with cardinality low enough to list, such as months, buckets, sets or rounds.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        compress_csv: bool = False,
    ):
        self.spark = spark
        self.folder = folder
        self.partition_by = list(partition_by)
        self.file_format = file_format
        self.compress_csv = compress_csv
        self._version_seen = 0
        self._committing = threading.RLock()
        self._last_listed: dict[files.TemporaryFolder, int] = {}

    def exists(self) -> bool:
        return self._latest_commit() is not None

    def paths(self) -> list[str]:
        """Return the data directories referenced by the latest commit."""
        commit = self._latest_commit() or {"paths": []}
        return [f"{self.folder}/data/{path}" for path in commit["paths"]]

    def partitions(self) -> set[str]:
        """Return the values of the first partition column that have rows, as strings."""
        return {_partition_value(path) for path in self.paths()}

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later commits are not visible."""
        commit = self._latest_commit()
        if commit is None:
            raise FileNotFoundError(f"no table is stored in {self.folder}")
        paths = commit["paths"]
        if partitions is not None:
            partition_values = {str(value) for value in partitions}
            paths = [
                path for path in paths if _partition_value(path) in partition_values
            ]
        df = self._newest_rows(commit, paths)
        schema = StructType.fromJson(commit["schema"]).toNullable()
        return (df.filter(F.isnull("_cleared")) if commit["keys"] else df).to(schema)

    def overwrite(
        self, df: DataFrame, before_commit: Callable[[], None] = lambda: None
    ) -> Self:
        """Overwrite the table. `before_commit` runs after the write and can raise to abort."""
        write_dir = self._write(df)
        before_commit()
        return self._commit(df.schema, write_dir, keep=lambda path: False)

    def append(self, df: DataFrame) -> Self:
        return self._commit(
            df.schema, self._write(df), keep=lambda path: True
        )._compact()

    def overwrite_partitions(self, df: DataFrame, partitions: Iterable = ()) -> Self:
        """Overwrite the partitions present in `df`, plus any others listed in `partitions`."""
        write_dir = self._write(df)
        replaced_partitions = {
            *map(_partition_value, self._paths_of(write_dir)),
            *map(str, partitions),
        }
        return self._commit(
            df.schema,
            write_dir,
            keep=lambda path: _partition_value(path) not in replaced_partitions,
        )

    def partitions_of(self, df: DataFrame) -> list:
        """Return the distinct values of the first partition column in `df`."""
        return [
            value for (value,) in df.select(self.partition_by[0]).distinct().collect()
        ]

    def upsert(
        self, df: DataFrame, keys: Sequence[str], cleared: DataFrame | None = None
    ) -> Self:
        """Replace all stored rows whose keys appear in `df` or `cleared` with the rows of `df`.

        The keys must be non-null and must determine the partition.
        """
        changes = df
        if cleared is not None:
            tombstones = cleared.select(
                *keys, *self.partition_by, F.lit(True).alias("_cleared")
            )
            changes = df.unionByName(tombstones, allowMissingColumns=True)
        if self.partition_by:
            changes = changes.hint("rebalance", self.partition_by[0])
        return self._commit(
            df.schema, self._write(changes), lambda path: True, keys
        )._compact()

    def retire_superseded(self) -> None:
        """Move unreferenced data to `_retired`, which plain file readers ignore.

        This includes orphan files from interrupted jobs. DataFrames read before the latest commit
        become invalid.
        """
        data_dir = f"{self.folder}/data"
        active_paths = set(self.paths())
        for name in files.list_names(self.spark, data_dir):
            is_in_use = any(
                path.startswith(f"{data_dir}/{name}/") for path in active_paths
            )
            children = files.list_names(self.spark, f"{data_dir}/{name}")
            for path in (
                [f"{name}/{child}" for child in children] if is_in_use else [name]
            ):
                if f"{data_dir}/{path}" not in active_paths:
                    target = f"{self.folder}/_retired/{path.replace('/', ',')}"
                    files.move(self.spark, f"{data_dir}/{path}", target)

    def _load(self, commit: dict, paths: list[str]) -> DataFrame:
        schema = StructType.fromJson(commit["schema"])
        if commit["keys"]:
            schema = StructType([*schema, *_METADATA_SCHEMA])
        if not paths:
            return create_small_df(self.spark, [], schema)
        return self.spark.read.load(
            [f"{self.folder}/data/{path}" for path in paths],
            format=commit["format"],
            schema=schema,
            basePath=f"{self.folder}/data",
            **(csv_files.read_options() if commit["format"] == "csv" else {}),
        )

    def _newest_rows(self, commit: dict, paths: list[str]) -> DataFrame:
        """Return the rows in `paths` that are not superseded by a later write.

        Only the deltas (the writes after the oldest, base write) are ranked.
        """
        keys = commit["keys"]
        write_names = list(dict.fromkeys(map(_write_name, paths)))
        if not keys or len(write_names) < 2:
            return self._load(commit, paths)
        base_paths = [path for path in paths if _write_name(path) == write_names[0]]
        delta_paths = [path for path in paths if _write_name(path) != write_names[0]]
        # Keys determine the partition, so partitions without deltas can skip the join.
        changed_partitions = set(map(_partition_name, delta_paths))
        unchanged_paths = [
            path
            for path in base_paths
            if _partition_name(path) not in changed_partitions
        ]
        base_df = self._load(
            commit, [path for path in base_paths if path not in unchanged_paths]
        )
        delta_df = self._load(commit, delta_paths)
        write_order = F.array_position(
            F.lit(write_names), F.concat(F.lit("write="), "write")
        )
        recency_rank = F.rank().over(
            Window.partitionBy(*keys).orderBy(write_order.desc())
        )
        latest_df = (
            delta_df.withColumn("_age", recency_rank)
            .filter(F.col("_age") == 1)
            .drop("_age")
        )
        merged_df = base_df.join(delta_df, keys, "left_anti").unionByName(latest_df)
        return (
            merged_df.unionByName(self._load(commit, unchanged_paths))
            if unchanged_paths
            else merged_df
        )

    def _compact(self) -> Self:
        """Compact recent writes, stopping at one over twice the total size of those after it."""
        with self._committing:
            commit, write_names, total_bytes = self._latest_commit(), set(), 0
            for name, size in reversed(commit["sizes"].items()):
                if total_bytes and size > 2 * total_bytes:
                    break
                write_names.add(name)
                total_bytes += size
            if len(write_names) < WRITES_PER_MERGE:
                return self
            input_paths = [
                path for path in commit["paths"] if _write_name(path) in write_names
            ]
            is_full_compaction = len(write_names) == len(commit["sizes"])
            df = (
                self.read()
                if is_full_compaction
                else self._newest_rows(commit, input_paths).drop("write")
            )
            write_dir = self._write(df.hint("rebalance", *self.partition_by[:1]))
            schema = StructType.fromJson(commit["schema"])
            return self._commit(
                schema, write_dir, lambda path: path not in input_paths, commit["keys"]
            )

    def _write(self, df: DataFrame) -> files.TemporaryFolder:
        write_dir = files.TemporaryFolder(self.spark, f"{self.folder}/data", "write=w")
        df.write.save(
            write_dir.path,
            format=self.file_format,
            partitionBy=self.partition_by,
            **(
                csv_files.write_options(self.compress_csv)
                if self.file_format == "csv"
                else {}
            ),
        )
        return write_dir

    def _paths_of(self, write_dir: files.TemporaryFolder) -> list[str]:
        """Return the relative paths of a write's partitions, as recorded in a commit."""
        if not self.partition_by:
            return [write_dir.name]
        return [
            f"{write_dir.name}/{part}"
            for part in files.list_names(self.spark, write_dir.path)
        ]

    def _commit_path(self, version: int) -> str:
        return f"{self.folder}/_commits/{version:08d}.json"

    def _listed_version(self) -> int:
        names = files.list_names(self.spark, f"{self.folder}/_commits")
        return int(names[-1].removesuffix(".json")) if names else 0

    def _latest_commit(self) -> dict | None:
        # Probe forward from the last seen version so long-running streams avoid listing all commits.
        version = self._version_seen or self._listed_version()
        while files.exists(self.spark, self._commit_path(version + 1)):
            version += 1
        self._version_seen = version
        return (
            files.read_json(self.spark, self._commit_path(version)) if version else None
        )

    def _commit(
        self,
        schema: StructType,
        write_dir: files.TemporaryFolder,
        keep: Callable[[str], bool],
        keys: Sequence[str] = (),
    ) -> Self:
        """Commit a version listing the previous paths that pass `keep`, then those in `write_dir`."""
        with self._committing:
            previous = self._latest_commit() or {
                "version": 0,
                "paths": [],
                "sizes": {},
                "keys": [],
            }
            version = previous["version"] + 1
            retained_paths = list(filter(keep, previous["paths"]))
            paths = retained_paths + self._paths_of(write_dir)
            sizes = previous["sizes"] | {
                write_dir.name: files.get_folder_size(self.spark, write_dir.path)
            }
            commit = {
                "version": version,
                "format": self.file_format,
                "schema": schema.jsonValue(),
                "keys": list(keys) or (previous["keys"] if retained_paths else []),
                "paths": paths,
                "sizes": {name: sizes[name] for name in map(_write_name, paths)},
            }
            files.create_json(self.spark, self._commit_path(version), commit)
            self._last_listed[write_dir] = version
            self._expire(commit)
        return self

    def _expire(self, commit: dict) -> None:
        """Delete this instance's writes that no commit has referenced within the grace period."""
        for write_dir, version in list(self._last_listed.items()):
            if write_dir.name in commit["sizes"]:
                self._last_listed[write_dir] = commit["version"]
            elif commit["version"] - version > GRACE_COMMITS:
                write_dir.delete()
                del self._last_listed[write_dir]


def store(df: DataFrame, folder: str, file_format: str = "parquet") -> DataFrame:
    """Overwrite the table in `folder` with `df`, then read it back and return the result."""
    return (
        StoredTable(df.sparkSession, folder, file_format=file_format)
        .overwrite(df)
        .read()
    )
