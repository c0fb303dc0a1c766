"""Parquet tables with atomic multi-table commits, without a table format on the classpath.

A load writes new folders and then publishes a small JSON manifest that lists the folders of every table. Until then
readers see the previous snapshot, so an interrupted load changes nothing and is safe to retry. Only the affected
partitions are read and rewritten. A store supports one writer at a time.
"""

import uuid
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from dunlake.operators.skew import LookupTable
from dunlake.sources.files import Folder
from dunlake.sources.scratch import create_scratch_folder

_PARTITION = "part"
_UNPARTITIONED = ""
_MOST_FOLDERS_PER_PARTITION = 32


class AppendResult(NamedTuple):
    """The appended rows, read back from the store, and the partitions they were written to."""

    rows: DataFrame
    partitions: list[str]


class TableStore:
    """The latest committed snapshot of the tables under ``path``, plus this instance's uncommitted changes.

    A ``partition`` argument is a coarse, non-null time period derived from the row's key, such as its month. Every
    write to a table must use the same partition expression.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._commits = Folder(spark, f"{path}/commits")
        latest = self._commits.last_name("*.json")
        self.version = int(latest.removesuffix(".json")) if latest else 0
        self._tables = self._commits.read_json(latest) if latest else {}

    def has(self, table: str) -> bool:
        """Return whether the table has ever been written."""
        return table in self._tables

    def is_empty(self, table: str) -> bool:
        """Return whether the table has no data folders."""
        return not self._folders(table)

    def n_bytes(self, table: str) -> int:
        """Return the total size in bytes of the table's files."""
        return sum(map(self._size, self._folders(table)))

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        if not self.has(table):
            raise FileNotFoundError(
                f"Nothing has been loaded into {table!r} at {self.path}"
            )
        partition_folders = self._tables[table]["folders"]
        selected = [
            name
            for name in partition_folders
            if partitions is None or name in partitions
        ]
        return self._scan(
            table, [folder for name in selected for folder in partition_folders[name]]
        )

    def append(
        self, table: str, df: DataFrame, partition: Column | None = None
    ) -> list[str]:
        """Append rows and return the partitions written."""
        return self.replace(table, df, partition, covering=())

    def append_unseen(
        self, table: str, df: DataFrame, keys: Sequence[str], partition: Column
    ) -> AppendResult:
        """Deduplicate ``df`` and append the rows not already in the table. Rows with equal keys must be identical."""
        new_df = df.distinct()
        if self.has(table):
            batch = LookupTable(new_df, keys)
            stored = self.read(table, _collect_partition_values(batch.table, partition))
            # For a small batch, a semi join finds duplicates during the scan, which avoids shuffling the stored rows.
            new_df = batch.table.join(
                batch.join(stored, "left_semi") if batch.is_small else stored,
                list(keys),
                "left_anti",
            )
        partitions = self.append(table, new_df.select(*df.columns), partition)
        partition_folders = self._tables[table]["folders"]
        return AppendResult(
            self._scan(table, [partition_folders[name][-1] for name in partitions]),
            partitions,
        )

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition: Column | None = None,
        covering: Collection[str] | None = None,
    ) -> list[str]:
        """Overwrite the whole table, or only the partitions in ``covering``, and return the partitions written."""
        written = self._write(table, df, partition)
        existing = (
            self._tables[table]["folders"]
            if self.has(table) and covering is not None
            else {}
        )
        folders = {
            name: list(paths)
            for name, paths in existing.items()
            if name not in covering
        }
        for name, folder in written.items():
            folders.setdefault(name, []).append(folder)
        self._tables[table] = {"schema": df.schema.jsonValue(), "folders": folders}
        return list(written)

    def fold_in(
        self,
        table: str,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        partition: Column | None = None,
    ) -> list[str]:
        """Upsert rows, combining those that share a key with ``merge_fn``, and return the rewritten partitions.

        ``merge_fn`` reduces rows to one per key and preserves their columns. It must be commutative and associative,
        so that the table does not depend on arrival order or batch boundaries.
        """
        if not self.has(table):
            return self.replace(table, merge_fn(df), partition)
        affected = (
            None if partition is None else _collect_partition_values(df, partition)
        )
        return self.replace(
            table,
            merge_fn(self.read(table, affected).unionByName(df)),
            partition,
            affected,
        )

    def clear(self, table: str) -> None:
        """Truncate the table."""
        self._tables[table]["folders"] = {}

    def commit(self) -> None:
        """Atomically publish all changes since the last commit."""
        self._compact()
        self._commits.publish_json(f"{self.version + 1:010}.json", self._tables)
        self.version += 1

    def unused_folders(self) -> list[str]:
        """List folders that were superseded or never committed. Delete them only while no job is using the store."""
        if not self._tables:
            raise FileNotFoundError(f"There is no store at {self.path}")
        unused = []
        for table in Folder(self.spark, f"{self.path}/tables").names("*"):
            used = set(self._folders(table))
            for name in Folder(self.spark, f"{self.path}/tables/{table}").names("*"):
                load_dir = f"tables/{table}/{name}"
                folders = set(self._partition_folders(load_dir).values()) or {load_dir}
                unused += sorted(folders - used) if folders & used else [load_dir]
        return [f"{self.path}/{folder}" for folder in unused]

    def _compact(self) -> None:
        """Compact fragmented partitions, skipping the largest folders while each exceeds all smaller ones combined."""
        for table, entry in self._tables.items():
            for folders in entry["folders"].values():
                if len(folders) > _MOST_FOLDERS_PER_PARTITION:
                    sizes, by_size = zip(
                        *sorted((self._size(folder), folder) for folder in folders)
                    )
                    n_small = max(
                        (
                            n + 1
                            for n in range(len(sizes))
                            if sizes[n] <= sum(sizes[:n])
                        ),
                        default=2,
                    )
                    merged = self._write(
                        table,
                        self._scan(table, by_size[:n_small]).hint("rebalance"),
                        None,
                    )
                    folders[:] = [*by_size[n_small:], *merged.values()]

    def _folders(self, table: str) -> list[str]:
        partition_folders = (
            self._tables[table]["folders"].values() if self.has(table) else ()
        )
        return [folder for folders in partition_folders for folder in folders]

    def _size(self, folder: str) -> int:
        return Folder(self.spark, f"{self.path}/{folder}").n_bytes()

    def _scan(self, table: str, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self._tables[table]["schema"])
        if not folders:
            return self.spark.range(0).select(
                *(lit(None).cast(f.dataType).alias(f.name) for f in schema)
            )
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )

    def _write(
        self, table: str, df: DataFrame, partition: Column | None
    ) -> dict[str, str]:
        load_dir = f"tables/{table}/{uuid.uuid4().hex}"
        if partition is None:
            df.write.parquet(f"{self.path}/{load_dir}")
            return {_UNPARTITIONED: load_dir}
        df.withColumn(_PARTITION, partition).write.partitionBy(_PARTITION).parquet(
            f"{self.path}/{load_dir}"
        )
        return self._partition_folders(load_dir)

    def _partition_folders(self, load_dir: str) -> dict[str, str]:
        names = Folder(self.spark, f"{self.path}/{load_dir}").names(f"{_PARTITION}=*")
        return {
            name.removeprefix(f"{_PARTITION}="): f"{load_dir}/{name}" for name in names
        }


def open_store(spark: SparkSession, path: str | None) -> TableStore:
    """Open the store at ``path``. Without a path, create a temporary store that is deleted on application exit."""
    return TableStore(spark, path or create_scratch_folder(spark, "store"))


def _collect_partition_values(df: DataFrame, partition: Column) -> list[str]:
    """Collect the distinct partition values. These are time periods, so the result is small at any row count."""
    periods = df.select(partition.alias(_PARTITION)).distinct()
    return [row[0] for row in periods.select(col(_PARTITION).cast("string")).collect()]
