"""Versioned Parquet tables with atomic commits.

Plain Parquet folders support neither row deletes nor atomic overwrites. Here Spark writes every
change to a new folder, and the change is committed once a small version file lists it::

    TABLE/data/write=ID/stored_date=2021-03-30/part-....parquet
    TABLE/versions/7.json

Readers therefore never see a partial write, only affected date partitions are rewritten, and
replayed batches are detected by their batch ID. Replaced files are retained for active readers;
see :mod:`runsift.maintenance.vacuum`.

In a keyed table, an append is an upsert. Scans filter out older revisions (merge-on-read) until
:meth:`Table.fold` drops them during compaction, so an update writes only the changed rows.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number, unix_date
from pyspark.sql.types import StructType

from runsift.functions.times import to_epoch_day
from runsift.session import cached, configure
from runsift.sources.filesystem import FileSystem

# Partition dates as days since the epoch. None represents rows without a partition date.
Days = Collection[int | None]
Transform = Callable[[DataFrame], DataFrame]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Multiple row groups make a file splittable across tasks and let time filters skip most of it.
_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": "131072"}

# A row is rewritten each time the number of writes to its partition grows by this factor.
_COMPACTION_FACTOR = 8


class ConcurrentChangeError(RuntimeError):
    """A concurrent job replaced the rows being rewritten. Retry the operation."""


class BatchId(NamedTuple):
    """Idempotency key for a write. Streams increment ``number`` with each micro-batch."""

    name: str
    number: int = 0


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its active folders and the last committed number for each batch name."""

    number: int
    schema: str
    day_column: str | None
    folders: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    key: list[str] = field(default_factory=list)

    @property
    def days(self) -> set[int | None]:
        return set(map(day_of, self.folders))

    def folders_of(self, days: Days | None) -> list[str]:
        return [
            folder for folder in self.folders if days is None or day_of(folder) in days
        ]

    def has(self, batch: BatchId | None) -> bool:
        return (
            batch is not None
            and self.batches.get(batch.name, -math.inf) >= batch.number
        )


def day_of(folder: str) -> int | None:
    """Return a data folder's epoch day, or None for null partitions and unpartitioned tables."""
    partition_value = folder.partition("/")[2].partition("=")[2]
    return (
        None
        if partition_value in ("", _NULL_PARTITION)
        else to_epoch_day(partition_value)
    )


def _get_compaction_level(folder: str) -> int:
    """Return how many times the rows in a data folder have been compacted."""
    write_id = folder.partition("/")[0].removeprefix("write=")
    return int(write_id.rpartition("-")[0] or 0)


class Table:
    """A versioned Parquet table, optionally partitioned by one date column."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure(spark)
        self.path = path.rstrip("/")
        self._files = FileSystem(spark, path)
        versions = [
            int(name.partition(".")[0])
            for name in self._files.names(f"{path}/versions")
        ]
        if not versions:
            raise FileNotFoundError(f"no table at {path}")
        self._last_seen = self.version(max(versions))
        self._ddl = self._last_seen.schema
        self.schema = StructType.fromDDL(self._ddl)
        self.day_column = self._last_seen.day_column
        self.key = self._last_seen.key

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        schema: str,
        day_column: str | None = None,
        key: Sequence[str] = (),
    ) -> Table:
        """Create an empty table. If one exists, leave it unchanged and raise FileExistsError.

        The ``key`` columns uniquely identify a row within its date partition.
        """
        if key:
            schema = f"{schema}, _revision bigint, _deleted boolean"
        version_json = json.dumps(
            asdict(TableVersion(0, schema, day_column, key=list(key)))
        )
        fs = FileSystem(spark, path)
        if not fs.publish_text(
            f"{path}/versions/0.json", version_json, f"{path}/staging"
        ):
            raise FileExistsError(f"there already is a table at {path}")
        return cls(spark, path)

    @classmethod
    def ensure(
        cls,
        spark: SparkSession,
        path: str,
        schema: str,
        day_column: str | None = None,
        key: Sequence[str] = (),
    ) -> Table:
        """Open the table, creating it if it does not exist."""
        try:
            return cls(spark, path)
        except FileNotFoundError:
            return cls.create(spark, path, schema, day_column, key)

    def companion(self, name: str, schema: str, day_column: str | None = None) -> Table:
        """Get or create an auxiliary table under this table's path, such as its quarantine."""
        return Table.ensure(self.spark, f"{self.path}/{name}", schema, day_column)

    def version(self, number: int | None = None) -> TableVersion:
        """Return the given table version, or the latest by default."""
        if number is not None:
            return TableVersion(
                **json.loads(self._files.read_text(self._version_path(number)))
            )
        current = self._last_seen
        while self._files.exists(self._version_path(current.number + 1)):
            current = self.version(current.number + 1)
        self._last_seen = current
        return current

    def scan(self, days: Days | None = None) -> DataFrame:
        """Read the current snapshot, optionally only ``days``. Later commits do not affect it."""
        df = self.read(self.version().folders_of(days))
        if not self.key:
            return df
        return (
            self._newest(df)
            .filter("_deleted IS NOT TRUE")
            .drop("_revision", "_deleted")
        )

    def read(self, folders: Collection[str]) -> DataFrame:
        """Read the rows in the given data folders."""
        if not folders:
            return self._conform(self.spark.range(0).limit(0).drop("id"))
        reader = self.spark.read.schema(f"{self._ddl}, write string")
        df = reader.option("basePath", f"{self.path}/data").parquet(
            *self.locate(folders)
        )
        return df.selectExpr(*self.schema.names)

    def locate(self, folders: Collection[str]) -> list[str]:
        """Return the full paths of the given data folders."""
        return [f"{self.path}/data/{folder}" for folder in folders]

    def stored_days_in(self, df: DataFrame) -> set[int | None]:
        """Return the date partitions present in both the table and ``df``."""
        stored_days = self.version().days
        if not stored_days or self.day_column is None:
            return stored_days
        days_df = df.select(unix_date(self.day_column)).distinct()
        return stored_days & {day for (day,) in days_df.collect()}

    def append(
        self, df: DataFrame, batch: BatchId | None = None, *, rebalance: bool = True
    ) -> list[str]:
        """Append rows and return the new folders. Columns missing from ``df`` are stored as null.

        Rebalancing coalesces small partitions into few files and splits large ones across tasks.
        Disable it to avoid the shuffle if ``df`` is already partitioned by date. In a keyed table,
        a row with ``_deleted`` set to true is a tombstone that deletes its key.
        """
        version = self.version()
        if version.has(batch):
            return []
        if self.key:
            df = df.withColumn("_revision", lit(version.number))
        return self._commit([], self._write(df, rebalance), batch)

    def append_missing(self, df: DataFrame, join_keys: Collection[str]) -> list[str]:
        """Append only rows whose keys are not yet in the table, making reruns idempotent."""
        return self.append(
            df.join(self.scan().select(*join_keys), list(join_keys), "anti")
        )

    def rewrite(
        self,
        transform: Transform,
        days: Days | None = None,
        batch: BatchId | None = None,
        *,
        rebalance: bool = True,
    ) -> list[str]:
        """Rewrite the given date partitions (default: all) by applying ``transform`` to them.

        Output rows that belong to other partitions are appended. Return the new folders.
        """
        version = self.version()
        if version.has(batch):
            return []
        old_folders = version.folders_of(days)
        return self.replace(
            old_folders, transform(self.read(old_folders)), batch, rebalance=rebalance
        )

    def replace(
        self,
        folders: Collection[str],
        df: DataFrame,
        batch: BatchId | None = None,
        *,
        rebalance: bool = True,
    ) -> list[str]:
        """Replace the given data folders with ``df`` and return the new folders."""
        return self._commit(folders, self._write(df, rebalance), batch)

    def merge(
        self, updates: DataFrame, combine: Transform, batch: BatchId | None = None
    ) -> None:
        """Rewrite affected partitions by applying ``combine`` to their rows plus ``updates``."""
        version = self.version()
        if version.has(batch):
            return
        if not version.folders:
            self.rewrite(
                lambda existing: combine(existing.unionByName(updates)), None, batch
            )
            return
        with cached(updates):
            days = self.stored_days_in(updates)
            self.rewrite(
                lambda existing: combine(existing.unionByName(updates)), days, batch
            )

    def fold(self, combine: Transform | None = None) -> None:
        """Compact a partition's folders once enough accumulate at the same compaction level.

        Only folders at the same level are merged, applying ``combine`` if given. Called after every
        append, this keeps both the folders per partition and the write amplification logarithmic
        in the number of appends.
        """
        folder_groups = defaultdict(list)
        for folder in self.version().folders:
            folder_groups[_get_compaction_level(folder), day_of(folder)].append(folder)
        eligible_by_level = defaultdict(list)
        for (level, _), group in folder_groups.items():
            if len(group) >= _COMPACTION_FACTOR:
                eligible_by_level[level] += group
        for level, folders in eligible_by_level.items():
            df = self._newest(self.read(folders)) if self.key else self.read(folders)
            compacted_folders = self._write(
                combine(df) if combine else df, True, level + 1
            )
            self._commit(folders, compacted_folders, None)

    def retire(self, folders: Collection[str], batch: BatchId | None = None) -> None:
        """Remove whole data folders from the table in a metadata-only commit."""
        self._commit(folders, [], batch)

    def _newest(self, df: DataFrame) -> DataFrame:
        partition_columns = [self.day_column] if self.day_column else []
        window = Window.partitionBy(*partition_columns, *self.key).orderBy(
            desc("_revision")
        )
        ranked = df.withColumn("_age", row_number().over(window))
        return ranked.filter("_age = 1").drop("_age")

    def _conform(self, df: DataFrame) -> DataFrame:
        input_columns = set(df.columns)
        return df.selectExpr(
            *[
                f"CAST({column.name if column.name in input_columns else 'NULL'}"
                f" AS {column.dataType.simpleString()}) AS {column.name}"
                for column in self.schema
            ]
        )

    def _write(
        self, df: DataFrame, rebalance: bool, compaction_level: int = 0
    ) -> list[str]:
        output_path = self._files.new_folder(
            f"{self.path}/data/write={compaction_level}-"
        )
        folder = output_path.rpartition("/")[2]
        partition_columns = [self.day_column] if self.day_column else []
        df = self._conform(df)
        if rebalance:
            df = df.hint("rebalance", *partition_columns)
        df.write.options(**_ROW_GROUP_OPTIONS).partitionBy(*partition_columns).parquet(
            output_path
        )
        if not partition_columns:
            return [folder]
        return [
            f"{folder}/{name}" for name in self._files.names(output_path) if "=" in name
        ]

    def _commit(
        self, removed: Collection[str], added: list[str], batch: BatchId | None
    ) -> list[str]:
        """Commit the next version optimistically, retrying on top of any concurrent commits."""
        while True:
            current = self.version()
            if current.has(batch):
                return []
            if not set(removed) <= set(current.folders):
                raise ConcurrentChangeError(self.path)
            next_version = replace(
                current,
                number=current.number + 1,
                folders=sorted(set(current.folders).difference(removed).union(added)),
                batches={**current.batches, **dict([batch] if batch else [])},
            )
            path = self._version_path(next_version.number)
            version_json = json.dumps(asdict(next_version))
            if self._files.publish_text(path, version_json, f"{self.path}/staging"):
                return added
            if not self._files.exists(path):
                raise OSError(f"could not write {path}")

    def _version_path(self, number: int) -> str:
        return f"{self.path}/versions/{number}.json"
