"""Atomic, idempotent append, replace and upsert operations on plain Parquet tables.

``foreachBatch`` may deliver a batch twice, and Parquet does not support updates, so every write is
committed atomically as a numbered subfolder. A job that fails mid-write leaves the table unchanged,
and rewriting the same batch ID is a no-op. A batch that depends on the table passes its own ID as
``before`` when reading, so it sees the same rows on every retry.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.operators.latest import latest_per_key
from tillwatch.operators.lookup import build_key_filter
from tillwatch.parallel import parallel_map
from tillwatch.sinks.folders import Folder
from tillwatch.workspace import counted

# Batch ID for a streaming job's initial rows; its micro-batch IDs start at 0.
SEED_BATCH_ID = -1

# A filter applied when reading a table. It is not called if the table is empty.
RowFilter = Callable[[DataFrame], DataFrame]

_MAX_BUCKET_DEPTH = 16


class _Table:
    """A table of numbered Parquet subfolders. With a ``schema``, it reads as empty until written."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema

    def _write(
        self, rows: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> None:
        self._schema = self._schema or rows.schema
        self._folder.publish(name, rows.write.partitionBy(*partition_by).parquet)

    def _numbers(self, label: str, before: float = math.inf) -> list[int]:
        return [number for number in self._folder.numbers(label) if number < before]

    def _reader(self) -> DataFrameReader:
        return (
            self._spark.read.schema(self._schema) if self._schema else self._spark.read
        )

    def _scan(self, label: str, numbers: Sequence[int]) -> DataFrame:
        """Read the given subfolders, with each one's number in the partition column ``label``."""
        if not numbers and self._schema is None:
            raise FileNotFoundError(f"Nothing has been written to {self._folder.path}")
        if not numbers:
            return self._reader().parquet().limit(0).withColumn(label, F.lit(0))
        paths = [f"{self._folder.path}/{label}={number}" for number in numbers]
        return self._reader().option("basePath", self._folder.path).parquet(*paths)


class AppendTable(_Table):
    """An append-only table. Any Parquet reader, batch or streaming, can read its folder."""

    def batches(self) -> list[int]:
        return self._numbers("batch")

    def append(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Append ``rows`` under ``batch_id``, which defaults to the next ID."""
        if batch_id is None:
            batch_id = max(self.batches(), default=-1) + 1
        self._write(rows, f"batch={batch_id}", partition_by)

    def read(self) -> DataFrame:
        return self._scan("batch", self.batches()).drop("batch")

    def read_batch(self, batch_id: int) -> DataFrame:
        return self._scan("batch", [batch_id]).drop("batch")


class SnapshotTable(_Table):
    """A table that is fully replaced on each write; the highest ``version=`` subfolder is current."""

    # Retain this many versions so that in-flight readers of an older one have time to finish.
    KEPT_VERSIONS = 10

    def replace(
        self,
        rows: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write ``rows`` as ``version``, by default the next one, and return the stored copy."""
        if version is None:
            version = max(self._numbers("version"), default=-1) + 1
        self._write(rows, f"version={version}", partition_by)
        self._folder.retract(
            lambda name: _parse_partition_number(name) <= version - self.KEPT_VERSIONS
        )
        return self._scan("version", [version]).drop("version")

    def read(self, before: float = math.inf) -> DataFrame:
        return self._scan("version", self._numbers("version", before)[-1:]).drop(
            "version"
        )


class _TablePart(NamedTuple):
    """The subfolder ``label=number`` of an :class:`UpsertTable`, current as of that batch ID."""

    label: str
    number: int

    def __str__(self) -> str:
        return f"{self.label}={self.number}"


class UpsertTable(_Table):
    """A merge-on-read table with one row per ``key``, in which a batch only touches relevant data.

    The base rows are stored in ``version=``, and each batch's changed rows in ``batch=``. Once
    enough subfolders accumulate at one level, they are compacted into one at the next level:
    ``merged1=``, ``merged2=`` and so on. The subfolder count therefore grows logarithmically with
    the number of batches.

    Every subfolder is hash-partitioned on ``search_by`` into ``bucket=`` folders, whose number
    depends on its row count. That column must be the same in all versions of a row.
    """

    MERGE_EVERY = 8
    ROWS_PER_BUCKET = 1_000_000

    # Subfolder labels for each compaction level, ordered from oldest data to newest.
    _LABELS = ("version", *(f"merged{level}" for level in range(20, 0, -1)), "batch")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: StructType | str | None = None,
        search_by: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self._key = list(key)
        self._search_by = search_by or self._key[-1]

    def is_unwritten(self, before: float = math.inf) -> bool:
        return not self._parts(before)

    def has_batch(self, batch_id: int) -> bool:
        return any(part.number >= batch_id for part in self._parts())

    def upsert(self, rows: DataFrame, batch_id: int, size: int | None = None) -> None:
        """Upsert ``rows``, which must be unique by key.

        Pass the row count as ``size`` to avoid computing it.
        """
        self._schema = self._schema or rows.schema
        parts = self._parts()
        if parts and parts[-1].number >= batch_id:
            return
        part = _TablePart("batch" if parts else "version", batch_id)
        if size is None and batch_id != SEED_BATCH_ID:
            with counted(rows) as size:
                self._write_buckets(rows, part, size)
        else:
            self._write_buckets(rows, part, rows.count() if size is None else size)
        self._merge_if_due([*parts, part])

    def read(self, before: float = math.inf) -> DataFrame:
        """Return the latest row for each key."""
        return self._current({part: self._whole(part) for part in self._parts(before)})

    def find(
        self, keys_df: DataFrame, before: float, only: RowFilter | None = None
    ) -> DataFrame:
        """Return the latest rows whose ``search_by`` is in ``keys_df``, pruning other buckets.

        If given, ``only`` replaces the key filter on the scanned buckets. It must depend only on
        columns that are the same in all versions of a row.
        """
        buckets_by_part = {
            part: Folder(self._spark, f"{self._folder.path}/{part}").numbers("bucket")
            for part in self._parts(before)
        }
        depth = max(
            (
                buckets[-1].bit_length() - 1
                for buckets in buckets_by_part.values()
                if buckets
            ),
            default=0,
        )
        buckets_to_scan = {1}
        if depth:
            leaf_buckets = (
                keys_df.select(_hash_bucket(self._search_by, depth))
                .distinct()
                .collect()
            )
            buckets_to_scan |= {
                bucket >> shift for (bucket,) in leaf_buckets for shift in range(depth)
            }
        scans = {}
        for part, buckets in buckets_by_part.items():
            if paths := [
                f"{self._folder.path}/{part}/bucket={n}"
                for n in buckets
                if n in buckets_to_scan
            ]:
                scans[part] = self._reader().parquet(*paths)
        return self._current(
            scans, only or build_key_filter(keys_df, self._search_by, self._spread_by())
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Return the rows written by the given batch."""
        label = "batch" if self._folder.has(f"batch={batch_id}") else "version"
        return self._whole(_TablePart(label, batch_id))

    def _spread_by(self) -> str | None:
        return None if self._search_by in self._key else self._key[0]

    def _parts(self, before: float = math.inf) -> list[_TablePart]:
        """List the table's active parts, oldest first, excluding those superseded by compaction."""
        numbers_by_label = self._folder.numbered()
        parts = []
        for label in self._LABELS:
            last_batch_id = parts[-1].number if parts else -math.inf
            parts += [
                _TablePart(label, n)
                for n in numbers_by_label.get(label, [])
                if last_batch_id < n < before
            ]
        return parts

    def _whole(self, part: _TablePart) -> DataFrame:
        rows = self._reader().parquet(f"{self._folder.path}/{part}").drop("bucket")
        # Cache the schema: a later part may be empty and have no file to read it from.
        self._schema = self._schema or rows.schema
        return rows

    def _current(
        self, scans: dict[_TablePart, DataFrame], only: RowFilter | None = None
    ) -> DataFrame:
        """Return the latest row per key. Unfiltered reads avoid sorting the oldest, largest part."""
        if not scans:
            return self._scan("batch", []).drop("batch")
        base_df, *delta_dfs = (
            rows.withColumn("_as_of", F.lit(p.number)) for p, rows in scans.items()
        )
        columns = base_df.columns[:-1]
        if only:
            filtered_df = only(reduce(DataFrame.unionByName, delta_dfs, base_df))
            latest_df = (
                latest_per_key(filtered_df, self._key, ["_as_of"])
                if delta_dfs
                else filtered_df
            )
            return latest_df.select(columns)
        if not delta_dfs:
            return base_df.select(columns)
        changes_df = reduce(DataFrame.unionByName, delta_dfs)
        key = F.struct(*self._key)
        changed_keys_df = changes_df.select(key.alias("changed_key"))
        unchanged_df = base_df.join(
            changed_keys_df, key == F.col("changed_key"), "left_anti"
        )
        if len(delta_dfs) > 1:
            changes_df = latest_per_key(changes_df, self._key, ["_as_of"])
        return unchanged_df.unionByName(changes_df).select(columns)

    def _write_buckets(self, rows: DataFrame, part: _TablePart, size: int) -> None:
        depth = min(
            (max(size - 1, 0) // self.ROWS_PER_BUCKET).bit_length(), _MAX_BUCKET_DEPTH
        )
        bucketed_df = rows.withColumn("bucket", _hash_bucket(self._search_by, depth))
        # Rebalancing writes one file for a typical bucket and splits a skewed one across tasks.
        rebalanced_df = bucketed_df.hint("rebalance", "bucket")
        self._write(
            rebalanced_df.sortWithinPartitions("bucket", self._search_by),
            str(part),
            ["bucket"],
        )

    def _merge_if_due(self, parts: list[_TablePart]) -> None:
        """Compact full levels, keeping inputs until the next compaction for retries and readers."""
        in_use = set(map(str, parts))
        while (
            len(to_merge := [p for p in parts if p.label == parts[-1].label])
            >= self.MERGE_EVERY
        ):
            scans = {part: self._whole(part) for part in to_merge}
            merged = _TablePart(
                self._LABELS[self._LABELS.index(to_merge[-1].label) - 1],
                to_merge[-1].number,
            )
            max_row_count = reduce(DataFrame.union, scans.values()).count()
            self._write_buckets(self._current(scans), merged, max_row_count)
            self._folder.retract(
                lambda name: name not in in_use
                and _parse_partition_number(name) < merged.number
            )
            parts = [*parts[: -len(to_merge)], merged]


def save_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as the current version of the table at ``path``, and return the stored copy."""
    return SnapshotTable(rows.sparkSession, path).replace(
        rows, partition_by=partition_by
    )


def save_tables(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Run :func:`save_table` for several tables in parallel, each in a subfolder named after it."""
    spark = next(iter(tables.values())).sparkSession
    saved_dfs = parallel_map(
        spark, lambda name: save_table(tables[name], f"{folder}/{name}"), tables
    )
    return dict(zip(tables, saved_dfs))


def append_tables(folder: str, batch_id: int, **tables: DataFrame) -> None:
    """Append one batch to several tables in parallel, each in a subfolder named after it.

    If the job fails between writes, retrying the batch performs only the missing writes.
    """
    spark = next(iter(tables.values())).sparkSession

    def append(name: str) -> None:
        AppendTable(spark, f"{folder}/{name}").append(tables[name], batch_id)

    parallel_map(spark, append, tables)


def _parse_partition_number(name: str) -> int:
    return int(name.partition("=")[2])


def _hash_bucket(column: str, depth: int) -> Column:
    """Hash ``column`` into ``2 ** depth`` buckets, numbered so that n splits into 2n and 2n + 1."""
    hashed = F.pmod(
        F.xxhash64(F.col(column).cast("string")), F.lit(2**_MAX_BUCKET_DEPTH)
    )
    return F.shiftright(hashed + 2**_MAX_BUCKET_DEPTH, _MAX_BUCKET_DEPTH - depth)
