"""Batch and streaming readers for the input tables, always using their declared schemas.

Each table is stored at ``<data_dir>/<name>.parquet`` as a single Parquet file or a directory.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillwatch.schemas import TABLE_SCHEMAS, Fields, to_ddl
from tillwatch.sinks.folders import Folder

_MIN_BYTES_PER_TASK = 512 * 1024
_TYPICAL_ROW_GROUP_BYTES = 128 * 1024**2


@dataclass(frozen=True)
class Pace:
    """Micro-batch size limits and trigger mode for a stream.

    Without an ``interval``, a job processes the available files and stops. With one, such as
    '10 seconds', it keeps polling for new files. ``max_files`` takes precedence over ``max_bytes``.
    """

    max_files: int | None = None
    max_bytes: int = 64 * 1024**3
    interval: str | None = None

    def source_options(self) -> dict[str, int]:
        if self.max_files:
            return {"maxFilesPerTrigger": self.max_files}
        return {"maxBytesPerTrigger": self.max_bytes}

    def trigger(self) -> dict[str, str | bool]:
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read the table ``name`` with exactly its declared columns.

    Set ``spread`` to repartition a small table across cores for CPU-heavy work such as decoding.
    """
    _require_table(spark, data_dir, name)
    source_df = spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )
    df = source_df.select(*TABLE_SCHEMAS[name])
    return _repartition_small_table(df, data_dir, name) if spread else df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, trigger: Pace = Pace()
) -> DataFrame:
    """Read the table ``name`` as a stream, including files that are added later."""
    _require_table(spark, data_dir, name)
    # The file stream source rejects a single file path, but accepts a glob that matches one file.
    return stream_folder(
        spark, f"{data_dir}/{{{name}.parquet}}", TABLE_SCHEMAS[name], trigger
    )


def stream_folder(
    spark: SparkSession, path: str, fields: Fields, trigger: Pace = Pace()
) -> DataFrame:
    """Read a Parquet directory as a stream, such as a topic published by another job."""
    return (
        spark.readStream.schema(to_ddl(fields))
        .options(**file_stream_options(trigger))
        .parquet(path)
    )


def file_stream_options(trigger: Pace) -> dict[str, str | int]:
    """Return file stream options that pick up every file, regardless of directory depth or age."""
    return {
        **trigger.source_options(),
        "recursiveFileLookup": "true",
        "maxFileAge": "36500d",
    }


def collect_model(df: DataFrame, description: str, max_rows: int) -> list[Row]:
    """Collect model parameters to the driver, raising ``ValueError`` if they exceed ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"Expected at most {max_rows} {description}, but found more")
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], fields: Fields
) -> DataFrame:
    """Create a DataFrame from a few rows of fitted results. Arrow avoids starting a Python worker."""
    columns = {
        name: [row[position] for row in rows] for position, name in enumerate(fields)
    }
    return spark.createDataFrame(pyarrow.table(columns), to_ddl(fields)).coalesce(1)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without running a job or relisting files."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _repartition_small_table(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Repartition a table that has so few row groups that most cores would be idle.

    A scan cannot split a row group. Large tables have enough row groups and are never shuffled here.
    """
    spark = df.sparkSession
    size_bytes = estimate_size_bytes(df)
    target_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_BYTES_PER_TASK
    )
    if target_partitions <= 2 * max(1, size_bytes // _TYPICAL_ROW_GROUP_BYTES):
        return df
    nonempty_partitions = (
        read_table(spark, data_dir, name)
        .select(F.spark_partition_id())
        .distinct()
        .count()
    )
    return (
        df.repartition(target_partitions)
        if target_partitions > 2 * nonempty_partitions
        else df
    )


def _require_table(spark: SparkSession, data_dir: str, name: str) -> None:
    if not Folder(spark, data_dir).has(f"{name}.parquet"):
        raise FileNotFoundError(f"The table {name} is missing from {data_dir}")
