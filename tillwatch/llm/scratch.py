"""Store intermediate results as compressed tables in shared storage, to survive executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.sinks.folders import Folder
from tillwatch.workspace import resolve_output_folder


class ScratchTable:
    """A temporary table for iterative jobs. The latest version is kept until the application ends."""

    def __init__(self, spark: SparkSession):
        self._folder = Folder(spark, resolve_output_folder(spark, None))

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write ``rows``, which may derive from the previous version, and read them back."""
        version = self._folder.publish_version(
            rows.write.option("compression", "zstd").parquet
        )
        latest_dir = f"version={version}"
        self._folder.retract(lambda name: name != latest_dir)
        self._folder.retract_at_exit(latest_dir)
        return rows.sparkSession.read.schema(rows.schema).parquet(
            f"{self._folder.path}/{latest_dir}"
        )


def store(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as Parquet, which, unlike a checkpoint, is compressed and columnar."""
    return ScratchTable(rows.sparkSession).replace(rows)
