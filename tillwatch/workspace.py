"""Manage the shared checkpoint folder that holds intermediate results and, by default, job output."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def prepare_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for checkpoints.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tillwatch-"))
    return configured_dir or sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a unique path under the checkpoint folder."""
    return (
        output_dir or f"{prepare_checkpoint_folder(spark)}/tillwatch-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so that executor loss cannot change the result."""
    prepare_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def counted(rows: DataFrame) -> Iterator[int]:
    """Persist ``rows`` until exit and yield the row count. Spark recomputes partitions after executor loss."""
    rows.persist()
    try:
        yield rows.count()
    finally:
        rows.unpersist()
