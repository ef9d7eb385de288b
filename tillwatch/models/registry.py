"""Versioned model registry. Each save is published atomically as a new version."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from tillwatch.operators.statistics import FeatureStatistics
from tillwatch.parallel import parallel_map
from tillwatch.sinks.folders import Folder


@dataclass(frozen=True)
class Release:
    """A model and the statistics used to compute its features."""

    version: int
    model: PipelineModel
    statistics: FeatureStatistics


class ModelRegistry:
    """Stores releases in a folder as ``version=N/model`` and ``version=N/statistics``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._loaded: Release | None = None

    def has(self, version: int) -> bool:
        return self._folder.has(f"version={version}")

    def publish(
        self,
        model: PipelineModel,
        statistics: FeatureStatistics,
        version: int | None = None,
    ) -> None:
        """Save as ``version`` (default: the next one). Existing versions are never overwritten."""
        artifacts = {"model": model, "statistics": statistics}

        def write_artifacts(path: str) -> None:
            parallel_map(
                self._spark,
                lambda name: artifacts[name].save(f"{path}/{name}"),
                artifacts,
            )

        if version is None:
            self._folder.publish_version(write_artifacts)
        else:
            self._folder.publish(f"version={version}", write_artifacts)

    def newest(self) -> Release:
        """Return the latest release, cached until a newer version is published."""
        version = self._folder.newest_version()
        if self._loaded is None or self._loaded.version != version:
            path = f"{self._folder.path}/version={version}"
            self._loaded = Release(
                version,
                PipelineModel.load(f"{path}/model"),
                FeatureStatistics.load(self._spark, f"{path}/statistics"),
            )
        return self._loaded
