"""Atomic folder writes on the cluster's file system."""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import SparkSession


class Folder:
    """A folder whose children are written to a staging path and then renamed into place.

    Like Spark's own streaming checkpoints, this requires a file system with atomic renames and
    a single writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
        self._arrays = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils")
        self._files = self._as_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._published: set[str] = set()

    def create(self) -> None:
        """Create the folder if it is missing, so that a stream can watch it from the start."""
        self._files.mkdirs(self._as_path(self.path))

    def has(self, name: str) -> bool:
        return self._files.exists(self._as_path(self.path, name))

    def numbers(self, label: str) -> list[int]:
        """Return the partition numbers of the ``label=number`` children in ascending order."""
        return self.numbered(label).get(label, [])

    def numbered(self, pattern: str = "*") -> dict[str, list[int]]:
        """Return the sorted partition numbers for every label that matches the glob ``pattern``."""
        statuses = self._files.globStatus(self._as_path(self.path, f"{pattern}=*"))
        # Fetch the listing as one string to avoid a JVM round trip per child.
        listing = self._arrays.toString(self._file_util.stat2Paths(statuses))
        numbers_by_label = defaultdict(list)
        for label, number in re.findall(r"/(\w+)=(-?\d+)(?=,|}$)", listing):
            numbers_by_label[label].append(int(number))
        return {label: sorted(numbers) for label, numbers in numbers_by_label.items()}

    def publish(self, name: str, write: Callable[[str], None]) -> None:
        """Atomically create the child ``name`` using ``write``; a no-op if it already exists."""
        if self.has(name):
            return
        # Spark's readers skip names that start with an underscore.
        staging_name = f"_draft-{uuid.uuid4().hex}"
        write(f"{self.path}/{staging_name}")
        source = self._as_path(self.path, staging_name)
        target = self._as_path(self.path, name)
        if self.has(name) or not self._files.rename(source, target):
            raise OSError(
                f"Could not publish {self.path}/{name}; is another job writing there?"
            )
        self._published.add(name)

    def publish_version(self, write: Callable[[str], None]) -> int:
        """Publish the next ``version=number`` child, and return its number."""
        version = max(self.numbers("version"), default=-1) + 1
        self.publish(f"version={version}", write)
        return version

    def newest_version(self) -> int:
        versions = self.numbers("version")
        if not versions:
            raise FileNotFoundError(f"Nothing has been saved in {self.path}")
        return versions[-1]

    def retract_at_exit(self, name: str) -> None:
        """Mark a child for deletion on application exit, if this instance published it."""
        if name in self._published:
            self._files.deleteOnExit(self._as_path(self.path, name))

    def retract(self, is_obsolete: Callable[[str], bool]) -> None:
        """Delete obsolete children, but only those published by this instance."""
        for name in list(filter(is_obsolete, self._published)):
            self._files.delete(self._as_path(self.path, name), True)
            self._published.remove(name)
