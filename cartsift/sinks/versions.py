"""Versions of the lake: every finished run leaves a state that stays readable.

Datasets lie in parts that are written once and never changed, ``<dataset>/part=<id>``. A version is a small file that
names its parts of the events and of the abandoned metric, and is written last. So a run that stops halfway leaves no
version, both datasets of a run appear together, and readers keep the last finished version while a run is writing.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

EVENTS = "events"
METRICS = "abandoned_metrics"
_FOLDER = "_versions"


class VersionConflict(RuntimeError):
    """Another run has finished since the version that this one builds on."""


@dataclass(frozen=True)
class Version:
    """The parts that make up one state of the lake, numbered from 1."""

    number: int
    events: tuple[str, ...]
    metrics: str


class VersionedLake:
    """The versions below a lake's root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def _file(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{_FOLDER}/{name}")
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def versions(self) -> list[Version]:
        """All finished versions, in order; files that a stopped writer left incomplete are none."""
        path, files = self._file("")
        found = []
        for status in files.listStatus(path) if files.exists(path) else []:
            stream = files.open(status.getPath())
            text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            stream.close()
            if text.endswith("\n"):
                held = json.loads(text)
                found.append(Version(int(status.getPath().getName()), tuple(held[EVENTS]), held[METRICS]))
        return sorted(found, key=lambda v: v.number)

    def current(self) -> Version | None:
        return next(iter(self.versions()[::-1]), None)

    def version(self, number: int) -> Version:
        return next(v for v in self.versions() if v.number == number)

    def add(self, events: Sequence[str], metrics: str, after: Version | None = None) -> Version:
        """Make written parts the next version. ``after`` is the version that they extend: if it isn't the current one
        any more, ``VersionConflict`` is raised, and the parts stay unused."""
        path, files = self._file("")
        taken = [int(s.getPath().getName()) for s in files.listStatus(path)] if files.exists(path) else []
        if after is not None and after != self.current():
            raise VersionConflict(f"version {after.number} is not the current one of {self.root}")
        version = Version(max(taken, default=0) + 1, tuple(events), metrics)
        path, files = self._file(f"{version.number:010}")
        try:
            stream = files.create(path, False)  # fails if another run takes the same number
        except Exception as error:
            if files.exists(path):
                raise VersionConflict(f"version {version.number} of {self.root} was finished by another run") from error
            raise
        stream.write(bytearray(json.dumps({EVENTS: version.events, METRICS: metrics}).encode() + b"\n"))
        stream.close()
        return version

    def restore(self, number: int) -> Version:
        """Make an earlier version current again, as a new one; nothing is copied."""
        old = self.version(number)
        return self.add(old.events, old.metrics)

    def path(self, dataset: str, part: str) -> str:
        return f"{self.root}/{dataset}/part={part}"

    def read(self, dataset: str, parts: Sequence[str], schema: StructType) -> DataFrame:
        """Rows of some parts of a dataset, with the columns of ``schema``; other parts are not even listed."""
        if not parts:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.root}/{dataset}")
        return reader.parquet(*(self.path(dataset, p) for p in parts)).select(*(f"`{f.name}`" for f in schema.fields))
