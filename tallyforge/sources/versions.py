"""Versioned output: replace data safely by writing a new version and then updating a pointer.

The CURRENT text file holds the current version's directory name, for this library and other tools.
A partial write is never published and can be retried. Only one writer per directory is supported at
a time. An application deletes only the superseded versions that it wrote itself; use storage
retention policies to expire versions from earlier runs.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tallyforge.sources.workspace import (
    exists,
    resolve_hadoop_path,
    read_text,
    write_text,
)

POINTER_FILE = "CURRENT"
COMPLETE_MARKER = "_COMPLETE"
_VERSION_PATTERN = re.compile(r"v(\d+)-[0-9a-f]{12}")

# Versions this application has published and not yet deleted, keyed by parent directory.
_published_versions: dict[str, list[str]] = defaultdict(list)


class Version(NamedTuple):
    number: int
    path: str


class VersionedFolder:
    """A directory of versions, each containing one or more named tables.

    `spare` is the number of superseded versions to retain for active readers; None retains all.
    """

    def __init__(self, spark: SparkSession, path: str, spare: int | None = 1):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._spare = spare

    def current(self) -> Version | None:
        """Return the current version, or None if there is no complete version."""
        # The pointer file may be read mid-rewrite; if so, fall back to the completion markers.
        with suppress(Py4JJavaError):
            version_name = read_text(self.spark, f"{self.path}/{POINTER_FILE}")
            if match := _VERSION_PATTERN.fullmatch(version_name):
                return Version(int(match[1]), f"{self.path}/{version_name}")
        return self._newest_complete()

    def current_path(self) -> str:
        """Return the current version's path, raising FileNotFoundError if there is none."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"No complete version in {self.path}")
        return version.path

    def read(self, name: str) -> DataFrame:
        """Read a Parquet table from the current version."""
        return self.spark.read.parquet(f"{self.current_path()}/{name}")

    @contextmanager
    def publish(self) -> Iterator[str]:
        """Yield the path of a new version, which becomes current if the block succeeds."""
        previous = self.current()
        version_name = (
            f"v{previous.number + 1 if previous else 1:06d}-{uuid.uuid4().hex[:12]}"
        )
        path = f"{self.path}/{version_name}"
        yield path
        write_text(self.spark, f"{path}/{COMPLETE_MARKER}", "")
        write_text(self.spark, f"{self.path}/{POINTER_FILE}", version_name)

        published_paths = _published_versions[self.path]
        published_paths.append(path)
        while self._spare is not None and len(published_paths) > self._spare + 1:
            file_system, expired_path = resolve_hadoop_path(
                self.spark, published_paths.pop(0)
            )
            file_system.delete(expired_path, True)

    def _newest_complete(self) -> Version | None:
        file_system, root = resolve_hadoop_path(self.spark, self.path)
        entries = file_system.listStatus(root) if file_system.exists(root) else []
        matches = filter(
            None,
            (
                _VERSION_PATTERN.fullmatch(entry.getPath().getName())
                for entry in entries
            ),
        )
        versions = sorted(
            (Version(int(m[1]), f"{self.path}/{m[0]}") for m in matches), reverse=True
        )
        complete = (
            v for v in versions if exists(self.spark, f"{v.path}/{COMPLETE_MARKER}")
        )
        return next(complete, None)
