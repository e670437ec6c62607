"""Versioned outputs that reruns supersede without deleting existing data.

Each run writes a new numbered directory, then commits it with a marker file. Readers use the latest
committed version, so they never see partial output, a failed run leaves the previous version in
place, and a mistyped output path causes no data loss. No atomic rename is required, so this also
works on object stores. Each directory supports only one writer at a time.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from panelwright.sources.actions import run_concurrently

log = logging.getLogger(__name__)

FINISHED_MARKER = "_FINISHED"
LIVE_MANIFEST = "_LIVE"

_GLOB_METACHARACTERS = r"[\\\[\]{}*?]"
_VERSION_NAME = re.compile(r"v(\d{6,})((?:-[a-z]+\d+)*)")
_TAG = re.compile(r"-([a-z]+)(\d+)")


@dataclass(frozen=True)
class Version:
    """One run's output. The directory name encodes its number and tags, e.g. `v000007-batch3`."""

    path: str
    number: int
    tags: Mapping[str, int]


class VersionedFolder:
    """A directory of numbered versions on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def finished(self, **tags: int) -> Iterator[Version]:
        """Yield the committed versions with the given tags, newest first."""
        for version in self._versions():
            if tags.items() <= version.tags.items() and self._files.exists(
                self._marker(version)
            ):
                yield version

    def current(self, **tags: int) -> Version | None:
        """Return the latest committed version with the given tags, or None."""
        return next(self.finished(**tags), None)

    def annotate(self, version: Version, note: str) -> None:
        """Store a short note, such as run parameters, in a committed version's marker file."""
        self._write(self._marker(version), note)

    def note(self, version: Version) -> str:
        """Return the note stored by `annotate`, or an empty string."""
        return self._read(self._marker(version))

    def is_reusable(self, note: str = "", **tags: int) -> bool:
        """Return whether the current version exactly matches the given note and tags."""
        version = self.current()
        reusable = version is not None and (self.note(version), version.tags) == (
            note,
            tags,
        )
        log.info("%s %s", "reusing" if reusable else "writing", self.path)
        return reusable

    def entries(self, directory: str, pattern: str) -> list[str]:
        """List the names matching a glob pattern in a directory on this file system."""
        statuses = self._files.globStatus(
            self._hadoop_path(escape_glob(directory), pattern)
        )
        return [status.getPath().getName() for status in statuses or ()]

    def require(self, number: int | None = None) -> Version:
        """Return the given committed version (default: latest) or raise `FileNotFoundError`."""
        for version in self.finished():
            if number in (None, version.number):
                return version
        raise FileNotFoundError(
            f"no finished version {number or 'at all'} in {self.path}"
        )

    @contextmanager
    def new_version(
        self, keep: Sequence[Version] | None = None, **tags: int
    ) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block succeeds.

        Long-running writers pass the earlier versions that must stay visible as `keep`. These go in
        a manifest that replaces directory listing, so later operations don't scale with history.
        """
        number = max((version.number for version in self._versions()), default=0) + 1
        name = f"v{number:06d}" + "".join(
            f"-{tag}{value}" for tag, value in tags.items()
        )
        version = Version(f"{self.path}/{name}", number, tags)
        if keep is not None or self._files.exists(self._live_list()):
            # Write the manifest first, so a newly committed version is never missing from it.
            live = [*(self._versions() if keep is None else keep), version]
            self._write(
                self._live_list(), " ".join(v.path.split("/")[-1] for v in live) + "\n"
            )
        yield version
        self._files.create(self._marker(version), False).close()

    def _versions(self) -> list[Version]:
        manifest = self._read(self._live_list())
        names = (
            manifest.split()
            if manifest.endswith("\n")
            else self.entries(self.path, "v[0-9]*")
        )
        matches = map(_VERSION_NAME.fullmatch, names)
        versions = [
            Version(
                f"{self.path}/{match[0]}",
                int(match[1]),
                {tag: int(value) for tag, value in _TAG.findall(match[2])},
            )
            for match in matches
            if match
        ]
        return sorted(versions, key=lambda version: version.number, reverse=True)

    def _marker(self, version: Version):
        return self._hadoop_path(f"{version.path}/{FINISHED_MARKER}")

    def _live_list(self):
        return self._hadoop_path(f"{self.path}/{LIVE_MANIFEST}")

    def _write(self, path, text: str) -> None:
        with closing(self._files.create(path, True)) as file:
            file.write(text.encode())

    def _read(self, path) -> str:
        """Read a small text file. Return "" if missing or unreadable after an interrupted write."""
        if self._files.exists(path):
            with suppress(Py4JJavaError), closing(self._files.open(path)) as file:
                return bytes(file.readAllBytes()).decode()
        return ""


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(_GLOB_METACHARACTERS, r"\\\g<0>", str(path))


def publish(
    spark: SparkSession, path: str, tables: Mapping[str, DataFrame], **tags: int
) -> dict[str, DataFrame]:
    """Atomically publish Parquet tables as a new version and return the stored copies."""
    with VersionedFolder(spark, path).new_version(**tags) as version:
        paths = {name: f"{version.path}/{name}" for name in tables}
        run_concurrently(
            spark,
            *[partial(tables[name].write.parquet, paths[name]) for name in tables],
        )
    return {
        name: spark.read.schema(df.schema).parquet(paths[name])
        for name, df in tables.items()
    }


def read_published(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table from the latest version written by `publish`."""
    return spark.read.parquet(f"{VersionedFolder(spark, path).require().path}/{name}")
