"""Directory operations and atomic publishing of output on any Hadoop-compatible file system.

Output from earlier runs is never overwritten or deleted. Superseded output is at most renamed so that Spark ignores
it, and cleanup is left to the storage system's lifecycle rules.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

VERSION_PREFIX = "version="
SUPERSEDED_PREFIX = "_superseded-"

# Spark ignores names that start with a dot, or with an underscore unless they contain an equals sign.
_VISIBLE_GLOB = "[^_.]*"
_COMPLETE = "_COMPLETE"
_COUNTER_PREFIX = "_next-"


class Folder:
    """A path on a Hadoop-compatible file system, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str, parent: "Folder | None" = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        # JVM class and file system lookups add noticeable streaming latency, so reuse the parent's.
        self._path_class = (
            parent._path_class
            if parent
            else getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        )
        self._location = self._path_class(self.path)
        self._files = (
            parent._files
            if parent
            else self._location.getFileSystem(spark._jsc.hadoopConfiguration())
        )

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}", parent=self)

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._files.isFile(self._location)

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        return self._files.getContentSummary(self._location).getLength()

    def modified_at(self) -> float:
        """Return the directory's modification time (when an entry was last added), in epoch seconds."""
        return self._files.getFileStatus(self._location).getModificationTime() / 1000

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._location)

    def names(self, pattern: str = _VISIBLE_GLOB) -> list[str]:
        """List the names of the entries that match a glob pattern."""
        return [entry.getPath().getName() for entry in self._entries(pattern)]

    def count(self, pattern: str = _VISIBLE_GLOB) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._entries(pattern))

    def numbers(self, prefix: str) -> list[int]:
        """Return the numeric suffixes of entries named ``<prefix><number>``, in ascending order."""
        return sorted(
            int(name.removeprefix(prefix)) for name in self.names(f"{prefix}*")
        )

    def reserve(self, count: int = 1) -> int:
        """Reserve the next ``count`` values of this directory's increasing sequence and return the first."""
        if not (counters := self.numbers(_COUNTER_PREFIX)):
            (self / f"{_COUNTER_PREFIX}{count}").create()
            return 0
        (self / f"{_COUNTER_PREFIX}{counters[-1]}").move_to(
            self / f"{_COUNTER_PREFIX}{counters[-1] + count}"
        )
        return counters[-1]

    def move_to(self, target: "Folder") -> None:
        """Rename this directory to ``target``, which must not exist."""
        self._files.mkdirs(target._location.getParent())
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(
                f"Could not publish {target.path}: is another job writing there?"
            )

    def copy_to(self, target: "Folder") -> None:
        """Copy a small directory without running a Spark job."""
        copy = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
        copy(
            self._files,
            self._location,
            target._files,
            target._location,
            False,
            self._files.getConf(),
        )

    def hide(self, name: str) -> "Folder":
        """Rename an entry so that Spark ignores it, and return its new location."""
        hidden = (
            self / f"{SUPERSEDED_PREFIX}{name.replace('=', '-')}-{uuid.uuid4().hex[:8]}"
        )
        (self / name).move_to(hidden)
        return hidden

    def discard(self) -> None:
        """Delete the directory recursively. Use only on directories that the caller created in this run."""
        self._files.delete(self._location, True)

    @contextmanager
    def draft(self) -> Iterator["Folder"]:
        """Yield a hidden staging subdirectory. Anything left in it is deleted on exit."""
        staging_dir = self / f"_draft-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            staging_dir.discard()

    def version(self, version: int) -> "Folder":
        """Return the directory for the given version."""
        return self / f"{VERSION_PREFIX}{version}"

    def newest_version(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        committed = (
            n
            for n in reversed(self.numbers(VERSION_PREFIX))
            if (self.version(n) / _COMPLETE).exists()
        )
        return next(committed, 0)

    def publish_version(self, write: Callable[[str], None]) -> int:
        """Publish the output of ``write`` as the next version and return its number.

        A version is committed by creating an empty marker file, so this is also safe on object stores, where
        directory renames are not atomic.
        """
        version = max(self.numbers(VERSION_PREFIX), default=0) + 1
        with self.draft() as staging_dir:
            write(staging_dir.path)
            staging_dir.move_to(self.version(version))
        self._files.create((self.version(version) / _COMPLETE)._location, False).close()
        return version

    def hide_versions_before(self, version: int) -> dict[int, "Folder"]:
        """Hide older versions from readers that are not version-aware, and return their new locations by version."""
        return {
            n: self.hide(f"{VERSION_PREFIX}{n}")
            for n in self.numbers(VERSION_PREFIX)
            if n < version
        }

    def _entries(self, pattern: str) -> Sequence:
        return self._files.globStatus((self / pattern)._location) or []
