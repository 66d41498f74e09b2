"""Folder utilities for any file system that Spark can read."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from datetime import UTC, datetime

from pyspark.sql import SparkSession

_EXPECTED = "_expected-"


class Folder:
    """A path resolved with the same Hadoop file systems and credentials as Spark's readers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)

    @property
    def path(self) -> str:
        """The fully qualified path, in the form Spark reports for the files it contains."""
        return self._path.toString()

    @property
    def arrow_uri(self) -> str:
        """The URI that tasks use to open the folder with ``pyarrow.fs``."""
        scheme, rest = self._path.toUri().toASCIIString().split(":", 1)
        return f"{'s3' if scheme == 's3a' else scheme}:{rest}"

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._path).getLength()

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder within this folder. The target must not exist."""
        source, target = (self._new_path(self._path, part) for part in (name, new_name))
        self._files.mkdirs(target.getParent())
        if self.has(new_name) or not self._files.rename(source, target):
            raise FileExistsError(f"{self.path}/{new_name}")

    def has(self, name: str) -> bool:
        return self._files.exists(self._new_path(self._path, name))

    def read_text(self, name: str) -> str:
        """Read a small file in the folder as text."""
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        self.add_bytes(name, text.encode())

    def add_bytes(self, name: str, content: bytes) -> None:
        """Create a small file atomically.

        If concurrent writers use the same name, all but one get a ``FileExistsError``.
        """
        staging_name = f"_draft-{uuid.uuid4().hex}"
        staging_path = self._new_path(self._path, staging_name)
        stream = self._files.create(staging_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        try:
            if not self._link(staging_name, name):
                self.move(staging_name, name)
        finally:
            self._files.delete(staging_path, False)

    def _link(self, name: str, new_name: str) -> bool:
        """Create a hard link if supported, and return whether it was created.

        On a mounted file system, a rename overwrites an existing file, whereas a link fails.
        """
        uri = self._path.toUri()
        if uri.getScheme() != "file":
            return False
        try:
            os.link(*(os.path.join(uri.getPath(), part) for part in (name, new_name)))
        except FileExistsError:
            raise
        except OSError:
            return False
        return True

    def awaits(self, name: str) -> bool:
        """Return whether ``replacing`` has started for a subfolder that is currently missing."""
        return self.has(_EXPECTED + name) and not self.has(name)

    @contextmanager
    def replacing(self, name: str) -> Iterator[str]:
        """Yield a staging path that replaces the subfolder ``name`` on success.

        The previous subfolder is archived under ``_replaced``, which readers ignore.
        ``name`` is briefly missing between the two renames; ``awaits`` distinguishes this from a
        subfolder that was never expected to exist.
        """
        with suppress(FileExistsError):
            self.add_text(_EXPECTED + name, "")
        staging_name = f"draft-{uuid.uuid4().hex}"
        yield f"{self.path}/{staging_name}"
        if self.has(name):
            self.move(name, f"_replaced/{name}-{datetime.now(UTC):%Y%m%dT%H%M%S.%f}")
        self.move(staging_name, name)
