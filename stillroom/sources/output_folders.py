"""Output folders that let tasks write files with custom names.

Each file is written to a staging path through ``pyarrow.fs`` and then moved into place, so a failed
or duplicate task attempt never leaves a partial file at the final path.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from stillroom.shipping import ship_package
from stillroom.sources.folders import Folder


@dataclass(frozen=True)
class OutputFolder:
    """An executor-side handle to an output folder. All names are relative to the folder."""

    uri: str
    drafts: str

    @cached_property
    def _location(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.uri)

    @property
    def files(self) -> fs.FileSystem:
        return self._location[0]

    def path(self, name: str) -> str:
        if ".." in name.split("/"):
            raise ValueError(f"A file path leads out of its folder: {name!r}")
        return f"{self._location[1]}/{name}"

    def has(self, name: str) -> bool:
        return self.files.get_file_info(self.path(name)).is_file

    def new_draft(self) -> str:
        return f"{self.drafts}/{uuid.uuid4().hex}"

    def open_draft(self, staging_name: str) -> pa.NativeFile:
        return self.files.open_output_stream(
            self.path(staging_name), buffer_size=1 << 16
        )

    def publish(self, staging_name: str, name: str) -> None:
        self.files.move(self.path(staging_name), self.path(name))

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Open a staging file for writing and rename it to ``name`` only on success."""
        staging_name = self.new_draft()
        with self.open_draft(staging_name) as stream:
            yield stream
        self.publish(staging_name, name)


@contextmanager
def output_folder(spark: SparkSession, path: str) -> Iterator[OutputFolder]:
    """Open a folder for a single write, with a staging subfolder that is deleted on exit."""
    ship_package(spark)
    staging_name = f"_drafts-{uuid.uuid4().hex}"
    staging_folder = Folder(spark, f"{path}/{staging_name}")
    staging_folder.create()
    try:
        yield OutputFolder(Folder(spark, path).arrow_uri, staging_name)
    finally:
        staging_folder.remove()
