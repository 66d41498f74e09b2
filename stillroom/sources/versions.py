"""Publish multiple Parquet tables atomically.

Parquet has no multi-table transactions, so new data always goes to a new folder, and a small
numbered manifest, written last, lists the folders in the next version. Readers use the latest
manifest and never see mixed or partially written versions. Nothing is overwritten. Concurrency is
optimistic: if two writers start from the same version, only one can commit and the other retries.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from typing import Any, Self, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stillroom.scratch import save_tables
from stillroom.sources.folders import Folder
from stillroom.sources.tables import empty_table, table_path

log = logging.getLogger(__name__)

Result = TypeVar("Result")

# Maximum number of folders per table before an append triggers compaction.
MAX_FOLDERS = 16
# Maximum number of attempts when commits conflict with concurrent writers.
MAX_ATTEMPTS = 8


class VersionConflict(RuntimeError):
    """Raised when another writer committed first, so the result is based on stale tables."""


@dataclass(frozen=True)
class Version:
    """A snapshot of each table's folders and the writer's metadata. Version 0 has no tables."""

    number: int = 0
    folders: Mapping[str, Sequence[str]] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)


class VersionedFolder:
    """A location whose tables are updated atomically in numbered versions.

    Readers use the manifests in the ``versions`` subfolder. A writer can stage several commits on
    a separate manifest branch (``line``) and then publish the final state as a single version.
    """

    def __init__(
        self, spark: SparkSession, location: str, line: str = "versions"
    ) -> None:
        self.spark, self.line = spark, line
        self.location = Folder(spark, location).path
        self._manifests = Folder(spark, f"{self.location}/{line}")

    def on_line(self, line: str) -> Self:
        return type(self)(self.spark, self.location, line)

    def draft_from(self, start: Version) -> Self:
        """Create a draft branch, hidden from readers, initialized from ``start``."""
        draft = self.on_line(f"drafts/{uuid.uuid4().hex}")
        draft.commit(Version(), start.folders, start.notes)
        return draft

    def version(self, number: int) -> Version:
        if number == 0:
            return Version()
        if not self._manifests.has(_manifest_name(number)):
            raise FileNotFoundError(f"No version {number} in {self.location}")
        stored_version = Version(
            **json.loads(self._manifests.read_text(_manifest_name(number)))
        )
        return _rebase_paths(stored_version, ".", self.location)

    def latest(self) -> Version:
        """Return the latest version. Numbers are contiguous, so exponential search avoids a listing."""
        number, step = 0, 1
        while step:
            if self._manifests.has(_manifest_name(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        return self.version(number)

    def table(self, version: Version, name: str, schema: StructType | str) -> DataFrame:
        """Read a table as of ``version``, or return an empty DataFrame if it is absent."""
        folders = version.folders.get(name)
        if not folders:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def new_folder(self) -> str:
        """Return a unique data folder path, which readers ignore until a version references it."""
        return f"{self.location}/data/{uuid.uuid4().hex}"

    def write(self, tables: Mapping[str, DataFrame]) -> dict[str, str]:
        """Write tables without publishing them and return each table's path."""
        folder = self.new_folder()
        save_tables(tables, folder)
        return {name: table_path(folder, name) for name in tables}

    def commit(
        self,
        base: Version,
        folders: Mapping[str, Sequence[str]],
        notes: Mapping[str, Any] | None = None,
    ) -> Version:
        """Commit the version after ``base``, inheriting any tables and notes not specified."""
        version = Version(
            base.number + 1,
            {**base.folders, **folders},
            {**base.notes, **(notes or {})},
        )
        manifest = json.dumps(
            asdict(_rebase_paths(version, self.location, ".")), indent=2
        )
        try:
            self._manifests.add_text(_manifest_name(version.number), manifest)
        except FileExistsError as error:
            raise VersionConflict(
                f"{self.location} is past version {base.number}"
            ) from error
        return version

    def publish(
        self,
        base: Version,
        tables: Mapping[str, DataFrame],
        *,
        additions: Mapping[str, DataFrame] | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> Version:
        """Atomically replace ``tables`` and append ``additions``; a failure leaves ``base`` intact."""
        return self.commit(
            base, self.write_changes(base, tables, additions or {}), notes
        )

    def write_changes(
        self,
        base: Version,
        tables: Mapping[str, DataFrame],
        additions: Mapping[str, DataFrame],
    ) -> dict[str, list[str]]:
        """Stage the data for ``publish`` without committing, and return each table's folder list.

        Each append adds one folder to its table. At ``MAX_FOLDERS``, the new rows are compacted with
        the preceding small folders. A table with data outside this location is rewritten in full.
        """
        tables_to_write = dict(tables)
        retained_folders = {}
        for name, new_rows in additions.items():
            folders = base.folders.get(name, ())
            retained_folders[name] = self._settled(folders)
            to_compact = replace(
                base, folders={name: folders[len(retained_folders[name]) :]}
            )
            tables_to_write[name] = self.table(
                to_compact, name, new_rows.schema
            ).unionByName(new_rows)
        return {
            name: [*retained_folders.get(name, ()), path]
            for name, path in self.write(tables_to_write).items()
        }

    def _settled(self, folders: Sequence[str]) -> Sequence[str]:
        """Return the leading folders to exclude from compaction.

        A leading folder is rewritten only once the combined size of later folders reaches its own.
        """
        if not all(folder.startswith(f"{self.location}/") for folder in folders):
            return ()
        if len(folders) < MAX_FOLDERS:
            return folders
        sizes = [Folder(self.spark, folder).size() for folder in folders]
        compactable_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return folders[: min([*compactable_indices, MAX_FOLDERS // 2])]

    @contextmanager
    def publishing(self, name: str) -> Iterator[str]:
        """Yield a new folder for files of any kind, and publish it if the block succeeds."""
        base = self.latest()
        folder = f"{self.new_folder()}/{name}"
        yield folder
        self.commit(base, {name: [folder]})


def retry_on_conflict(
    transaction: Callable[[], Result], max_attempts: int = MAX_ATTEMPTS
) -> Result:
    """Run a read-modify-commit transaction up to ``max_attempts`` times, retrying on conflict."""
    for _ in range(max_attempts - 1):
        try:
            return transaction()
        except VersionConflict as conflict:
            log.info("%s; starting over", conflict)
    return transaction()


def _manifest_name(number: int) -> str:
    return f"{number:010d}.json"


def _rebase_paths(version: Version, old_root: str, new_root: str) -> Version:
    """Rebase paths under ``old_root`` onto ``new_root``.

    Manifests store paths inside a location as relative paths so that it can be moved or copied.
    """

    def rebase(folder: str) -> str:
        return (
            new_root + folder[len(old_root) :]
            if folder.startswith(f"{old_root}/")
            else folder
        )

    folders = {
        name: list(map(rebase, paths)) for name, paths in version.folders.items()
    }
    return replace(version, folders=folders)
