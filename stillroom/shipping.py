"""Distribute this package to the cluster's Python workers."""

from __future__ import annotations

import io
import threading
import uuid
from pathlib import Path
from weakref import WeakSet
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

from stillroom.scratch import shared_root
from stillroom.sources.folders import Folder

_PACKAGE = Path(__file__).parent
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package source and distribute it to all executors, once per application.

    The archive is stored outside the run's scratch folders so it survives cleanup, since executors
    that start later still fetch it. A package loaded from an archive is treated as already shipped.
    """
    with _lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE.is_dir():
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w", ZIP_DEFLATED, strict_timestamps=False) as archive:
            for source in _PACKAGE.rglob("*.py"):
                archive.write(source, source.relative_to(_PACKAGE.parent))
        folder = Folder(spark, shared_root(spark))
        name = f"stillroom-{uuid.uuid4().hex}.zip"
        folder.add_bytes(name, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.path}/{name}")
        _shipped_contexts.add(spark.sparkContext)
