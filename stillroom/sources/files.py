"""Write DataFrames as named text files.

Spark's writers generate their own file names, but pages and sheets are identified by name. Tasks
therefore write these files directly to an ``OutputFolder``.
"""

from __future__ import annotations

import os
import shutil
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, concat, lit, sort_array, struct

from stillroom.sources.output_folders import output_folder

Batches = Iterator[pa.RecordBatch]


def write_files(rows: DataFrame, path: str) -> None:
    """Write each row's ``body`` to its ``file_path`` under ``path``, skipping existing files."""
    with output_folder(rows.sparkSession, path) as folder:

        def write_partition(batches: Batches) -> None:
            for batch in batches:
                names = batch["file_path"].to_pylist()
                for parent in {os.path.dirname(name) for name in names}:
                    folder.files.create_dir(folder.path(parent))
                targets = folder.files.get_file_info(
                    [folder.path(name) for name in names]
                )
                for name, target, body in zip(names, targets, batch["body"]):
                    if not target.is_file:
                        with folder.create(name) as stream:
                            stream.write(body.as_buffer())

        _for_each_partition(rows.select("file_path", "body"), write_partition)


def write_lines(lines_df: DataFrame, order_by: Sequence[str], path: str) -> None:
    """Write each ``line`` to the file ``file_name``, sorted by ``order_by``.

    Lines are range-partitioned, so a large file is written as part files by many tasks in
    parallel. Only the final concatenation of its parts runs in a single task.
    """
    sorted_df = (
        lines_df.repartitionByRange("file_name", *order_by)
        .sortWithinPartitions("file_name", *order_by)
        .select("file_name", concat("line", lit("\n")).cast("binary"))
    )
    with output_folder(lines_df.sparkSession, path) as folder:

        def write_parts(batches: Batches) -> Batches:
            partition_id = TaskContext.get().partitionId()
            parts = []
            chunks = (
                chunk for batch in batches for chunk in _concat_lines_by_file(batch)
            )
            for name, file_chunks in groupby(chunks, itemgetter(0)):
                part = folder.new_draft()
                with folder.open_draft(part) as stream:
                    stream.writelines(map(itemgetter(1), file_chunks))
                parts.append(
                    {"file_name": name, "position": partition_id, "piece": part}
                )
            if parts:
                yield pa.RecordBatch.from_pylist(parts)

        def concat_parts(batches: Batches) -> None:
            for name, parts in (
                row.values() for batch in batches for row in batch.to_pylist()
            ):
                if len(parts) > 1:
                    with folder.create(name) as target:
                        for part in parts:
                            with folder.files.open_input_stream(
                                folder.path(part)
                            ) as source:
                                shutil.copyfileobj(source, target)
                # A previous task attempt may have already moved the part file into place.
                elif folder.has(parts[0]) or not folder.has(name):
                    folder.publish(parts[0], name)

        parts_df = sorted_df.mapInArrow(
            write_parts, "file_name string, position long, piece string"
        )
        sorted_parts = sort_array(collect_list(struct("position", "piece")))["piece"]
        _for_each_partition(
            parts_df.groupBy("file_name").agg(sorted_parts.alias("pieces")),
            concat_parts,
        )


def _concat_lines_by_file(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Buffer]]:
    """Concatenate consecutive lines of the same file into (file name, bytes) pairs."""
    runs = pc.run_end_encode(batch[0])
    lines = pa.ListArray.from_arrays([0, *runs.run_ends.to_pylist()], batch[1])
    return zip(
        runs.values.to_pylist(), (run.as_buffer() for run in pc.binary_join(lines, b""))
    )


def _for_each_partition(rows: DataFrame, action: Callable[[Batches], None]) -> None:
    def process_partition(batches: Batches) -> Batches:
        action(batches)
        yield from ()

    rows.mapInArrow(process_partition, "unused int").collect()
