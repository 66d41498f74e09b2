"""Read and write a tokenized corpus as flat binary files that a training loop can memory-map.

The directory contains shards in ascending ``doc_id`` order, each with three little-endian arrays:

- ``NAME.ids``: the documents' concatenated token ids, as uint16 if they fit and uint32 otherwise,
- ``NAME.offsets``: each document's start offset, followed by the final end offset, as uint64,
- ``NAME.docs``: each document's ``doc_id``, as int64.

``manifest.json`` is written last. It records the token id dtype and lists the shards, each with its
``base``: the total number of token ids in all preceding shards.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from stillroom.llm.arrays import to_binary_array, bounded_slices
from stillroom.llm.corpus import deduplicate_by_key, sanitize_text
from stillroom.llm.tasks import Batches, Columns, map_partitions, slice_batches
from stillroom.llm.tokenization import ENCODING_SLICE_BYTES, ID_TYPE, SharedTokenizer
from stillroom.sources.folders import Folder
from stillroom.sources.output_folders import output_folder

MANIFEST = "manifest.json"
OFFSET_TYPE = np.dtype("<u8")
DOC_ID_TYPE = np.dtype("<i8")

_SHARDS_SCHEMA = pa.schema(
    {"name": pa.string(), "n_documents": pa.int64(), "n_ids": pa.int64()}
)
_DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()}
)
_DOCUMENTS_PER_READ = 1 << 16
_IDS_PER_READ = 1 << 20


def write_token_files(
    documents: DataFrame, path: str, tokenizer: str, end_id: int
) -> None:
    """Encode each full ``text``, append ``end_id``, and write the token ids to a new directory.

    A null or empty text produces only ``end_id``. Rows are deduplicated by ``doc_id``, keeping the
    text that sorts first; rows with a null ``doc_id`` cannot be ordered and are dropped. Empty
    input produces a manifest with no shards. Task retries are idempotent, writing the same bytes to
    the same files. Other columns are ignored, and a task's memory usage is linear in its longest
    text.
    """
    spark = documents.sparkSession
    if Folder(spark, path).exists():
        raise FileExistsError(path)
    shared_tokenizer = SharedTokenizer(spark, tokenizer)
    id_type = (
        "<u2" if max(shared_tokenizer.encoder().highest_id, end_id) < 1 << 16 else "<u4"
    )
    texts = (
        deduplicate_by_key(documents)
        .select("doc_id", sanitize_text().alias("text"))
        .orderBy("doc_id")
    )

    def write_shard(batches: Batches) -> Iterator[Columns]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        name = f"shard-{TaskContext.get().partitionId():08d}"
        n_documents = 0
        n_ids = 0
        with (
            folder.create(f"{name}.ids") as id_file,
            folder.create(f"{name}.offsets") as offset_file,
            folder.create(f"{name}.docs") as doc_file,
        ):
            offset_file.write(np.zeros(1, OFFSET_TYPE))
            for batch in slice_batches(
                chain([first_batch], batches), "text", ENCODING_SLICE_BYTES
            ):
                ids, offsets = shared_tokenizer.encoder().encode_texts(
                    batch["text"], end_id
                )
                id_file.write(ids.astype(id_type))
                offset_file.write((offsets[1:] + n_ids).astype(OFFSET_TYPE))
                doc_file.write(batch["doc_id"].to_numpy().astype(DOC_ID_TYPE))
                n_documents, n_ids = n_documents + len(batch), n_ids + len(ids)
        yield {"name": [name], "n_documents": [n_documents], "n_ids": [n_ids]}

    with output_folder(spark, path) as folder:
        shard_stats = sorted(
            map_partitions(texts, write_shard, _SHARDS_SCHEMA).collect()
        )
    base_offsets = accumulate((shard.n_ids for shard in shard_stats), initial=0)
    shards = [
        {**shard.asDict(), "base": base}
        for shard, base in zip(shard_stats, base_offsets)
    ]
    manifest = {"id_type": id_type, "end_id": end_id, "shards": shards}
    Folder(spark, path).add_text(MANIFEST, json.dumps(manifest, indent=1))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, 32-bit token ``ids`` and global ``start`` offset."""
    folder = Folder(spark, path)
    manifest = json.loads(folder.read_text(MANIFEST))
    uri = folder.arrow_uri
    id_type = np.dtype(manifest["id_type"])
    n_shards = len(manifest["shards"])
    shards = spark.sparkContext.broadcast(manifest["shards"])

    def read_shards(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for shard_index in batch["id"].to_pylist():
                yield from _read_shard(uri, id_type, **shards.value[shard_index])

    shard_indices = spark.range(n_shards, numPartitions=max(n_shards, 1))
    return map_partitions(shard_indices, read_shards, _DOCUMENTS_SCHEMA)


def _read_shard(
    uri: str, id_type: np.dtype, name: str, n_documents: int, n_ids: int, base: int
) -> Iterator[Columns]:
    with (
        _open_array(f"{uri}/{name}.ids", id_type, n_ids) as id_file,
        _open_array(
            f"{uri}/{name}.offsets", OFFSET_TYPE, n_documents + 1
        ) as offset_file,
        _open_array(f"{uri}/{name}.docs", DOC_ID_TYPE, n_documents) as doc_file,
    ):
        for start in range(0, n_documents, _DOCUMENTS_PER_READ):
            end = min(start + _DOCUMENTS_PER_READ, n_documents)
            doc_ids = _read_range(doc_file, DOC_ID_TYPE, start, end)
            offsets = _read_range(offset_file, OFFSET_TYPE, start, end + 1).astype(
                np.int64
            )
            for chunk in bounded_slices(np.diff(offsets), _IDS_PER_READ):
                chunk_offsets = offsets[chunk.start : chunk.stop + 1]
                ids = _read_range(
                    id_file, id_type, chunk_offsets[0], chunk_offsets[-1]
                ).astype(ID_TYPE)
                yield {
                    "doc_id": doc_ids[chunk],
                    "start": base + chunk_offsets[:-1],
                    "ids": to_binary_array(ids, chunk_offsets - chunk_offsets[0]),
                }


def _open_array(uri: str, dtype: np.dtype, count: int) -> pa.NativeFile:
    """Memory-map a local file, or open a file in an object store for range reads."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    if filesystem.get_file_info(path).size != count * dtype.itemsize:
        raise OSError(
            f"{uri} is missing or does not have the size that the manifest states."
        )
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    return pa.memory_map(path) if is_local else filesystem.open_input_file(path)


def _read_range(
    file: pa.NativeFile, dtype: np.dtype, start: int, end: int
) -> np.ndarray:
    file.seek(start * dtype.itemsize)
    return np.frombuffer(file.read_buffer((end - start) * dtype.itemsize), dtype)
