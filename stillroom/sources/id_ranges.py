"""Partition entity tables by id range so a load rewrites only the affected partitions.

Partition ``first_id=N`` holds ids from N up to, but excluding, the next partition's lower bound.
The first partition also holds any lower ids. Existing ids may be sparse, so the initial bounds are
id quantiles. Ids assigned by a load are contiguous: they fill the last range, then start new ranges
at multiples of the range size.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    get,
    lit,
    percentile_approx,
    when,
)

from stillroom.operators.key_filter import split_by_key_filter, without
from stillroom.operators.keys import union_by_name
from stillroom.scratch import write_table
from stillroom.sources.folders import Folder
from stillroom.sources.tables import empty_table, table_path
from stillroom.sources.versions import Version, VersionedFolder

# Target rows per range. A table that would need more than half of MAX_RANGES gets larger ranges,
# and one that has grown past MAX_RANGES is repartitioned.
RANGE_ROWS = 100_000
MAX_RANGES = 4096
# Unchanged rows skip the shuffle until ranges average this many files, which triggers compaction.
MAX_FILES_PER_RANGE = 8

_COLUMN = "first_id"
_RANGE_FOLDER = re.compile(rf".*/{_COLUMN}=(-?\d+)")


def merge_rows(
    store: VersionedFolder,
    base: Version,
    name: str,
    changed: DataFrame,
    first_new_id: int | None = None,
    removed: DataFrame | None = None,
) -> list[str]:
    """Upsert ``changed`` and delete ``removed`` by ``id``, returning all partition folders.

    Only affected partitions are rewritten. If ``first_new_id`` is given, new ids are contiguous
    from that value. A table not yet range-partitioned in this store gets a one-time full rewrite.
    """
    partitions = _get_range_folders(store, base.folders.get(name, ()))
    ids_df = union_by_name(
        df.select("id") for df in (changed, removed) if df is not None
    )
    max_id_by_range = dict(
        ids_df.groupBy(_find_range_start(sorted(partitions) or [0]))
        .agg(F.max("id"))
        .collect()
    )
    if partitions and not max_id_by_range:
        return list(partitions.values())
    if partitions:
        affected_df = store.spark.read.schema(changed.schema).parquet(
            *map(partitions.pop, max_id_by_range)
        )
        bounds, n_files = list(max_id_by_range), len(affected_df.inputFiles()) // len(
            max_id_by_range
        )
    elif base.folders.get(name):
        affected_df = store.table(base, name, changed.schema)
        bounds, n_files = (
            _quantile_bounds(affected_df) or [0],
            affected_df.rdd.getNumPartitions(),
        )
    else:
        affected_df, bounds, n_files = empty_table(store.spark, changed.schema), [0], 0

    last_id = max(max_id_by_range.values(), default=0)
    new_bounds = (
        _quantile_bounds(changed)[1:]
        if first_new_id is None
        else _aligned_bounds(first_new_id, last_id)
    )
    bounds = sorted({*bounds, *new_bounds})
    # Joining all rows would shuffle them by id, so every task would write a file to every range.
    old_ids_df = (
        ids_df if first_new_id is None else ids_df.filter(col("id") < first_new_id)
    )
    candidate_df, unchanged_df = split_by_key_filter(affected_df, "id", old_ids_df)
    merged_df = changed.unionByName(without(candidate_df, "id", old_ids_df))
    unchanged_df, merged_df = (
        df.withColumn(_COLUMN, _find_range_start(bounds))
        for df in (unchanged_df, merged_df)
    )
    if n_files < MAX_FILES_PER_RANGE:
        output_df = unchanged_df.unionByName(merged_df.hint("rebalance", _COLUMN))
    else:
        output_df = unchanged_df.unionByName(merged_df).hint("rebalance", _COLUMN)
    path = table_path(store.new_folder(), name)
    write_table(output_df, path, [_COLUMN], compact=True)
    new_partitions = {bound: f"{path}/{_COLUMN}={bound}" for bound in bounds}
    partitions |= {
        bound: folder
        for bound, folder in new_partitions.items()
        if Folder(store.spark, folder).exists()
    }
    return [partitions[bound] for bound in sorted(partitions)]


def is_range_partitioned(store: VersionedFolder, version: Version, name: str) -> bool:
    return bool(_get_range_folders(store, version.folders.get(name, ())))


def _get_range_folders(
    store: VersionedFolder, folders: Sequence[str]
) -> dict[int, str]:
    """Return folders keyed by lower bound, or an empty dict if the table needs repartitioning."""
    matches = [
        f.startswith(f"{store.location}/") and _RANGE_FOLDER.fullmatch(f)
        for f in folders
    ]
    is_usable = all(matches) and len(folders) <= MAX_RANGES
    return {int(match[1]): match[0] for match in matches} if is_usable else {}


def _rows_per_range(n_rows: int) -> int:
    return max(RANGE_ROWS, 2 * n_rows // MAX_RANGES + 1)


def _quantile_bounds(table: DataFrame) -> list[int]:
    """Return lower bounds of roughly equal-sized ranges, or an empty list if one range suffices."""
    n_rows = table.count()
    n_ranges = -(-n_rows // _rows_per_range(n_rows))
    if n_ranges <= 1:
        return []
    quantiles = [i / n_ranges for i in range(n_ranges)]
    return table.agg(percentile_approx("id", quantiles, 20 * n_ranges)).first()[0]


def _aligned_bounds(first_id: int, last_id: int) -> range:
    step = _rows_per_range(last_id - first_id + 1)
    return range(first_id + -first_id % step, last_id + 1, step)


def _find_range_start(bounds: Sequence[int]) -> Column:
    """Binary search sorted ``bounds`` for the largest one <= ``id``, defaulting to the first."""
    bounds_array = expr(f"array({', '.join(f'{bound}L' for bound in bounds)})")
    steps = lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])

    def advance_index(idx: Column, step: Column) -> Column:
        return when(get(bounds_array, idx + step) <= col("id"), idx + step).otherwise(
            idx
        )

    return get(bounds_array, aggregate(steps, lit(0), advance_index)).alias(_COLUMN)
