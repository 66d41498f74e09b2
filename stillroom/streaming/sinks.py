"""Streaming table sinks that apply each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from stillroom.operators.keys import get_first_per_key
from stillroom.sources.versions import Version, VersionedFolder

# A keyed table is compacted once it has accumulated this many change sets.
MAX_CHANGE_SETS = 8


@dataclass(frozen=True)
class StreamTable:
    """A streaming output table. Rows are upserted if it has a ``key`` and appended otherwise.

    Upserting a row that fails the ``holds`` predicate deletes its key from the table.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    holds: str = "true"


Changes = Mapping[StreamTable, DataFrame]
BatchHandler = Callable[[DataFrame], Changes]
BatchPublisher = Callable[[DataFrame, int, Version], None]


class StreamStore(VersionedFolder):
    """Storage for a stream's checkpoint and output tables, with one version per batch.

    Each batch writes only changed rows and sets their ``_age`` to the negated batch ID, so the
    current row for a key is the one with the lowest ``_age``.
    """

    def consume(
        self, stream: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> None:
        """Apply the changes from ``handler`` for each batch since the last call, then stop."""
        self.follow(stream, partial(self._apply, handler), mode)

    def follow(
        self, stream: DataFrame, publish: BatchPublisher, mode: str = "append"
    ) -> None:
        """Publish each new batch on the latest version, with its ID in the ``batch`` metadata."""

        def publish_if_new(batch: DataFrame, number: int) -> None:
            base = self.latest()
            if number > base.notes.get("batch", -1):
                publish(batch, number, base)
            else:
                # This batch is already committed, but Spark must run it to rebuild its state.
                batch.write.format("noop").mode("append").save()

        query = (
            stream.writeStream.foreachBatch(publish_if_new)
            .outputMode(mode)
            .option("checkpointLocation", f"{self.location}/progress")
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def read(self, table: StreamTable) -> DataFrame:
        """Return the current rows of a table."""
        version = self.latest()
        rows = self._stored(version, table)
        if table.key and len(version.folders.get(table.name, ())) > 1:
            rows = _get_latest_rows(rows, table)
        return rows.filter(table.holds).drop("_age")

    def history(self, table: StreamTable) -> DataFrame:
        """Return current and uncompacted superseded rows. Unlike ``read``, this never shuffles."""
        return self._stored(self.latest(), table).drop("_age")

    def _apply(
        self, handler: BatchHandler, batch: DataFrame, number: int, base: Version
    ) -> None:
        compacted, additions = {}, {}
        for table, rows in handler(batch).items():
            change_set = rows.withColumn("_age", lit(-number).cast("bigint"))
            if table.key and len(base.folders.get(table.name, ())) >= MAX_CHANGE_SETS:
                compacted[table.name] = _get_latest_rows(
                    change_set.unionByName(self._stored(base, table)), table
                )
            else:
                additions[table.name] = change_set
        self.publish(base, compacted, additions=additions, notes={"batch": number})

    def _stored(self, version: Version, table: StreamTable) -> DataFrame:
        return self.table(version, table.name, f"{table.schema}, _age bigint")


def _get_latest_rows(rows: DataFrame, table: StreamTable) -> DataFrame:
    return (
        get_first_per_key(rows, table.key, ["_age"])
        .filter(table.holds)
        .select(rows.columns)
    )
