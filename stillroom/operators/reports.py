"""Record counts and metrics for a load."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from stillroom.operators.keys import union_by_name
from stillroom.schemas import FEED_ORDER


@dataclass(frozen=True)
class LoadReport:
    """The number of records per entity and outcome, and how long the load took."""

    records: Mapping[tuple[str, str], int]
    elapsed_seconds: float

    def staged(self, entity: str) -> int:
        """Return the number of an entity's records that passed validation."""
        return sum(
            count
            for (record_entity, outcome), count in self.records.items()
            if record_entity == entity and outcome not in ("skipped", "invalid")
        )

    @property
    def rows_per_second(self) -> float:
        return (self.staged("vendor") + self.staged("flavor")) / self.elapsed_seconds

    def __str__(self) -> str:
        outcomes = ", ".join(
            f"{' '.join(key)} {n}" for key, n in sorted(self.records.items())
        )
        return (
            f"Staged {self.staged('vendor')} vendors and {self.staged('flavor')} flavors in "
            f"{self.elapsed_seconds:.1f} s ({self.rows_per_second:.0f} rows/s): {outcomes}"
        )


def build_load_report(outcomes: DataFrame, elapsed_seconds: float) -> LoadReport:
    counts = outcomes.groupBy("entity", "outcome").count().collect()
    return LoadReport(
        {(entity, outcome): n for entity, outcome, n in counts}, elapsed_seconds
    )


def count_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of each table in a single job."""
    tagged_rows = union_by_name(
        df.select(lit(name).alias("name")) for name, df in tables.items()
    )
    return dict.fromkeys(tables, 0) | dict(
        tagged_rows.groupBy("name").count().collect()
    )


def first_position_aggregates() -> list[Column]:
    """Return aggregates for the file and position of a group's first record in feed order."""
    first_position = F.min(struct(*FEED_ORDER))
    return [
        first_position["src_file"].alias("first_file"),
        first_position["src_pos"].alias("first_pos"),
    ]
