"""The data model: the catalog of vendors and flavors, and the feeds that are merged into it."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, fields

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class EntitySpec:
    """The natural key and merge behavior of a catalog entity type.

    ``attributes`` are the columns that a feed overwrites. If ``allows_aliases`` is true, records
    that share a natural key are aliases of one row and are all linked to it. Otherwise only the
    first is used and the rest are duplicates.
    """

    name: str
    natural_key: tuple[str, ...]
    attributes: tuple[str, ...]
    allows_aliases: bool

    @property
    def link_table(self) -> str:
        return f"{self.name}_identifier"

    @property
    def link_column(self) -> str:
        return f"{self.name}_id"

    @property
    def fixed_columns(self) -> tuple[str, ...]:
        """The columns that are set on insert and never updated."""
        return tuple(
            column for column in self.natural_key if column not in self.attributes
        )


VENDOR = EntitySpec(
    "vendor", ("name", "code"), ("name", "slug", "code"), allows_aliases=True
)
FLAVOR = EntitySpec(
    "flavor", ("vendor_id", "name"), ("name", "slug", "density"), allows_aliases=False
)
ENTITIES = (VENDOR, FLAVOR)


@dataclass(frozen=True)
class Catalog:
    """A snapshot of vendors, flavors and the links from data suppliers' identifiers to both.

    Only ``id`` is guaranteed unique. Natural keys may repeat, and links may be duplicated or
    orphaned. ``retired_ids`` maps each entity name to the highest id that was archived or merged
    into another.
    """

    vendor: DataFrame
    vendor_identifier: DataFrame
    flavor: DataFrame
    flavor_identifier: DataFrame
    retired_ids: Mapping[str, int] = field(default_factory=dict, kw_only=True)

    def rows(self, entity: EntitySpec) -> DataFrame:
        return getattr(self, entity.name)

    def links(self, entity: EntitySpec) -> DataFrame:
        return getattr(self, entity.link_table)

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in CATALOG_TABLES}


CATALOG_TABLES = tuple(table.name for table in fields(Catalog) if not table.kw_only)


@dataclass(frozen=True)
class Feeds:
    """The unvalidated records of one download, each with its position in its feed."""

    vendors: DataFrame
    flavors: DataFrame
