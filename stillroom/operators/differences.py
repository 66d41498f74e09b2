"""Field-level diffs between catalog snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from stillroom.catalog import ENTITIES, Catalog, EntitySpec
from stillroom.functions.rules import first_matching_label
from stillroom.operators.keys import union_by_name
from stillroom.operators.links import format_link
from stillroom.operators.merge import MergeResult


def diff_catalogs(before: Catalog, after: Catalog) -> DataFrame:
    """Return one row per changed value, with ``old_value`` and ``new_value`` as strings.

    ``change`` is ``added``, ``removed`` or ``edited`` and applies to the whole row. Links are
    reported with ``field`` set to ``link`` and formatted as ``supplier:identifier``.
    """
    diffs = []
    for entity in ENTITIES:
        for get_states, join_keys in [
            (_get_row_states, ["id"]),
            (_get_link_states, ["id", "link"]),
        ]:
            paired = get_states(before, entity, "old").join(
                get_states(after, entity, "new"), join_keys, "full"
            )
            diffs.append(_find_changed_values(entity, paired))
    return union_by_name(diffs)


def diff_merge(merge: MergeResult) -> DataFrame:
    """Compute the ``diff_catalogs`` output for one merge from its changes, without a join."""
    entity = merge.entity
    updated = merge.updates.filter("changed").select(
        "id", col("replaced").alias("old"), struct(*entity.attributes).alias("new")
    )
    inserted = merge.inserted.select("id", _build_row_struct(entity).alias("new"))
    links = merge.new_links.select(entity.link_column, struct(format_link())).toDF(
        "id", "new"
    )
    added = [
        df.withColumn("old", when(lit(False), col("new"))) for df in (inserted, links)
    ]
    return union_by_name(
        _find_changed_values(entity, paired) for paired in (updated, *added)
    )


def _find_changed_values(entity: EntitySpec, paired: DataFrame) -> DataFrame:
    old, new = col("old"), col("new")
    change_type = first_matching_label(
        {"added": old.isNull(), "removed": new.isNull()}, otherwise="edited"
    )
    field_values = [
        struct(lit(field), old[field].cast("string"), new[field].cast("string"))
        for field in paired.schema["old"].dataType.names
    ]
    unpivoted = paired.filter(~old.eqNullSafe(new)).select(
        lit(entity.name).alias("entity"),
        col("id").alias("entity_id"),
        change_type.alias("change"),
        inline(array(field_values)).alias("field", "old_value", "new_value"),
    )
    return unpivoted.filter(~col("old_value").eqNullSafe(col("new_value")))


def _get_row_states(catalog: Catalog, entity: EntitySpec, column: str) -> DataFrame:
    return catalog.rows(entity).select("id", _build_row_struct(entity).alias(column))


def _get_link_states(catalog: Catalog, entity: EntitySpec, column: str) -> DataFrame:
    links = catalog.links(entity).select(
        col(entity.link_column).alias("id"), format_link()
    )
    return links.distinct().withColumn(column, struct("link"))


def _build_row_struct(entity: EntitySpec) -> Column:
    return struct(*entity.fixed_columns, *entity.attributes)
