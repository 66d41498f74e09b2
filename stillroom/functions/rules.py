"""Label rows using an ordered list of rules."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_remove, when


def first_matching_label(rules: Mapping[str, Column], otherwise: str | None) -> Column:
    """Return the label of the first matching rule. A rule that evaluates to null does not match."""
    (label, condition), *remaining_rules = rules.items()
    result = when(condition, label)
    for label, condition in remaining_rules:
        result = result.when(condition, label)
    return result.otherwise(otherwise)


def all_matching_labels(rules: Mapping[str, Column]) -> Column:
    """Return an array of the labels of all matching rules, in rule order."""
    labels = [
        when(condition, label).otherwise("") for label, condition in rules.items()
    ]
    return array_remove(array(labels), "")
