"""Clean sheet cells and parse their numeric values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    element_at,
    length,
    lit,
    regexp_extract,
    replace,
    size,
    split,
    struct,
    substr,
    translate,
    when,
)

from stillroom.functions.rules import first_matching_label
from stillroom.functions.text import null_if_empty, trim_padding

RATE_TYPE = "decimal(5,2)"
MEASUREMENT_TYPE = "decimal(12,6)"

_NUMBER_PATTERN = r"([0-9]+(?:\.[0-9]+)?|\.[0-9]+)"
_RATE_PATTERN = rf"\A{_NUMBER_PATTERN}(?: *[-–] *{_NUMBER_PATTERN})?(?: *%)?\z"
_MEASUREMENT_PATTERN = rf"\A(?:\$|> *)?{_NUMBER_PATTERN}\z"


def unquote(cell: Column) -> Column:
    """Remove one layer of leftover CSV quoting from a trimmed cell."""
    inner_text = substr(cell, lit(2), length(cell) - 2)
    unquoted = trim_padding(replace(inner_text, lit('""'), lit('"')))
    return when(cell.like('"%"'), unquoted).otherwise(cell)


def extract_rate_numbers(cell: Column) -> Column:
    """Extract the one or two unrounded numbers of a percentage or range; null for other cells."""
    normalized = translate(when(cell.rlike(_RATE_PATTERN), cell), "– %", "-")
    return split(normalized, "-").try_cast("array<decimal(38,35)>")


def parse_usage_rate(cell: Column, numbers: Column) -> Column:
    """Parse a cell into a ``(status, rate_min_pct, rate_max_pct)`` struct.

    ``numbers`` is the result of ``extract_rate_numbers`` for the cell.
    The status is ``single``, ``range``, ``missing`` or ``invalid``; only the first two have bounds.
    Bounds are validated before rounding, so ``100.001`` is invalid.
    """
    min_rate = element_at(numbers, 1)
    max_rate = element_at(numbers, -1)
    valid_rate = _build_rate_struct(
        when(size(numbers) == 1, "single").otherwise("range"), min_rate, max_rate
    )
    rejected_rate = _build_rate_struct(
        when(cell.isNull(), "missing").otherwise("invalid"), lit(None), lit(None)
    )
    return when(max_rate.between(min_rate, 100), valid_rate).otherwise(rejected_rate)


def parse_measurement(cell: Column) -> Column:
    """Parse a measurement into a ``(value, status)`` struct.

    ``exact`` numbers (even with a stray ``$`` prefix) and lower bounds (``above``) have a value.
    The value is null for ``not_detected``, ``pending``, ``missing`` and ``invalid``; "not detected"
    does not mean zero.
    """
    value = null_if_empty(regexp_extract(cell, _MEASUREMENT_PATTERN, 1)).try_cast(
        MEASUREMENT_TYPE
    )
    status_rules = {
        "above": value.isNotNull() & cell.startswith(">"),
        "exact": value.isNotNull(),
        "missing": cell.isNull(),
        "not_detected": cell.rlike(r"(?i)\And\z"),
        "pending": cell.rlike(r"(?i)\Aat lab\z"),
    }
    return struct(
        value.alias("value"),
        first_matching_label(status_rules, "invalid").alias("status"),
    )


def parse_exact_value(cell: Column) -> Column:
    """Return the value of an ``exact`` measurement, or null for any other cell."""
    return when(~cell.startswith(">"), parse_measurement(cell)["value"])


def _build_rate_struct(status: Column, min_rate: Column, max_rate: Column) -> Column:
    return struct(
        status.alias("status"),
        min_rate.cast(RATE_TYPE).alias("rate_min_pct"),
        max_rate.cast(RATE_TYPE).alias("rate_max_pct"),
    )
