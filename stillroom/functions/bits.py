"""Small bitsets that prune most join candidates before any expensive comparison."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit


def single_bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` modulo 64 set."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), position.bitwiseAND(63).cast("int")
    )
