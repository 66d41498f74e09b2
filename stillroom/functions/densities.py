"""Density parsing and exact fixed-point arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import median, when

from stillroom.schemas import DENSITY_TYPE

# Densities (g/ml) have four decimal places, so scaling by this factor gives an exact integer.
DENSITY_SCALE_FACTOR = 10_000

_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def parse_density(text: Column) -> Column:
    """Parse text as a density, rounding half away from zero; null if non-numeric or out of range.

    The text is cast directly to decimal. The floating-point value is only used to filter out
    exponents so extreme that rounding them as decimals would take minutes.
    """
    magnitude = when(text.rlike(_DECIMAL_PATTERN), F.abs(text.try_cast("double")))
    return when(magnitude < 1e-5, "0").when(magnitude < 11, text).try_cast(DENSITY_TYPE)


def to_fixed_point(density: Column) -> Column:
    return (density * DENSITY_SCALE_FACTOR).cast("int")


def from_fixed_point(scaled_density: Column) -> Column:
    return (scaled_density.cast("decimal(10,0)") / DENSITY_SCALE_FACTOR).cast(
        DENSITY_TYPE
    )


def median_density(density: Column) -> Column:
    """Return an aggregate expression for the exact median density.

    The aggregation buffer holds a count per distinct value, and the type has fewer than 200,000
    values. It is partially aggregated before the shuffle and stays small even for skewed groups.
    """
    return median(to_fixed_point(density)) / DENSITY_SCALE_FACTOR
