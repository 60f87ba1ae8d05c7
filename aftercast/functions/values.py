"""Strict numeric parsing, string normalisation, and rounding for stable floating-point comparisons."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, rint, trim, when

from aftercast.functions.columns import ColumnOrName

# Stricter than Spark's casts, which also accept tabs, "NaN", "1d" and hexadecimal floats.
_INTEGER_PATTERN = r"^ *[+-]?\d+ *\z"
_DECIMAL_PATTERN = r"^ *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed integer as a bigint; null for anything else, including "3.0" and "1e1"."""
    return when(text.rlike(_INTEGER_PATTERN), text).try_cast("bigint")


def parse_double(text: Column) -> Column:
    """Parse a finite number, with optional fraction and exponent, as a double; null for anything else."""
    parsed = when(text.rlike(_DECIMAL_PATTERN), text).try_cast("double")
    return when(F.abs(parsed) < math.inf, parsed)


def normalised(text: ColumnOrName) -> Column:
    """Trim and lowercase a string for comparison."""
    return lower(trim(text))


def round_for_comparison(value: ColumnOrName) -> Column:
    """Round to six decimal places so that floating-point summation order does not affect comparisons.

    Uses ``rint`` because Spark's ``round`` allocates a BigDecimal for every row.
    """
    return rint((col(value) if isinstance(value, str) else value) * 1e6) / 1e6
