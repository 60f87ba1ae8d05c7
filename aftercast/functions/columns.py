"""Column helpers for projections and aggregations."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    col,
    explode,
    inline,
    lit,
)

ColumnOrName = Column | str


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column with its keyword, for use in ``select``, ``agg`` and ``struct``."""
    return [
        (col(column) if isinstance(column, str) else column).alias(name)
        for name, column in columns.items()
    ]


def all_not_null(*names: str) -> Column:
    """Check that all the columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in names))


def sum_columns(*names: str) -> list[Column]:
    """Return a ``sum`` aggregate for each column, aliased to the column's name."""
    return [F.expr(f"sum({name}) AS {name}") for name in names]


def max_columns(*names: str) -> list[Column]:
    """Return a ``max`` aggregate for each column, aliased to the column's name. Nulls are ignored."""
    return [F.expr(f"max({name}) AS {name}") for name in names]


def squared(value: Column) -> Column:
    """Square a value by multiplication, which is much cheaper than ``pow``."""
    return value * value


def array_sum(values: Column) -> Column:
    """Sum the elements of a numeric array."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression only once per row; use as ``withColumn(name, evaluate_once(...))``.

    Catalyst inlines a projected expression into every filter that it pushes down through the projection,
    but it cannot push a filter below a generator whose output the filter references.
    """
    return explode(array(expr))


def explode_fields(array_col: str, *fields: str) -> Column:
    """Explode an array of structs into one row per element, with a column for each of ``fields``.

    Exploding the array directly would prevent nested column pruning, so the scan would read every field.
    """
    return inline(arrays_zip(*[col(array_col)[field].alias(field) for field in fields]))
