"""Additive error totals, which can be rolled up to any coarser grain, and the metrics derived from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt

from aftercast.functions.columns import ColumnOrName, alias_columns

ERROR_TOTAL_COLUMNS = ("errors", "error_sum", "abs_error_sum", "squared_error_sum")


def aggregate_error_totals(errors: DataFrame, *group_cols: ColumnOrName) -> DataFrame:
    """Aggregate the ``error`` column into ``ERROR_TOTAL_COLUMNS`` for each group."""
    error = col("error")
    agg_exprs = (count(error), F.sum(error), F.sum(F.abs(error)), F.sum(error * error))
    return errors.groupBy(*group_cols).agg(
        *alias_columns(**dict(zip(ERROR_TOTAL_COLUMNS, agg_exprs)))
    )


def bias() -> Column:
    """Compute the mean error from the error totals."""
    return (col("error_sum") / col("errors")).alias("bias")


def mae() -> Column:
    """Compute the mean absolute error from the error totals."""
    return (col("abs_error_sum") / col("errors")).alias("mae")


def rmse() -> Column:
    """Compute the root mean square error from the error totals."""
    return sqrt(col("squared_error_sum") / col("errors")).alias("rmse")
