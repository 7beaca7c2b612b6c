"""Statistical aggregates: correlations that handle constant columns, and quantiles from frequency tables."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def has_variation(column: Column | str) -> Column:
    """Check whether the group has at least two distinct values. Unlike variance, this has no rounding error."""
    return F.min(column) < F.max(column)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation, or null if either column is constant."""
    return F.when(
        has_variation(x) & has_variation(y),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
    )


def cumulative_share(count_col: str, value_col: str, *, within: str) -> Column:
    """Return the share of a group's total count up to and including each value of a frequency table."""
    running_window = Window.partitionBy(within).orderBy(value_col)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.try_divide(
        F.sum(count_col).over(running_window), F.sum(count_col).over(group_window)
    )


def lower_quantile(value_col: str, share_col: str, probability: float) -> Column:
    """Aggregate to the smallest value whose `cumulative_share` is at least `probability`."""
    return F.min(F.when(F.col(share_col) >= probability, F.col(value_col)))
