"""Shared KPI expressions: null-safe rates, shares of a partition and dense volume ranks.

Shares and ranks are window functions. They are always applied to an already
aggregated DataFrame (one row per group), so the window sorts a few thousand group
rows instead of the raw fact, and a skewed key can never pile raw rows into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from .text import col_of


def rate(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double, null when the denominator is 0 or null."""
    return F.try_divide(col_of(numerator).cast("double"), col_of(denominator).cast("double"))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """100 x numerator / denominator as a double, null on a zero denominator."""
    return rate(numerator, denominator) * F.lit(100.0)


def rounded_percent(numerator: Column | str, denominator: Column | str, scale: int = 2) -> Column:
    """100 x n / d rounded half up to ``scale`` places in exact decimal arithmetic."""
    n = col_of(numerator).cast("decimal(38,0)")
    d = col_of(denominator).cast("decimal(38,0)")
    exact = F.try_divide(n * F.lit(100).cast("decimal(38,0)"), d).cast("decimal(38,10)")
    return F.round(exact, scale).cast("double")


def growth(current: Column | str, prior: Column | str) -> Column:
    """current / prior - 1, null when prior is null or 0."""
    return rate(current, prior) - F.lit(1.0)


def share_of(volume: Column | str, partition: Sequence[str]) -> Column:
    """The row's volume over the total volume of its partition."""
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    v = col_of(volume)
    return rate(v, F.sum(v).over(w))


def dense_volume_rank(volume: Column | str, partition: Sequence[str]) -> Column:
    """Dense rank by volume descending within the partition; ties share a rank."""
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    return F.dense_rank().over(w.orderBy(col_of(volume).desc()))


def count_where(condition: Column) -> Column:
    """Number of rows where ``condition`` holds (0 on no rows)."""
    return F.count_if(condition)


def timely_measures() -> list[Column]:
    """timely_response_count, timely_response_denominator (rate is derived after the aggregate)."""
    return [
        count_where(F.col("is_timely_response") == 1).alias("timely_response_count"),
        count_where(F.col("has_timely_response_status") == 1).alias("timely_response_denominator"),
    ]
