"""Report matrices: one row per labelled exchange, one column per period.

The long counts are pivoted on the observed periods (or an explicit list).
A period with no count for an exchange is an empty cell, never 0: the pivot
takes ``max`` of a count that is already unique per cell. Collecting the
period labels reads at most a few dozen values from the aggregated counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwatch.functions.calendar import month_label
from feedwatch.operators.labels import LABEL_COLUMNS


def observed_periods(counts: DataFrame, period: str) -> list[str]:
    rows = counts.select(F.col(period).cast("string").alias("p")).distinct().collect()
    return sorted(r.p for r in rows)


def pivot_matrix(
    counts: DataFrame,
    period: str,
    value: str = "n_instruments",
    index=LABEL_COLUMNS,
    periods: list[str] | None = None,
) -> DataFrame:
    """Pivot long counts into a matrix sorted by the index columns."""
    keyed = counts.withColumn(period, F.col(period).cast("string"))
    if periods is None:
        periods = observed_periods(keyed, period)
    return (
        keyed.groupBy(*index)
        .pivot(period, sorted(periods))
        .agg(F.max(value))
        .select(*index, *[F.col(f"`{p}`").cast("bigint").alias(p) for p in sorted(periods)])
    )


def daily_matrix(counts: DataFrame, periods: list[str] | None = None) -> DataFrame:
    return pivot_matrix(counts, "quote_date", periods=periods)


def monthly_matrix(counts: DataFrame, periods: list[str] | None = None) -> DataFrame:
    labelled = counts.withColumn("period", month_label(F.col("year"), F.col("month")))
    return pivot_matrix(labelled, "period", periods=periods)
