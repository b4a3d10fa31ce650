"""Differences between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that the two versions don't hold equally often, with ``n_old`` and ``n_new``.

    Both have the same columns. Rows are equal if they agree in every column: null
    equals null, NaN equals NaN and 0 equals -0. Equal rows are counted together in
    each task before the shuffle.
    """
    tagged = old.withColumn("n_old", F.lit(1)).withColumn("n_new", F.lit(0)).unionByName(
        new.withColumn("n_old", F.lit(0)).withColumn("n_new", F.lit(1))
    )
    counts = tagged.groupBy(*old.columns).agg(F.sum("n_old").alias("n_old"), F.sum("n_new").alias("n_new"))
    return counts.where("n_old <> n_new")
