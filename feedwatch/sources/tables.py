"""Reading the market-data tables.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. Quotes may be
stored flat or partitioned by ``asset_class/shard_region/shard_year``; either
way a filter on the shard columns reaches the scan (partition pruning for the
partitioned layout, row-group statistics for the flat one).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "quotes",
    "instruments",
    "exchanges",
    "countries",
    "country_groups",
    "run_logs",
    "extract_files",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class MarketTables:
    """The quote table and the dimensions that label it."""

    quotes: DataFrame
    instruments: DataFrame
    exchanges: DataFrame
    countries: DataFrame
    country_groups: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "MarketTables":
        return cls(*(read_table(spark, data_dir, n) for n in TABLE_NAMES[:5]))
