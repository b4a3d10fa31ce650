"""Reading quote shards and querying quotes with bound parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwatch.specs import ASSET_CLASSES, REGIONS


class MissingShardError(LookupError):
    """A requested (class, region, year) shard holds no rows."""


def scan_quote_shards(
    quotes: DataFrame,
    asset_class: str = "equity",
    regions=REGIONS,
    years=(2023, 2024, 2025),
    skip_missing: bool = False,
) -> DataFrame:
    """Rows of one class's shards for the chosen regions and years.

    Every requested shard must hold rows unless ``skip_missing``; the check
    is one aggregate over the shard columns (partition metadata for a
    partitioned table) that returns at most regions x years rows.
    """
    if asset_class not in ASSET_CLASSES:
        raise ValueError(f"unknown asset class {asset_class!r}")
    regions = list(dict.fromkeys(regions))
    bad = [r for r in regions if r not in REGIONS]
    if bad:
        raise ValueError(f"unknown region(s) {bad}")
    years = sorted({int(y) for y in years})
    selected = quotes.where(
        (F.col("asset_class") == asset_class) & F.col("shard_region").isin(regions) & F.col("shard_year").isin(years)
    )
    if not skip_missing:
        found = {
            (r.shard_region, r.shard_year)
            for r in selected.select("shard_region", "shard_year").distinct().collect()
        }
        missing = [(r, y) for r in regions for y in years if (r, y) not in found]
        if missing:
            names = ", ".join(f"{asset_class}/{r}/{y}" for r, y in missing)
            raise MissingShardError(f"missing quote shard(s): {names}")
    return selected


PARAM_QUERY = (
    "SELECT quote_date, instrument_id, exchange_id, loaded_at FROM {quotes} "
    "WHERE asset_class = :cls AND quote_date BETWEEN :start AND :end"
)


def query_with_params(spark: SparkSession, sql: str, params: dict, **tables: DataFrame) -> DataFrame:
    """Run SQL with named bind values; ``{name}`` placeholders name the given tables.

    Values are bound by the SQL engine, never spliced into the text; a
    parameter named in the text but not supplied is an error.
    """
    return spark.sql(sql, args=params, **tables)
