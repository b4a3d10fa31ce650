"""The sharded quote store that the reports read, and loading deliveries into it.

The store is a versioned table (:mod:`feedwatch.plans.versions`) with one
partition per asset class, region and year. It holds each distinct row once.
Deliveries overlap: quotes arrive late, and whole weeks are sent again. A load
adds the rows that the store lacks and touches only their shards.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwatch.plans.versions import current_version, commit, read_parts, retried, with_write, write_parts
from feedwatch.specs import PRICE_COLUMNS

SHARD = ("asset_class", "shard_region", "shard_year")
SHARD_TYPES = "asset_class string, shard_region string, shard_year int"
SCHEMA = (
    "quote_date date, instrument_id bigint, exchange_id bigint, "
    + SHARD_TYPES
    + "".join(f", {c} double" for c in PRICE_COLUMNS)
    + ", loaded_at timestamp_ntz"
)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """All rows of the store's newest version, with the columns of the quote table."""
    _, manifest = current_version(spark, path)
    return read_parts(spark, path, manifest["partitions"], SCHEMA, SHARD_TYPES)


def load_quotes(delivery: DataFrame, path: str) -> int:
    """Add the delivered rows that the store lacks; returns the store's version.

    Rows are the same if they agree in every column; null equals null and NaN
    equals NaN. Such rows have the same load time and shard, so only the shards
    of the delivery are compared, within its span of load times. Class and region
    are never null or empty. Readers see the store before or after the load.
    Loading a delivery again changes nothing, and a load that stopped can be run
    again.
    """
    spark = delivery.sparkSession
    delivery = delivery.select(*spark.createDataFrame([], SCHEMA).columns)
    about = delivery.groupBy(*SHARD).agg(F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last")).collect()
    if not about:
        return current_version(spark, path)[0]
    shards = {"/".join(f"{c}={row[c]}" for c in SHARD) for row in about}
    in_span = F.col("loaded_at").between(F.lit(min(r["first"] for r in about)), F.lit(max(r["last"] for r in about)))

    def load() -> int:
        version, manifest = current_version(spark, path)
        # Folder names are escaped.
        compared = {part: writes for part, writes in manifest["partitions"].items() if unquote(part) in shards}
        new = delivery.distinct()
        if compared:
            new = delivery.subtract(read_parts(spark, path, compared, SCHEMA, SHARD_TYPES).where(in_span))
        write_id = uuid.uuid4().hex
        parts = write_parts(new, path, write_id, SHARD)
        return commit(spark, path, version + 1, with_write(manifest, parts, write_id)) if parts else version

    return retried(load)
