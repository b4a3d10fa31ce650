"""A CSV extract of a table that is kept up to date by rewriting only what changed.

Rows are dealt into buckets by a hash of the whole row, and each bucket is a
folder of CSV files. The extract's manifest (:mod:`feedwatch.plans.versions`)
keeps a digest of each bucket: its number of rows and two sums of row hashes,
which don't depend on their order. A run compares the digests with those of the
table as it is now and writes the buckets that differ. A changed row touches two
buckets at most, and no key is so frequent that it fills one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedwatch.operators.tables import quote_ident
from feedwatch.plans.versions import commit, current_version, read_parts, retried, write_parts
from feedwatch.sources.csv import CSV_READ_OPTIONS
from feedwatch.sources.files import CSV_WRITE_OPTIONS

#: Rows of a bucket, about, and the largest number of buckets.
BUCKET_ROWS, MOST_BUCKETS = 100_000, 1 << 14


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the extract's newest state."""
    _, manifest = current_version(spark, path)
    schema = StructType.fromJson(manifest["schema"])
    return read_parts(spark, path, manifest["partitions"], schema, "bucket int", "csv", **CSV_READ_OPTIONS)


def _row_hash(table: DataFrame, seed: int) -> F.Column:
    columns = [F.col(quote_ident(c)) for c in table.columns]
    return F.xxhash64(F.lit(seed), *columns, *(c.isNull() for c in columns))


def update_extract(table: DataFrame, path: str, bucket_rows: int = BUCKET_ROWS) -> int:
    """Bring the extract up to date with ``table``, or write it whole if there is none; returns its version.

    Repeated rows are kept as often as they stand. Without changes no file is
    written. When the table has outgrown its buckets, or its columns differ, all
    buckets are dealt anew. Readers see the state before or after the update.
    """
    spark = table.sparkSession
    fitting = min(MOST_BUCKETS, max(1, table.count() // bucket_rows))

    def update() -> int:
        version, manifest = current_version(spark, path)
        old, buckets = manifest.get("digests", {}), manifest.get("buckets", fitting)
        if fitting > 4 * buckets or manifest.get("schema") != table.schema.jsonValue():
            old, buckets, manifest = {}, fitting, {"partitions": {}}
        bucket = F.pmod(_row_hash(table, 0), F.lit(buckets)).cast("int")
        sums = [F.sum(_row_hash(table, seed).cast("decimal(20,0)")).cast("string") for seed in (1, 2)]
        digests = table.groupBy(bucket.alias("bucket")).agg(F.array(F.count(F.lit(1)).cast("string"), *sums).alias("digest")).collect()
        digests = {f"bucket={r['bucket']}": r["digest"] for r in digests}
        changed = [part for part, digest in digests.items() if old.get(part) != digest]
        if version and not changed and old.keys() == digests.keys():
            return version
        write_id = uuid.uuid4().hex
        numbers = [int(part.split("=")[1]) for part in changed]
        write_parts(table.withColumn("bucket", bucket).where(F.col("bucket").isin(numbers)), path, write_id, ("bucket",), "csv", **CSV_WRITE_OPTIONS)
        live = {part: [write_id] if part in changed else manifest["partitions"][part] for part in digests}
        return commit(spark, path, version + 1, {"partitions": live, "digests": digests, "buckets": buckets, "schema": table.schema.jsonValue()})

    return retried(update)
