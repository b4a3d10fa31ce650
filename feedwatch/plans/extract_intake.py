"""Taking in table extracts: each file is checked once and then loaded or rejected for good.

One versioned table (:mod:`feedwatch.plans.versions`) holds the typed records of
every extracted table and a ledger of all files seen. Both change in one commit,
so a file is in the ledger exactly when its records are loaded.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType, StringType, StructType, TimestampNTZType

from feedwatch.plans.versions import commit, current_version, read_parts, retried, with_write, write_parts
from feedwatch.session import fresh_dir
from feedwatch.sources.contracts import INSTRUMENT_MASTER_CONTRACT, columns, judged_records

#: The columns each extracted table must start with, by the start of its files' names.
CONTRACTS = {
    "exchange_ref_": columns(exchange_id=LongType(), country_id=IntegerType(), exchange_name=StringType()),
    "country_ref_": columns(country_id=IntegerType(), country=StringType()),
    "instrument_master_": INSTRUMENT_MASTER_CONTRACT,
    "ops_metrics_": columns(A=LongType(), B=DoubleType(), C=StringType(), D=BooleanType(), E=TimestampNTZType()),
}
LEDGER = "file_path string, table_name string, reason string, n_records bigint"
PART = "source string"


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Every file seen: its table, why it was rejected (null if it was loaded), and its records."""
    return _read(spark, path, "ledger", LEDGER)


def read_loaded(spark: SparkSession, path: str, table_name: str, contracts: dict[str, StructType] = CONTRACTS) -> DataFrame:
    """The records loaded into one typed table, with the file and record each comes from."""
    typed = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in contracts[table_name].fields)
    return _read(spark, path, table_name, f"file_path string, record_no int, {typed}")


def _read(spark: SparkSession, path: str, source: str, schema: str) -> DataFrame:
    _, manifest = current_version(spark, path)
    live = {p: w for p, w in manifest["partitions"].items() if p == f"source={source}"}
    return read_parts(spark, path, live, schema, PART)


def take_in(files: DataFrame, path: str, contracts: dict[str, StructType] = CONTRACTS) -> int:
    """Check the files that the ledger lacks, load the good ones and list all; returns the version.

    ``files`` has ``file_path`` and ``content``. A file belongs to the table whose
    name its own starts with; others, and those that don't end in ``.csv``, are
    passed over. Reasons: ``no_header``, ``missing_column``, ``wrong_order``,
    ``wrong_type``. Running this again, also after a stop, loads nothing twice.
    """
    spark = files.sparkSession
    name = F.regexp_extract("file_path", r"([^/]*)$", 1)
    table = F.coalesce(*(F.when(name.startswith(prefix), prefix) for prefix in contracts))
    named = files.select("file_path", "content", table.alias("table_name")).where(F.col("table_name").isNotNull() & name.endswith(".csv"))

    def load() -> int:
        version, before = current_version(spark, path)
        manifest = before
        new = named.join(read_ledger(spark, path).select("file_path"), "file_path", "left_anti")
        staged, seen, writes = fresh_dir(spark, "intake"), [], []
        for prefix, contract in contracts.items():
            judged = judged_records(new.where(F.col("table_name") == prefix), contract)
            judged.write.parquet(f"{staged}/{prefix}")
            judged = spark.read.schema(judged.schema).parquet(f"{staged}/{prefix}")
            of_file = judged.groupBy("file_path").agg(F.max("reason").alias("reason"), F.count_if(F.col("record_no") > 0).alias("n"))
            seen.append(of_file.withColumn("table_name", F.lit(prefix)))
            writes.append((prefix, judged.where("reason is null and record_no > 0").drop("reason")))
        checked = new.select("file_path", "table_name").join(reduce(DataFrame.unionByName, seen), ["file_path", "table_name"], "left")
        reason = F.when(F.col("n").isNull(), "no_header").otherwise(F.replace("reason", F.lit(" "), F.lit("_")))
        n_records = F.when(reason.isNull(), F.col("n")).otherwise(0).cast("bigint")
        writes.append(("ledger", checked.select("file_path", "table_name", reason.alias("reason"), n_records.alias("n_records"))))
        for source, rows in writes:
            write_id = uuid.uuid4().hex
            manifest = with_write(manifest, write_parts(rows.withColumn("source", F.lit(source)), path, write_id, ("source",)), write_id)
        return commit(spark, path, version + 1, manifest) if manifest != before else version

    return retried(load)
