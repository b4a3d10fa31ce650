"""A typed table whose columns widen as larger values arrive.

The table's manifest (:mod:`feedwatch.plans.versions`) keeps the storage type of
each column. A load is profiled, the types are merged with those kept, and rows
and types change in one commit. Earlier files stay as they are: a column that has
grown is read from them under its wider type.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedwatch.operators.tables import profile_storage_types, quote_ident, spark_column_type
from feedwatch.plans.versions import commit, current_version, read_parts, retried, with_write, write_parts

WHOLE_NUMBERS = ("SMALLINT", "INTEGER", "BIGINT")


def wider(a: str, b: str) -> str:
    """The storage type that holds the values of both."""
    if a == b:
        return a
    if a in WHOLE_NUMBERS and b in WHOLE_NUMBERS:
        return max(a, b, key=WHOLE_NUMBERS.index)
    if a.startswith("VARCHAR(") and b.startswith("VARCHAR("):
        return max(a, b, key=lambda t: int(t[8:-1]))
    raise TypeError(f"no storage type holds both {a} and {b}")


def column_types(spark: SparkSession, path: str) -> dict[str, str]:
    """Storage type of each data column, in order; empty if there is no table."""
    return dict(current_version(spark, path)[1].get("types", []))


def _schema(types: dict[str, str]) -> StructType:
    kinds = {name: "STRING" if t.startswith("VARCHAR(") else spark_column_type(t) for name, t in types.items()}
    return StructType.fromDDL(", ".join(["date_loading DATE", *(f"{quote_ident(name)} {kind}" for name, kind in kinds.items())]))


def read_growing(spark: SparkSession, path: str) -> DataFrame:
    """All rows loaded so far: ``date_loading``, then the data columns."""
    _, manifest = current_version(spark, path)
    return read_parts(spark, path, manifest["partitions"], _schema(dict(manifest.get("types", []))))


def load_growing(df: DataFrame, path: str, load_date: date) -> int:
    """Append rows, creating the table if absent and widening its columns where needed; returns the version.

    The rows must have the table's columns. A load without rows changes nothing.
    """
    spark = df.sparkSession
    profile = {r["column_name"]: r["storage_type"] for r in profile_storage_types(df, "").orderBy("ordinal").collect()}

    def load() -> int:
        version, manifest = current_version(spark, path)
        known = dict(manifest.get("types", []))
        if known and known.keys() != profile.keys():
            raise ValueError(f"the table has the columns {list(known)}, not {list(profile)}")
        types = {name: wider(known.get(name, kind), kind) for name, kind in profile.items()}
        rows = df.select(F.lit(load_date).alias("date_loading"), *(F.col(quote_ident(f.name)).cast(f.dataType) for f in _schema(types).fields[1:]))
        write_id = uuid.uuid4().hex
        parts = write_parts(rows, path, write_id, ())
        return commit(spark, path, version + 1, with_write(manifest, parts, write_id) | {"types": list(types.items())}) if parts else version

    return retried(load)
