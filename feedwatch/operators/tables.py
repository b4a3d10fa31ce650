"""Storage-type profiling, typed table loads and versioned table publishing."""

from __future__ import annotations

import re
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)


def _storage_rule(field: T.StructField):
    """(aggregate, formatter) giving the storage type of one column."""
    c = F.col(f"`{field.name}`")
    dt = field.dataType
    if isinstance(dt, INTEGER_TYPES):
        width = F.max(F.length(c.cast("string")))
        label = (
            F.when(width.isNull() | (width <= 4), "SMALLINT").when(width <= 9, "INTEGER").otherwise("BIGINT")
        )
        return label
    if isinstance(dt, FLOAT_TYPES):
        return F.lit("REAL")
    if isinstance(dt, T.BooleanType):
        return F.lit("BOOLEAN")
    if isinstance(dt, T.DateType):
        return F.lit("DATE")
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return F.lit("TIMESTAMP")
    if isinstance(dt, (T.StringType, T.VarcharType, T.CharType)):
        n = F.greatest(F.coalesce(F.max(F.char_length(c)), F.lit(1)), F.lit(1))
        return F.format_string("VARCHAR(%d)", n)
    raise TypeError(f"no storage type for column {field.name!r} of type {dt.simpleString()}")


def profile_storage_types(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, ordinal, storage_type) for every column of ``df``.

    One aggregation pass over the table computes every column's width; the
    one-row result is unpivoted into one row per column.
    """
    rules = [_storage_rule(f) for f in df.schema.fields]
    wide = df.agg(*[r.alias(f"c{i}") for i, r in enumerate(rules)])
    entries = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("ordinal"),
                F.col(f"c{i}").alias("storage_type"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    return wide.select(F.inline(entries)).select(
        F.lit(table_name).alias("table_name"), "column_name", "ordinal", "storage_type"
    )


_SPARK_TYPE = {
    "SMALLINT": "SMALLINT",
    "INTEGER": "INT",
    "BIGINT": "BIGINT",
    "REAL": "DOUBLE",
    "BOOLEAN": "BOOLEAN",
    "DATE": "DATE",
    "TIMESTAMP": "TIMESTAMP_NTZ",
}


def spark_column_type(storage_type: str) -> str:
    """Spark DDL type of a storage type label."""
    if storage_type.startswith("VARCHAR("):
        return storage_type
    return _SPARK_TYPE[storage_type]


def quote_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def create_typed_table(
    spark: SparkSession, df: DataFrame, table: str, load_date: date, location: str | None = None
) -> list[tuple[str, str]]:
    """Create ``table`` if absent: ``date_loading`` first, then typed data columns.

    Column types come from :func:`profile_storage_types` of ``df`` (one small
    aggregate result brought to the driver). Returns the (column, type) list.
    """
    profile = profile_storage_types(df, table).orderBy("ordinal").collect()
    cols = [(r.column_name, spark_column_type(r.storage_type)) for r in profile]
    ddl = ", ".join(f"{quote_ident(n)} {t}" for n, t in cols)
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} "
        f"(date_loading DATE DEFAULT DATE'{load_date.isoformat()}', {ddl}) USING parquet{loc}"
    )
    return cols


def append_rows(df: DataFrame, table: str, load_date: date) -> None:
    """Append ``df`` to a typed table, stamping each row with ``load_date``."""
    spark = df.sparkSession
    target = spark.table(table).schema
    data_cols = [f for f in target.fields if f.name != "date_loading"]
    rows = df.select(
        F.lit(load_date).alias("date_loading"),
        *[F.col(quote_ident(f.name)).cast(f.dataType).alias(f.name) for f in data_cols],
    )
    rows.write.insertInto(table)


def load_typed_table(
    df: DataFrame, table: str, load_date: date, location: str | None = None
) -> DataFrame:
    """Create the typed table if absent and append the rows; returns the table."""
    spark = df.sparkSession
    create_typed_table(spark, df, table, load_date, location)
    append_rows(df, table, load_date)
    return spark.table(table)


def next_version_name(existing, base: str, with_date: bool = False, run_date: date | None = None) -> str:
    """Next free ``<base>_vNNN`` name (at least three digits), optionally ``_YYYYMMDD``.

    A name counts as a version when it is exactly the base, ``_v``, digits and
    an optional ``_`` plus eight digits.
    """
    pattern = re.compile(re.escape(base) + r"_v(\d+)(?:_\d{8})?", re.IGNORECASE)
    versions = [int(m.group(1)) for n in existing if (m := pattern.fullmatch(n))]
    name = f"{base}_v{(max(versions) + 1) if versions else 1:03d}"
    if with_date:
        if run_date is None:
            raise ValueError("run_date is required with with_date")
        name += "_" + run_date.strftime("%Y%m%d")
    return name


def write_versioned_table(
    df: DataFrame,
    base: str,
    database: str | None = None,
    with_date: bool = False,
    run_date: date | None = None,
) -> DataFrame:
    """Publish ``df`` under the next version name; never overwrites a version.

    Returns one row (table_name, n_rows) read from the written table.
    """
    spark = df.sparkSession
    existing = [t.name for t in spark.catalog.listTables(database)]
    name = next_version_name(existing, base, with_date, run_date)
    full = f"{database}.{name}" if database else name
    if spark.catalog.tableExists(full):
        raise FileExistsError(f"table {full} already exists")
    df.write.mode("errorifexists").saveAsTable(full)
    return spark.table(full).agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table_name"), "n_rows"
    )


def union_all(frames) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
