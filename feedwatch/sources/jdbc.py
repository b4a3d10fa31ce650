"""Reading query results from relational databases over JDBC.

A database is named by an alias that resolves to JDBC options (URL, driver,
credentials) held by the caller. Small results are read in one query; a
large result is read in parallel by splitting a numeric column into ranges,
one JDBC connection per partition. Spark's range split keeps every row
exactly once: the first range also takes the rows whose column is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class EmptyQueryError(ValueError):
    """The SQL text is empty or blank."""


def _options(registry: dict[str, dict[str, str]], alias: str) -> dict[str, str]:
    if alias not in registry:
        raise KeyError(f"unknown database alias {alias!r}")
    return dict(registry[alias])


def scan_sql_query(
    spark: SparkSession,
    registry: dict[str, dict[str, str]],
    alias: str,
    sql: str,
    partition_column: str | None = None,
    num_partitions: int = 8,
    fetch_size: int = 10000,
) -> DataFrame:
    """Rows of one SQL query on the database named ``alias``.

    Empty or blank SQL is rejected before connecting. A failing query raises
    (Spark resolves the result schema eagerly), never yielding an empty
    table. With ``partition_column`` the query is read in ``num_partitions``
    parallel ranges between the column's minimum and maximum.
    """
    if sql is None or not sql.strip():
        raise EmptyQueryError("the SQL text is empty")
    opts = _options(registry, alias)
    opts["fetchsize"] = str(fetch_size)
    sql = sql.strip().rstrip(";")
    if partition_column is None:
        return spark.read.format("jdbc").options(**opts).option("query", sql).load()
    bounds = (
        spark.read.format("jdbc")
        .options(**opts)
        .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM ({sql}) q")
        .load()
        .collect()[0]
    )
    if bounds[0] is None:
        return spark.read.format("jdbc").options(**opts).option("query", sql).load()
    return (
        spark.read.format("jdbc")
        .options(**opts)
        .option("dbtable", f"({sql}) q")
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(bounds[0]))
        .option("upperBound", str(int(bounds[1]) + 1))
        .option("numPartitions", str(num_partitions))
        .load()
    )
