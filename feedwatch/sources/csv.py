"""CSV sources and sinks, and cached CSV snapshots of tables.

Writing and reading use settings that round-trip values exactly: fields
are quoted RFC-style with doubled quotes, whitespace is never trimmed, a null
is an unquoted empty field and an empty string a quoted one (``""``), and
records may span lines. Reading with ``multiLine`` makes each file one split,
which is why snapshots are written as many part files.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedwatch.sources.csv_records import headed_records_of_batches
from feedwatch.sources.files import CSV_WRITE_OPTIONS, path_exists, read_text, write_text
from feedwatch.sources.snapshots import read_files

SEPARATORS = (",", ";", "\t")
# Read-side null marker: only an unquoted empty field is read as null, so a
# quoted empty field stays an empty string.
_READ_NULL = "\u0000"
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": _READ_NULL,
    "emptyValue": "",
    "encoding": "UTF-8",
}


def _check_sep(sep: str) -> None:
    if sep not in SEPARATORS:
        raise ValueError(f"separator must be one of {SEPARATORS!r}, got {sep!r}")


# Default tokens read as null besides the empty field (trimmed, exact case).
NULL_TOKENS = ("", "NA", "n/a")
# Candidate types, narrowest first; a column takes the first type that every
# non-null value casts to, else stays a string.
INFERRED_TYPES = ("bigint", "double", "boolean", "timestamp")
# A value counts for a type only in its strict form, so codes like NO, 1D or 007 stay text.
_WHOLE = r"[-+]?(0|[1-9]\d*)"
STRICT_FORMS = {
    "bigint": f"^{_WHOLE}$",
    "double": rf"^([-+]?NaN|[-+]?Infinity|({_WHOLE}(\.\d*)?|[-+]?\.\d+)([eE][-+]?\d+)?)$",
    "boolean": r"^(?i)(true|false)$",
    "timestamp": r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}.*)?$",
}


def infer_types(df: DataFrame, null_tokens=NULL_TOKENS) -> DataFrame:
    """String columns cast to the narrowest type that holds each column's values.

    Null tokens become null. One aggregation counts, per column and candidate
    type, the values that do not cast (trimmed); the aggregation is partial
    per task, so only one small row per task is shuffled. A column with no
    value at all stays a string.
    """
    tokens = list(null_tokens)
    cleaned = df.select(
        *[F.when(~F.trim(F.col(c)).isin(tokens), F.col(c)).alias(c) for c in df.columns]
    )
    checks = []
    for i, c in enumerate(df.columns):
        value = F.trim(F.col(c))
        checks.append(F.count(F.col(c)).alias(f"n{i}"))
        for t in INFERRED_TYPES:
            bad = F.col(c).isNotNull() & (value.try_cast(t).isNull() | ~value.rlike(STRICT_FORMS[t]))
            checks.append(F.sum(bad.cast("long")).alias(f"{t}{i}"))
    if not df.columns:
        return cleaned
    row = cleaned.agg(*checks).collect()[0]
    out = []
    for i, c in enumerate(df.columns):
        chosen = next((t for t in INFERRED_TYPES if row[f"n{i}"] and not row[f"{t}{i}"]), None)
        out.append(F.trim(F.col(c)).cast(chosen).alias(c) if chosen else F.col(c))
    return cleaned.select(*out)


def scan_csv_typed(
    spark: SparkSession, path: str, sep: str = ",", view_name: str | None = None, null_tokens=NULL_TOKENS
) -> DataFrame:
    """Read UTF-8 CSV with a header into nullable columns of inferred types.

    ``path`` may be a file, a folder or a glob of files that share one
    header. Fields are read as text first, then each column is typed by
    :func:`infer_types`, so tokens such as ``NA`` do not force a column to
    string. ``view_name``, when given, registers the result as a temporary
    view.
    """
    _check_sep(sep)
    if view_name is not None and not view_name.strip():
        raise ValueError("the table name must not be empty")
    if not path_exists(spark, path) and not any(ch in path for ch in "*?["):
        raise FileNotFoundError(path)
    raw = spark.read.options(**CSV_READ_OPTIONS).option("sep", sep).csv(path)
    df = infer_types(raw, null_tokens)
    if view_name:
        df.createOrReplaceTempView(view_name)
    return df


HEADED_RECORD_SCHEMA = "file_path string, record_no int, header array<string>, fields array<string>"


def align_by_header(records: DataFrame) -> DataFrame:
    """Wide table of CSV records, each field placed by its file's header.

    ``records`` holds (file_path, record_no, header, fields): every data
    record carries its file's header, so no join is needed. Files may order
    their columns differently or lack some; a field without a header name is
    dropped and a missing one is null. Columns come in the order they first
    appear in the files taken by path. Learning the names is one small
    aggregation (distinct headers, partially aggregated per task).
    """
    names = (
        records.select("file_path", F.posexplode("header").alias("pos", "name"))
        .where(F.trim("name") != "")
        .groupBy("name")
        .agg(F.min(F.struct("file_path", "pos")).alias("first_seen"))
        .orderBy("first_seen")
        .collect()
    )
    cols = []
    for r in names:
        pos = F.array_position("header", r.name)
        cols.append(F.when(pos > 0, F.try_element_at("fields", pos.cast("int"))).alias(r.name))
    return records.select(*cols)


def scan_csv_folder(
    spark: SparkSession,
    folder: str,
    view_name: str,
    pattern: str = "*.csv",
    sep: str = ",",
    first_only: bool = False,
    null_tokens=NULL_TOKENS,
) -> DataFrame:
    """Load every file under ``folder`` (recursively) whose name matches ``pattern``.

    The files become one table registered as ``view_name``: fields are matched
    to columns by each file's own header (see :func:`align_by_header`) and
    the columns are typed by :func:`infer_types`. Each file is parsed whole
    in one task, so quoted fields may span lines. Raises when nothing
    matches. ``first_only`` loads only the first path in sorted order.
    """
    _check_sep(sep)
    if not view_name or not view_name.strip():
        raise ValueError("the table name must not be empty")
    files = read_files(spark, folder, pattern)
    if first_only:
        first = files.select("file_path").orderBy("file_path").limit(1).collect()
        if not first:
            raise FileNotFoundError(f"no file matches {pattern!r} under {folder}")
        files = files.where(F.col("file_path") == first[0].file_path)
    elif files.select("file_path").limit(1).count() == 0:
        raise FileNotFoundError(f"no file matches {pattern!r} under {folder}")
    records = files.select("file_path", "content").mapInPandas(
        lambda it: headed_records_of_batches(it, sep), HEADED_RECORD_SCHEMA
    )
    df = infer_types(align_by_header(records), null_tokens)
    df.createOrReplaceTempView(view_name)
    return df


def sink_csv(df: DataFrame, path: str, sep: str = ",") -> str:
    """Write ``df`` as UTF-8 CSV with a header, replacing what the folder held."""
    _check_sep(sep)
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).option("sep", sep).csv(path)
    return path


def read_csv_exact(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """Read CSV written by :func:`sink_csv` back with a known schema."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).option("sep", sep).csv(path)


def snapshot_file_name(name: str) -> str:
    """Export name of a table: unsafe characters become ``_``; ``.csv`` is added."""
    safe = "".join(ch if ch.isalpha() or ch.isnumeric() or ch in "_-. " else "_" for ch in name)
    return safe if safe.endswith(".csv") else safe + ".csv"


def extract_table_snapshot(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Copy a whole table to a CSV snapshot and return the rows read back.

    The schema is stored beside the snapshot; Spark's ``_SUCCESS`` marker
    shows that the snapshot was completely written.
    """
    spark = df.sparkSession
    target = f"{folder.rstrip('/')}/{snapshot_file_name(name)}"
    sink_csv(df, target)
    write_text(spark, target + ".schema.json", df.schema.json())
    return read_csv_exact(spark, target, df.schema)


def load_table_cached(df: DataFrame, folder: str, name: str, reuse: bool = False) -> DataFrame:
    """Rows of a table, from its snapshot when ``reuse`` and a complete one exists."""
    spark = df.sparkSession
    target = f"{folder.rstrip('/')}/{snapshot_file_name(name)}"
    if reuse and path_exists(spark, f"{target}/_SUCCESS") and path_exists(spark, target + ".schema.json"):
        schema = StructType.fromJson(json.loads(read_text(spark, target + ".schema.json")))
        return read_csv_exact(spark, target, schema)
    return extract_table_snapshot(df, folder, name)
