"""Loading CSV extracts under a column contract.

A contract is an ordered list of (name, type). A file passes when its
header's leading names are exactly the contract's, in order (extra trailing
columns are allowed and dropped), and every value parses as its type. The
check itself is Spark work: records are split per file, then a per-file
aggregation finds the first failure.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from feedwatch.sources.snapshots import file_records, latest_stamped_files



def columns(**types: DataType) -> StructType:
    """A contract from column names and types, in order."""
    return StructType([StructField(name, kind) for name, kind in types.items()])


INSTRUMENT_MASTER_CONTRACT = columns(
    instrument_id=LongType(), instrument_type=IntegerType(), instrument_name=StringType(), currency=StringType()
)
NULL_TOKENS = ("", "NA", "n/a")


def check_structure(columns: list[str], contract: StructType) -> str | None:
    """Why a list of column names breaks the contract, or None if it passes."""
    names = contract.fieldNames()
    if list(columns[: len(names)]) == names:
        return None
    if not set(names) <= set(columns):
        return "missing column"
    return "wrong order"


def _value(fields, i: int, null_tokens) -> F.Column:
    v = F.get(fields, i)
    return F.when(~v.isin(list(null_tokens)), v)


def parsed(text: F.Column, kind: DataType) -> F.Column:
    """``text`` as a value of a type; null if it isn't one.

    Spaces around a number don't matter. A boolean is ``true`` or ``false`` in any
    case, a timestamp ``yyyy-MM-dd HH:mm:ss``; spaces around either make it invalid.
    """
    if isinstance(kind, StringType):
        return text
    if isinstance(kind, BooleanType):
        return F.when(F.lower(text) == "true", True).when(F.lower(text) == "false", False)
    if isinstance(kind, TimestampNTZType):
        return F.when(text.rlike(r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"), text.try_cast(kind))
    if isinstance(kind, DoubleType):
        return F.when(~text.rlike(r"[dDfF]\s*\z"), text.try_cast(kind))  # a suffix that only programs write
    return text.try_cast(kind)


def judged_records(files: DataFrame, contract: StructType = INSTRUMENT_MASTER_CONTRACT, null_tokens=NULL_TOKENS) -> DataFrame:
    """Every record of the files with typed values and the reason why its file breaks the contract, or null.

    The header is record 0; an empty file has no records. Each file is split once:
    a window over its records decides its fate, so the Python split is not
    repeated for the check and the rows.
    """
    names = contract.fieldNames()
    recs = file_records(files, with_header=True)
    per_file = Window.partitionBy("file_path")
    header = F.first(F.when(F.col("record_no") == 0, F.col("fields")), ignorenulls=True).over(per_file)
    typed_cols, bad = [], []
    for i, f in enumerate(contract.fields):
        raw = _value(F.col("fields"), i, null_tokens)
        typed = parsed(raw, f.dataType)
        typed_cols.append(typed.alias(f.name))
        bad.append(raw.isNotNull() & typed.isNull())
    row_bad = (F.col("record_no") > 0) & reduce(lambda a, b: a | b, bad)
    structure = (
        F.when(F.slice("header", 1, len(names)) == F.array(*[F.lit(n) for n in names]), F.lit(None))
        .when(reduce(lambda a, b: a & b, [F.array_contains("header", n) for n in names]), F.lit("wrong order"))
        .otherwise(F.lit("missing column"))
    )
    return (
        recs.select(
            "file_path",
            "record_no",
            *typed_cols,
            header.alias("header"),
            F.max(row_bad).over(per_file).alias("_bad"),
        )
        .select("file_path", "record_no", *names, F.coalesce(structure, F.when(F.col("_bad"), F.lit("wrong type"))).alias("reason"))
    )


def contract_records(
    files: DataFrame, contract: StructType = INSTRUMENT_MASTER_CONTRACT, null_tokens=NULL_TOKENS
) -> tuple[DataFrame, DataFrame]:
    """Typed records of passing files, and (file_path, reason) of every rejected file.

    Empty files are rejected (no header); header-only files pass with no rows.
    """
    names = contract.fieldNames()
    judged = judged_records(files, contract, null_tokens)
    rows = judged.where(F.col("reason").isNull() & (F.col("record_no") > 0)).select(
        "file_path", "record_no", *names
    )
    checked = judged.where(F.col("record_no") == 0).select("file_path", "reason")
    empty = files.select("file_path").join(checked, "file_path", "left_anti").select(
        "file_path", F.lit("no header").alias("reason")
    )
    rejected = checked.where(F.col("reason").isNotNull()).unionByName(empty)
    return rows, rejected


def scan_with_contract(
    files: DataFrame,
    contract: StructType = INSTRUMENT_MASTER_CONTRACT,
    name_prefix: str = "instrument_master_",
) -> tuple[DataFrame, DataFrame]:
    """Records of ``<name_prefix>*.csv`` files that pass the contract, and the rejects."""
    file_name = F.regexp_extract("file_path", r"([^/]*)$", 1)
    candidates = files.where(file_name.startswith(name_prefix) & file_name.endswith(".csv"))
    return contract_records(candidates, contract)


def newest_contract_files(
    files: DataFrame, folder_prefix: str = "master_dump_", table_prefix: str = "instrument_master_"
) -> DataFrame:
    """Per desk, the newest stamped extract of one table in the newest dated folder holding one."""
    chosen = latest_stamped_files(files, folder_prefix, table_prefix)
    return files.join(chosen.select("file_path"), "file_path")
