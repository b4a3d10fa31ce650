"""Stored tables that change version by version.

A table is a folder of Parquet data, split by partition columns, plus numbered
manifests::

    <path>/data/<column>=<value>/.../w=<write id>/part-*.parquet
    <path>/_versions/<version>.json

Data folders are written once and never changed. A manifest maps every live
partition to the writes that hold its rows. A version is committed by renaming
its manifest into ``_versions`` under the next number, without overwrite:
readers take the highest number and so see the previous version or the new one
whole, and of two writers racing for one number the second fails instead of
losing the first one's rows. Readers list the live folders of the manifest and
Spark scans just those.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedwatch.sources.files import list_names, read_text, write_text

WRITE_COLUMN = "w"


class ConcurrentCommitError(RuntimeError):
    """Another writer committed the version this writer was about to commit."""


def read_manifest(spark: SparkSession, path: str, version: int) -> dict:
    return json.loads(read_text(spark, f"{path}/_versions/{version:010d}.json"))


def current_version(spark: SparkSession, path: str) -> tuple[int, dict]:
    """(number, manifest) of the newest committed version; (0, empty) for none."""
    numbers = [int(n[:-5]) for n in list_names(spark, f"{path}/_versions") if n.endswith(".json") and n[:-5].isdigit()]
    if not numbers:
        return 0, {"partitions": {}}
    return max(numbers), read_manifest(spark, path, max(numbers))


def base_version(spark: SparkSession, path: str, version: int | None) -> tuple[int, dict]:
    """The version a change builds on: the one its rows were read from, or the newest."""
    newest, manifest = current_version(spark, path)
    if version not in (None, newest):
        raise ConcurrentCommitError(f"{path} has moved from version {version} to {newest}")
    return newest, manifest


def commit(spark: SparkSession, path: str, version: int, manifest: dict) -> int:
    """Commit ``manifest`` as ``version``; fails if that version exists already."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    Path = jvm.org.apache.hadoop.fs.Path
    tmp = f"{path}/_versions/.{version:010d}.{uuid.uuid4().hex}.tmp"
    write_text(spark, tmp, json.dumps(manifest, sort_keys=True))
    target = Path(f"{path}/_versions/{version:010d}.json")
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf)
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    opts = spark.sparkContext._gateway.new_array(rename, 1)
    opts[0] = rename.NONE
    try:
        fc.rename(Path(tmp), target, opts)
    except Exception as exc:  # the target exists: someone else committed it
        raise ConcurrentCommitError(f"version {version} of {path} was committed by another writer") from exc
    return version


def retried(change, tries: int = 5):
    """Run ``change``, which reads a version and commits on it, again if another writer came between."""
    for left in reversed(range(tries)):
        try:
            return change()
        except ConcurrentCommitError:
            if not left:
                raise


def write_parts(rows: DataFrame, path: str, write_id: str, partitions: tuple[str, ...], form: str = "parquet", **options: str) -> list[str]:
    """Write rows under a new write id; the partitions they fall in.

    Rows are clustered by partition with an adaptive rebalance, which splits a
    hot partition across several tasks and merges small ones. Dynamic partition
    overwrite replaces only the partitions the rows fall in, which all carry the
    new write id, so no existing folder is touched, and each job stages its
    files in its own folder, so writers do not collide.
    """
    spark = rows.sparkSession
    (
        rows.hint("rebalance", *partitions)
        .withColumn(WRITE_COLUMN, F.lit(write_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**options)
        .partitionBy(*partitions, WRITE_COLUMN)
        .format(form)
        .save(f"{path}/data")
    )
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    folders = "/".join((f"{path}/data", *(f"{c}=*" for c in partitions), f"{WRITE_COLUMN}={write_id}"))
    pattern = jvm.org.apache.hadoop.fs.Path(folders)
    found = pattern.getFileSystem(conf).globStatus(pattern) or []
    return sorted("/".join(str(s.getPath()).split("/")[-1 - len(partitions) : -1]) for s in found)


def read_parts(
    spark: SparkSession, path: str, live: dict[str, list[str]], schema: str | StructType, partitions: str = "", form: str = "parquet", **options: str
) -> DataFrame:
    """Rows of the live writes of each partition, with the columns of ``schema``.

    ``partitions`` gives the names and types of the partition columns.
    """
    empty = spark.createDataFrame([], schema)
    folders = ["/".join(filter(None, (f"{path}/data", part, f"{WRITE_COLUMN}={w}"))) for part, writes in sorted(live.items()) for w in writes]
    if not folders:
        return empty
    in_folders = StructType.fromDDL(", ".join(filter(None, (partitions, f"{WRITE_COLUMN} string"))))
    in_files = [f for f in empty.schema.fields if f.name not in in_folders.names]
    rows = spark.read.format(form).options(**options).option("basePath", f"{path}/data").schema(StructType([*in_files, *in_folders.fields]))
    return rows.load(folders).select(*empty.columns)


def with_write(manifest: dict, parts: list[str], write_id: str) -> dict:
    """The manifest with one more write in each of ``parts``."""
    live = {p: list(w) for p, w in manifest["partitions"].items()}
    for part in parts:
        live.setdefault(part, []).append(write_id)
    return manifest | {"partitions": live}
