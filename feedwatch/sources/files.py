"""Publishing small result tables as single named files.

Spark writes a folder of part files. A report is one file with a fixed name,
so the matrix is written to a fresh temporary folder beside the target, and
its single part file is then renamed onto the target name with the Hadoop
FileContext API (overwrite rename). Readers see either the old file or the
new one, never a half-written file, on any Hadoop-compatible file system.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def _hadoop(spark: SparkSession):
    jvm = spark.sparkContext._jvm
    return jvm, spark.sparkContext._jsc.hadoopConfiguration()


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm, conf = _hadoop(spark)
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder (empty if it does not exist)."""
    jvm, conf = _hadoop(spark)
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (schema sidecars, markers), replacing it."""
    jvm, conf = _hadoop(spark)
    p = jvm.org.apache.hadoop.fs.Path(path)
    out = p.getFileSystem(conf).create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    jvm, conf = _hadoop(spark)
    p = jvm.org.apache.hadoop.fs.Path(path)
    stream = p.getFileSystem(conf).open(p)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def single_files(spark: SparkSession, folders: list[str]) -> list[str]:
    """The one data file of each folder."""
    found = []
    for folder in folders:
        (name,) = (n for n in list_names(spark, folder) if n.startswith("part-"))
        found.append(f"{folder}/{name}")
    return found


def rename_over(spark: SparkSession, targets: dict[str, str], tmp: str) -> None:
    """Rename files, each onto its target, and delete the temporary folder ``tmp`` that held them."""
    jvm, conf = _hadoop(spark)
    Path = jvm.org.apache.hadoop.fs.Path
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(Path(tmp).toUri(), conf)
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    opts = spark.sparkContext._gateway.new_array(rename, 1)
    opts[0] = rename.OVERWRITE
    fs = Path(tmp).getFileSystem(conf)
    for source, target in targets.items():
        fs.mkdirs(Path(target).getParent())
        fc.rename(Path(source), Path(target), opts)
    fs.delete(Path(tmp), True)


def publish_single_csv(df: DataFrame, target: str, sep: str = ",", sort_by=None) -> str:
    """Write ``df`` as one CSV file named ``target``, atomically replacing it.

    Meant for report-sized results (one row per exchange). Rows are sorted
    inside the single output partition when ``sort_by`` is given.
    """
    spark = df.sparkSession
    jvm, conf = _hadoop(spark)
    Path = jvm.org.apache.hadoop.fs.Path
    target_path = Path(target)
    parent = target_path.getParent()
    tmp = Path(parent, f".{target_path.getName()}.{uuid.uuid4().hex}.tmp")
    one = df.repartition(1)
    if sort_by:
        one = one.sortWithinPartitions(*sort_by)
    one.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).option("sep", sep).csv(tmp.toString())
    fs = tmp.getFileSystem(conf)
    parts = [s.getPath() for s in fs.listStatus(tmp) if s.getPath().getName().startswith("part-")]
    if not parts:
        # An empty result still publishes a file holding the header line.
        part = Path(tmp, "part-empty.csv")
        out = fs.create(part, True)
        out.write(bytearray((sep.join(df.columns) + "\n").encode("utf-8")))
        out.close()
        parts = [part]
    rename_over(spark, {parts[0].toString(): target_path.toString()}, tmp.toString())
    return target_path.toString()
