"""Writing many report matrices at once.

A backfill publishes hundreds of small files. Their lines are built together
in one Spark job, in which each file is one task's share, and the finished
files are then renamed onto their names. Each file equals what
``publish_single_csv`` writes for its matrix.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwatch.operators.labels import LABEL_COLUMNS
from feedwatch.sources.files import CSV_WRITE_OPTIONS, rename_over, single_files

FILE = ("folder", "name")


def matrix_lines(cells: DataFrame, names: DataFrame, sep: str) -> DataFrame:
    """CSV lines of every file: ``folder``, ``name``, ``line`` and the columns that order them.

    ``cells`` has ``folder``, ``name``, the label columns, ``period`` and
    ``n_instruments``. The files are those of ``names``; one without cells has a
    header only.
    """
    options = {k: v for k, v in CSV_WRITE_OPTIONS.items() if k not in ("header", "encoding")} | {"sep": sep}
    joined = lambda first, rest: F.concat_ws(sep, F.array(first), rest)
    periods = cells.groupBy(*FILE).agg(F.array_sort(F.collect_set("period")).alias("periods"))
    counts = F.map_from_entries(F.collect_list(F.struct("period", F.col("n_instruments").cast("string"))))
    rows = cells.groupBy(*FILE, *LABEL_COLUMNS).agg(counts.alias("counts")).join(periods, list(FILE))
    filled = F.transform("periods", lambda p: F.coalesce(F.col("counts")[p], F.lit("")))
    rows = rows.select(*FILE, F.lit(1).alias("part"), *LABEL_COLUMNS, joined(F.to_csv(F.struct(*LABEL_COLUMNS), options), filled).alias("line"))
    header = names.join(periods, list(FILE), "left").withColumn("periods", F.coalesce("periods", F.array().cast("array<string>")))
    blank = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in LABEL_COLUMNS]
    return rows.unionByName(header.select(*FILE, F.lit(0).alias("part"), *blank, joined(F.lit(sep.join(LABEL_COLUMNS)), F.col("periods")).alias("line")))


def publish_matrices(cells: DataFrame, names: list[tuple[str, str]], out_dir: str, sep: str) -> list[str]:
    """Write the matrices as ``<out_dir>/<folder>/<name>``, replacing files of these names; returns the paths."""
    spark = cells.sparkSession
    tmp = f"{out_dir.rstrip('/')}/.{uuid.uuid4().hex}.tmp"
    lines = matrix_lines(cells, spark.createDataFrame(names, "folder string, name string"), sep)
    ordered = lines.repartition(*FILE).sortWithinPartitions(*FILE, "part", *LABEL_COLUMNS)
    ordered.select(*FILE, "line").write.partitionBy(*FILE).text(tmp)
    targets = {f"{out_dir.rstrip('/')}/{folder}/{name}": f"{tmp}/folder={folder}/name={name}" for folder, name in names}
    rename_over(spark, {part: target for target, part in zip(targets, single_files(spark, list(targets.values())))}, tmp)
    return list(targets)
