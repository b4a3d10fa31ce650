"""Session-level settings: the shared work folder, the report date.

Intermediate tables, checkpoints, stream state and default report outputs go
under the folder the cluster names in ``spark.checkpoint.dir``. Only a local
session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import date

from pyspark.sql import SparkSession

from feedwatch.specs import DEFAULT_AS_OF

AS_OF_CONF = "spark.feedwatch.asOf"
OUTPUT_CONF = "spark.feedwatch.outputDir"


def shared_root(spark: SparkSession) -> str:
    """The shared work folder of the session (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="feedwatch-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared work folder."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def output_root(spark: SparkSession) -> str:
    """Where jobs publish their reports unless told otherwise."""
    return spark.conf.get(OUTPUT_CONF, None) or f"{shared_root(spark)}/reports"


def report_date(spark: SparkSession, as_of: date | str | None = None) -> date:
    """The report date: the argument, else the session setting, else the default."""
    if as_of is None:
        as_of = spark.conf.get(AS_OF_CONF, None) or DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = date.fromisoformat(as_of)
    return as_of
