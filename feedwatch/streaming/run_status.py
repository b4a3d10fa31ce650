"""Each run's ERROR or SUCCESS status, kept current while its log lines stream in.

The status is a streaming aggregation keyed by ``run_id``: the smallest
(line number, detail) among the run's error lines, in the state store that
Spark checkpoints with the stream. A minimum does not depend on the order
lines arrive in or on lines arriving twice, and a line arriving late with a
lower number replaces the detail. In update mode each batch emits only the
runs it changed. They are written to a folder of the stream and batch, so a
replayed batch writes the same rows again and no stream touches another's. A
reader takes the smallest error over all of a run's rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedwatch.operators.logs import STATUS_MARKER, status_columns
from feedwatch.sources.files import path_exists

STATUS_SCHEMA = "run_id bigint, status string, detail string"


def status_updates(log_stream: DataFrame, marker: str = STATUS_MARKER) -> DataFrame:
    """Per run, the first error so far (null for none) as a streaming aggregation."""
    _, first = status_columns(F.col("line"), F.col("line_no"), marker)
    return log_stream.groupBy("run_id").agg(first.alias("first"))


def start_run_status(
    log_stream: DataFrame,
    status_path: str,
    checkpoint: str,
    marker: str = STATUS_MARKER,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start keeping the status table at ``status_path`` current."""

    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]

    def on_batch(updated: DataFrame, batch_id: int) -> None:
        (
            updated.select("run_id", "first")
            .write.mode("overwrite")
            .parquet(f"{status_path}/stream={stream}/batch={batch_id}")
        )

    writer = (
        status_updates(log_stream, marker)
        .writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_run_status(spark: SparkSession, status_path: str) -> DataFrame:
    """(run_id, status, detail) of every run, from all streams that write to ``status_path``."""
    if not path_exists(spark, status_path):
        return spark.createDataFrame([], STATUS_SCHEMA)
    rows = spark.read.parquet(status_path).groupBy("run_id").agg(F.min("first").alias("first"))
    return rows.select(
        "run_id",
        F.when(F.col("first").isNotNull(), "ERROR").otherwise("SUCCESS").alias("status"),
        F.col("first.detail").alias("detail"),
    )
