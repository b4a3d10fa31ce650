"""The change history of the instrument master, from its dated extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwatch.sources.contracts import INSTRUMENT_MASTER_CONTRACT, scan_with_contract

STAMPED_NAME = r"(?:^|/)instrument_master_(\d{4}-\d{2}-\d{2})-(\d{2})-(\d{2})-(\d{2})\.csv$"


def master_states(files: DataFrame) -> DataFrame:
    """What each stamped extract says about each instrument: one row per instrument and stamp.

    Only files that pass the master's column contract count. If an instrument has
    several records at one stamp, the last record of the last file does.
    """
    parts = [F.regexp_extract("file_path", STAMPED_NAME, i) for i in range(1, 5)]
    stamp = F.concat(parts[0], F.lit(" "), F.array_join(F.array(*parts[1:]), ":")).try_cast("timestamp_ntz")
    stamped = files.where(stamp.isNotNull())
    records, _ = scan_with_contract(stamped)
    values = [c for c in INSTRUMENT_MASTER_CONTRACT.fieldNames() if c != "instrument_id"]
    last = F.max_by(F.struct(*values), F.struct("file_path", "record_no")).alias("state")
    return records.where("instrument_id is not null").groupBy("instrument_id", stamp.alias("stamp")).agg(last)


def instrument_master_history(files: DataFrame) -> DataFrame:
    """Type, name and currency of every instrument, with the time span for which they held.

    A row starts at the first stamp of an instrument and wherever one of the
    three differs from the instrument's previous state. Its ``valid_to`` is the
    start of the next row, null for the current state, so the spans of an
    instrument have no gaps and no overlaps. An instrument that an extract lacks
    keeps its state.
    """
    by_time = Window.partitionBy("instrument_id").orderBy("stamp")
    changed = F.row_number().over(by_time) == 1
    changed |= ~F.col("state").eqNullSafe(F.lag("state").over(by_time))
    starts = master_states(files).withColumn("changed", changed).where("changed")
    return starts.select("instrument_id", F.col("stamp").alias("valid_from"), F.lead("stamp").over(by_time).alias("valid_to"), "state.*")
