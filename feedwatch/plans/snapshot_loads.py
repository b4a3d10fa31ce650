"""Loading each desk's newest master extract into a typed table."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwatch.operators.tables import quote_ident
from feedwatch.session import fresh_dir
from feedwatch.sources.contracts import INSTRUMENT_MASTER_CONTRACT, contract_records, newest_contract_files


@dataclass
class ExtractLoad:
    """Rows appended by one load run and the files it rejected, with reasons."""

    rows: DataFrame
    rejected: DataFrame


def create_extract_table(spark, table: str, load_date: date, contract=INSTRUMENT_MASTER_CONTRACT, location=None) -> None:
    cols = ", ".join(f"{quote_ident(f.name)} {f.dataType.simpleString()}" for f in contract.fields)
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (date_loading DATE DEFAULT DATE'{load_date.isoformat()}', "
        f"file_path STRING, record_no INT, {cols}) USING parquet{loc}"
    )


def load_newest_extracts(
    files: DataFrame,
    table: str,
    load_date: date,
    folder_prefix: str = "master_dump_",
    table_prefix: str = "instrument_master_",
    location: str | None = None,
) -> ExtractLoad:
    """Append each desk's newest extract that passes the contract to ``table``.

    A desk whose newest file fails the check loads nothing; the rejected
    files are returned with their reasons. Returns the rows this run appended.
    """
    spark = files.sparkSession
    create_extract_table(spark, table, load_date, location=location)
    newest = newest_contract_files(files, folder_prefix, table_prefix)
    rows, rejected = contract_records(newest)
    names = INSTRUMENT_MASTER_CONTRACT.fieldNames()
    stamped = rows.select(F.lit(load_date).alias("date_loading"), "file_path", "record_no", *names)
    # What this run appends is written first, so that it can be told from earlier loads of the day.
    path = fresh_dir(spark, "extract_load")
    stamped.write.parquet(path)
    appended = spark.read.schema(stamped.schema).parquet(path)
    appended.write.insertInto(table)
    return ExtractLoad(appended, rejected)
