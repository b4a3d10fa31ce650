"""Labelling coverage counts with exchange, country and country group.

Labels are joined onto the small aggregated counts, never onto quote rows.
``exchanges`` and ``countries`` are unique on their keys, so inner joins keep
one row per count; rows whose exchange is unknown or unnamed, or whose country
is unknown or unnamed, drop out, as they would from a report matrix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABEL_COLUMNS = ("country", "exchange_id", "exchange_name")


def exchange_labels(exchanges: DataFrame, countries: DataFrame) -> DataFrame:
    """(exchange_id, exchange_name, country) of exchanges that can be labelled."""
    ex = exchanges.where(F.col("exchange_name").isNotNull()).select(
        "exchange_id", "exchange_name", "country_id"
    )
    co = countries.where(F.col("country").isNotNull()).select("country_id", "country")
    return ex.join(co, "country_id").select("exchange_id", "exchange_name", "country")


def label_counts(counts: DataFrame, exchanges: DataFrame, countries: DataFrame) -> DataFrame:
    """Add country and exchange name; drop counts that cannot be labelled."""
    rest = [c for c in counts.columns if c != "exchange_id"]
    return counts.join(exchange_labels(exchanges, countries), "exchange_id").select(
        *LABEL_COLUMNS, *rest
    )


def with_country_group(labelled: DataFrame, country_groups: DataFrame) -> DataFrame:
    """Add ``country_group`` by exact country name; ungrouped rows drop out.

    A country listed in two groups gives one row per group; a group row stored
    twice counts once.
    """
    groups = country_groups.select("country", "country_group").distinct()
    return labelled.join(groups, "country").select("country_group", *labelled.columns)


def without_country_group(labelled: DataFrame, country_groups: DataFrame) -> DataFrame:
    """Rows whose country matches no group exactly."""
    return labelled.join(country_groups.select("country"), "country", "left_anti").select(
        *labelled.columns
    )
