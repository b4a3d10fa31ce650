"""feedwatch: market-data feed coverage reports on Spark.

Counts the distinct instruments that have a usable price on each exchange,
per business day and per month, and publishes the counts as
country-by-exchange matrices. Around the reports it provides the table work a
data team needs: SQL and CSV sources, cached and dated snapshots, schema
contracts, storage-type profiling, versioned tables, string cleaning, run-log
summaries and streaming upkeep of the coverage tables.

Every operator is a function from DataFrames to a lazy DataFrame; Catalyst
plans the work and Spark executes it.
"""

__version__ = "0.1.0"
