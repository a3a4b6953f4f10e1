"""feedline: load daily data feeds of a payments app into clean, typed tables with Spark.

The library covers the whole path of a daily batch: find dated landing folders, stage
tab-separated files as Parquet, decode coded columns, keep the newest record per key,
check keys, required columns and value limits as distributed jobs, and write typed
target tables (Parquet or JDBC) rerunnably, in batches or as a Structured Streaming query.

Modules
-------
specs       feed and target-table specifications (schemas, keys, limits, parents)
functions   column expressions: strict text parsing, path parsing, ordering helpers
sources     readers: staged tables, landing lines, lookup files, TSV files, JDBC
operators   DataFrame -> DataFrame transformations (latest-per-key, decode, checks, ...)
sinks       writers: per-day Parquet overwrite, JDBC append, load ledger
plans       end-to-end jobs over a folder of tables, one function per job
streaming   Structured Streaming ingest of landing folders
"""

__version__ = "0.1.0"
