"""Writers: per-day Parquet datasets, JDBC tables and the load ledger."""
