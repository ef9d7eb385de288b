"""Writers for crash-safe Parquet tables and outgoing message formats."""
