"""Sources and sinks: dump CSV files, daily download archives, and the Parquet
tables of the warehouse layers."""
