"""reglens: a Spark warehouse and analytics library for package-registry data.

It loads a registry database dump (packages, releases, dependencies, owners,
categories and a daily download history) into raw, staging and mart layers of
Parquet tables, enforces column contracts and data tests, keeps the daily
download fact current through incremental loads, backfills and streams, and
answers analytical questions about downloads, orphaned releases, ownership and
the dependency graph.  Every job is a DataFrame / Spark SQL / Structured
Streaming plan; nothing passes whole through the Spark driver.
"""

__all__ = ["session", "tables", "contracts"]
