"""Retail ledger analytics on Spark.

A shop selling socks sells pairs to buyers (sales, revenue) and buys stock lots from
suppliers (purchases, expenses).  Both event logs land as raw message-broker
rows (key, JSON value, topic, partition, offset, timestamp).  This package
decodes them into one typed ledger and computes per-event, per-product,
per-type, per-supplier, hourly and total metrics, as batch DataFrame jobs and
as Structured Streaming queries that keep a results table current.

Layout:

* ``sources``   -- readers for the landed logs, the catalog feed and tables.
* ``functions`` -- column-level helpers (JSON field access, result formatting).
* ``operators`` -- reusable DataFrame operators: decoding, the ledger, and
  skew-safe running computations (prefix sums, forward fill, running max).
* ``plans``     -- the metrics themselves, as DataFrame -> DataFrame jobs.
* ``streaming`` -- Structured Streaming forms of the metrics and the service.
* ``jobs``      -- ``(spark, tables_dir) -> DataFrame`` entry points.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
