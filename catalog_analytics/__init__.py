"""Catalog analytics on Spark.

Validates product-catalog listings, keeps three views of them current (the
latest item of each day, item counts per day and brand, and the newest items
of each color), answers lookups over those views, and moves records through
CSV files, message topics and a key-value store layout, in batch or as
Structured Streaming jobs.

Entry points:

* :mod:`catalog_analytics.queries` - one function per job, taking a Spark
  session and the folder that holds the input tables.
* :mod:`catalog_analytics.plans` - the same work as DataFrame-to-DataFrame
  building blocks, for use on any source.
* :mod:`catalog_analytics.streaming` - the streaming upkeep of the views.
"""

__all__ = ["functions", "operators", "plans", "queries", "sources", "streaming"]
