"""starmart: a Spark-native product-analytics warehouse.

Raw application events and a published daily usage roll-up are shaped into a
star schema (an event fact, a daily KPI fact and tool, time, session and
event-type dimensions).  Dashboard, growth, funnel, adoption, anomaly and
data-quality queries run over it as ordinary Spark DataFrames, so the same
code runs on a laptop or on a cluster.

Subpackages:

* ``functions`` - Column expressions (JSON properties, user agents, keys,
  calendar labels, rounding).
* ``sources``   - explicit source schemas, readers, landed REST pages and a
  partitioned REST data source.
* ``operators`` - warehouse builders, dashboard queries, quality checks and
  event analytics.
* ``plans``     - full refresh into published snapshots, snapshot discovery,
  daily usage upserts.
* ``streaming`` - Structured Streaming jobs that keep counters and the
  warehouse current.
* ``jobs``      - one entry point per query taking ``(spark, source_dir)``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
