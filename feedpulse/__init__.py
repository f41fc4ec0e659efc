"""feedpulse: product analytics for a news-feed and messenger app, on Spark.

The package turns raw event logs (``feed_actions``, ``message_actions``) and an
experiment registry into daily KPI reports, 15-minute anomaly alerts (batch and
streaming), experiment statistics and a date-partitioned slice table.

Layout:

* ``sources``   - declared schemas, log readers, sinks (outbox, CSV, tables)
* ``functions`` - column expressions (time slots, labels, hashing, weights,
                  p-value helpers)
* ``operators`` - DataFrame -> DataFrame building blocks
* ``plans``     - the named queries and jobs, reading tables from a folder
* ``streaming`` - Structured Streaming versions of the slot monitor
"""

__version__ = "0.1.0"
