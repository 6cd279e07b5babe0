"""ledgerlark: Spark-native analytics for payment event streams.

The library reads topic logs stored in the Kafka source's column layout (the
*envelope*), decodes them into typed records, applies the fraud rules, turns
alerts into deduplicated customer notifications, quarantines and replays bad
records, keeps account tables current from change capture, and computes the
monitoring analytics (rates, lag, alert rules, logs) used to watch the
pipeline.  Every operator is a plain ``DataFrame -> DataFrame`` function so it
composes with ``DataFrame.transform`` and runs unchanged on a cluster.

Package layout:

- ``functions``: column expressions (name-based UUIDs, header access, text
  clean-up, series naming).
- ``sources``: table loading, envelope scans, decoding and encoding, batch
  sinks.
- ``operators``: the relational work (rules, ingestion, dead letters, change
  capture, quality checks, metrics, alerting, logs, reports).
- ``plans``: batch jobs that chain operators and write their outputs.
- ``streaming``: Structured Streaming forms of the jobs.
"""

__version__ = "0.1.0"
