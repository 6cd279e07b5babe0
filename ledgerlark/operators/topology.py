"""Topic-level figures from the logs: end offsets, totals, lag and retention."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Retention per topic in hours: transactions 7 days, alerts 30 days,
# notifications 3 days, retry topics 1 day, dead-letter topics 14 days.
RETENTION_HOURS_BY_TOPIC = {
    "bank.transactions.v1": 7 * 24,
    "bank.fraud-alerts.v1": 30 * 24,
    "bank.notifications.v1": 3 * 24,
}
RETENTION_HOURS_BY_SUFFIX = {".retry": 24, ".dlq": 14 * 24}
LOG_RETENTION_HOURS = 168


def end_offsets(log: DataFrame) -> DataFrame:
    """Per topic partition with records: highest offset + 1, and distinct records present."""
    return (log.select("topic", "partition", "offset").dropDuplicates()
            .groupBy("topic", "partition")
            .agg((F.max("offset") + 1).alias("end_offset"), F.count(F.lit(1)).alias("records")))


def topic_totals(log: DataFrame) -> DataFrame:
    """Messages per topic as the sum of its partitions' end offsets."""
    return (end_offsets(log).groupBy("topic")
            .agg(F.count(F.lit(1)).cast("int").alias("partitions"),
                 F.sum("end_offset").alias("messages"),
                 F.sum("records").alias("records")))


def consumer_lag(log: DataFrame, committed: DataFrame) -> DataFrame:
    """End offset minus committed offset per group and partition, with group total and topic maximum."""
    ends = end_offsets(log).select("topic", "partition", "end_offset")
    lag = (committed.select("consumer_group", "topic", "partition", "committed")
           .join(ends, ["topic", "partition"])
           .withColumn("lag", F.col("end_offset") - F.col("committed")))
    per_group = lag.groupBy("consumer_group").agg(F.sum("lag").alias("group_total"))
    per_topic = lag.groupBy("consumer_group", "topic").agg(F.max("lag").alias("group_topic_max"))
    return (lag.join(per_group, "consumer_group").join(per_topic, ["consumer_group", "topic"])
            .select("consumer_group", "topic", "partition", "end_offset", "committed", "lag", "group_total",
                    "group_topic_max"))


def apply_retention(log: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Records still inside their topic's retention at ``as_of``; topics with no policy keep everything.

    Each topic is compared with a literal cut-off, which the file scan can check against its row groups' statistics.
    """
    topic = F.col("topic")

    def since(hours: int) -> Column:
        return F.col("timestamp") >= F.lit(as_of - dt.timedelta(hours=hours))

    named = topic.isin(list(RETENTION_HOURS_BY_TOPIC))
    ended = [topic.endswith(suffix) for suffix in RETENTION_HOURS_BY_SUFFIX]
    live = topic.isNull() | ~reduce(or_, ended, named)
    for name, hours in RETENTION_HOURS_BY_TOPIC.items():
        live = live | ((topic == name) & since(hours))
    for suffix, hours in RETENTION_HOURS_BY_SUFFIX.items():
        live = live | (topic.endswith(suffix) & ~named & since(hours))
    return log.filter(live)


# Reference SQL (DuckDB dialect, tables as views) for the topic figures.
TOPIC_TOTALS_SQL = """
WITH logs AS (
  SELECT DISTINCT topic, "partition", "offset" FROM txn_log
  UNION SELECT DISTINCT topic, "partition", "offset" FROM alert_log
  UNION SELECT DISTINCT topic, "partition", "offset" FROM dead_letters
), ends AS (
  SELECT topic, "partition", max("offset") + 1 AS end_offset, count(*) AS records FROM logs GROUP BY 1, 2
)
SELECT topic, CAST(count(*) AS INTEGER) AS partitions, CAST(sum(end_offset) AS BIGINT) AS messages,
       CAST(sum(records) AS BIGINT) AS records
FROM ends GROUP BY topic
"""

CONSUMER_LAG_SQL = """
WITH logs AS (
  SELECT topic, "partition", "offset" FROM txn_log
  UNION ALL SELECT topic, "partition", "offset" FROM alert_log
  UNION ALL SELECT topic, "partition", "offset" FROM dead_letters
), ends AS (
  SELECT topic, "partition", max("offset") + 1 AS end_offset FROM logs GROUP BY 1, 2
), lag AS (
  SELECT c.consumer_group, c.topic, c."partition", e.end_offset, c.committed, e.end_offset - c.committed AS lag
  FROM committed_offsets c JOIN ends e ON c.topic = e.topic AND c."partition" = e."partition"
)
SELECT *, CAST(sum(lag) OVER (PARTITION BY consumer_group) AS BIGINT) AS group_total,
       max(lag) OVER (PARTITION BY consumer_group, topic) AS group_topic_max
FROM lag
"""
