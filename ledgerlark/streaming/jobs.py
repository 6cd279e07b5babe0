"""Checkpointed streaming jobs: detector, notifier and account change capture."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlark.operators import changelog
from ledgerlark.operators import deadletters as dl
from ledgerlark.operators import rules
from ledgerlark.plans.notifier import ingest_batch, marker_index
from ledgerlark.sources import records
from ledgerlark.sources.sinks import write_batch
from ledgerlark.sources.store import KeyedStore
from ledgerlark.sources.tables import ALERTS_TOPIC, TRANSACTIONS_DLQ
from ledgerlark.streaming import velocity
from ledgerlark.streaming.source import envelope_stream


def _velocity_alerts(batch: DataFrame, transactions: DataFrame, window_ms: int, limit: int,
                     chunk_span: int) -> DataFrame:
    """Velocity alerts of one micro-batch of ``velocity.with_entries``."""
    starts = batch.where("start is not null").select("start.*")
    flags = velocity.fired(rules.keyed_transactions(transactions), starts, window_ms, limit, chunk_span)
    return rules.velocity_alerts_from_flags(flags, window_ms, limit)


def start_detector(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                   threshold=rules.DEFAULT_THRESHOLD, window_ms: int = 60_000, limit: int = 5,
                   chunk_span: int = velocity.CHUNK_SPAN, failed_at: dt.datetime = dl.DEFAULT_CLOCK,
                   write=write_batch) -> StreamingQuery:
    """The detector: dead letters, amount alerts and stateful velocity alerts of every micro-batch.

    Undecodable records and null values are diverted to ``<out_dir>/dead_letters`` while the stream goes on.  They are
    written first: if that fails, the query stops before any alert of this or a later batch is written.  Alerts go to
    ``<out_dir>/alerts``.  A batch rerun after a restart replaces what it had written.
    """
    decoded = records.decode_transactions(envelope_stream(spark, source)).select(
        *rules.RULE_COLUMNS, *dl.failure_columns())
    stream = velocity.with_entries(decoded, rules.keyed_transactions(decoded), window_ms, limit, chunk_span)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        transactions = batch.where("record is not null").select("record.*")
        bad = records.distinct_records(transactions.where("not ok"))
        letters = (dl.dead_letters(dl.undecodable(bad), "fraud-detector", failed_at)
                   .unionByName(dl.dead_letters(dl.null_values(bad), "fraud-detector", failed_at)))
        write(dl.letter_records(letters, TRANSACTIONS_DLQ), f"{out_dir}/dead_letters", batch_id)
        alerts = rules.amount_alerts(transactions, threshold).unionByName(
            _velocity_alerts(batch, transactions, window_ms, limit, chunk_span))
        write(rules.alert_records(alerts, ALERTS_TOPIC), f"{out_dir}/alerts", batch_id)
        batch.unpersist()

    return (stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def start_velocity_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                          window_ms: int = 60_000, limit: int = 5,
                          chunk_span: int = velocity.CHUNK_SPAN) -> StreamingQuery:
    """Velocity alerts alone, as a stateful stream."""
    decoded = records.decode_transactions(envelope_stream(spark, source)).where("ok").select(*rules.RULE_COLUMNS)
    stream = velocity.with_entries(decoded, rules.keyed_transactions(decoded), window_ms, limit, chunk_span)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        transactions = batch.where("record is not null").select("record.*")
        write_batch(rules.alert_records(_velocity_alerts(batch, transactions, window_ms, limit, chunk_span),
                                        ALERTS_TOPIC), f"{out_dir}/alerts", batch_id)
        batch.unpersist()

    return (stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def start_notifier(spark: SparkSession, source: str, markers: DataFrame, accounts: DataFrame, out_dir: str,
                   checkpoint: str, group: str = "notifier", clock: dt.datetime | None = None) -> StreamingQuery:
    """Notifier stream: every micro-batch runs the ingestion batch with its own batch id.

    Markers are kept in an index at ``<out_dir>/markers``, so a batch reads only those that its alerts may have.

    The checkpoint replaces the consumer acknowledgement: a batch that did not
    commit is rerun with the same id, and its ledger partition is rewritten
    rather than seen as duplicates.
    """
    stream = envelope_stream(spark, source)
    index = marker_index(spark, f"{out_dir}/markers", markers, group)

    def sink(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, index, accounts, out_dir, batch_id, group, clock)

    return (stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


CHANGE_SCHEMA = ("position bigint, op string, "
                 "before struct<account_id:string,customer_id:string,balance:decimal(14,2),status:string,"
                 "updated_at:timestamp>, "
                 "after struct<account_id:string,customer_id:string,balance:decimal(14,2),status:string,"
                 "updated_at:timestamp>, ts timestamp")


STATE_SCHEMA = ("account_id string, position bigint, deleted boolean, customer_id string, balance decimal(14,2), "
                "status string, updated_at timestamp")


def account_store(spark: SparkSession, path: str, snapshot: DataFrame, **sizes: int) -> KeyedStore:
    """The accounts table at ``path``, first filled from the snapshot: every account live and older than any change.

    It has one row per account with the position of the last event applied.  A delete stays as a row with a ``deleted``
    flag, so that an older event arriving later can't bring the account back.
    """
    store = KeyedStore(spark, path, STATE_SCHEMA, "account_id", "position", **sizes)
    if not store.exists():
        store.fill(snapshot.withColumn("position", F.lit(-(1 << 63)).cast("bigint"))
                   .withColumn("deleted", F.lit(False)))
    return store


def changed_accounts(changes: DataFrame) -> DataFrame:
    """The state that a batch of change events leaves each of its accounts in."""
    return changelog.latest_changes(changelog.change_events(changes)).select(
        "account_id", "position", (F.col("op") == F.lit("d")).alias("deleted"),
        "after.customer_id", "after.balance", "after.status", "after.updated_at")


def start_account_sync(spark: SparkSession, source: str, snapshot: DataFrame, out_dir: str, checkpoint: str,
                       files_per_batch: int = 1) -> StreamingQuery:
    """Change-capture stream: each micro-batch merges its events into the accounts table at ``<out_dir>/accounts``."""
    stream = (spark.readStream.schema(CHANGE_SCHEMA + ", slice int").option("maxFilesPerTrigger", files_per_batch)
              .parquet(source).drop("slice"))
    store = account_store(spark, f"{out_dir}/accounts", snapshot)

    def sink(batch: DataFrame, batch_id: int) -> None:
        store.merge(changed_accounts(batch), batch_id)

    return (stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def current_accounts(state: DataFrame) -> DataFrame:
    """Live accounts of a state table."""
    return state.filter(~F.col("deleted")).select(*changelog.ACCOUNT_COLUMNS)
