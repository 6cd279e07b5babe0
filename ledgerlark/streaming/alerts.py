"""Alert rules over a stream of monitoring samples.

Every micro-batch evaluates the instants that its samples complete, with the same expressions as the batch rules, and
carries on the alerts that were active before.  An instant is complete once a later sample has been read, so a series
that falls silent ends its alert as soon as the others move on.

Three small tables are kept: the samples that later instants can still see, the alerts that are active, and a log of
every change of state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlark.operators.metrics import LOOKBACK_S, MICROS, STEP_S, Grid
from ledgerlark.plans.monitoring import Samples, metric_rule_states, rule_vectors
from ledgerlark.sources.sinks import has_table, read_sink, write_batch

STEP_US = STEP_S * MICROS
SAMPLE_SCHEMA = "metric string, labels map<string,string>, ts timestamp, value double"
ACTIVE_SCHEMA = "alertname string, series string, severity string, active_since timestamp, last timestamp"
CHANGE_SCHEMA = ("alertname string, series string, severity string, active_since timestamp, state string, at timestamp, "
                 "batch_id bigint")
PROGRESS_SCHEMA = "batch bigint, through_us bigint, newest_us bigint"
PENDING, FIRING, ENDED = "pending", "firing", "ended"


def _at(micros: int):
    return F.timestamp_micros(F.lit(micros))


def active_stretches(samples: DataFrame, grid: Grid) -> DataFrame:
    """Stretches of instants at which a rule's condition held; keep them, as ``follow`` reads them several times."""
    return (metric_rule_states(Samples(samples, grid)).groupBy("alertname", "series", "severity", "active_since")
            .agg(F.max("ts").alias("last")).persist())


def follow(samples: DataFrame, stretches: DataFrame, active: DataFrame, grid: Grid) -> tuple[DataFrame, DataFrame]:
    """The alerts of some instants, as (alerts, changes), from the stretches at which conditions held.

    ``active`` are the alerts of the instant before the grid.  ``alerts`` are those active at any of its instants, with
    the last one; ``changes`` tell when an alert became pending, began to fire or ended.
    """
    rules = [rule for rule, _ in rule_vectors(Samples(samples, grid))]
    holds = F.create_map(*[F.lit(x) for rule in rules for x in (rule.alertname, rule.hold_s)])
    before = active.select("alertname", "series", F.col("active_since").alias("since_before"),
                           _at(grid.first_us).alias("active_since"))
    alerts = (stretches.join(before, ["alertname", "series", "active_since"], "left")
              .withColumn("new", F.col("since_before").isNull())
              .withColumn("active_since", F.coalesce("since_before", "active_since")).drop("since_before"))
    gone = active.join(stretches.where(F.col("active_since") == _at(grid.first_us)), ["alertname", "series"], "left_anti")

    step = F.make_dt_interval(secs=F.lit(STEP_S))
    fires = F.col("active_since") + F.make_dt_interval(secs=F.ceil(holds[F.col("alertname")] / STEP_S) * STEP_S)
    key = ["alertname", "series", "severity", "active_since"]

    def change(rows: DataFrame, state: str, at) -> DataFrame:
        return rows.select(*key, F.lit(state).alias("state"), at.alias("at"))

    changes = (change(alerts.where("new"), PENDING, F.col("active_since"))
               .unionByName(change(alerts.where(fires.between(_at(grid.first_us), F.col("last"))), FIRING, fires))
               .unionByName(change(alerts.where(F.col("last") < _at(grid.last_us)), ENDED, F.col("last") + step))
               .unionByName(change(gone, ENDED, _at(grid.first_us))))
    return alerts.select(*key, "last"), changes


def _progress(spark: SparkSession, out_dir: str, before: int | None = None):
    """The last batch's row of the progress table, or None."""
    if not has_table(spark, f"{out_dir}/progress"):
        return None
    rows = spark.read.schema(PROGRESS_SCHEMA).parquet(f"{out_dir}/progress/turn=*")
    return (rows if before is None else rows.where(F.col("batch") < before)).orderBy(F.desc("batch")).first()


def _kept(spark: SparkSession, out_dir: str, name: str, schema: str, progress) -> DataFrame:
    if progress is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out_dir}/{name}/turn={progress['batch'] % 2}")


def start_alerting(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                   files_per_batch: int | None = None) -> StreamingQuery:
    """Follow the metric rules over samples that arrive in order of time.

    A batch that is rerun starts from the tables of the batch before, which are replaced only by the next one, and
    writes the same changes again in place of the old ones.
    """
    reader = spark.readStream.schema(SAMPLE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def sink(batch: DataFrame, batch_id: int) -> None:
        progress = _progress(spark, out_dir, before=batch_id)
        samples = batch.unionByName(_kept(spark, out_dir, "samples", SAMPLE_SCHEMA, progress)).persist()
        active = _kept(spark, out_dir, "active", ACTIVE_SCHEMA, progress)
        oldest, newest = samples.agg(F.min(F.unix_micros("ts")), F.max(F.unix_micros("ts"))).first()
        if newest is None:
            samples.unpersist()
            return
        first = progress["through_us"] + STEP_US if progress else -(-oldest // STEP_US) * STEP_US
        through = max(first - STEP_US, (newest - 1) // STEP_US * STEP_US)
        stretches = None
        if through >= first:
            stretches = active_stretches(samples, Grid(first, through))
            alerts, changes = follow(samples, stretches, active, Grid(first, through))
            write_batch(changes, f"{out_dir}/changes", batch_id)
            active = alerts.where(F.col("last") == _at(through))
        visible = samples.where(F.col("ts") > _at(through - LOOKBACK_S * MICROS))
        row = spark.createDataFrame([(batch_id, through, newest)], PROGRESS_SCHEMA)
        for name, rows in (("samples", visible), ("active", active), ("progress", row)):
            rows.write.mode("overwrite").parquet(f"{out_dir}/{name}/turn={batch_id % 2}")
        if stretches is not None:
            stretches.unpersist()
        samples.unpersist()

    return (reader.parquet(source).writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def lifecycles(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per alert so far: when it became active, fired and ended, each null if it has not.

    The newest instant counts as well, though samples may still arrive for it.
    """
    changes, progress = read_sink(spark, f"{out_dir}/changes", CHANGE_SCHEMA).drop("batch_id"), _progress(spark, out_dir)
    if progress is not None and progress["newest_us"] // STEP_US * STEP_US > progress["through_us"]:
        grid = Grid(progress["through_us"] + STEP_US, progress["newest_us"] // STEP_US * STEP_US)
        samples = _kept(spark, out_dir, "samples", SAMPLE_SCHEMA, progress)
        active = _kept(spark, out_dir, "active", ACTIVE_SCHEMA, progress)
        changes = changes.unionByName(follow(samples, active_stretches(samples, grid), active, grid)[1])

    def when(state: str):
        return F.max(F.when(F.col("state") == state, F.col("at")))

    return changes.groupBy("alertname", "series", "active_since").agg(
        when(FIRING).alias("fired_at"), when(ENDED).alias("ended_at"), F.any_value("severity").alias("severity"))
