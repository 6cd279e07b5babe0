"""Structured Streaming forms of the jobs.

Streams read a folder of envelope Parquet files (each file a slice of the
log in offset order per partition); a Kafka source with the same column
layout can be used in its place.  Every query is checkpointed and writes
through ``foreachBatch`` into idempotent per-batch sinks, so a restart from
the checkpoint neither loses nor duplicates effects.
"""
