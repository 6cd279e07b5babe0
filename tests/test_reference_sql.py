"""Queries compared with their reference SQL run by DuckDB over the same tables."""

import datetime as dt
import os

import duckdb
import pytest

from ledgerlark.operators.alerting import CERT_EXPIRY_SQL
from ledgerlark.operators.reports import DELIVERY_COUNTERS_SQL
from ledgerlark.operators.topology import CONSUMER_LAG_SQL, TOPIC_TOTALS_SQL
from ledgerlark.plans import monitoring, reports, topics

TABLES = ["txn_log", "alert_log", "dead_letters", "committed_offsets", "certificates", "producer_sends"]


def normal(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def rows(records):
    return sorted(tuple(normal(v) for v in r) for r in records)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", [
    (topics.topic_totals, TOPIC_TOTALS_SQL),
    (topics.consumer_lag, CONSUMER_LAG_SQL),
    (monitoring.cert_expiry, CERT_EXPIRY_SQL),
    (reports.delivery_counters, DELIVERY_COUNTERS_SQL),
])
def test_matches_reference_sql(spark, data_dir, folder_name, query, sql):
    folder = os.path.join(data_dir, folder_name)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    df = query(spark, folder)
    expected = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in df.columns)} FROM ({sql})").fetchall()
    assert rows(df.collect()) == rows(expected)
