import json
import os
import tempfile
import uuid

import pytest

from ledgerlark.session import build_session

# A quiet Tuesday morning, and accounts of this test suite's own.
BASE_MS = 1_772_526_645_120
ACCOUNTS = [str(uuid.uuid5(uuid.NAMESPACE_URL, f"https://accounts.example/{name}")) for name in "plum fig pear kiwi".split()]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlark-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.001")


def txn_value(txn_id, account, amount="100.00", type_="DEBIT", channel="ONLINE", event_ms=BASE_MS, **extra):
    """A Transaction payload as JSON bytes (amount written as a JSON number)."""
    body = {"txn_id": txn_id, "account_id": account, "amount": "__AMOUNT__", "currency": "USD", "type": type_,
            "channel": channel, "merchant_id": None, "event_time": event_ms, "metadata": {"till": "7b"}}
    body.update(extra)
    return json.dumps(body).replace('"__AMOUNT__"', str(amount)).encode()


def envelope_rows(records, topic="bank.transactions.v1"):
    """Envelope rows from (partition, offset, key, value, ts_ms) tuples."""
    import datetime as dt
    out = []
    for partition, offset, key, value, ts_ms in records:
        ts = dt.datetime.fromtimestamp(ts_ms / 1000, tz=dt.timezone.utc)
        out.append((topic, partition, offset, ts, key.encode() if isinstance(key, str) else key, value, None))
    return out


def envelope_df(spark, records, topic="bank.transactions.v1"):
    from ledgerlark.sources.records import ENVELOPE_SCHEMA
    return spark.createDataFrame(envelope_rows(records, topic), ENVELOPE_SCHEMA)


def sequential_velocity(times, window_ms=60_000, limit=5):
    """The rule as a plain loop over one key's times in arrival order.

    Returns ``(history_size, fires)`` for each time.
    """
    hist: list[int] = []
    out = []
    for t in times:
        hist = [h for h in hist if h >= t - window_ms]
        hist.append(t)
        out.append((len(hist), len(hist) == limit))
    return out
