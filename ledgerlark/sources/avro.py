"""Transactions in Avro's binary encoding, framed by a zero byte and the number of their schema.

Writing is plain column expressions.  Reading has to follow each value byte by byte, which a small parser does over Arrow
batches.
"""

from __future__ import annotations

import datetime as dt
import struct
from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlark.sources.records import AMOUNT, TRANSACTION_CHANNELS, TRANSACTION_SCHEMA, TRANSACTION_TYPES

FIELDS = TRANSACTION_SCHEMA.fieldNames()
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _long(n: Column) -> Column:
    """A number in groups of seven bits, lowest first; the sign is its lowest bit."""
    n = n.cast("bigint")
    folded = F.shiftleft(n, 1).bitwiseXOR(F.shiftright(n, 63))

    def group(i: Column) -> Column:
        more = F.call_function("shiftrightunsigned", folded, i * 7 + 7) != 0
        bits = F.call_function("shiftrightunsigned", folded, i * 7).bitwiseAND(F.lit(127))
        return F.lpad(F.hex(bits + F.when(more & (i < 9), 128).otherwise(0)), 2, "0")

    size = F.greatest(F.lit(1), F.ceil(F.length(F.regexp_replace(F.bin(folded), "^0+", "")) / 7)).cast("int")
    return F.unhex(F.array_join(F.transform(F.sequence(F.lit(0), size - 1), group), ""))


def _bytes(data: Column) -> Column:
    return F.concat(_long(F.octet_length(data)), data)


def _text(text: Column) -> Column:
    return _bytes(F.encode(text, "UTF-8"))


def _decimal(amount: Column) -> Column:
    """The amount in cents as a signed number in the fewest bytes."""
    digits = F.lpad(F.hex((amount * 100).cast("bigint")), 16, "0")
    return _bytes(F.unhex(F.regexp_replace(digits, "^(?:(?:00(?=[0-7]))+|(?:FF(?=[89A-F]))+)", "")))


def _optional(value: Column, encoded: Column) -> Column:
    return F.when(value.isNull(), F.unhex(F.lit("00"))).otherwise(F.concat(F.unhex(F.lit("02")), encoded))


def _map(entries: Column) -> Column:
    pairs = F.aggregate(F.map_entries(entries), F.unhex(F.lit("")),
                        lambda done, e: F.concat(done, _text(e["key"]), _text(e["value"])))
    end = F.unhex(F.lit("00"))
    return F.when(F.size(entries) == 0, end).otherwise(F.concat(_long(F.size(entries)), pairs, end))


def avro_value(schema_id: int) -> Column:
    """The bytes of a row with the columns of a transaction; columns other than merchant_id and metadata are not null."""
    def choice(name: str, symbols: list[str]) -> Column:
        return _long(F.array_position(F.array(*map(F.lit, symbols)), F.col(name)) - 1)

    return F.concat(
        F.unhex(F.lit(f"00{schema_id:08X}")), _text(F.col("txn_id")), _text(F.col("account_id")), _decimal(F.col("amount")),
        _text(F.col("currency")), choice("type", TRANSACTION_TYPES), choice("channel", TRANSACTION_CHANNELS),
        _optional(F.col("merchant_id"), _text(F.col("merchant_id"))), _long(F.unix_millis("event_time")),
        _optional(F.col("metadata"), _map(F.col("metadata"))))


class _Reader:
    """Reads one value from its start; bytes that are missing raise a ValueError."""

    def __init__(self, data: bytes):
        self.data, self.at = data, 0

    def take(self, n: int) -> bytes:
        if n < 0 or self.at + n > len(self.data):
            raise ValueError("bytes are missing")
        self.at += n
        return self.data[self.at - n:self.at]

    def long(self) -> int:
        folded = 0
        for shift in range(0, 70, 7):
            byte = self.take(1)[0]
            folded |= (byte & 127) << shift
            if byte < 128:
                return (folded >> 1) ^ -(folded & 1)
        raise ValueError("a number is too long")

    def text(self) -> str:
        return self.take(self.long()).decode("utf-8")

    def choice(self, symbols: list) -> object:
        i = self.long()
        if not 0 <= i < len(symbols):
            raise ValueError(f"no choice has number {i}")
        return symbols[i]

    def amount(self) -> Decimal:
        cents = int.from_bytes(self.take(self.long()), "big", signed=True)
        if abs(cents) >= 10 ** AMOUNT.precision:
            raise ValueError("the amount is too large")
        return Decimal(cents).scaleb(-AMOUNT.scale)

    def time(self) -> dt.datetime:
        try:
            return EPOCH + dt.timedelta(milliseconds=self.long())
        except OverflowError:
            raise ValueError("the time is out of range") from None

    def map(self) -> list[tuple[str, str]]:
        entries = {}
        while count := self.long():
            if count < 0:  # a block that also tells its size in bytes
                self.long()
            for _ in range(abs(count)):
                key = self.text()
                entries[key] = self.text()
        return list(entries.items())


def read_transaction(value: bytes | None, schema_id: int) -> tuple:
    """The fields of a transaction in the order of its schema; a ValueError tells why a value is unreadable."""
    if value is None:
        raise ValueError("there is no value")
    reader = _Reader(value)
    if reader.take(5) != struct.pack(">bI", 0, schema_id):
        raise ValueError("the value has another format or schema")
    fields = (reader.text(), reader.text(), reader.amount(), reader.text(), reader.choice(TRANSACTION_TYPES),
              reader.choice(TRANSACTION_CHANNELS), reader.choice([lambda: None, reader.text])(), reader.time(),
              reader.choice([lambda: None, reader.map])())
    if reader.at != len(value):
        raise ValueError("bytes are left over")
    return fields


ARROW_TYPES = [pa.string(), pa.string(), pa.decimal128(AMOUNT.precision, AMOUNT.scale), pa.string(), pa.string(), pa.string(),
               pa.string(), pa.timestamp("us", tz="UTC"), pa.map_(pa.string(), pa.string())]


def read_avro(records: DataFrame, schema_id: int) -> DataFrame:
    """Records with the typed columns of their values, and ``error``: why a value is unreadable, else null."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, errors = [], []
            for value in batch.column("value"):
                try:
                    rows.append(read_transaction(value.as_py(), schema_id))
                    errors.append(None)
                except ValueError as error:
                    rows.append((None,) * len(FIELDS))
                    errors.append(str(error))
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(ARROW_TYPES)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns, pa.array(errors, pa.string())],
                                             [*batch.schema.names, *FIELDS, "error"])

    return records.mapInArrow(read, T.StructType([*records.schema, *TRANSACTION_SCHEMA, T.StructField("error", T.StringType())]))
