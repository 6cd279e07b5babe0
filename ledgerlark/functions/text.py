"""Text and time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Error messages kept in dead-letter headers are cut to this many characters.
MAX_ERROR_CHARS = 512


JSON_END = "~end~"


def json_before_end(text: Column) -> Column:
    """The text parsed as the first element of an array that ends with a mark; null if that is no JSON.

    The parser ignores what follows a value, so only the mark's place tells whether the text is exactly one value.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{JSON_END}"]')))


def only_json(parsed: Column) -> Column:
    """The one value of a text parsed by ``json_before_end``, else null.

    Keep the parsed text in a projection of its own: it is read three times here.
    """
    whole = ((F.try_variant_get(parsed, "$[1]", "string") == JSON_END)
             & F.try_variant_get(parsed, "$[2]", "variant").isNull())
    return F.when(whole, F.try_variant_get(parsed, "$[0]", "variant"))


def valid_text(data: Column) -> Column:
    """UTF-8 bytes as text; null if they are not valid."""
    return F.try_validate_utf8(data.cast("string"))


def one_line_error(message: Column) -> Column:
    """Null becomes empty, every CR and LF becomes a space, then cut to 512 characters."""
    return F.substring(F.translate(F.coalesce(message, F.lit("")), "\r\n", "  "), 1, MAX_ERROR_CHARS)


def utc_seconds_text(ts: Column) -> Column:
    """UTC time at second precision, as ``yyyy-MM-ddTHH:mm:ssZ``."""
    return F.date_format(F.to_utc_timestamp(ts, "UTC"), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def epoch_millis(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp, floored."""
    return F.unix_millis(ts.cast("timestamp"))


def floor_to_millis(ts: Column) -> Column:
    """A timestamp truncated to whole milliseconds."""
    return F.timestamp_millis(epoch_millis(ts))


def parse_utc_seconds(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ssZ`` as UTC; anything else gives null."""
    strict = text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$")
    return F.when(strict, F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'")))
