"""Deterministic identifiers.

Ids are name-based (version 3) UUIDs: the MD5 of a name with the version
nibble set to 3 and the variant bits set to RFC 4122.  The same name always
gives the same id on every engine that has MD5, so reprocessing a record gives
the same alert and notification ids and deduplication keeps working.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_uuid(name: Column) -> Column:
    """Version-3 UUID text of a string column (null stays null)."""
    h = F.md5(F.encode(name, "UTF-8"))
    variant_nibble = F.substring(F.lit("89ab"), F.pmod(F.conv(F.substring(h, 17, 1), 16, 10).cast("int"), F.lit(4)) + 1, 1)
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"),
        F.substring(h, 9, 4), F.lit("-3"),
        F.substring(h, 14, 3), F.lit("-"),
        variant_nibble, F.substring(h, 18, 3), F.lit("-"),
        F.substring(h, 21, 12),
    )


def alert_id(rule_name: Column, txn_id: Column) -> Column:
    """Alert id derived from (rule, transaction): a re-sent transaction keeps its id."""
    return name_uuid(F.concat_ws(":", F.lit("alert"), rule_name, txn_id))


def notification_id(alert_id_col: Column) -> Column:
    """Notification id derived from the alert id alone."""
    return name_uuid(F.concat_ws(":", F.lit("notification"), alert_id_col))
