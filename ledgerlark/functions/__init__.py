"""Column expressions shared by the operators."""

from ledgerlark.functions.ids import name_uuid
from ledgerlark.functions.text import one_line_error, utc_seconds_text, epoch_millis

__all__ = [
    "name_uuid",
    "one_line_error",
    "utc_seconds_text",
    "epoch_millis",
]
