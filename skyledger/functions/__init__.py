"""Column expressions used across the logbook jobs: keys, measures, durations and notes.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage codegen.
"""

from skyledger.functions.durations import (
    format_duration,
    format_duration_wrapped,
    format_days_text,
    format_signed_clock,
    local_seconds,
    parse_duration,
)
from skyledger.functions.keys import key_token, sheet_key, split_sheet_key
from skyledger.functions.measures import (
    default_fuel,
    flag_refueled,
    month_start,
    nan_to_null,
    raise_flag,
    round3,
)
from skyledger.functions.notes import unresolved_notes

__all__ = [
    "default_fuel",
    "flag_refueled",
    "format_days_text",
    "format_duration",
    "format_duration_wrapped",
    "format_signed_clock",
    "key_token",
    "local_seconds",
    "month_start",
    "nan_to_null",
    "parse_duration",
    "raise_flag",
    "round3",
    "sheet_key",
    "split_sheet_key",
    "unresolved_notes",
]
