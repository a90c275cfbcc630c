"""Column expressions: keys, casts, time arithmetic and message encoding."""

from farebox.functions.expressions import (
    decode_vendor,
    duration_interval,
    duration_minutes,
    event_date,
    format_timestamp,
    from_epoch_millis,
    month_start,
    number_text,
    parse_timestamp,
    row_fingerprint,
    safe_int,
    strict_int,
    surrogate_key,
    typed_columns,
    value_text,
)

__all__ = [
    "decode_vendor", "duration_interval", "duration_minutes", "event_date",
    "format_timestamp", "from_epoch_millis", "month_start", "number_text",
    "parse_timestamp", "row_fingerprint", "safe_int", "strict_int", "surrogate_key",
    "typed_columns", "value_text",
]
