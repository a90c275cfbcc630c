"""Column expressions.  Each returns a built-in Spark ``Column``, so it stays inside
whole-stage code generation and applies equally to batch and streaming frames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.schemas import VENDOR_NAMES

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Text dbt_utils writes for a NULL part of a surrogate key.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_timestamp(c: str | Column) -> Column:
    """Timestamp as ``yyyy-MM-dd HH:mm:ss`` text; fractions of a second are dropped."""
    return F.date_format(_col(c), TIME_FORMAT)


def number_text(c: str | Column) -> Column:
    """A number as plain decimal text: no exponent, no trailing zeros (7.0 -> '7',
    1.0E7 -> '10000000', 12.50 -> '12.5')."""
    c = _col(c)
    plain = F.regexp_replace(
        F.regexp_replace(c.try_cast("decimal(38,18)").cast("string"), r"(\.\d*?)0+$", "$1"),
        r"\.$",
        "",
    )
    # values of 1e20 and above have no fraction; they print as whole numbers
    whole = c.try_cast("decimal(38,0)").cast("string")
    return F.when(c.isNull(), F.lit(None)).otherwise(F.coalesce(plain, whole, c.cast("string")))


def value_text(c: str | Column, data_type: T.DataType) -> Column:
    """Text of a value for hashing: times at second precision, numbers plain."""
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return format_timestamp(c)
    if isinstance(data_type, (T.DoubleType, T.FloatType, T.DecimalType)):
        return number_text(c)
    return _col(c).cast("string")


def row_fingerprint(columns: Mapping[str, T.DataType], separator: str = "") -> Column:
    """Lower-case hex md5 of the columns' text joined by ``separator``; NULL is empty.

    Without a separator, neighbouring values can run together, so (1, 23) and
    (12, 3) share a fingerprint; pass a separator to keep them apart.
    """
    parts = [F.coalesce(value_text(name, dt), F.lit("")) for name, dt in columns.items()]
    return F.md5(F.concat_ws(separator, *parts))


def surrogate_key(columns: Mapping[str, T.DataType]) -> Column:
    """md5 of the columns' text joined by '-', with a marker for NULL parts."""
    parts = [F.coalesce(value_text(name, dt), F.lit(SURROGATE_NULL)) for name, dt in columns.items()]
    return F.md5(F.concat_ws("-", *parts))


def _code_decimal(c: Column, lenient: bool) -> Column:
    text = F.trim(c.cast("string"))
    return text.try_cast("decimal(38,9)") if lenient else text.cast("decimal(38,9)")


def safe_int(c: str | Column) -> Column:
    """Lenient integer cast: trims blanks and rounds half away from zero; text that
    is not a number, or lies outside int, becomes NULL."""
    return F.round(_code_decimal(_col(c), True), 0).try_cast("int")


def strict_int(c: str | Column) -> Column:
    """Strict integer cast: like ``safe_int`` but text that is not a number fails."""
    return F.round(_code_decimal(_col(c), False), 0).cast("int")


def decode_vendor(c: str | Column, names: Mapping[int, str] = VENDOR_NAMES) -> Column:
    """Company name of a vendor code; codes without a name give NULL."""
    c = _col(c)
    out = None
    for code, name in names.items():
        out = (F.when if out is None else out.when)(c == F.lit(code), F.lit(name))
    return out


def duration_minutes(start: str | Column, end: str | Column) -> Column:
    """Minute boundaries crossed from start to end: both are cut to the minute first,
    so 10:00:50 to 10:01:10 is 1.  Negative when end precedes start."""
    return F.timestamp_diff(
        "MINUTE", F.date_trunc("minute", _col(start)), F.date_trunc("minute", _col(end))
    ).cast("bigint")


def duration_interval(start: str | Column, end: str | Column) -> Column:
    """End minus start as a day-time interval."""
    return _col(end) - _col(start)


def month_start(c: str | Column) -> Column:
    """First day of the month of a timestamp or date."""
    return F.trunc(F.to_date(_col(c)), "month")


def event_date(c: str | Column) -> Column:
    return F.to_date(_col(c))


def parse_timestamp(c: str | Column, ntz: bool = False) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text; a fraction or bad text gives NULL."""
    parsed = F.try_to_timestamp(_col(c), F.lit(TIME_FORMAT))
    return parsed.cast("timestamp_ntz") if ntz else parsed


def from_epoch_millis(c: str | Column) -> Column:
    """Epoch milliseconds to a UTC timestamp."""
    return F.timestamp_millis(_col(c))


def typed_columns(df, names: Iterable[str]) -> dict[str, T.DataType]:
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return {n: types[n] for n in names}


def cast_codes(texts, strict: bool):
    """``(code_text, code)`` for a frame of code texts: lenient casts give NULL for
    text that is not a number, strict casts fail the job."""
    cast = strict_int if strict else safe_int
    return texts.select("code_text", cast("code_text").alias("code"))
