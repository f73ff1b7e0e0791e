"""Column expressions that parse the archives' text formats.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen. Text that does not match its format fails the job instead of turning
into a silent NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-digit years below the pivot read as 20yy, the others as 19yy.
YEAR_PIVOT = 69

_INT_ITEM = r'\s*+(?:-?[0-9]++|"-?[0-9]++")\s*+'
# A bracketed list of integers, each optionally double-quoted: [7, 3], ["7"], [].
# The possessive repeat never backtracks, so a list of any length is matched without deep recursion.
BRACKETED_INT_LIST = r"^\s*\[(?:" + _INT_ITEM + r"(?:," + _INT_ITEM + r")*+|\s*)\]\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _fail_unless(ok: Column, value: Column, message: str, raw: Column) -> Column:
    return F.when(ok, value).otherwise(
        F.raise_error(F.concat(F.lit(message + ": "), F.coalesce(raw, F.lit("NULL")))))


def _fail_if_unparsed(raw: Column, parsed: Column, message: str) -> Column:
    """Fail on text that did not parse, whether or not the session runs in ANSI mode."""
    return F.when(raw.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(message + ": "), raw))).otherwise(parsed)


def parse_short_date(c: str | Column, pivot: int = YEAR_PIVOT) -> Column:
    """Parse ``d/m/yy`` (one- or two-digit day and month) into a date.

    Spark reads a two-digit year as 20yy; years at or past the pivot are moved
    back a century, so ``5/3/68`` is 2068-03-05 and ``30/01/91`` is 1991-01-30.
    NULL stays NULL; any other text fails.
    """
    raw = _col(c)
    parsed = _fail_if_unparsed(raw, F.to_date(raw, "d/M/yy"), "not a d/m/yy date")
    return F.when(F.year(parsed) >= 2000 + pivot, F.add_months(parsed, -1200)).otherwise(parsed)


def parse_short_timestamp(c: str | Column, pivot: int = YEAR_PIVOT) -> Column:
    """Parse ``d/m/yy H:MM`` into a timestamp without zone, same year pivot."""
    raw = _col(c)
    parsed = _fail_if_unparsed(raw, F.to_timestamp_ntz(raw, F.lit("d/M/yy H:mm")), "not a d/m/yy H:MM time")
    return F.when(F.year(parsed) >= 2000 + pivot,
                  parsed - F.expr("INTERVAL 100 YEARS")).otherwise(parsed)


def parse_int_list(c: str | Column, element_type: str = "bigint") -> Column:
    """Parse bracketed integer lists such as ``[7, 3]`` or ``["7", "3"]``.

    Element order is kept, ``[]`` gives an empty array and NULL stays NULL.
    The text is validated first, so malformed or overflowing lists fail.
    """
    raw = _col(c)
    parsed = F.from_json(F.translate(raw, '"', ""), f"array<{element_type}>", {"mode": "FAILFAST"})
    return F.when(raw.isNull(), F.lit(None).cast(f"array<{element_type}>")).otherwise(
        _fail_unless(raw.rlike(BRACKETED_INT_LIST), parsed, "malformed integer list", raw))


def is_short_date(c: str | Column) -> Column:
    """Whether ``parse_short_date`` can parse a text; NULL can be parsed."""
    return _col(c).isNull() | F.try_to_date(_col(c), "d/M/yy").isNotNull()


def is_short_timestamp(c: str | Column) -> Column:
    """Whether ``parse_short_timestamp`` can parse a text; NULL can be parsed."""
    return _col(c).isNull() | F.try_to_timestamp(_col(c), F.lit("d/M/yy H:mm")).isNotNull()


def is_int_list(c: str | Column, element_type: str = "bigint") -> Column:
    """Whether ``parse_int_list`` can parse a text; NULL can be parsed."""
    parsed = F.from_json(F.translate(_col(c), '"', ""), f"array<{element_type}>")
    whole = F.coalesce(~F.exists(parsed, lambda x: x.isNull()), F.lit(False))  # numbers too large come out as NULL
    return _col(c).isNull() | (_col(c).rlike(BRACKETED_INT_LIST) & whole)


def is_integer(c: str | Column) -> Column:
    """Whether a text is a whole number that fits a bigint; NULL is one."""
    return _col(c).isNull() | _col(c).try_cast("bigint").isNotNull()


def day_key(c: str | Column) -> Column:
    """``yyyyMMdd`` of a date or timestamp as an integer partition key."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def batch_of(c: str | Column) -> Column:
    """The daily batch a time belongs to: the midnight after its date."""
    return F.date_add(F.to_date(_col(c)), 1).cast("timestamp_ntz")


def ntz(text: str) -> Column:
    """A ``timestamp_ntz`` literal from ``YYYY-MM-DD[ HH:MM:SS]`` text."""
    return F.lit(text).cast("timestamp_ntz")


def utc_instant(c: str | Column) -> Column:
    """The zoned instant at which a UTC clock shows a zone-free time, whatever the session's zone."""
    t = _col(c)
    return F.make_timestamp(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.extract(F.lit("SECOND"), t), F.lit("UTC"))


def parse_json_records(c: str | Column, ddl: str) -> Column:
    """Decode a JSON array of objects into typed records, failing on bad JSON.

    Decimal fields are rounded half away from zero to the declared scale.
    """
    return F.from_json(_col(c), ddl, {"mode": "FAILFAST"})


def to_decimal(c: str | Column, precision: int = 9, scale: int = 4) -> Column:
    return _col(c).cast(f"decimal({precision},{scale})")


def nan_to_null(c: str | Column) -> Column:
    """Turn a floating NaN marker into NULL."""
    col = _col(c)
    return F.nanvl(col, F.lit(None).cast("double"))


def window_bounds(job_time: str | Column, lookback_days: int = 1) -> tuple[Column, Column]:
    """``(T - lookback, T)`` as timestamp columns, for a literal or a per-row run time."""
    t = ntz(job_time) if isinstance(job_time, str) else job_time
    return t - F.make_dt_interval(F.lit(lookback_days)), t
