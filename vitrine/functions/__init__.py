"""Column expressions used by the jobs."""

from vitrine.functions.parsing import (
    BRACKETED_INT_LIST,
    YEAR_PIVOT,
    batch_of,
    day_key,
    nan_to_null,
    ntz,
    parse_int_list,
    parse_json_records,
    parse_short_date,
    parse_short_timestamp,
    to_decimal,
    utc_instant,
    window_bounds,
)

__all__ = [
    "BRACKETED_INT_LIST", "YEAR_PIVOT", "batch_of", "day_key", "nan_to_null", "ntz",
    "parse_int_list", "parse_json_records", "parse_short_date", "parse_short_timestamp",
    "to_decimal", "utc_instant", "window_bounds",
]
