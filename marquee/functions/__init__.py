"""Column expressions used across the catalog reports."""

from marquee.functions.text import (
    ASCII_WS,
    blank_to_null,
    first_int,
    number_with_unit,
    split_after_comma,
    split_around_comma,
    strip_ascii_ws,
    name_tokens,
)
from marquee.functions.dates import parse_added_date
from marquee.functions.numbers import pct_of, half_up, seconds_between, utc_hour_start, utc_day

__all__ = [
    "ASCII_WS",
    "blank_to_null",
    "first_int",
    "number_with_unit",
    "split_after_comma",
    "split_around_comma",
    "strip_ascii_ws",
    "name_tokens",
    "parse_added_date",
    "pct_of",
    "half_up",
    "seconds_between",
    "utc_hour_start",
    "utc_day",
]
