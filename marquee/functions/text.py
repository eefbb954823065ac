"""String expressions: blank handling, list splitting and number extraction.

All of these are plain Catalyst expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters: space, tab, LF, VT, FF and CR.
ASCII_WS = " \t\n\x0b\f\r"
_WS_CLASS = "[ \\t\\n\\x0B\\f\\r]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """Trim U+0020 spaces at both ends; an empty result becomes NULL.

    Spark's one-argument ``trim`` removes only the space character, so tabs,
    no-break spaces and line breaks survive, as the catalog rules require.
    """
    return F.nullif(F.trim(_col(c)), F.lit(""))


def strip_ascii_ws(c) -> Column:
    """Remove ASCII white space (space, tab, CR, LF, VT, FF) at both ends."""
    return F.btrim(_col(c), F.lit(ASCII_WS))


def simple_lower(c) -> Column:
    """Lower case, one character for one (so a dotted capital I is a plain i,
    and sigma has one form)."""
    return F.lower(F.translate(_col(c), "\u0130\u03a3", "i\u03c3"))


def split_after_comma(c) -> Column:
    """Split at each comma, dropping ASCII white space that follows the comma.

    ``India ,Canada`` gives ``India `` and ``Canada``; a trailing comma leaves an
    empty last token.  Used for producing countries.
    """
    return F.split(_col(c), "," + _WS_CLASS + "*", -1)


def split_around_comma(c) -> Column:
    """Split at each comma, dropping ASCII white space on both sides of it.

    Empty and repeated tokens are kept.  Used for genre lists.
    """
    return F.split(_col(c), _WS_CLASS + "*," + _WS_CLASS + "*", -1)


def name_tokens(c) -> Column:
    """Comma-separated people names: split, strip ASCII white space, drop empty
    names and keep each name once per row."""
    parts = F.split(_col(c), ",", -1)
    trimmed = F.transform(parts, lambda x: F.btrim(x, F.lit(ASCII_WS)))
    return F.array_distinct(F.filter(trimmed, lambda x: x != F.lit("")))


def first_int(c) -> Column:
    """First run of ASCII digits as an int; NULL when there is none or it
    does not fit an int (``1.5 h`` gives 1, ``unknown`` gives NULL)."""
    digits = F.regexp_extract(_col(c), "([0-9]+)", 1)
    return F.when(digits != F.lit(""), digits.try_cast("int"))


def number_with_unit(c, units=("min", "Season")) -> Column:
    """``first_int`` only when the text names one of ``units`` (case-sensitive).

    ``2 seasons`` gives NULL because ``Season`` is capitalised in the unit list;
    the unit is deliberately not checked against the title type.
    """
    col = _col(c)
    cond = None
    for u in units:
        cond = col.contains(u) if cond is None else (cond | col.contains(u))
    return F.when(cond, first_int(col))
