"""Strict multi-layout parsing of the free-text ``date_added`` field.

The accepted layouts, tried in order, are ``MMMM d, yyyy``, ``MMM d, yyyy``,
``d-MMM-yy``, ``d-MMM-yyyy`` and ``M/d/yyyy``.  Month names ignore case, day
and month have one or two digits, ``yyyy`` is exactly four digits and ``yy``
follows the 1969 pivot (69-99 -> 19yy, 00-68 -> 20yy).  Anything else -
trailing text, double spaces, impossible dates such as ``2/30/2021`` - gives
NULL.

Each layout is a whole-string regular expression that rewrites the text
into ``year-month-day`` order (adding the century for ``yy``), read with
``try_to_date``.  This avoids the lenient legacy parser (which accepts
trailing junk and reads ``9/5/21`` as year 21) and the default parser's
2000-2099 window for ``yy``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-digit years at or above this value belong to the 1900s.
YY_PIVOT = 69

# Whole-string layouts, each rewritten into ``year-month-day`` text that
# Spark's strict, case-insensitive parser reads with the given pattern.
LAYOUTS = [
    ("^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})$", "$3-$1-$2", "yyyy-MMMM-d"),  # MMMM d, yyyy
    ("^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4})$", "$3-$1-$2", "yyyy-MMM-d"),  # MMM d, yyyy
    ("^([0-9]{1,2})-([A-Za-z]{3})-(69|[7-9][0-9])$", "19$3-$2-$1", "yyyy-MMM-d"),  # d-MMM-yy, 1969-1999
    ("^([0-9]{1,2})-([A-Za-z]{3})-([0-5][0-9]|6[0-8])$", "20$3-$2-$1", "yyyy-MMM-d"),  # d-MMM-yy, 2000-2068
    ("^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})$", "$3-$2-$1", "yyyy-MMM-d"),  # d-MMM-yyyy
    ("^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", "$3-$1-$2", "yyyy-M-d"),  # M/d/yyyy
]


def parse_added_date(c) -> Column:
    """Parse ``c`` under the five accepted layouts; NULL when none matches.

    The regular expressions decide the layout (digit counts, separators,
    single spaces, the two-digit-year century); Spark's parser then reads
    the month name in any case and rejects impossible dates.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(
        *[
            F.when(col.rlike(pattern), F.try_to_date(F.regexp_replace(col, pattern, template), fmt))
            for pattern, template, fmt in LAYOUTS
        ]
    )
