"""Shared fragments of the DuckDB reference SQL used to test the reports.

The fragments restate the catalog rules in DuckDB's dialect: cleaning trims
only U+0020 spaces, lists split on comma patterns, and dates parse strictly
under the five accepted layouts.
"""

CATALOG_STRING_COLUMNS = [
    "show_id", "type", "title", "director", "cast", "country",
    "date_added", "rating", "duration", "listed_in", "description",
]

# Cleaned catalog (population ALL) over the registered view ``titles``.
CLEAN_TITLES_SQL = (
    "SELECT nullif(trim(show_id, ' '), '') AS show_id, nullif(trim(type, ' '), '') AS type, "
    "nullif(trim(title, ' '), '') AS title, nullif(trim(director, ' '), '') AS director, "
    "nullif(trim(\"cast\", ' '), '') AS \"cast\", nullif(trim(country, ' '), '') AS country, "
    "nullif(trim(date_added, ' '), '') AS date_added, release_year, "
    "nullif(trim(rating, ' '), '') AS rating, nullif(trim(duration, ' '), '') AS duration, "
    "nullif(trim(listed_in, ' '), '') AS listed_in, nullif(trim(description, ' '), '') AS description "
    "FROM titles"
)

# Strict date parsing: the five layouts as whole-string patterns, composed
# into ISO text and cast with TRY_CAST so impossible dates give NULL.
_MONTHS = (
    "CASE lower({m}) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 "
    "WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 "
    "WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 "
    "WHEN 'november' THEN 11 WHEN 'december' THEN 12 END"
)
_SHORT = (
    "CASE lower({m}) WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4 "
    "WHEN 'may' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8 WHEN 'sep' THEN 9 "
    "WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 END"
)


def _iso(y: str, m: str, d: str) -> str:
    return (
        f"TRY_CAST(lpad(CAST(CAST({y} AS INTEGER) AS VARCHAR), 4, '0') || '-' || "
        f"lpad(CAST(CAST({m} AS INTEGER) AS VARCHAR), 2, '0') || '-' || "
        f"lpad(CAST(CAST({d} AS INTEGER) AS VARCHAR), 2, '0') AS DATE)"
    )


def parse_date_sql(x: str) -> str:
    """DuckDB expression parsing text column ``x`` like ``parse_added_date``."""
    full = "^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})$"
    abbr = "^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4})$"
    dmy2 = "^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})$"
    dmy4 = "^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})$"
    mdy = "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"

    def g(p, i):
        return f"regexp_extract({x}, '{p}', {i})"

    yy = f"CAST({g(dmy2, 3)} AS INTEGER)"
    return (
        "COALESCE("
        f"CASE WHEN regexp_full_match({x}, '{full}') THEN {_iso(g(full, 3), _MONTHS.format(m=g(full, 1)), g(full, 2))} END, "
        f"CASE WHEN regexp_full_match({x}, '{abbr}') THEN {_iso(g(abbr, 3), _SHORT.format(m=g(abbr, 1)), g(abbr, 2))} END, "
        f"CASE WHEN regexp_full_match({x}, '{dmy2}') THEN "
        f"{_iso(f'CASE WHEN {yy} >= 69 THEN {yy} + 1900 ELSE {yy} + 2000 END', _SHORT.format(m=g(dmy2, 2)), g(dmy2, 1))} END, "
        f"CASE WHEN regexp_full_match({x}, '{dmy4}') THEN {_iso(g(dmy4, 3), _SHORT.format(m=g(dmy4, 2)), g(dmy4, 1))} END, "
        f"CASE WHEN regexp_full_match({x}, '{mdy}') THEN {_iso(g(mdy, 3), g(mdy, 1), g(mdy, 2))} END)"
    )


# Valid catalog rows (population VALID).
VALID_TITLES_SQL = f"SELECT * FROM ({CLEAN_TITLES_SQL}) WHERE type IN ('Movie', 'TV Show')"

# Dated catalog rows (population DATED) with added_date, year_added, month_added.
DATED_TITLES_SQL = (
    "SELECT *, CAST(year(added_date) AS INTEGER) AS year_added, CAST(month(added_date) AS INTEGER) AS month_added FROM ("
    f"SELECT *, {parse_date_sql('date_added')} AS added_date FROM ({VALID_TITLES_SQL})"
    ") WHERE added_date IS NOT NULL"
)

# Country tokens: split after each comma, dropping ASCII white space after it.
COUNTRY_SPLIT = "string_split_regex(coalesce(country, 'Unknown'), ',[ \\t\\n\\v\\f\\r]*')"
# Genre tokens: split at each comma, dropping ASCII white space on both sides.
GENRE_SPLIT = "string_split_regex(listed_in, '[ \\t\\n\\v\\f\\r]*,[ \\t\\n\\v\\f\\r]*')"
# First run of ASCII digits as an int.
FIRST_INT = "TRY_CAST(nullif(regexp_extract({x}, '([0-9]+)', 1), '') AS INTEGER)"

# Round half up on the shortest decimal text of a double.
def half_up_sql(x: str, digits: int) -> str:
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18)), {digits}) AS DOUBLE)"
