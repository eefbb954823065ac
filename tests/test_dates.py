"""Strict parsing of the free-text date a title was added."""

import datetime as dt

import pytest

from marquee.functions.dates import parse_added_date

CASES = [
    ("September 5, 2021", dt.date(2021, 9, 5)),
    ("september 5, 2021", dt.date(2021, 9, 5)),
    ("Sep 5, 2021", dt.date(2021, 9, 5)),
    ("SEP 05, 2021", dt.date(2021, 9, 5)),
    ("5-Sep-21", dt.date(2021, 9, 5)),
    ("5-Sep-2021", dt.date(2021, 9, 5)),
    ("9/5/2021", dt.date(2021, 9, 5)),
    ("09/05/2021", dt.date(2021, 9, 5)),
    ("5-Sep-99", dt.date(1999, 9, 5)),
    ("5-Sep-69", dt.date(1969, 9, 5)),
    ("5-Sep-68", dt.date(2068, 9, 5)),
    ("5-Sep-50", dt.date(2050, 9, 5)),
    ("May 3, 2020", dt.date(2020, 5, 3)),
    ("February 29, 2020", dt.date(2020, 2, 29)),
    ("9/5/21", None),
    ("September 5, 2021 x", None),
    ("5-September-2021", None),
    ("September  5, 2021", None),
    (" September 5, 2021", None),
    ("Sept 5, 2021", None),
    ("2/30/2021", None),
    ("February 29, 2021", None),
    ("13/5/2021", None),
    ("2021-09-05", None),
    ("junk", None),
    ("September 5, 20211", None),
    ("", None),
    (None, None),
]


def test_date_layouts(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "t string")
    got = [r.d for r in df.select(parse_added_date("t").alias("d")).collect()]
    assert got == [d for _, d in CASES]


@pytest.mark.parametrize("text", ["September 5, 2021", "5-Sep-21"])
def test_parser_does_not_depend_on_session_time_zone(spark, text):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        d = spark.createDataFrame([(text,)], "t string").select(parse_added_date("t").alias("d")).first().d
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert d in (dt.date(2021, 9, 5),)
