"""Parsing export files from physical lines, checked against a plain
sequential CSV state machine."""

import re

import pytest

from marquee.sources.raw_csv import catalog_csv_ingest, catalog_csv_rejects, parse_records, reassemble_records
from marquee.sources.tables import CSV_LINES_SCHEMA, read_catalog_lines

HEADER = "show_id,type,title,director,cast,country,date_added,release_year,rating,duration,listed_in,description"


def brute_force(lines):
    """Sequential reference parser: (file, first line) -> (values, reason, n)."""
    files = {}
    for fn, ln, t in lines:
        files.setdefault(fn, []).append((ln, t))
    out = {}
    for fn, ls in files.items():
        ls.sort()
        records, inq, start, field, fields = [], False, None, "", []
        for ln, t in ls:
            if t.endswith("\r"):
                t = t[:-1]
            if ln == 1 and t.startswith("﻿"):
                t = t[1:]
            if not inq:
                if t == "":
                    continue
                start, fields, field = ln, [], ""
            else:
                field += "\n"
            i = 0
            while i < len(t):
                ch = t[i]
                if inq and ch == '"' and i + 1 < len(t) and t[i + 1] == '"':
                    field += '""'
                    i += 2
                    continue
                if ch == '"':
                    inq = not inq
                    field += ch
                elif ch == "," and not inq:
                    fields.append(field)
                    field = ""
                else:
                    field += ch
                i += 1
            if not inq:
                fields.append(field)
                records.append((start, fields))
        if inq:
            fields.append(field)
            records.append((start, fields))
        for start, fs in records[1:]:
            def unq(f):
                if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
                    f = f[1:-1].replace('""', '"')
                return None if f == "" else f

            vals = ([unq(f) for f in fs] + [None] * 12)[:12]
            y = vals[7]
            yv = int(y) if y is not None and re.fullmatch(r"[+-]?[0-9]+", y) and -(2**31) <= int(y) < 2**31 else None
            reason = None
            if len(fs) < 12:
                reason = "too_few_fields"
            elif len(fs) > 12:
                reason = "too_many_fields"
            elif y is not None and yv is None:
                reason = "bad_release_year"
            vals[7] = yv
            out[(fn, start)] = (tuple(vals), reason, len(fs))
    return out


def _check(spark, lines_df):
    raw = [(r.file_name, r.line_no, r.text) for r in lines_df.collect()]
    expected = brute_force(raw)
    got = {(r.file_name, r.line_no): tuple(r)[2:] for r in catalog_csv_ingest(lines_df).collect()}
    assert got == {k: v[0] for k, v in expected.items()}
    rejects = {(r.file_name, r.line_no): (r.reason, r.field_count) for r in catalog_csv_rejects(lines_df).collect()}
    assert rejects == {k: (v[1], v[2]) for k, v in expected.items() if v[1]}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_export_files_match_sequential_parser(spark, data_root, folder):
    _check(spark, read_catalog_lines(spark, f"{data_root}/{folder}"))


def _lines(spark, files):
    rows = []
    lid = 0
    for fn, text_lines in files.items():
        for i, t in enumerate(text_lines, start=1):
            lid += 1
            rows.append((lid, fn, i, t))
    return spark.createDataFrame(rows, CSV_LINES_SCHEMA)


def test_crafted_records(spark):
    # Made-up export files exercising each rule.
    files = {
        "a.csv": [
            "﻿" + HEADER + "\r",
            's1,Movie,"Quoted, comma",,"P ""Q"" R",US,"May 1, 2020",2020,PG,90 min,Dramas,"multi\r',
            "line",
            "",
            'desc",',
            "",
            's2,Movie,T,,,,,n/a,,,,',
            's3,Movie,T,,,,,+2019,,,,""',
            "s4,Movie,too,few",
            "s5,Movie,T,,,,, 2019,,,,d",
            "s6,Movie,T,,,,,2019.0,,,,d,extra,extra2",
            "s7,Movie,T,,,,,99999999999,,,,d",
            's8,Movie,T,,,,,"",,,,d',
            "\r",
        ],
        "b.csv": ["", HEADER, 's9,TV Show,x,,,,,"2001",,,,"tail\nwith feed"'.split("\n")[0], 'with feed"'],
    }
    _check(spark, _lines(spark, files))
    got = {(r.file_name, r.line_no): r for r in catalog_csv_ingest(_lines(spark, files)).collect()}
    s1 = got[("a.csv", 2)]
    assert s1.title == "Quoted, comma" and s1.cast == 'P "Q" R' and s1.description == "multi\nline\n\ndesc"
    assert got[("a.csv", 8)].release_year == 2019 and got[("a.csv", 8)].description is None
    assert got[("b.csv", 3)].release_year == 2001
    reasons = {k[1]: r.reason for k, r in {(r.file_name, r.line_no): r for r in catalog_csv_rejects(_lines(spark, files)).collect()}.items()}
    assert reasons == {2: "too_many_fields", 7: "bad_release_year", 9: "too_few_fields", 10: "bad_release_year", 11: "too_many_fields", 12: "bad_release_year"}


def test_block_boundaries_do_not_matter(spark):
    # One long made-up file whose records span the scan's block edges.
    from marquee.sources import raw_csv

    body = [HEADER]
    for i in range(40):
        body += [f's{i},Movie,"first', f'second {i}",,,,,2000,,,,d']
    lines = _lines(spark, {"long.csv": body})
    expected = {(r.file_name, r.line_no): tuple(r) for r in catalog_csv_ingest(lines).collect()}
    small = raw_csv.parse_records(raw_csv.reassemble_records(lines, block=3))
    got = {(r.file_name, r.line_no): tuple(r)[:14] for r in small.collect()}
    assert got == expected and len(got) == 40


def test_only_one_final_carriage_return_is_dropped(spark):
    """Made-up lines: two carriage returns at the end, and a year followed by a
    line feed inside its quotes."""
    lines = ["header", "s1,Movie,T\r\r", 's2,Movie,T,d,c,x,a,"2020', '",R,D,L,X']
    table = spark.createDataFrame([("f", k + 1, t) for k, t in enumerate(lines)], "file_name string, line_no int, text string")
    got = {r["show_id"]: r for r in parse_records(reassemble_records(table)).collect()}
    assert got["s1"]["title"] == "T\r"
    assert got["s2"]["release_year"] is None and got["s2"]["reason"] == "bad_release_year"
