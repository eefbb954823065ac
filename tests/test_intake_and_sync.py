"""Partner intake, index updates and the daily balance against plain loops."""

import datetime as dt
import json
import os
from collections import defaultdict

import pytest
from marquee.plans import balance, index_sync
from marquee.plans.exports import curated_catalog
from marquee.plans.feed import valid_changes
from marquee.plans.populations import clean_catalog
from marquee.sources.tables import CATALOG_COLUMNS, read_title_updates, read_titles

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


@FOLDERS
def test_synced_index_equals_the_new_snapshot(spark, data_root, folder, tmp_path):
    tables = f"{data_root}/{folder}"
    old, new = (curated_catalog(clean_catalog(read_titles(spark, tables, t))) for t in ("titles", "titles_next"))
    rows = []
    for snapshot in (old, new):
        found = defaultdict(set)
        for r in index_sync._row_documents(snapshot).collect():
            found[r["show_id"]].add(r["doc"])
        rows.append(found)
    actions = index_sync.search_index_sync(old, new)
    got = actions.collect()
    assert {r["show_id"] for r in got} == {k for k in {*rows[0], *rows[1]} if rows[0].get(k) != rows[1].get(k)}
    assert len(got) == len({r["show_id"] for r in got})
    assert all(r["action"] == ("index" if r["show_id"] in rows[1] else "delete") for r in got)
    path = index_sync.write_sync_file(actions, str(tmp_path), "titles")
    lines = [x for f in sorted(os.listdir(path)) if f.startswith("part-") for x in open(f"{path}/{f}", encoding="utf-8").read().split("\n")[:-1]]
    index = {k: min(v) for k, v in rows[0].items()}
    for _ in range(2):
        it = iter(lines)
        for line in it:
            ((action, target),) = json.loads(line).items()
            if action == "index":
                index[target["_id"]] = next(it)
            else:
                index.pop(target["_id"], None)
        assert set(index) == set(rows[1]) and all(doc in rows[1][k] for k, doc in index.items())
    assert index_sync.search_index_sync(new, new).count() == 0


@FOLDERS
def test_daily_balance_matches_loops(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    titles, updates = read_titles(spark, tables), read_title_updates(spark, tables)
    state = defaultdict(set)
    for r in clean_catalog(titles).where("show_id is not null").collect():
        state[r["show_id"]] |= {r["type"]} & {"Movie", "TV Show"}
    changes = sorted(
        valid_changes(updates).selectExpr("unix_micros(changed_at) as at", "change_id", "show_id", "op_norm", "type").collect(),
        key=lambda r: (r["at"], r["change_id"]),
    )
    by_day = defaultdict(list)
    for r in changes:
        by_day[dt.date(1970, 1, 1) + dt.timedelta(days=r["at"] // 86_400_000_000)].append(r)
    expected, held = set(), {k for k, v in state.items() if v}
    day = min(by_day)
    while day <= max(by_day):
        for r in by_day.get(day, []):
            state[r["show_id"]] = {r["type"]} & {"Movie", "TV Show"} if r["op_norm"] == "upsert" else set()
        now = {k for k, v in state.items() if v}
        of = lambda kind: sum(kind in v for v in state.values())
        expected.add((day, len(now), of("Movie"), of("TV Show"), len(now - held), len(held - now)))
        held, day = now, day + dt.timedelta(days=1)
    got = balance.daily_catalog_balance(titles, updates).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_no_changes_give_no_days(spark, data_root):
    titles, updates = read_titles(spark, f"{data_root}/odd"), read_title_updates(spark, f"{data_root}/odd")
    assert balance.daily_catalog_balance(titles, updates.limit(0)).count() == 0
