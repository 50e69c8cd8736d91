"""The day history and ranking changes against plain Python."""

import random
import re
from collections import defaultdict

import pytest
from trendlens.operators import type_snapshots
from trendlens.plans import history, jobs
from trendlens.schema import RAW_COLUMNS


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_accounts_for_every_row(spark, data_root, scratch_dir, folder):
    raw, cats = jobs.read_snapshots(spark, f"{data_root}/{folder}"), jobs.read_categories(spark, f"{data_root}/{folder}")
    history.write_history(raw, cats, f"{scratch_dir}/a")
    got = history.read_history(spark, f"{scratch_dir}/a").collect()
    typed = type_snapshots(raw.select(*RAW_COLUMNS), cats).collect()
    links = [(r.video_id, r.trending_date, r.thumbnail_link) for r in raw.collect()]
    days = {(r[0], r[1]): t.trending_date for r, t in zip(links, typed)} if len(links) == len(typed) else {}
    want, aside = defaultdict(int), 0
    for video, text, link in links:
        if video == "#NAME?":
            found = re.search("/vi/([^/]*)/", link or "")
            video = found[1] if found else ""
        day = days.get((video, text)) or next((d for (_, t), d in days.items() if t == text), None)
        if (video or "").strip(" ") in ("", "#NAME?") or day is None:
            aside += 1
        else:
            want[video, day] += 1
    assert {(r.video_id, r.trending_date): r.rows for r in got} == want and len(got) == len(want)
    assert history.read_set_aside(spark, f"{scratch_dir}/a").count() == aside


def test_history_is_the_same_in_any_order(spark, scratch_dir):
    # Made-up scrapes of one day: counters, names and flags come and go; one id is mangled.
    rows = []
    for views, title, flag in ((None, "x", None), ("7", None, "True"), ("9", "new", None), ("8", "old", "False"), ("n/a", "y", "True")):
        row = dict.fromkeys(RAW_COLUMNS) | {"video_id": "abc", "trending_date": "18.14.02", "views": views, "title": title, "comments_disabled": flag}
        rows.append(row | {"category_id": "1"})
    rows[1] |= {"video_id": "#NAME?", "thumbnail_link": "https://images.example/vi/abc/default.jpg"}
    rows.append(dict.fromkeys(RAW_COLUMNS) | {"video_id": "#NAME?", "trending_date": "18.14.02"})
    cats = spark.createDataFrame([("1", "Alpha")], "category_id string, category string")
    seen = set()
    for k in range(3):
        random.Random(k).shuffle(rows)
        raw = spark.createDataFrame([[r[c] for c in RAW_COLUMNS] for r in rows], ", ".join(f"{c} string" for c in RAW_COLUMNS))
        history.write_history(raw, cats, f"{scratch_dir}/{k}")
        seen |= {tuple(r) for r in history.read_history(spark, f"{scratch_dir}/{k}").collect()}
        assert [r.video_id for r in history.read_set_aside(spark, f"{scratch_dir}/{k}").collect()] == ["#NAME?"]
    (only,) = seen
    row = dict(zip(history.HISTORY_COLUMNS, only))
    assert (row["views"], row["title"], row["comments_disabled"], row["category"], row["rows"]) == (9, "new", False, "Alpha", 5)


def _best_by_interaction(rows):
    last = {v: max(r[3] for r in rows if r[0] == v) for v in {r[0] for r in rows}}
    scored = [(r[0], None if r[5] is None else sum(r[5:9])) for r in rows if r[3] == last[r[0]]]
    rank = lambda s: 1 + sum(t is not None and (s is None or t > s) for _, t in scored)
    return {v for v, s in scored if rank(s) <= 3}
