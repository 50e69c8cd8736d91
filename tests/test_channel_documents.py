"""Channel documents against plain Python over the latest rows, and replacement in the store."""

from collections import defaultdict

import pytest

from tests.edge_table import edge_tables
from trendlens.plans import channel_documents, jobs, merge
from trendlens.plans.insights import InsightInputs


def _summed(rows, keys):
    groups = defaultdict(list)
    for r in rows:
        groups[tuple(r[k] for k in keys)].append(r.views)
    known = {k: [v for v in views if v is not None] for k, views in groups.items()}
    return [(*k, len(groups[k]), sum(v) if v else None) for k, v in known.items()]


def _sorted(entries):
    return sorted(map(tuple, entries), key=lambda e: [(x is not None, x) for x in e])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_equal_plain_python(spark, data_root, folder):
    inputs = jobs.load_inputs(spark, f"{data_root}/{folder}")
    overall, monthly = defaultdict(list), defaultdict(list)
    for view, rows in ((overall, inputs.overall), (monthly, inputs.monthly)):
        for r in rows.collect():
            view[r.channel_title].append(r)
    totals = {r.channel_title: tuple(r) for r in inputs.channels.collect()}
    got = jobs.channel_documents(spark, f"{data_root}/{folder}").collect()
    assert len(got) == len({r.channel_title for r in got}) and {r.channel_title for r in got} == set(overall) - {None}
    for r in got:
        rows = overall[r.channel_title]
        assert tuple(r)[:7] == totals[r.channel_title]
        assert list(map(tuple, r.categories)) == _sorted(_summed(rows, ["category_id", "category"]))
        assert list(map(tuple, r.months)) == _sorted(_summed(monthly[r.channel_title], ["year", "month"]))
        size = lambda v: -1 if v.views is None else v.views
        ranked = [(1 + sum(size(o) > size(v) for o in rows), v.video_id, v.title, v.views) for v in rows]
        assert list(map(tuple, r.top_videos)) == _sorted(e for e in ranked if e[0] <= 3)


def test_publishing_replaces_only_the_documents_given(spark, scratch_dir):
    typed, cats = edge_tables(spark)
    every = channel_documents.build_channel_documents(InsightInputs(typed, cats))
    early = channel_documents.build_channel_documents(InsightInputs(typed.where("trending_date < '2018-01-03'"), cats))
    store = f"{scratch_dir}/store"
    channel_documents.publish_channels(spark, store, every, 3)
    channel_documents.publish_channels(spark, store, early, 3)
    views = {r.channel_title: r.total_views for r in channel_documents.read_channels(spark, store).collect()}
    assert views == {"c1": 1000, "c2": 1600, "c3": 600, "c4": 2147483000}
    assert [r.total_views for r in channel_documents.read_channels(spark, store, "c1").collect()] == [1000]
    assert not channel_documents.read_channels(spark, store, "C1").count()
    assert merge.versions(spark, store) == [0, 1]
