"""Streaming ingestion restarts, streaming latest state and the upsert table."""

import datetime

import pytest

from trendlens.operators import channel_totals, latest, type_snapshots
from trendlens.plans import jobs, merge
from trendlens.sources import lake
from trendlens.streaming import latest_state


def test_topic_restart_adds_nothing(spark, data_root):
    data_dir = f"{data_root}/odd"
    once = lake.read_dataset(spark, jobs.land_topic_records(spark, data_dir, 0), lake.SNAPSHOTS, lake.LAKE_SNAPSHOT_SCHEMA)
    twice = lake.read_dataset(spark, jobs.land_topic_records(spark, data_dir, 2), lake.SNAPSHOTS, lake.LAKE_SNAPSHOT_SCHEMA)
    assert once.count() == twice.count()
    assert twice.groupBy("kafka_partition", "record_offset").count().where("count > 1").count() == 0


def test_stream_state_equals_batch_latest(spark, data_root):
    data_dir = f"{data_root}/odd"
    root = jobs.land_topic_records(spark, data_dir, 0)
    raw = lake.read_dataset(spark, root, lake.SNAPSHOTS, lake.LAKE_SNAPSHOT_SCHEMA)
    cats = jobs.read_categories(spark, data_dir)
    expected = latest(type_snapshots(raw, cats))
    out = jobs.run_latest_state(spark, data_dir)
    got = latest_state.current_latest(spark, out)
    assert expected.exceptAll(got).count() == 0 and got.exceptAll(expected).count() == 0
    want_totals = channel_totals(expected)
    got_totals = latest_state.current_channel_totals(spark, out)
    assert want_totals.exceptAll(got_totals).count() == 0 and got_totals.exceptAll(want_totals).count() == 0


def _typed(spark, rows):
    # Made-up snapshot rows: (video, trending date, views).
    data = [
        (v, "1", "Alpha", datetime.date.fromisoformat(d), "t", "ch", None, None, views, 0, 0, 0, False, False)
        for v, d, views in rows
    ]
    schema = (
        "video_id string, category_id string, category string, trending_date date, title string, "
        "channel_title string, publish_time timestamp, tags string, views bigint, likes bigint, dislikes bigint, "
        "comment_count bigint, comments_disabled boolean, ratings_disabled boolean"
    )
    return spark.createDataFrame(data, schema)


def test_upsert_semantics(spark, scratch_dir):
    table = f"{scratch_dir}/latest"
    merge.upsert_latest(spark, table, _typed(spark, [("a", "2019-01-02", 1), ("b", "2019-01-02", 5), ("c", "2019-01-01", 7)]))
    merge.upsert_latest(
        spark, table, _typed(spark, [("a", "2019-01-01", 99), ("b", "2019-01-02", 6), ("c", "2019-01-03", 8), ("d", "2019-01-01", 1)])
    )
    got = sorted((r.video_id, str(r.trending_date), r.views) for r in merge.read_latest_table(spark, table).collect())
    assert got == [
        ("a", "2019-01-02", 1),
        ("b", "2019-01-02", 5),
        ("b", "2019-01-02", 6),
        ("c", "2019-01-03", 8),
        ("d", "2019-01-01", 1),
    ]


def test_a_merge_that_stops_is_done_again(spark, data_root, scratch_dir, monkeypatch):
    """Stopped after its rows were written: the table is as before, and the rerun adds nothing twice."""
    from trendlens.schema import RAW_COLUMNS
    from trendlens.sources import files

    cats, table, root = jobs.read_categories(spark, f"{data_root}/odd"), f"{scratch_dir}/latest", f"{scratch_dir}/lake"
    raw = jobs.read_snapshots(spark, f"{data_root}/odd").select(*RAW_COLUMNS)
    # The same rows land twice, so a batch merged twice would add rows of equal dates.
    for batch in range(2):
        lake.write_batch(raw, root, lake.SNAPSHOTS, "spool", batch)
        before, write = merge.versions(spark, table), files.write_new

        def stopped(*args):
            raise RuntimeError("stopped for the test")

        monkeypatch.setattr(files, "write_new", stopped)
        with pytest.raises(RuntimeError):
            merge.merge_landed(spark, table, root, cats, 4)
        monkeypatch.setattr(files, "write_new", write)
        assert merge.versions(spark, table) == before
        assert merge.merge_landed(spark, table, root, cats, 4) == [f"source=spool/batch={batch}"]
        assert merge.merge_landed(spark, table, root, cats, 4) == []
        want = latest(type_snapshots(raw if batch == 0 else raw.union(raw), cats))
        got = merge.read_latest_table(spark, table)
        assert want.exceptAll(got).count() == 0 and got.exceptAll(want).count() == 0
    assert merge.versions(spark, table) == [0, 1]
    first = merge.read_latest_table(spark, table, 0)
    assert first.exceptAll(latest(type_snapshots(raw, cats))).count() == 0


def test_buckets_follow_the_size_of_the_latest_rows(spark, data_root, scratch_dir, monkeypatch):
    """The join with the categories must not make a small table look like a huge one."""
    monkeypatch.setattr(merge, "BUCKET_BYTES", 1 << 20)
    data_dir, table = f"{data_root}/sf0.01", f"{scratch_dir}/latest"
    merge.upsert_latest(spark, table, type_snapshots(jobs.read_snapshots(spark, data_dir), jobs.read_categories(spark, data_dir)))
    assert merge.read_version(spark, table).buckets == int(spark.conf.get("spark.sql.shuffle.partitions"))
