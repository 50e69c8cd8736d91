"""A ten-row typed snapshot table whose rankings are worked out by hand.

Videos, channels and numbers are made up for the test.  Categories are 1 Alpha
and 2 Beta; video f has an unknown category; every video is published at 13:00 UTC.
"""

import datetime

from trendlens.operators.joins import with_category
from trendlens.schema import TYPED_COLUMNS


def _d(s):
    return datetime.date.fromisoformat(s)


def _t(s):
    return datetime.datetime.fromisoformat(s + "T13:00:00")


ROWS = [
    # video, category, channel, trending, published, views, likes, dislikes, comments, comments off, ratings off
    ("a", "1", "c1", "2017-11-30", "2017-11-28", 100, 10, 0, 1, False, False),
    ("a", "1", "c1", "2017-12-31", "2017-11-28", 500, 40, 10, 5, False, False),
    ("a", "1", "c1", "2018-01-02", "2017-11-28", 1000, 40, 10, 5, False, False),
    ("b", "1", "c1", "2018-01-05", "2018-01-05", 2000, 30, 0, 2, False, False),
    ("c", "1", "c2", "2018-01-05", "2018-01-01", 800, 0, 0, 8, False, True),
    ("d", "1", "c2", "2018-01-06", "2018-01-04", 800, 5, 15, 0, True, False),
    ("e", "2", "c3", "2018-01-07", "2018-01-02", 300, 0, 0, 0, False, False),
    ("e", "2", "c3", "2018-01-07", "2018-01-02", 300, 0, 0, 0, False, False),
    ("f", "99", "c4", "2018-02-01", "2018-01-31", 2147483000, 1000, 0, 0, False, False),
    ("g", "2", "c3", "2018-02-02", "2018-02-01", None, 1, 1, 1, False, False),
]


def edge_tables(spark):
    cats = spark.createDataFrame([("1", "Alpha"), ("2", "Beta")], "category_id string, category string")
    data = [
        (v, c, None, _d(tr), "title", ch, _t(p), "tag", views, likes, dislikes, comments, coff, roff)
        for v, c, ch, tr, p, views, likes, dislikes, comments, coff, roff in ROWS
    ]
    schema = (
        "video_id string, category_id string, category string, trending_date date, title string, "
        "channel_title string, publish_time timestamp, tags string, views bigint, likes bigint, dislikes bigint, "
        "comment_count bigint, comments_disabled boolean, ratings_disabled boolean"
    )
    typed = spark.createDataFrame(data, schema).drop("category")
    return with_category(typed, cats).select(*TYPED_COLUMNS), cats
