"""Tag splitting edge cases, and channel gains with worked-out answers."""

from trendlens.plans.trends import channel_daily_gain, tag_items


def test_tag_items(spark):
    # Made-up tag texts in the export's format: first item bare, later items quoted.
    rows = [("first|\"second\"|\"third one\"",), ("[none]",), ("a||\"\"|\"b",), (None,), ('"only"',)]
    df = spark.createDataFrame(rows, "tags string")
    got = [r[0] for r in df.select(tag_items()).collect()]
    assert got == [["first", "second", "third one"], [], ["a", '"b'], None, ["only"]]


def test_gains_survive_renames_and_missing_views(spark):
    rows = [
        ("a", "Old name", 1, 10),
        ("a", "New name", 2, 25),
        ("b", "Gaps", 1, 10),
        ("b", "Gaps", 2, None),
        ("b", "Gaps", 5, 50),
        ("c", "Gaps", 5, 7),
        ("c", "Gaps", 5, 9),
        ("d", "Gaps", None, 1000),
    ]
    df = spark.createDataFrame(rows, "video_id string, channel_title string, day int, views bigint")
    typed = df.selectExpr("video_id", "channel_title", "make_date(2018, 1, day) as trending_date", "views")
    got = {(r.channel_title, r.trending_date.day): tuple(r)[2:] for r in channel_daily_gain(typed).collect()}
    assert got == {
        ("Old name", 1): (1, 1, None),
        ("New name", 2): (1, 0, 15),
        ("Gaps", 1): (1, 1, None),
        ("Gaps", 2): (1, 0, None),
        ("Gaps", 5): (2, 1, 40),
    }
