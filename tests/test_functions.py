"""Typing and metric expressions on hand-made values, including malformed ones."""

import datetime

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trendlens.functions import (
    age_days,
    avg_daily_views,
    comment_view_ratio,
    like_dislike_ratio,
    parse_count,
    parse_flag,
    parse_publish_time,
    parse_trending_date,
    user_interaction,
)


def _one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_parse_count(spark):
    values = [" 12 ", "x", "1.5", "12.0", "n/a", "12x", "", None, "+7", "-3", "007", "99999999999999999999", "12\n"]
    assert _one_column(spark, values, parse_count) == [12, None, None, None, None, None, None, None, 7, -3, 7, None, None]


def test_parse_flag(spark):
    values = ["False", "TRUE", "yes", "0", "", None, " t ", "N", "maybe", "1"]
    assert _one_column(spark, values, parse_flag) == [False, True, True, False, None, None, True, False, None, True]


def test_parse_trending_date(spark):
    values = ["17.14.11", "99.14.11", "17.31.02", "17.4.1", "17.14.11x", "junk", "18.14.02 ", "2018-02-14", None]
    expected = [datetime.date(2017, 11, 14), datetime.date(2099, 11, 14)] + [None] * 7
    assert _one_column(spark, values, parse_trending_date) == expected


def test_parse_publish_time(spark):
    values = [
        "2017-11-10T13:00:00.000Z",
        "2017-11-10T13:00:00Z",
        "2017-11-10T13:00:00.000+00:00",
        "2017-11-10 13:00:00.000",
        "2017-11-10T25:00:00.000Z",
        None,
    ]
    got = _one_column(spark, values, parse_publish_time)
    assert got[0] == datetime.datetime(2017, 11, 10, 13, 0, 0)
    assert got[1:] == [None] * 5


@pytest.mark.parametrize(
    "likes,dislikes,mode,expected",
    [
        (149_365_070, 5_183_980, "documented", 0.9329147607183609),
        (149_365_070, 5_183_980, "as_coded", 0.9329147477774855),
        (0, 0, "documented", 0.0),
        (None, 5, "documented", 0.0),
        (0, 3, "documented", -1.0),
        (10, 0, "documented", 1.0),
    ],
)
def test_like_dislike_ratio(spark, likes, dislikes, mode, expected):
    df = spark.createDataFrame([(likes, dislikes)], "likes bigint, dislikes bigint")
    assert df.select(like_dislike_ratio(mode=mode)).first()[0] == expected


def test_metrics_nulls_and_zero_division(spark):
    rows = [
        (datetime.date(2018, 1, 5), datetime.datetime(2018, 1, 5, 23, 0), 2000, 30, 0, 2),
        (datetime.date(2018, 1, 5), datetime.datetime(2018, 1, 1, 13, 0), 800, 0, 0, 8),
        (datetime.date(2018, 1, 5), datetime.datetime(2018, 1, 9, 13, 0), 0, 1, 1, None),
    ]
    df = spark.createDataFrame(
        rows, "trending_date date, publish_time timestamp, views bigint, likes bigint, dislikes bigint, comment_count bigint"
    )
    got = df.select(
        age_days().alias("age"),
        avg_daily_views().alias("daily"),
        comment_view_ratio().alias("cvr"),
        user_interaction().alias("ui"),
    ).collect()
    assert [tuple(r) for r in got] == [(0, None, 0.001, 2032), (4, 200.0, 0.01, 808), (-4, -0.0, None, None)]


def test_user_interaction_overflow_is_null(spark):
    df = spark.createDataFrame([(2**62, 2**62, 2**62, 0)], "views bigint, likes bigint, dislikes bigint, comment_count bigint")
    assert df.select(user_interaction()).first()[0] is None


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@example(pairs=[(0, 258634377)])
@given(
    st.lists(
        st.tuples(st.one_of(st.none(), st.integers(0, 2**40)), st.one_of(st.none(), st.integers(0, 2**40))),
        min_size=1,
        max_size=20,
    )
)
def test_ratio_stays_within_bounds(spark, pairs):
    df = spark.createDataFrame(pairs, "likes bigint, dislikes bigint")
    for (value,) in df.select(like_dislike_ratio(mode="documented")).collect():
        assert -1.0 <= value <= 1.0
    # The legacy reading rounds the numerator to a 32-bit float first, so it may
    # pass a bound by that rounding (one part in 2**24), never by more.
    for (value,) in df.select(like_dislike_ratio(mode="as_coded")).collect():
        assert abs(value) <= 1.0 + 2.0**-23
