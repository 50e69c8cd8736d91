"""``latest`` equals a brute-force reduction on random small tables."""

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from trendlens.operators.latest import latest

DAYS = [datetime.date(2018, 12, 30) + datetime.timedelta(days=d) for d in range(0, 70, 7)]

# Made-up rows: a few ids (one of them frequent), dates spanning a year end, NULL dates and repeats.
rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "a", "b", "#NAME?", None]),
        st.one_of(st.none(), st.sampled_from(DAYS)),
        st.integers(min_value=0, max_value=3),
    ),
    max_size=25,
)


def _brute(rows, grain):
    def key(r):
        v, d, _ = r
        return (v,) if grain == "overall" else (v, d.year) if grain == "year" else (v, d.year, d.month)

    dated = [r for r in rows if r[1] is not None]
    best = {}
    for r in dated:
        best[key(r)] = max(best.get(key(r), r[1]), r[1])
    return sorted((r for r in dated if r[1] == best[key(r)]), key=_order)


def _order(r):
    # NULL ids sort first, so tuples with None compare cleanly.
    return (r[0] is not None, r[0] or "", r[1], r[2])


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_latest_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "video_id string, trending_date date, views int")
    for grain in ("overall", "year", "month"):
        got = sorted(((r.video_id, r.trending_date, r.views) for r in latest(df, grain).collect()), key=_order)
        assert got == _brute(rows, grain), grain
