"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

import datetime
import math
from collections import Counter

import duckdb

TABLES = ["trend_snapshots", "trend_categories", "spool_files", "topic_records"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list, list]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.12g}")
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, data_dir: str, sql: str, columns=None):
    cols, expected = duckdb_rows(data_dir, sql)
    got_cols = spark_df.columns
    if columns is None:
        assert got_cols == cols, f"columns differ: {got_cols} vs {cols}"
    got = normalize(tuple(r) for r in spark_df.collect())
    want = normalize(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"first missing {list(missing)[:2]}, first extra {list(extra)[:2]}"
    )
