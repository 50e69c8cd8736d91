"""CSV files of the spool: own headers, quoting, line ends, malformed records, restarts and archiving."""

import csv
import io
import itertools
import json
import os
import random

import pytest
from trendlens.sources import files, lake

# Made-up export content for the tests.
HEADER = "video_id,title,views"
GOOD = 'v1,"red, ""big"" widget",10\r\nv2,"two\r\nlines",20\r\n'


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_many_files_are_moved_by_few_calls(spark, scratch_dir, monkeypatch):
    from py4j.java_gateway import JavaMember

    spool, archive = f"{scratch_dir}/spool", f"{scratch_dir}/archive"
    found = ["a [1] {b}*.csv", "c?.csv", "-d é%20.csv", *(f"{k}.csv" for k in range(300))]
    for name in found:
        _write(spool, name, name)
    calls, call = [], JavaMember.__call__
    monkeypatch.setattr(JavaMember, "__call__", lambda self, *args: (calls.append(self.name), call(self, *args))[1])
    files.move(spark, found, spool, archive)
    assert len(calls) < 30 and os.listdir(spool) == []
    assert all(open(f"{archive}/{name}", encoding="utf-8").read() == name for name in found)


def test_moved_files_replace_none(spark, scratch_dir):
    spool, archive = f"{scratch_dir}/spool", f"{scratch_dir}/archive"
    for folder, name in ((spool, "a.csv"), (spool, "b.csv"), (archive, "b.csv")):
        _write(folder, name, folder)
    files.move(spark, ["a.csv", "gone.csv"], spool, archive)
    with pytest.raises(OSError, match="b.csv"):
        files.move(spark, ["b.csv"], spool, archive)
    assert os.listdir(spool) == ["b.csv"] and open(f"{archive}/b.csv").read() == archive
