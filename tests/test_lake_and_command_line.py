"""Lake round trips (Avro and Parquet) and the command line."""

import os

import pytest

from trendlens.schema import CATEGORY_SCHEMA
from trendlens.sources import lake


@pytest.mark.parametrize("fmt", ["avro", "parquet"])
def test_lake_round_trip(spark, data_root, scratch_dir, fmt):
    cats = spark.read.parquet(f"{data_root}/sf0.001/trend_categories.parquet")
    lake.write_batch(cats, scratch_dir, lake.CATEGORIES, "load", 0, fmt, records_per_file=10)
    lake.write_batch(cats, scratch_dir, lake.CATEGORIES, "load", 0, fmt, records_per_file=10)
    back = lake.read_dataset(spark, scratch_dir, lake.CATEGORIES, CATEGORY_SCHEMA, fmt)
    assert back.exceptAll(cats).count() == 0 and cats.exceptAll(back).count() == 0
    files = [f for f in os.listdir(f"{scratch_dir}/{lake.CATEGORIES}/source=load/batch=0") if not f.startswith((".", "_"))]
    assert len(files) >= 4


def test_command_line_parses():
    from trendlens.__main__ import main

    with pytest.raises(SystemExit):
        main(["--help"])


def test_command_line_report_writes_documents(spark, data_root, scratch_dir):
    from trendlens.__main__ import main
    from trendlens.plans.documents import DOCUMENTS

    main(["report", "--data", f"{data_root}/sf0.001", "--out", f"{scratch_dir}/out", "--work", f"{scratch_dir}/work"])
    assert sorted(os.listdir(f"{scratch_dir}/out")) == sorted(d.directory for d in DOCUMENTS)


def test_command_line_reports_on_what_it_landed(spark, scratch_dir):
    from trendlens.__main__ import main
    from trendlens.plans.documents import DOCUMENTS

    os.makedirs(f"{scratch_dir}/spool")
    for name, text in {"trending_a.csv": "video_id,trending_date,views\nv1,18.14.02,5\n", "category_title.csv": "category_id,category\n1,Alpha\n"}.items():
        with open(f"{scratch_dir}/spool/{name}", "w") as fh:
            fh.write(text)
    main(["ingest-spool", "--spool", f"{scratch_dir}/spool", "--lake", f"{scratch_dir}/lake", "--checkpoint", f"{scratch_dir}/state"])
    main(["report", "--lake", f"{scratch_dir}/lake", "--out", f"{scratch_dir}/out", "--work", f"{scratch_dir}/work"])
    assert sorted(os.listdir(f"{scratch_dir}/out")) == sorted(d.directory for d in DOCUMENTS)
    with open(next(f"{scratch_dir}/out/top_3_user_interaction/{n}" for n in os.listdir(f"{scratch_dir}/out/top_3_user_interaction") if n.endswith(".json"))) as fh:
        assert '"video_id":"v1"' in fh.read()
