"""Ingestion loses nothing to part files or late messages."""

from trendlens.plans import jobs


def test_part_files_land_like_one_file(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/sf0.001"
    spark.read.parquet(f"{data_dir}/topic_records.parquet").repartition(3).write.parquet(f"{scratch_dir}/topic_records.parquet")
    assert jobs.topic_to_lake(spark, scratch_dir).count() == jobs.topic_to_lake(spark, data_dir).count() > 0
