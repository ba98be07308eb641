"""Physical plans and write behaviour that matter at scale."""

import os

import pytest
from clickflow.operators.metrics import event_counts
from clickflow.plans import table
from clickflow.sources.tables import read_landed, write_snapshot


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def landed_path(data_root):
    return table(f"{data_root}/sf0.001", "landed_events")


def test_snapshot_writes_one_file_on_request_and_refuses_its_source(spark, tmp_path, landed_path):
    df = read_landed(spark, landed_path)
    target = str(tmp_path / "snap")
    write_snapshot(df, target, num_files=1)
    assert len([f for f in os.listdir(target) if f.endswith(".parquet")]) == 1
    with pytest.raises(ValueError):
        write_snapshot(df, target + "/inner", source=target)


def test_cached_source_gives_the_same_snapshot(spark, tmp_path, landed_path):
    from collections import Counter

    from clickflow.plans.enrichment import run_enrichment

    plain = run_enrichment(spark, landed_path, str(tmp_path / "plain"), num_files=1)
    cached = run_enrichment(spark, landed_path, str(tmp_path / "cached"), cache_source=True)
    assert Counter(map(tuple, plain.collect())) == Counter(map(tuple, cached.collect()))
    assert len([f for f in os.listdir(tmp_path / "plain") if f.endswith(".parquet")]) == 1
    # The cached scan is released once the snapshot is written.
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_written_tables_keep_timestamp_statistics(spark, tmp_path, landed_path):
    import pyarrow.parquet as pq

    previous = spark.conf.get("spark.sql.parquet.outputTimestampType")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "INT96")
    try:
        target = str(tmp_path / "snap")
        write_snapshot(read_landed(spark, landed_path), target, num_files=1)
    finally:
        spark.conf.set("spark.sql.parquet.outputTimestampType", previous)
    (name,) = [f for f in os.listdir(target) if f.endswith(".parquet")]
    column = pq.ParquetFile(f"{target}/{name}").schema.column(0)
    assert column.name == "event_time" and column.physical_type == "INT64"
