"""What is left behind when a write, a clock or a retry goes wrong."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators import merge
from strata.operators import quality as q
from strata.plans import suites
from strata.sources import fs, versioned


def ids(df):
    return sorted(r[0] for r in df.collect())


def test_current_version_needs_no_success_marker(spark, scratch_dir):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        versioned.write_version(spark.range(3), f"{scratch_dir}/t")
    finally:
        conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert versioned.read_current(spark, f"{scratch_dir}/t").count() == 3


def test_unfinished_version_is_ignored_and_its_number_not_reused(spark, scratch_dir):
    root = f"{scratch_dir}/t"
    versioned.write_version(spark.range(3), root)
    spark.range(9).write.parquet(f"{root}/v000000000002-stopped")
    assert versioned.read_current(spark, root).count() == 3
    assert "v000000000003-" in versioned.write_version(spark.range(4), root)
    assert versioned.read_current(spark, root).count() == 4


def test_clean_retry_under_the_same_run_id_passes(spark, scratch_dir):
    movies = "movieid bigint, title string, genres string, avg_rating double"
    tags = spark.createDataFrame([(1, "a", 1)], "userid bigint, tag string, tag_count bigint")
    bad = suites.validate_curated(spark.createDataFrame([(1, "a", "x", 9.0)], movies), tags)
    good = suites.validate_curated(spark.createDataFrame([(1, "a", "x", 4.0)], movies), tags)
    report = f"{scratch_dir}/report"
    with pytest.raises(q.QualityError):
        suites.store_and_verify(bad, report, "ingestion", "run", raise_on_failure=True)
    assert suites.store_and_verify(good, report, "ingestion", "run", raise_on_failure=True).count() == 7
    assert spark.read.parquet(report).count() == 14


def test_broadcast_bound_counts_real_bytes(spark, scratch_dir):
    wide = spark.range(200).select("id", F.repeat(F.lit("x"), 10_000).alias("text"))
    wide.write.parquet(f"{scratch_dir}/wide")
    stored = spark.read.parquet(f"{scratch_dir}/wide")
    assert not merge.fits_broadcast(stored, max_bytes=1_000_000)
    assert merge.fits_broadcast(stored.where("id < 5"), max_bytes=1_000_000)
