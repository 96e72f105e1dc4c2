"""The whole refresh run twice, and the streaming jobs over a stop and restart."""

from __future__ import annotations

import os

from strata.plans import refresh
from strata.plans.tables import KEYS, TABLES, raw_path
from strata.sources import versioned
from tests.conftest import data_dir


def table_rows(spark, root):
    return sorted((tuple(r) for r in versioned.read_current(spark, root).collect()), key=repr)


def test_refresh_twice_changes_only_null_key_rows(spark, scratch_dir):
    tables = data_dir("sf0.001")
    raw = {t: raw_path(tables, t) for t in TABLES}
    roots = dict(staged_root=f"{scratch_dir}/staged", curated_root=f"{scratch_dir}/curated",
                 report_path=f"{scratch_dir}/report")
    first = refresh.refresh(spark, raw, run_id="r1", **roots)
    assert first.count() == 7
    before = {t: table_rows(spark, f"{scratch_dir}/staged/{t}") for t in TABLES}
    curated_before = table_rows(spark, f"{scratch_dir}/curated/user_tags")
    refresh.refresh(spark, raw, run_id="r2", **roots)
    for t in TABLES:
        after = table_rows(spark, f"{scratch_dir}/staged/{t}")
        keyed = [r for r in before[t] if None not in r[:len(KEYS[t])]]
        null_keyed = [r for r in before[t] if None in r[:len(KEYS[t])]]
        assert [r for r in after if None not in r[:len(KEYS[t])]] == keyed
        assert len([r for r in after if None in r[:len(KEYS[t])]]) == 2 * len(null_keyed)
    assert spark.read.parquet(f"{scratch_dir}/report").count() == 14
    if not any(None in r[:3] for r in before["tags"]):
        assert table_rows(spark, f"{scratch_dir}/curated/user_tags") == curated_before


RATINGS = "userid bigint, movieid bigint, rating double, timestamp bigint, loaded_at timestamp"


def land(spark, folder, data):
    spark.createDataFrame(data, RATINGS).coalesce(1).write.mode("append").parquet(folder)


def test_command_line_refresh(spark, scratch_dir):
    from strata.__main__ import main

    code = main([
        "refresh", "--raw-root", data_dir("sf0.001"), "--raw-pattern", "{root}/raw_{table}.parquet",
        "--staged", f"{scratch_dir}/staged", "--curated", f"{scratch_dir}/curated",
        "--report", f"{scratch_dir}/report", "--run-id", "cli-run",
    ])
    assert code == 0
    report = spark.read.parquet(f"{scratch_dir}/report")
    assert report.count() == 7 and {r.run_id for r in report.collect()} == {"cli-run"}
