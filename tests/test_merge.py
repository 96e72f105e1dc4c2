"""Keyed dedup and upsert on small hand-built tables."""

from __future__ import annotations

import pytest

from strata.operators.dedup import latest_per_key
from strata.operators.merge import (
    mark_matches, merge_actions, split_counts, upsert, upsert_checked, upsert_small_source,
)
from strata.plans.staging import stage_table
from strata.sources import versioned

SCHEMA = "k bigint, v string, timestamp bigint"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def frame(spark, data, schema=SCHEMA):
    return spark.createDataFrame(data, schema)


def staged_run(spark, root, data, schema=SCHEMA):
    return stage_table(spark, frame(spark, data, schema), root, ["k"], ["timestamp"])


@pytest.mark.parametrize("target,source,expected", [
    ([(1, "a", 1), (2, "b", 1)], [(2, "c", 2), (3, "d", 2)], [(1, "a", 1), (2, "c", 2), (3, "d", 2)]),
    ([(1, "a", 1)], [(1, "b", 2), (1, "c", 3)], [(1, "c", 3)]),
    ([(None, "a", 1)], [(None, "b", 2), (None, "c", 3)], [(None, "a", 1), (None, "c", 3)]),
    ([(1, "a", 9)], [(1, None, 2)], [(1, None, 2)]),
    ([(1, "a", 1)], [], [(1, "a", 1)]),
], ids=["keep-update-insert", "source-duplicates", "null-key", "older-null-overwrites", "empty-source"])
def test_upsert_cases(spark, scratch_dir, target, source, expected):
    root = f"{scratch_dir}/t"
    versioned.write_version(frame(spark, target), root)
    path = staged_run(spark, root, source)
    assert rows(spark.read.parquet(path)) == sorted(expected, key=repr)


def test_target_duplicates_are_all_updated(spark):
    target = frame(spark, [(1, "a", 1), (1, "b", 2)])
    source = latest_per_key(frame(spark, [(1, "a", 1), (1, "b", 2)]), ["k"], ["timestamp"])
    assert rows(upsert(target, source, ["k"])) == [(1, "b", 2), (1, "b", 2)]


def test_first_load_deduplicates(spark, scratch_dir):
    path = staged_run(spark, f"{scratch_dir}/t", [(1, "a", 1), (1, "b", 2)])
    assert rows(spark.read.parquet(path)) == [(1, "b", 2)]


def test_first_load_can_keep_every_row(spark, scratch_dir):
    source = frame(spark, [(1, "a", 1), (1, "b", 2)])
    path = stage_table(spark, source, f"{scratch_dir}/t", ["k"], ["timestamp"], dedup_initial=False)
    assert rows(spark.read.parquet(path)) == sorted([(1, "a", 1), (1, "b", 2)], key=repr)


def test_extra_or_missing_source_column_raises(spark, scratch_dir):
    root = f"{scratch_dir}/t"
    staged_run(spark, root, [(1, "a", 1)])
    with pytest.raises(ValueError):
        staged_run(spark, root, [(1, "a", 1, "x")], SCHEMA + ", extra string")
    with pytest.raises(ValueError):
        staged_run(spark, root, [(1, 1)], "k bigint, timestamp bigint")
    assert len(versioned.versions(spark, root)) == 1


def test_reordered_source_columns_merge(spark, scratch_dir):
    root = f"{scratch_dir}/t"
    staged_run(spark, root, [(1, "a", 1)])
    path = staged_run(spark, root, [(2, 5, "z")], "timestamp bigint, k bigint, v string")
    assert rows(spark.read.parquet(path)) == sorted([(1, "a", 1), (5, "z", 2)], key=repr)


def test_null_safe_merge_matches_null_keys(spark):
    target = frame(spark, [(None, "a", 1), (1, "b", 1)])
    source = frame(spark, [(None, "c", 2)])
    expected = sorted([(None, "c", 2), (1, "b", 1)], key=repr)
    assert rows(upsert(target, source, ["k"], null_safe=True)) == expected
    again = upsert(upsert(target, source, ["k"], null_safe=True), source, ["k"], null_safe=True)
    assert rows(again) == expected


def test_composite_key_null_part_never_matches(spark):
    schema = "a bigint, b bigint, v string"
    target = frame(spark, [(1, None, "t"), (1, 2, "t")], schema)
    source = frame(spark, [(1, None, "s"), (1, 2, "s")], schema)
    expected = [(1, None, "s"), (1, None, "t"), (1, 2, "s")]
    assert rows(upsert(target, source, ["a", "b"])) == sorted(expected, key=repr)


def test_split_counts_and_matches(spark):
    target = frame(spark, [(1, "a", 1), (2, "b", 1), (None, "n", 1)])
    source = frame(spark, [(2, "c", 2), (3, "d", 2), (None, "m", 2)])
    counts = split_counts(target, source, ["k"]).collect()[0]
    assert (counts.kept, counts.updated, counts.inserted) == (2, 1, 2)
    marked = mark_matches(source, target, ["k"]).collect()
    assert sorted((r.k, r.matched) for r in marked if r.k is not None) == [(2, True), (3, False)]
    assert [r.matched for r in marked if r.k is None] == [False]
    actions = merge_actions(target, source, ["k"]).groupBy("merge_action").count().collect()
    assert {r.merge_action: r["count"] for r in actions} == {"kept": 2, "updated": 1, "inserted": 2}


def test_mark_matches_does_not_repeat_source_rows(spark):
    target = frame(spark, [(1, "a", 1), (1, "b", 2)])
    source = frame(spark, [(1, "c", 3)])
    assert mark_matches(source, target, ["k"]).count() == 1


def test_dedup_order_nulls_lowest_nan_highest(spark):
    data = [(1, 1.0, None), (1, float("nan"), 1), (1, 5.0, 1), (2, None, 3), (2, 1.0, 3), (None, 2.0, 1),
            (None, 3.0, 1)]
    df = spark.createDataFrame(data, "k bigint, r double, t bigint")
    out = {r.k: (r.r, r.t) for r in latest_per_key(df, ["k"], ["t", "r"]).collect()}
    assert out[2] == (1.0, 3)
    assert out[None] == (3.0, 1)
    assert out[1][1] == 1 and out[1][0] != out[1][0]


def test_dedup_does_not_depend_on_partitioning(spark):
    data = [(i % 7, i % 5, float(i % 3)) for i in range(300)] + [(None, 1, 1.0)] * 3
    df = spark.createDataFrame(data, "k bigint, t bigint, r double")
    a = rows(latest_per_key(df, ["k"], ["t"]))
    b = rows(latest_per_key(df.repartition(13), ["k"], ["t"]))
    c = rows(latest_per_key(df.coalesce(1), ["k"], ["t"]))
    assert a == b == c


def test_staging_refuses_to_write_where_it_reads(spark, scratch_dir):
    raw = f"{scratch_dir}/raw"
    frame(spark, [(1, "a", 1)]).write.parquet(raw)
    with pytest.raises(ValueError, match="overlaps"):
        stage_table(spark, spark.read.parquet(raw), raw, "k", ["timestamp"], inputs=(raw,))
    with pytest.raises(ValueError, match="overlaps"):
        stage_table(spark, spark.read.parquet(raw), f"{raw}/staged", "k", ["timestamp"], inputs=(raw,))
    assert spark.read.parquet(raw).count() == 1


def test_null_key_rows_with_map_payload_merge(spark):
    schema = "k bigint, attrs map<string,string>, timestamp bigint"
    target = spark.createDataFrame([(None, {"a": "1"}, 1), (1, {"b": "2"}, 1)], schema)
    source = spark.createDataFrame([(None, {"c": "3"}, 2), (1, {"d": "4"}, 2)], schema)
    out = sorted((r.k is None, sorted(r.attrs)) for r in upsert(target, source, ["k"]).collect())
    assert out == [(False, ["d"]), (True, ["a"]), (True, ["c"])]


def test_dedup_carries_nested_payloads(spark):
    schema = "k bigint, t bigint, tags array<string>, attrs map<string,string>, info struct<a:int>"
    data = [(1, 1, ["x"], {"m": "1"}, (1,)), (1, 2, ["y"], {"m": "2"}, (2,)), (None, 5, None, None, None)]
    out = {r.k: r for r in latest_per_key(spark.createDataFrame(data, schema), ["k"], ["t"]).collect()}
    assert out[1].tags == ["y"] and out[1].attrs == {"m": "2"} and out[1].info.a == 2
    assert out[None].t == 5


@pytest.mark.parametrize("null_safe", [False, True])
def test_broadcast_plan_equals_shuffled_plan(spark, null_safe):
    target = frame(spark, [(1, "a", 1), (1, "b", 2), (2, "b", 1), (None, "n", 1), (None, "m", 2)])
    source = latest_per_key(frame(spark, [(1, "c", 3), (3, "d", 2), (None, "z", 5)]), ["k"], ["timestamp"])
    shuffled = rows(upsert(target, source, ["k"], null_safe=null_safe))
    assert rows(upsert_small_source(target, source, ["k"], null_safe=null_safe)) == shuffled
    assert rows(upsert_checked(target, source, ["k"], null_safe=null_safe)) == shuffled
    assert rows(upsert_checked(target, source, ["k"], null_safe=null_safe, broadcast_rows=0)) == shuffled
    assert rows(upsert_checked(target, source, ["k"], null_safe=null_safe, broadcast_bytes=0)) == shuffled


def test_broadcast_plan_does_not_shuffle_the_target(spark):
    target = frame(spark, [(i, "a", 1) for i in range(50)])
    source = frame(spark, [(3, "b", 2), (99, "c", 2)])
    merged = upsert_small_source(target, source, ["k"])
    merged.collect()
    final = merged._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "LeftOuter, BuildRight" in final and "LeftSemi, BuildRight" in final
    assert "SortMergeJoin" not in final
