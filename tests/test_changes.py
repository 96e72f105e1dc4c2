"""States of a keyed table: changes, source deletes, histories and audits."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators.changes import changed_rows, compare_stored, extend_periods, keep_present, periods
from strata.plans.staging import remove_deleted, stage_table
from strata.sources import versioned

RATINGS = "userid bigint, movieid bigint, rating double, timestamp bigint"
KEYS, NAN = ["userid", "movieid"], float("nan")
BEFORE = [(1, 1, 3.0, 10), (1, 2, NAN, 10), (None, 2, None, 5), (3, None, 1.0, 1), (4, 4, 2.0, None)]
AFTER = [(1, 1, 4.0, 10), (1, 2, NAN, 10), (None, 2, None, 6), (5, 5, None, None), (4, 4, 2.0, None)]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_changes_and_their_reverse(spark):
    before, after = spark.createDataFrame(BEFORE, RATINGS), spark.createDataFrame(AFTER, RATINGS)
    found = changed_rows(before, after, KEYS, ["rating", "timestamp"])
    assert found.columns == ["userid", "movieid", "change", "old_rating", "new_rating", "old_timestamp", "new_timestamp"]
    assert rows(found) == sorted([
        (1, 1, "updated", 3.0, 4.0, 10, 10), (None, 2, "updated", None, None, 5, 6),
        (3, None, "removed", 1.0, None, 1, None), (5, 5, "inserted", None, None, None, None)], key=repr)
    swap = {"inserted": "removed", "removed": "inserted", "updated": "updated"}
    back = changed_rows(after, before, KEYS, ["rating", "timestamp"])
    assert rows(back) == sorted([(u, m, swap[c], nr, o, nt, ot) for u, m, c, o, nr, ot, nt in rows(found)], key=repr)
    assert changed_rows(before, before.union(before), KEYS, ["rating", "timestamp"]).isEmpty()


def test_keys_gone_from_a_snapshot(spark):
    snapshot = spark.createDataFrame([(1, 2, 0.0, 0), (1, 2, 5.0, 0), (None, 2, 1.0, 1), (9, 9, 1.0, 1)], RATINGS)
    assert [r[:2] for r in rows(keep_present(spark.createDataFrame(BEFORE, RATINGS), snapshot, KEYS))] == [(1, 2), (None, 2)]


def test_source_deletes_are_removed_once(spark, scratch_dir):
    root = f"{scratch_dir}/ratings"
    with pytest.raises(FileNotFoundError):
        remove_deleted(spark, spark.createDataFrame(AFTER, RATINGS), root, "userid, movieid")
    stage_table(spark, spark.createDataFrame(BEFORE, RATINGS), root, KEYS, ["timestamp"])
    snapshot = spark.createDataFrame(AFTER, RATINGS)
    first = spark.read.parquet(remove_deleted(spark, snapshot, root, "userid, movieid"))
    assert {r[:2] for r in rows(first)} == {(1, 1), (1, 2), (None, 2), (4, 4)}
    assert first.where("userid = 1 AND movieid = 1").first().rating == 3.0  # the staged value, not the snapshot's
    assert repr(rows(spark.read.parquet(remove_deleted(spark, snapshot, root, KEYS)))) == repr(rows(first))
    assert versioned.read_version(spark, root, 1).count() == 5


def test_history_run_by_run_equals_history_at_once(spark):
    day = lambda n: dt.date(2025, 1, n)
    states = spark.createDataFrame([
        (1, day(1), "a", None), (1, day(2), "a", None), (1, day(3), "b", None), (1, day(4), "a", None),
        (2, day(2), None, "x"), (2, day(4), None, "y"), (3, day(4), "c", "z")], "movieid bigint, run_date date, title string, genres string")
    what = (["movieid"], ["title", "genres"])
    whole = periods(states, *what, "run_date")
    assert (1, "a", None, day(1), day(3), False) in rows(whole) and (1, "a", None, day(4), None, True) in rows(whole)
    history = periods(states.where(F.col("run_date") == day(1)), *what, "run_date")
    for n in (2, 3, 4, 4):  # a repeated run changes nothing
        history = extend_periods(history, states.where(F.col("run_date") == day(n)), *what, F.lit(day(n)))
    assert rows(history) == rows(whole)


def test_audit_counts_each_kind_of_damage(spark):
    defined = spark.createDataFrame([(1, "a", 0.3), (2, "b", None), (None, "c", NAN), (4, "d", 1.0)], "id bigint, title string, mean double")
    stored = spark.createDataFrame([(1, "a", 0.1 + 0.2), (2, "X", None), (2, "b", None), (None, "c", NAN), (7, "new", 1.0)], defined.schema)
    compare = lambda s, d=defined: tuple(compare_stored(s, d, ["id"], close=("mean",)).first())
    assert compare(stored) == (5, 1, 2, 1, True)
    assert compare(defined) == (4, 0, 0, 0, False)
    assert compare(defined.limit(0)) == (0, 4, 0, 0, True)
    assert compare(defined.limit(0), defined.limit(0)) == (0, 0, 0, 0, False)


def test_audit_compares_keys_with_null_parts(spark):
    defined = spark.createDataFrame(BEFORE, RATINGS)
    stored = spark.createDataFrame([(1, 1, 3.0, 10), (1, 2, NAN, 10), (None, 2, None, 6), (None, 2, None, 5), (None, 4, 2.0, None), (3, None, 1.0, 1)], RATINGS)
    assert tuple(compare_stored(stored, defined, KEYS).first()) == (6, 1, 2, 1, True)
