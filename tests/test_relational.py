"""Small relational helpers and readers."""

from __future__ import annotations

import os

import pytest

from strata.operators.relational import labelled_count, parse_keys, top_k, union_all
from strata.sources import versioned
from pyspark.sql import functions as F


def test_parse_keys_trims_comma_lists():
    assert parse_keys("userid, movieid ") == ["userid", "movieid"]
    assert parse_keys(["movieid"]) == ["movieid"]
    with pytest.raises(ValueError):
        parse_keys(" , ")


def test_union_all_is_positional_and_keeps_duplicates(spark):
    a = spark.createDataFrame([("x", 1)], "table_name string, n bigint")
    b = spark.createDataFrame([("y", 2), ("y", 2)], "label string, count bigint")
    out = union_all([a, b])
    assert out.columns == ["table_name", "n"]
    assert sorted(tuple(r) for r in out.collect()) == [("x", 1), ("y", 2), ("y", 2)]


def test_top_k_and_labelled_count(spark):
    df = spark.createDataFrame([(3,), (1,), (None,), (2,)], "v int")
    assert [r.v for r in top_k(df, [F.desc_nulls_last("v")], 2).collect()] == [3, 2]
    assert [tuple(r) for r in labelled_count(df.limit(0), "empty").collect()] == [("empty", 0)]


def test_read_table_prefers_current_version(spark, scratch_dir):
    root = os.path.join(scratch_dir, "t")
    versioned.write_version(spark.range(2), root)
    newest = versioned.write_version(spark.range(5), root)
    assert versioned.read_table(spark, root).count() == 5
    assert versioned.read_table(spark, newest).count() == 5
