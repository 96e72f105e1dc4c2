"""Plan shape: pruned scans, aggregation before joins, bounded top-k, no
Python or Cartesian products in the hot path."""

from __future__ import annotations

import re

from strata.operators.changes import compare_stored
from strata.operators.dedup import latest_per_key
from strata.operators.merge import upsert
from strata.operators.profile import column_profile
from strata.plans import jobs
from tests.conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_movies_prunes_columns_and_takes_top_k(spark):
    text = plan_of(jobs.top_movies(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "EvalPython" not in text
    assert "ReadSchema: struct<userid:bigint,movieid:bigint,rating:double,timestamp:bigint>" in text  # no load time


def test_popular_tags_reads_only_needed_columns(spark):
    # Distinct users per tag do not depend on movieid or the survivor order,
    # so the whole staging step reduces to hash aggregates over two columns.
    text = plan_of(jobs.popular_tags(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<userid:bigint,tag:string>" in text
    assert "TakeOrderedAndProject" in text
    assert "SortAggregate" not in text


def test_no_python_in_curated_and_checks(spark):
    for job in (jobs.movie_rating_stats, jobs.suite_movie_ratings, jobs.duplicate_report,
                jobs.raw_column_profile, jobs.merge_split_counts):
        text = plan_of(job(spark, data_dir("sf0.001")))
        assert "EvalPython" not in text and "CartesianProduct" not in text, job.__name__


def test_survivors_are_chosen_before_the_shuffle(spark):
    assert "partial_max" in plan_of(jobs.staged(spark, data_dir("sf0.001"), "ratings"))


def test_merge_shuffles_the_reduced_source_once(spark):
    columns = "userid bigint, movieid bigint, rating double, timestamp bigint"
    source, target = (spark.createDataFrame([(1, 1, 3.0, n)], columns) for n in (2, 1))
    merged = upsert(target, latest_per_key(source, ["userid", "movieid"], ["timestamp"]), ["userid", "movieid"])
    assert plan_of(merged).count("Exchange hashpartitioning") == 2


def test_an_audit_shuffles_each_table_once(spark):
    columns = "userid bigint, movieid bigint, rating double, timestamp bigint"
    raw, stored = (spark.createDataFrame([(1, 1, 3.0, n)], columns) for n in (2, 1))
    found = compare_stored(stored, latest_per_key(raw, ["userid", "movieid"], ["timestamp"]), ["userid", "movieid"])
    # on the plain keys: each table once for the rows without a NULL key part, two aggregates for the others
    dealt = re.findall(r"Exchange hashpartitioning\(userid#\d+L, movieid#\d+L, \d+\)", plan_of(found))
    assert len(dealt) == 4 and "hashpartitioning(__defined" not in plan_of(found)


def test_exact_profile_never_multiplies_rows(spark):
    assert "Expand" not in plan_of(column_profile(spark.createDataFrame([(1, "a")], "id bigint, name string"), "t"))
