"""Quality checks: counts, percentages and outcomes on hand-built tables."""

from __future__ import annotations

import pytest

from strata.operators import quality as q
from strata.plans import suites


def by_check(results):
    return {(r.check_type, r.column_name): r for r in results.collect()}


def test_counts_on_a_damaged_table(spark):
    df = spark.createDataFrame([(1, 0.0), (1, 5.0), (2, 5.5), (None, None), (None, -0.5)],
                               "movieid bigint, avg_rating double")
    out = by_check(q.validate(df, "s", [q.unique("movieid"), q.not_null("movieid"), q.between("avg_rating", 0, 5)]))
    u = out[(q.UNIQUE, "movieid")]
    assert (u.element_count, u.missing_count, u.unexpected_count, u.success) == (5, 2, 2, False)
    assert u.unexpected_percent == pytest.approx(66.6666667)
    n = out[(q.NOT_NULL, "movieid")]
    assert (n.element_count, n.missing_count, n.unexpected_count, n.unexpected_percent) == (5, 2, 2, 40.0)
    b = out[(q.BETWEEN, "avg_rating")]
    assert (b.element_count, b.missing_count, b.unexpected_count, b.unexpected_percent) == (5, 1, 2, 50.0)


def test_empty_table_passes_with_null_percent(spark):
    df = spark.createDataFrame([], "movieid bigint, avg_rating double")
    for r in q.validate(df, "s", [q.unique("movieid"), q.not_null("movieid"),
                                  q.between("avg_rating", 0, 5)]).collect():
        assert r.success and r.unexpected_percent is None and r.element_count == 0


def test_nan_is_outside_any_range(spark):
    df = spark.createDataFrame([(float("nan"),), (1.0,)], "x double")
    r = q.validate(df, "s", [q.between("x", 0, 5)]).collect()[0]
    assert (r.unexpected_count, r.success) == (1, False)


def test_tag_count_bounds_are_inclusive(spark):
    ok = spark.createDataFrame([(1, "t", 1000)], "userid bigint, tag string, tag_count bigint")
    bad = spark.createDataFrame([(1, "t", 1001)], "userid bigint, tag string, tag_count bigint")
    assert all(r.success for r in suites.suite_user_tags(ok).collect())
    assert not all(r.success for r in suites.suite_user_tags(bad).collect())


@pytest.mark.parametrize("columns,success", [
    (["movieid", "title", "genres", "avg_rating"], True),
    (["title", "movieid", "genres", "avg_rating"], False),
    (["movieid", "title", "genres", "avg_rating", "loaded_at"], False),
    (["movieid", "title", "genres"], False),
    (["movieId", "title", "genres", "avg_rating"], False),
])
def test_column_list_check(spark, columns, success):
    df = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in columns))
    r = by_check(q.validate(df, "s", [q.columns_match(["movieid", "title", "genres", "avg_rating"])]))
    row = r[(q.COLUMNS_MATCH, None)]
    assert row.success is success
    assert row.observed == ",".join(columns)
    assert row.element_count is None


def test_all_seven_checks_run_after_failures(spark):
    movies = spark.createDataFrame([(None, "t", "g", 9.0)],
                                   "movieid bigint, title string, genres string, avg_rating double")
    tags = spark.createDataFrame([(None, "t", 5000)], "userid bigint, tag string, tag_count bigint")
    results = suites.validate_curated(movies, tags)
    assert results.count() == 7
    verdict = {r.scope: (r.success, r.failed_checks) for r in q.verdict(results).collect()}
    assert verdict == {"suite_tests_movie_ratings": (False, 2), "suite_tests_user_tags": (False, 2),
                       "all": (False, 4)}


def test_strict_validation_stores_report_then_fails(spark, scratch_dir):
    movies = spark.createDataFrame([(None, "t", "g", 9.0)],
                                   "movieid bigint, title string, genres string, avg_rating double")
    tags = spark.createDataFrame([(1, "t", 5)], "userid bigint, tag string, tag_count bigint")
    report = f"{scratch_dir}/report"
    with pytest.raises(q.QualityError, match="expect_column_values_to_not_be_null"):
        suites.store_and_verify(suites.validate_curated(movies, tags), report, "ingestion", "r1",
                                raise_on_failure=True)
    assert spark.read.parquet(report).count() == 7


def test_report_appends_and_keeps_earlier_runs(spark, scratch_dir):
    movies = spark.createDataFrame([(1, "t", "g", 3.0)],
                                   "movieid bigint, title string, genres string, avg_rating double")
    tags = spark.createDataFrame([(1, "t", 5)], "userid bigint, tag string, tag_count bigint")
    report = f"{scratch_dir}/report"
    results = suites.validate_curated(movies, tags)
    suites.store_and_verify(results, report, "ingestion", "run_001")
    suites.store_and_verify(results, report, "ingestion", "run_002")
    stored = spark.read.parquet(report)
    assert stored.count() == 14
    assert {r.run_id for r in stored.select("run_id").distinct().collect()} == {"run_001", "run_002"}
