"""Sketch-based jobs against exact answers, within their stated error bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from strata.plans import jobs
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.01")


def within(estimate: float, exact: float, tolerance: float) -> bool:
    return abs(estimate - exact) <= tolerance * exact


def test_distinct_raters_within_error(spark, tables):
    raw = spark.read.parquet(f"{tables}/raw_ratings.parquet").where(
        F.col("movieid").isNotNull() & F.col("userid").isNotNull())
    exact = {r.movieid: r.n for r in raw.groupBy("movieid").agg(F.count_distinct("userid").alias("n")).collect()}
    estimates = {r.movieid: r.raters_estimate for r in jobs.approx_distinct_raters(spark, tables).collect()}
    assert set(estimates) == set(exact)
    close = sum(within(estimates[m], exact[m], 0.05) for m in exact)
    assert close >= 0.95 * len(exact)
    assert all(within(estimates[m], exact[m], 0.10) for m in exact)


def test_rating_quantiles_within_rank_error(spark, tables):
    staged = jobs.staged(spark, tables, "ratings").where(
        F.col("movieid").isNotNull() & F.col("rating").isNotNull() & ~F.isnan("rating"))
    values: dict[int, list[float]] = {}
    for r in staged.select("movieid", "rating").collect():
        values.setdefault(r.movieid, []).append(r.rating)
    out = {r.movieid: (r.median_rating, r.p90_rating) for r in jobs.approx_rating_quantiles(spark, tables).collect()}
    assert set(out) == set(values)
    for movie, ratings in values.items():
        ratings.sort()
        n = len(ratings)
        slack = max(0.01 * n, 1.0)
        for q, estimate in zip((0.5, 0.9), out[movie]):
            assert estimate in ratings
            lo = ratings.index(estimate) + 1
            hi = n - ratings[::-1].index(estimate)
            assert lo - slack <= q * n <= hi + slack, (movie, q, estimate, lo, hi, n)


def test_popular_tags_estimate_the_top_twenty(spark, tables):
    tags = spark.read.parquet(f"{tables}/raw_tags.parquet").where(
        F.col("tag").isNotNull() & F.col("userid").isNotNull())
    exact = {r.tag: r.n for r in tags.groupBy("tag").agg(F.count_distinct("userid").alias("n")).collect()}
    listed = {r.tag: r.total_estimate for r in jobs.approx_popular_tags(spark, tables).collect()}
    assert len(listed) == min(20, len(exact))
    twentieth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    for tag, estimate in listed.items():
        assert within(estimate, exact[tag], 0.05)
        assert exact[tag] >= 0.9 * twentieth
    for tag, n in exact.items():
        if n > 1.1 * twentieth:
            assert tag in listed


def test_column_profile_estimates(spark, tables):
    exact = {(r.table_name, r.column_name): r for r in jobs.raw_column_profile(spark, tables).collect()}
    approx = {(r.table_name, r.column_name): r for r in jobs.approx_column_profile(spark, tables).collect()}
    assert set(exact) == set(approx)
    close = 0
    for key, e in exact.items():
        a = approx[key]
        assert (a.row_count, a.null_count) == (e.row_count, e.null_count)
        assert within(a.distinct_estimate, e.distinct_count, 0.10) or (e.distinct_count == 0 and a.distinct_estimate == 0)
        close += within(a.distinct_estimate, e.distinct_count, 0.05) or e.distinct_count == 0
    assert close >= math.ceil(0.95 * len(exact))


def test_preview_rows_are_actual_rows(spark, tables):
    preview = [tuple(r) for r in jobs.preview_rows(spark, tables).collect()]
    table = [tuple(r) for r in spark.read.parquet(f"{tables}/raw_movies.parquet").collect()]
    assert len(preview) == 10
    remaining = list(table)
    for row in preview:
        assert row in remaining
        remaining.remove(row)
