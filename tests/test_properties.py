"""Properties of the keyed operators over generated tables."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.operators.dedup import latest_per_key
from strata.operators.merge import upsert, upsert_small_source
from strata.plans import curated

SCHEMA = "k bigint, v bigint, t bigint"
keys = st.integers(min_value=0, max_value=6)
vals = st.one_of(st.none(), st.integers(min_value=-3, max_value=3))
table = st.lists(st.tuples(keys, vals, vals), max_size=25)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@SETTINGS
@given(target=table, source=table)
def test_upsert_is_idempotent_and_keys_are_the_union(spark, target, source):
    t = latest_per_key(spark.createDataFrame(target, SCHEMA), ["k"], ["t"])
    s = latest_per_key(spark.createDataFrame(source, SCHEMA), ["k"], ["t"])
    once = upsert(t, s, ["k"])
    twice = upsert(once, s, ["k"])
    assert rows(once) == rows(twice)
    assert sorted(r.k for r in once.collect()) == sorted({k for k, _, _ in target} | {k for k, _, _ in source})


@SETTINGS
@given(data=table, parts=st.integers(min_value=1, max_value=9))
def test_dedup_independent_of_partitioning(spark, data, parts):
    df = spark.createDataFrame(data, SCHEMA)
    assert rows(latest_per_key(df, ["k"], ["t"])) == rows(latest_per_key(df.repartition(parts), ["k"], ["t"]))


@SETTINGS
@given(data=table)
def test_dedup_matches_brute_force(spark, data):
    def key(row):
        return tuple((x is not None, x if x is not None else 0) for x in (row[2], row[1]))

    expected = {}
    for row in data:
        if row[0] not in expected or key(row) > key(expected[row[0]]):
            expected[row[0]] = row
    assert rows(latest_per_key(spark.createDataFrame(data, SCHEMA), ["k"], ["t"])) == sorted(
        expected.values(), key=repr)


tags = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 4),
                          st.sampled_from(["a", "A", " a", "b", None])), max_size=30)


@SETTINGS
@given(data=tags)
def test_tag_counts_sum_to_staged_rows(spark, data):
    df = spark.createDataFrame([(u, m, t, 1, None) for u, m, t in data],
                               "userid bigint, movieid bigint, tag string, timestamp bigint, loaded_at timestamp")
    staged = latest_per_key(df, ["userid", "movieid", "tag"], ["timestamp", "loaded_at"])
    total = curated.user_tags(staged).agg({"tag_count": "sum"}).collect()[0][0] or 0
    assert total == staged.count()


@SETTINGS
@given(movies=st.lists(st.one_of(st.none(), st.integers(0, 5)), max_size=8, unique=True),
       ratings=st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(0, 7)),
                                  st.one_of(st.none(), st.sampled_from([0.5, 3.0, 5.0]))), max_size=20))
def test_movie_ratings_has_one_row_per_movie(spark, movies, ratings):
    m = spark.createDataFrame([(i, "t", "g", None) for i in movies],
                              "movieid bigint, title string, genres string, loaded_at timestamp")
    r = spark.createDataFrame([(u, i, v, 1, None) for u, i, v in ratings],
                              "userid bigint, movieid bigint, rating double, timestamp bigint, loaded_at timestamp")
    assert curated.movie_ratings(m, r).count() == len(movies)


@SETTINGS
@given(target=table, source=table)
def test_broadcast_merge_equals_shuffled_merge(spark, target, source):
    t = spark.createDataFrame(target, SCHEMA)
    s = latest_per_key(spark.createDataFrame(source, SCHEMA), ["k"], ["t"])
    assert rows(upsert_small_source(t, s, ["k"])) == rows(upsert(t, s, ["k"]))
