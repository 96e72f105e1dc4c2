"""Curated tables and rankings on small hand-built tables."""

from __future__ import annotations

from strata.plans import curated, reports

MOVIES = "movieid bigint, title string, genres string, loaded_at timestamp"
RATINGS = "userid bigint, movieid bigint, rating double, timestamp bigint, loaded_at timestamp"
TAGS = "userid bigint, movieid bigint, tag string, timestamp bigint, loaded_at timestamp"


def test_movie_ratings_means_nulls_and_unknown_movies(spark):
    movies = spark.createDataFrame([(1, "A", "x", None), (2, "B", "y", None), (3, "C", "z", None),
                                    (None, "N", "w", None)], MOVIES)
    ratings = spark.createDataFrame([(1, 1, 4.0, 1, None), (2, 1, 5.0, 1, None), (3, 1, None, 1, None),
                                     (1, 2, 0.5, 1, None), (1, 99, 3.0, 1, None), (1, None, 3.0, 1, None)],
                                    RATINGS)
    out = curated.movie_ratings(movies, ratings)
    assert out.columns == ["movieid", "title", "genres", "avg_rating"]
    means = {r.movieid: r.avg_rating for r in out.collect()}
    assert means == {1: 4.5, 2: 0.5, 3: None, None: None}


def test_nan_rating_makes_mean_nan(spark):
    movies = spark.createDataFrame([(1, "A", "x", None)], MOVIES)
    ratings = spark.createDataFrame([(1, 1, 4.0, 1, None), (2, 1, float("nan"), 1, None)], RATINGS)
    value = curated.movie_ratings(movies, ratings).collect()[0].avg_rating
    assert value != value


def test_user_tags_and_popular_tags(spark):
    tags = spark.createDataFrame([
        (1, 10, "slow", 1, None), (1, 11, "slow", 1, None), (1, 12, "slow", 1, None),
        (1, 10, "funny", 1, None), (2, 10, "funny", 1, None), (2, 11, "Funny", 1, None),
        (None, 10, "odd", 1, None), (3, 10, None, 1, None),
    ], TAGS)
    user_tags = curated.user_tags(tags)
    counts = {(r.userid, r.tag): r.tag_count for r in user_tags.collect()}
    assert counts[(1, "slow")] == 3
    assert sum(counts.values()) == tags.count()
    top = [(r.tag, r.total) for r in reports.popular_tags(user_tags).collect()]
    assert top == [("funny", 2), ("Funny", 1), ("odd", 1), ("slow", 1), (None, 1)]


def test_top_movies_order_nan_first_null_last(spark):
    table = spark.createDataFrame(
        [(1, "A", "g", 3.0), (2, "B", "g", float("nan")), (3, "C", "g", None), (4, "D", "g", 3.0),
         (None, "E", "g", 5.0)],
        "movieid bigint, title string, genres string, avg_rating double")
    out = reports.top_movies(table, k=4).collect()
    assert [r.title for r in out] == ["B", "E", "A", "D"]
    assert reports.top_movies(table, k=10).count() == 5


def test_top_rated_min_votes_rounding_and_threshold(spark):
    movies = spark.createDataFrame([(1, "Same", "g", None), (2, "Same", "g", None), (3, "Few", "g", None)],
                                   MOVIES)
    rows = [(u, 1, 4.0, 1, None) for u in range(42)] + [(100 + u, 1, 4.5, 1, None) for u in range(14)]
    rows += [(u, 2, 3.0, 1, None) for u in range(50)]
    rows += [(u, 3, 5.0, 1, None) for u in range(49)]
    ratings = spark.createDataFrame(rows, RATINGS)
    out = reports.top_rated_min_votes(movies, ratings).collect()
    assert [(r.title, r.num_ratings, r.avg_rating) for r in out] == [("Same", 56, 4.13), ("Same", 50, 3.0)]


def test_unrated_orphans_and_missing_links(spark):
    movies = spark.createDataFrame([(1, "A", "x", None), (2, "B", "y", None), (None, "N", "z", None)], MOVIES)
    ratings = spark.createDataFrame([(1, 1, 4.0, 1, None), (1, 2, None, 1, None), (1, 7, 1.0, 1, None),
                                     (2, 7, None, 1, None), (None, 7, 2.0, 1, None)], RATINGS)
    unrated = sorted((r.movieid or 0, r.title) for r in reports.unrated_movies(movies, ratings).collect())
    assert unrated == [(0, "N"), (2, "B")]
    orphans = [tuple(r) for r in reports.orphan_ratings(movies, ratings).collect()]
    assert orphans == [(7, 3, 2)]
    links = spark.createDataFrame([(1, None, None, None)], "movieid bigint, imdbid string, tmdbid bigint, "
                                                           "loaded_at timestamp")
    assert [r.movieid for r in reports.movies_without_links(movies, links).collect()] == [2]


def test_row_counts_sorted_and_zero_for_empty(spark):
    empty = spark.createDataFrame([], "a int")
    full = spark.createDataFrame([(1,), (1,)], "a int")
    out = [tuple(r) for r in reports.row_counts({"zeta": full, "alpha": empty}).collect()]
    assert out == [("alpha", 0), ("zeta", 2)]
