"""Rankings and lookups served from the staged and curated tables.

Top-k reports keep ``orderBy`` right next to ``limit`` so Spark plans them as
``TakeOrderedAndProject``: each task keeps its own k best rows and only those
meet on one task, never a full sort of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import round_half_up_2
from strata.operators.relational import labelled_count, top_k, union_all
from strata.plans.curated import LAYERS_SQL


def top_movies(movie_ratings: DataFrame, k: int = 10) -> DataFrame:
    """The k best means with no minimum vote count: NaN first, NULL last,
    ties by movieid.  Columns title, avg_rating, genres."""
    ranked = top_k(movie_ratings, [F.desc_nulls_last("avg_rating"), F.asc_nulls_last("movieid")], k)
    return ranked.select("title", "avg_rating", "genres")


def tag_user_totals(user_tags: DataFrame) -> DataFrame:
    """tag, total: how many users applied the tag (rows of user_tags, not the
    sum of tag_count); exact text, NULL one group."""
    return user_tags.groupBy("tag").agg(F.count(F.lit(1)).alias("total"))


def popular_tags(user_tags: DataFrame, k: int = 20) -> DataFrame:
    """The k tags applied by the most users; ties by tag, NULL last."""
    return top_k(tag_user_totals(user_tags), [F.desc("total"), F.asc_nulls_last("tag")], k)


def rating_stats(staged_ratings: DataFrame) -> DataFrame:
    """movieid, num_ratings (non-null, NaN included), avg_rating, per movie with
    at least one rating row; NULL movieids are left out."""
    return (
        staged_ratings.where(F.col("movieid").isNotNull())
        .groupBy("movieid")
        .agg(F.count("rating").alias("num_ratings"), F.avg("rating").alias("avg_rating"))
    )


def movie_rating_stats(staged_movies: DataFrame, staged_ratings: DataFrame) -> DataFrame:
    """Every movie that has ratings: title, number of ratings, unrounded mean."""
    stats = rating_stats(staged_ratings)
    movies = staged_movies.select("movieid", "title")
    return movies.join(stats, "movieid", "inner").select("movieid", "title", "num_ratings", "avg_rating")


def top_rated_min_votes(staged_movies: DataFrame, staged_ratings: DataFrame,
                        min_votes: int = 50, k: int = 10) -> DataFrame:
    """The k best movies with at least ``min_votes`` ratings, ranked on the mean
    rounded half away from zero to two places; NaN first, ties by movieid.
    Movies sharing a title stay separate rows."""
    stats = rating_stats(staged_ratings).where(F.col("num_ratings") >= min_votes)
    joined = staged_movies.select("movieid", "title").join(stats, "movieid", "inner")
    rounded = joined.select("movieid", "title", "num_ratings", round_half_up_2(F.col("avg_rating")).alias("avg_rating"))
    ranked = top_k(rounded, [F.desc_nulls_last("avg_rating"), F.asc("movieid")], k)
    return ranked.select("title", "num_ratings", "avg_rating")


def unrated_movies(staged_movies: DataFrame, staged_ratings: DataFrame) -> DataFrame:
    """Staged movies no non-null rating refers to; a NULL movieid is always listed.

    Rated movies are reduced to distinct ids (combined map-side) before the
    anti join, so the join sees one row per movie, not one per rating.
    """
    rated = (staged_ratings.where(F.col("rating").isNotNull() & F.col("movieid").isNotNull())
             .select("movieid").distinct())
    return staged_movies.join(rated, "movieid", "left_anti").select("movieid", "title")


def orphan_ratings(staged_movies: DataFrame, staged_ratings: DataFrame) -> DataFrame:
    """Per movieid rated but absent from the movies: rating rows and distinct users.

    Ratings are aggregated per movie first; only the per-movie rows meet the
    movie table, so a movie holding a large share of all ratings adds no skew
    to the join.
    """
    known = staged_movies.where(F.col("movieid").isNotNull()).select("movieid")
    per_movie = staged_ratings.where(F.col("movieid").isNotNull()).groupBy("movieid").agg(
        F.count(F.lit(1)).alias("rating_rows"), F.count_distinct("userid").alias("users")
    )
    return per_movie.join(known, "movieid", "left_anti")


def movies_without_links(staged_movies: DataFrame, staged_links: DataFrame) -> DataFrame:
    """Staged movies with a movieid that no links row carries."""
    linked = staged_links.where(F.col("movieid").isNotNull()).select("movieid")
    movies = staged_movies.where(F.col("movieid").isNotNull())
    return movies.join(linked, "movieid", "left_anti").select("movieid", "title")


def rating_distribution(staged_ratings: DataFrame) -> DataFrame:
    """rating, ratings, share: how many staged ratings carry each value (NULL
    and NaN each one value) and their share of all staged ratings."""
    counts = staged_ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("ratings"))
    total = F.sum("ratings").over(Window.partitionBy())  # of one row per rating value
    return counts.select("rating", "ratings", (F.col("ratings") / total).alias("share"))


def user_activity(staged_ratings: DataFrame) -> DataFrame:
    """Per user: rating rows, non-null ratings, their mean (NaN if any is
    NaN), and the first and last event time."""
    return (
        staged_ratings.where(F.col("userid").isNotNull())
        .groupBy("userid")
        .agg(
            F.count(F.lit(1)).alias("rating_rows"),
            F.count("rating").alias("num_ratings"),
            F.avg("rating").alias("avg_rating"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
    )


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, row_count for each labelled table, ordered by name."""
    parts = [labelled_count(df, label) for label, df in tables.items()]
    return union_all(parts).orderBy("table_name")


def preview(df: DataFrame, n: int = 10, order: list[str] | None = None) -> DataFrame:
    """Up to n actual rows of a table; the first n in ``order`` when one is given."""
    if order:
        return top_k(df, [F.col(c) for c in order], n)
    return df.limit(n)


# Expected results as SQL (DuckDB dialect) for the reports, over the layers' WITH clause.
TOP_MOVIES_SQL = LAYERS_SQL + """
SELECT title, avg_rating, genres FROM movie_ratings
ORDER BY avg_rating DESC NULLS LAST, movieid ASC NULLS LAST
LIMIT 10
"""

POPULAR_TAGS_SQL = LAYERS_SQL + """
SELECT tag, count(*) AS total FROM user_tags
GROUP BY tag
ORDER BY total DESC, tag ASC NULLS LAST
LIMIT 20
"""

TOP_RATED_MIN_VOTES_SQL = LAYERS_SQL + """
SELECT title, num_ratings, avg_rating FROM (
    SELECT m.movieid, m.title, s.num_ratings,
           CASE WHEN isnan(s.mean) THEN 'NaN'::DOUBLE
                ELSE round(CAST(s.mean AS DECIMAL(38, 14)), 2)::DOUBLE END AS avg_rating
    FROM staged_movies m
    JOIN (SELECT movieid, count(rating) AS num_ratings, avg(rating) AS mean
          FROM staged_ratings WHERE movieid IS NOT NULL
          GROUP BY movieid HAVING count(rating) >= 50) s
      ON m.movieid = s.movieid)
ORDER BY avg_rating DESC NULLS LAST, movieid
LIMIT 10
"""

MOVIE_RATING_STATS_SQL = LAYERS_SQL + """
SELECT m.movieid, m.title, s.num_ratings, s.avg_rating
FROM staged_movies m
JOIN (SELECT movieid, count(rating) AS num_ratings, avg(rating) AS avg_rating
      FROM staged_ratings WHERE movieid IS NOT NULL GROUP BY movieid) s
  ON m.movieid = s.movieid
"""

UNRATED_MOVIES_SQL = LAYERS_SQL + """
SELECT movieid, title FROM staged_movies m
WHERE NOT EXISTS (SELECT 1 FROM staged_ratings r WHERE r.rating IS NOT NULL AND r.movieid = m.movieid)
"""

ORPHAN_RATINGS_SQL = LAYERS_SQL + """
SELECT movieid, count(*) AS rating_rows, count(DISTINCT userid) AS users
FROM staged_ratings r
WHERE movieid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM staged_movies m WHERE m.movieid = r.movieid)
GROUP BY movieid
"""

MOVIES_WITHOUT_LINKS_SQL = LAYERS_SQL + """
SELECT movieid, title FROM staged_movies m
WHERE movieid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM staged_links l WHERE l.movieid = m.movieid)
"""

TABLE_ROW_COUNTS_SQL = """
SELECT table_name, row_count FROM (
    SELECT 'links' AS table_name, count(*) AS row_count FROM raw_links
    UNION ALL SELECT 'movies', count(*) FROM raw_movies
    UNION ALL SELECT 'ratings', count(*) FROM raw_ratings
    UNION ALL SELECT 'tags', count(*) FROM raw_tags)
ORDER BY table_name
"""

RATING_DISTRIBUTION_SQL = LAYERS_SQL + """
SELECT rating, count(*) AS ratings, count(*) / (SELECT count(*) FROM staged_ratings) AS share
FROM staged_ratings GROUP BY rating
"""

USER_ACTIVITY_SQL = LAYERS_SQL + """
SELECT userid, count(*) AS rating_rows, count(rating) AS num_ratings, avg(rating) AS avg_rating,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM staged_ratings WHERE userid IS NOT NULL GROUP BY userid
"""
