"""Staged to curated: the two aggregate tables.

``movie_ratings`` aggregates before it joins: the ratings collapse to one
row per movie (combined map-side, so a movie holding a tenth of all ratings
costs one partial row per task) and only then meet the movie dimension,
whose join reuses the aggregate's partitioning on ``movieid``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import utc_date
from strata.operators.dedup import latest_per_key
from strata.plans.staging import STAGED_LINKS_SQL, STAGED_MOVIES_SQL, STAGED_RATINGS_SQL, STAGED_TAGS_SQL
from strata.sources import versioned


def mean_rating_per_movie(staged_ratings: DataFrame) -> DataFrame:
    """movieid, avg_rating over non-null ratings; NaN if any rating is NaN."""
    return (
        staged_ratings.where(F.col("movieid").isNotNull())
        .groupBy("movieid")
        .agg(F.avg("rating").alias("avg_rating"))
    )


def movie_ratings(staged_movies: DataFrame, staged_ratings: DataFrame) -> DataFrame:
    """Every staged movie with the mean of its staged ratings.

    Unrated movies (and a movie row with NULL movieid) get NULL; ratings of
    unknown movies drop out.  Columns are exactly movieid, title, genres,
    avg_rating: the load time does not reach the curated table.
    """
    means = mean_rating_per_movie(staged_ratings)
    joined = staged_movies.alias("m").join(means.alias("r"), F.col("m.movieid") == F.col("r.movieid"), "left")
    return joined.select(
        F.col("m.movieid").alias("movieid"),
        F.col("m.title").alias("title"),
        F.col("m.genres").alias("genres"),
        F.col("r.avg_rating").alias("avg_rating"),
    )


def user_tags(staged_tags: DataFrame) -> DataFrame:
    """How often each user applied each exact tag text (NULLs form groups)."""
    return staged_tags.groupBy("userid", "tag").agg(F.count(F.lit(1)).alias("tag_count"))


def movie_states(raw_movies: DataFrame) -> DataFrame:
    """Each movie's title and genres in every run (UTC load date) that brought it: those
    of its newest row there."""
    dated = raw_movies.where("movieid IS NOT NULL").withColumn("run_date", utc_date(F.col("loaded_at")))
    return latest_per_key(dated, ["movieid", "run_date"], ["loaded_at", "title", "genres"]).select(
        "movieid", "run_date", "title", "genres")


def write_curated(df: DataFrame, root: str, inputs: tuple[str, ...], fmt: str = "parquet") -> str:
    """Replace the curated table at ``root`` wholesale with a new version.

    Refuses a root that overlaps any input location.
    """
    return versioned.write_version(df, root, inputs=inputs, fmt=fmt)


# Expected results as SQL (DuckDB dialect) for both curated tables, as a WITH clause
# that queries over the layers start from; the staged tables come first.
LAYERS_SQL = f"""
WITH staged_movies AS ({STAGED_MOVIES_SQL}),
staged_ratings AS ({STAGED_RATINGS_SQL}),
staged_tags AS ({STAGED_TAGS_SQL}),
staged_links AS ({STAGED_LINKS_SQL}),
movie_ratings AS (
    SELECT m.movieid, m.title, m.genres, r.avg_rating
    FROM staged_movies m
    LEFT JOIN (SELECT movieid, avg(rating) AS avg_rating
               FROM staged_ratings WHERE movieid IS NOT NULL GROUP BY movieid) r
      ON m.movieid = r.movieid),
user_tags AS (
    SELECT userid, tag, count(*) AS tag_count FROM staged_tags GROUP BY userid, tag)
"""
MOVIE_RATINGS_SQL = LAYERS_SQL + "SELECT movieid, title, genres, avg_rating FROM movie_ratings"
USER_TAGS_SQL = LAYERS_SQL + "SELECT userid, tag, tag_count FROM user_tags"

MOVIE_HISTORY_SQL = """
WITH dated AS (SELECT *, DATE '1970-01-01' + CAST(epoch_us(loaded_at) // 86400000000 AS INTEGER) AS run_date
               FROM raw_movies WHERE movieid IS NOT NULL),
states AS (SELECT movieid, run_date, title, genres FROM (SELECT *, row_number() OVER (
               PARTITION BY movieid, run_date
               ORDER BY loaded_at DESC, title DESC NULLS LAST, genres DESC NULLS LAST) AS rn FROM dated) WHERE rn = 1),
begun AS (SELECT * FROM (SELECT *, lag(run_date) OVER w AS before, lag(title) OVER w AS old_title, lag(genres) OVER w AS old_genres
                         FROM states WINDOW w AS (PARTITION BY movieid ORDER BY run_date))
          WHERE before IS NULL OR title IS DISTINCT FROM old_title OR genres IS DISTINCT FROM old_genres)
SELECT movieid, title, genres, run_date AS valid_from, lead(run_date) OVER w AS valid_to, lead(run_date) OVER w IS NULL AS is_current
FROM begun WINDOW w AS (PARTITION BY movieid ORDER BY run_date)
"""
