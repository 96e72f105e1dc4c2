"""The whole layered refresh as one Spark application.

1. Stage the four raw tables.  They are independent, so their Spark jobs are
   submitted concurrently from a small thread pool and share the cluster.
2. Only when all four succeeded, rebuild both curated tables from the staged
   versions just written.
3. Only when both are written, validate them and append the report.
4. Last of all, the tables' names in the catalog move to the new versions, so SQL
   reads a refresh as a whole or, if it failed, still the one before.

Every table write is a new version committed by a ``_COMMITTED`` marker
(:mod:`strata.sources.versioned`), so a run stopped at any point leaves each
table at its previous complete version, and simply running again completes.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import catalog as cat
from strata.plans import curated, suites
from strata.plans.staging import (
    STAGED_LINKS_SQL, STAGED_MOVIES_SQL, STAGED_RATINGS_SQL, STAGED_TAGS_SQL, stage_raw_table,
)
from strata.plans.tables import CURATED_COLUMNS, TABLES
from strata.sources import versioned


def concurrently(steps: dict) -> dict:
    """Run independent steps (each submitting Spark jobs) from a thread pool;
    return their results by name, re-raising the first failure."""
    if len(steps) <= 1:
        return {name: step() for name, step in steps.items()}
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = {name: pool.submit(step) for name, step in steps.items()}
        return {name: f.result() for name, f in futures.items()}


def refresh(spark: SparkSession, raw_locations: dict[str, str], staged_root: str, curated_root: str,
            report_path: str, run_id: str, stage: str = "ingestion",
            raise_on_failure: bool = False, database: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Run the refresh; return the stored report rows of this run.

    ``raw_locations`` maps each of movies, ratings, tags and links to its raw
    folder.  The staged, curated and report locations are roots this job owns.
    With ``database``, SQL finds the curated tables there as ``movie_ratings`` and
    ``user_tags``.  ``fmt`` is the storage format of the staged and curated tables.
    """
    missing = [t for t in TABLES if t not in raw_locations]
    if missing:
        raise ValueError(f"raw locations missing for {missing}")
    staged = concurrently({
        t: (lambda t=t: stage_raw_table(spark, t, raw_locations[t], staged_root, fmt)) for t in TABLES
    })

    read = {t: spark.read.format(fmt).load(p) for t, p in staged.items()}
    written = concurrently({
        "movie_ratings": lambda: curated.write_curated(
            curated.movie_ratings(read["movies"], read["ratings"]), f"{curated_root}/movie_ratings",
            inputs=(staged["movies"], staged["ratings"]), fmt=fmt),
        "user_tags": lambda: curated.write_curated(
            curated.user_tags(read["tags"]), f"{curated_root}/user_tags", inputs=(staged["tags"],), fmt=fmt),
    })
    results = suites.validate_curated(*[spark.read.format(fmt).load(written[t]) for t in ("movie_ratings", "user_tags")])
    report = suites.store_and_verify(results, report_path, stage, run_id, raise_on_failure=raise_on_failure)
    if database is not None:
        cat.move_names(spark, {f"{database}.{name}": path for name, path in written.items()}, fmt)
    return report


def stored_tables(spark: SparkSession, staged_root: str, curated_root: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The four staged and both curated tables as they are stored now, by name."""
    roots = {t: f"{staged_root}/{t}" for t in TABLES} | {t: f"{curated_root}/{t}" for t in CURATED_COLUMNS}
    return {t: versioned.read_current(spark, root, fmt) for t, root in roots.items()}


ROW_COLUMNS = ["table_name", "userid", "movieid", "tag", "title", "genres", "rating", "timestamp", "imdbid", "tmdbid",
               "loaded_at", "avg_rating", "tag_count"]


def all_rows(tables: dict[str, DataFrame], columns: list[str] = ROW_COLUMNS) -> DataFrame:
    """The rows of several tables in one, each with its ``table_name``; columns that a
    table lacks are NULL."""
    named = [df.withColumn("table_name", F.lit(name)) for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named).select(*columns)


# Expected results as SQL (DuckDB dialect): what two refreshes of the same raw tables
# leave.  Rows with a NULL key part never match, so the second run adds them again.
SECOND_RUN_LAYERS_SQL = f"""
WITH once_movies AS ({STAGED_MOVIES_SQL}), once_ratings AS ({STAGED_RATINGS_SQL}),
once_tags AS ({STAGED_TAGS_SQL}), once_links AS ({STAGED_LINKS_SQL}),
movies AS (SELECT * FROM once_movies UNION ALL SELECT * FROM once_movies WHERE movieid IS NULL),
ratings AS (SELECT * FROM once_ratings UNION ALL SELECT * FROM once_ratings WHERE userid IS NULL OR movieid IS NULL),
tags AS (SELECT * FROM once_tags UNION ALL SELECT * FROM once_tags WHERE userid IS NULL OR movieid IS NULL OR tag IS NULL),
links AS (SELECT * FROM once_links UNION ALL SELECT * FROM once_links WHERE movieid IS NULL),
means AS (SELECT movieid, avg(rating) AS avg_rating FROM ratings WHERE movieid IS NOT NULL GROUP BY movieid),
movie_ratings AS (SELECT m.movieid, m.title, m.genres, r.avg_rating FROM movies m LEFT JOIN means r ON m.movieid = r.movieid),
user_tags AS (SELECT userid, tag, count(*) AS tag_count FROM tags GROUP BY userid, tag)
"""
REFRESH_SECOND_RUN_SQL = SECOND_RUN_LAYERS_SQL + f"""
SELECT {", ".join(ROW_COLUMNS)} FROM (
    SELECT 'movies' AS table_name, * FROM movies
    UNION ALL BY NAME SELECT 'ratings' AS table_name, * FROM ratings
    UNION ALL BY NAME SELECT 'tags' AS table_name, * FROM tags
    UNION ALL BY NAME SELECT 'links' AS table_name, * FROM links
    UNION ALL BY NAME SELECT 'movie_ratings' AS table_name, * FROM movie_ratings
    UNION ALL BY NAME SELECT 'user_tags' AS table_name, * FROM user_tags)
"""
