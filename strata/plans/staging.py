"""Raw to staged: deduplicate by key, then create or merge the staged table.

A staged table lives in its own root folder as whole versions (see
:mod:`strata.sources.versioned`).  On a first run the reduced source becomes
the first version; on later runs it is upserted into the current version and
the result is written as a new one, so a stopped run leaves the previous
table intact and the input folder is never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import utc_date
from strata.operators.changes import keep_present
from strata.operators.dedup import latest_per_key
from strata.operators.merge import require_same_columns, upsert_checked
from strata.operators.relational import parse_keys
from strata.plans.tables import KEYS, SURVIVOR_ORDER
from strata.sources import fs, versioned


def reduce_source(source: DataFrame, table: str) -> DataFrame:
    """One row per key of a raw table: the survivor of its staging order.

    This is also the first-run staged table, which the curated tables and
    reports build on.
    """
    return latest_per_key(source, KEYS[table], SURVIVOR_ORDER[table])


def stage_table(spark: SparkSession, source: DataFrame, root: str, keys: str | list[str], order: list[str],
                inputs: tuple[str, ...] = (), dedup_initial: bool = True,
                null_safe: bool = False, fmt: str = "parquet") -> str:
    """Create or merge the staged table at ``root`` from ``source``.

    ``keys`` may be composite, as a list or a comma-separated string.  The source is reduced to the greatest row per
    key by ``order``; with ``dedup_initial=False`` a first load keeps every
    source row as given.  Column names must match the existing table (order
    may differ), checked before anything is written.  Returns the path of the
    version written.
    """
    keys = parse_keys(keys)
    versioned.ensure_distinct_paths(fs.qualified(spark, root), [fs.qualified(spark, p) for p in inputs])
    reduced = latest_per_key(source, keys, order)
    current = versioned.current_version(spark, root)
    if current is None:
        versioned.ensure_unused_root(spark, root)
        result = reduced if dedup_initial else source
    else:
        target = spark.read.format(fmt).load(current)
        require_same_columns(target.columns, source.columns)
        result = upsert_checked(target, reduced, keys, null_safe=null_safe, unreduced=source)
    return versioned.write_version(result, root, inputs=inputs, fmt=fmt)


def stage_raw_table(spark: SparkSession, table: str, raw_location: str, staged_root: str, fmt: str = "parquet") -> str:
    """Stage one of the four rating tables from its whole raw folder, stored as ``fmt``."""
    source = spark.read.parquet(raw_location)
    return stage_table(spark, source, f"{staged_root.rstrip('/')}/{table}", KEYS[table],
                       SURVIVOR_ORDER[table], inputs=(raw_location,), fmt=fmt)


def stage_by_date(spark: SparkSession, table: str, raw_location: str, root: str) -> int:
    """Build a staged table up in one run per load date, as daily runs would have.

    Each run takes every row loaded up to the end of its UTC date and stores a new
    version.  Returns the number of runs.  Serves to set a table up from a raw folder
    with all its states.
    """
    raw = spark.read.parquet(raw_location)
    loaded_on = utc_date(F.col("loaded_at"))
    dates = sorted(r.day for r in raw.select(loaded_on.alias("day")).distinct().collect())  # one row per day
    for day in dates:
        stage_table(spark, raw.where(loaded_on <= F.lit(day)), root, KEYS[table], SURVIVOR_ORDER[table],
                    inputs=(raw_location,))
    return len(dates)


def remove_deleted(spark: SparkSession, snapshot: DataFrame, root: str, keys: str | list[str],
                   inputs: tuple[str, ...] = (), fmt: str = "parquet") -> str:
    """Remove staged rows whose key a full snapshot of the source no longer holds.

    Merging only adds and updates, so rows deleted at the source stay until this job
    has run.  Keys compare with NULL equal to NULL; the rows that stay are unchanged.
    An empty snapshot empties the table.  The state before stays readable as the
    previous version.  Returns the path of the version written.
    """
    keys = parse_keys(keys)
    current = versioned.current_version(spark, root)
    if current is None:
        raise FileNotFoundError(f"no staged table at {root}")
    kept = keep_present(spark.read.format(fmt).load(current), snapshot, keys)
    return versioned.write_version(kept, root, inputs=inputs, fmt=fmt)


# Expected results as SQL (DuckDB dialect, raw tables registered as views under their
# names) for the first-run staged tables: the greatest row per key.
STAGED_MOVIES_SQL = """
SELECT movieid, title, genres, loaded_at
FROM (SELECT *, row_number() OVER (
          PARTITION BY movieid
          ORDER BY loaded_at DESC NULLS LAST, title DESC NULLS LAST, genres DESC NULLS LAST) AS rn
      FROM raw_movies)
WHERE rn = 1
"""

STAGED_RATINGS_SQL = """
SELECT userid, movieid, rating, timestamp, loaded_at
FROM (SELECT *, row_number() OVER (
          PARTITION BY userid, movieid
          ORDER BY timestamp DESC NULLS LAST, rating DESC NULLS LAST, loaded_at DESC NULLS LAST) AS rn
      FROM raw_ratings)
WHERE rn = 1
"""

STAGED_TAGS_SQL = """
SELECT userid, movieid, tag, timestamp, loaded_at
FROM (SELECT *, row_number() OVER (
          PARTITION BY userid, movieid, tag
          ORDER BY timestamp DESC NULLS LAST, loaded_at DESC NULLS LAST) AS rn
      FROM raw_tags)
WHERE rn = 1
"""

STAGED_LINKS_SQL = """
SELECT movieid, imdbid, tmdbid, loaded_at
FROM (SELECT *, row_number() OVER (
          PARTITION BY movieid
          ORDER BY loaded_at DESC NULLS LAST, imdbid DESC NULLS LAST, tmdbid DESC NULLS LAST) AS rn
      FROM raw_links)
WHERE rn = 1
"""

# Ratings kept per key by the latest extraction run first.
LATEST_LOAD_RATINGS_SQL = """
SELECT userid, movieid, rating, timestamp, loaded_at
FROM (SELECT *, row_number() OVER (
          PARTITION BY userid, movieid
          ORDER BY loaded_at DESC NULLS LAST, timestamp DESC NULLS LAST, rating DESC NULLS LAST) AS rn
      FROM raw_ratings)
WHERE rn = 1
"""

# The two newest versions of staged ratings built up day by day (version n after the n-th
# load date).  A run adds its reduced rows with a NULL key part again, whatever the table
# holds; a row with a full key is that of the latest run.
KEPT_VERSIONS_SQL = """
WITH days AS (SELECT day, row_number() OVER (ORDER BY day) AS version, count(*) OVER () AS runs
              FROM (SELECT DISTINCT epoch_us(loaded_at) // 86400000000 AS day FROM raw_ratings)),
reduced AS (
    SELECT version, userid, movieid, loaded_at
    FROM (SELECT d.version, r.*, row_number() OVER (
              PARTITION BY d.version, userid, movieid
              ORDER BY timestamp DESC NULLS LAST, rating DESC NULLS LAST, r.loaded_at DESC NULLS LAST) AS rn
          FROM days d JOIN raw_ratings r ON epoch_us(r.loaded_at) // 86400000000 <= d.day)
    WHERE rn = 1)
SELECT d.version, count(r.version) AS row_count, max(r.loaded_at) AS newest_loaded_at, d.version = d.runs AS is_current
FROM days d
LEFT JOIN reduced r ON r.version = d.version OR (r.version < d.version AND (r.userid IS NULL OR r.movieid IS NULL))
WHERE d.version > d.runs - 2
GROUP BY d.version, d.runs
"""
