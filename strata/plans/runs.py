"""Extraction runs of a raw table: splitting off the latest run for a merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_latest_load(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows loaded before the latest load time L, rows loaded at L).

    L is the greatest ``loaded_at`` in the table, evaluated inside the plan as
    a scalar subquery, so nothing is collected to the driver.
    """
    latest = raw.select(F.max("loaded_at")).scalar()
    earlier = raw.where(F.col("loaded_at") < latest)
    newest = raw.where(F.col("loaded_at") == latest)
    return earlier, newest


# Expected results as SQL (DuckDB dialect): the staged table over runs before the latest
# load time (target) and the latest run reduced per key (source).
RUN_INPUTS_SQL = """
WITH latest AS (SELECT max(loaded_at) AS l FROM raw_ratings),
target AS (
    SELECT userid, movieid, rating, timestamp, loaded_at
    FROM (SELECT r.*, row_number() OVER (
              PARTITION BY userid, movieid
              ORDER BY timestamp DESC NULLS LAST, rating DESC NULLS LAST, loaded_at DESC NULLS LAST) AS rn
          FROM raw_ratings r, latest WHERE r.loaded_at < latest.l)
    WHERE rn = 1),
source AS (
    SELECT userid, movieid, rating, timestamp, loaded_at
    FROM (SELECT r.*, row_number() OVER (
              PARTITION BY userid, movieid
              ORDER BY timestamp DESC NULLS LAST, rating DESC NULLS LAST, loaded_at DESC NULLS LAST) AS rn
          FROM raw_ratings r, latest WHERE r.loaded_at = latest.l)
    WHERE rn = 1)
"""

UPSERT_RATINGS_RUN_SQL = RUN_INPUTS_SQL + """
SELECT t.* FROM target t
WHERE NOT EXISTS (SELECT 1 FROM source s WHERE s.userid = t.userid AND s.movieid = t.movieid)
UNION ALL
SELECT s.* FROM source s JOIN target t ON s.userid = t.userid AND s.movieid = t.movieid
UNION ALL
SELECT s.* FROM source s
WHERE NOT EXISTS (SELECT 1 FROM target t WHERE s.userid = t.userid AND s.movieid = t.movieid)
"""

UPSERT_NULL_SAFE_SQL = RUN_INPUTS_SQL + """
SELECT t.* FROM target t
WHERE NOT EXISTS (SELECT 1 FROM source s
                  WHERE s.userid IS NOT DISTINCT FROM t.userid AND s.movieid IS NOT DISTINCT FROM t.movieid)
UNION ALL
SELECT s.* FROM source s
JOIN target t ON s.userid IS NOT DISTINCT FROM t.userid AND s.movieid IS NOT DISTINCT FROM t.movieid
UNION ALL
SELECT s.* FROM source s
WHERE NOT EXISTS (SELECT 1 FROM target t
                  WHERE s.userid IS NOT DISTINCT FROM t.userid AND s.movieid IS NOT DISTINCT FROM t.movieid)
"""

MERGE_MATCH_SQL = RUN_INPUTS_SQL + """
SELECT s.*, EXISTS (SELECT 1 FROM target t WHERE t.userid = s.userid AND t.movieid = s.movieid) AS matched
FROM source s
"""

MERGE_SPLIT_COUNTS_SQL = RUN_INPUTS_SQL + """
SELECT
  (SELECT count(*) FROM target t WHERE NOT EXISTS
      (SELECT 1 FROM source s WHERE s.userid = t.userid AND s.movieid = t.movieid)) AS kept,
  (SELECT count(*) FROM target t WHERE EXISTS
      (SELECT 1 FROM source s WHERE s.userid = t.userid AND s.movieid = t.movieid)) AS updated,
  (SELECT count(*) FROM source s WHERE NOT EXISTS
      (SELECT 1 FROM target t WHERE s.userid = t.userid AND s.movieid = t.movieid)) AS inserted
"""
