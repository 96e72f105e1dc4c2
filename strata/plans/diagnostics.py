"""Diagnostics of the raw extraction runs and of the layers built from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import HALF_STARS, epoch_seconds_after, epoch_seconds_before, fold_text, utc_date
from strata.operators.profile import repetition
from strata.plans.curated import LAYERS_SQL


def duplicate_report(raw: dict[str, DataFrame], keys: dict[str, list[str]]) -> DataFrame:
    """Per raw table: rows, whole repeated rows, copies from later runs, and
    keys with conflicting versions."""
    parts = [repetition(df, table, keys[table]) for table, df in raw.items()]
    return reduce(DataFrame.unionByName, parts)


def _with_run_date(raw: DataFrame) -> DataFrame:
    return raw.withColumn("run_date", utc_date(F.col("loaded_at")))


def late_arrivals(raw_ratings: DataFrame) -> DataFrame:
    """Per extraction run (UTC date of loaded_at): rows, rows whose event time
    lies before the previous run began, and rows timed after their own load.

    The per-run table has one row per run date; it is ordered by a window
    over that small table and broadcast, since calendar dates bound its size, so
    the ratings themselves are never shuffled.
    """
    rows = _with_run_date(raw_ratings).select("run_date", "timestamp", "loaded_at")
    runs = rows.groupBy("run_date").agg(F.min("loaded_at").alias("run_start"))
    previous = runs.select(
        "run_date", F.lag("run_start").over(Window.orderBy("run_date")).alias("previous_start")
    )
    flagged = rows.join(F.broadcast(previous), "run_date")
    late = F.col("timestamp").isNotNull() & epoch_seconds_before(F.col("timestamp"), F.col("previous_start"))
    future = epoch_seconds_after(F.col("timestamp"), F.col("loaded_at"))
    return flagged.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
        F.count_if(F.coalesce(future, F.lit(False))).alias("future_rows"),
    )


def load_run_summary(raw_ratings: DataFrame, keys: list[str]) -> DataFrame:
    """Per run: rows, distinct keys, keys new in this run and keys seen before.

    Rows are counted per key and run first, so a frequent key is one row per run when
    its first run is looked for; NULL key parts count as values.
    """
    key_runs = _with_run_date(raw_ratings).groupBy(*keys, "run_date").agg(F.count(F.lit(1)).alias("n"))
    first = F.min("run_date").over(Window.partitionBy(*keys))
    runs = key_runs.withColumn("is_new", F.col("run_date") == first).groupBy("run_date").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("keys"), F.count_if("is_new").alias("new_keys"))
    return runs.select("run_date", "rows", "keys", "new_keys", (F.col("keys") - F.col("new_keys")).alias("seen_keys"))


def rating_revisions(raw_ratings: DataFrame) -> DataFrame:
    """Keys with two or more distinct (rating, timestamp) versions: their
    count and the first and last version by timestamp, then rating."""
    keyed = raw_ratings.where(F.col("userid").isNotNull() & F.col("movieid").isNotNull())
    versions = keyed.select("userid", "movieid", "rating", "timestamp").distinct()
    version = F.struct("timestamp", "rating")
    per_key = versions.groupBy("userid", "movieid").agg(
        F.count(F.lit(1)).alias("versions"), F.min(version).alias("first"), F.max(version).alias("last")
    )
    return per_key.where(F.col("versions") >= 2).select(
        "userid", "movieid", "versions",
        F.col("first.rating").alias("first_rating"),
        F.col("last.rating").alias("last_rating"),
        F.col("last.timestamp").alias("last_timestamp"),
    )


def title_conflicts(raw_movies: DataFrame) -> DataFrame:
    """Movies whose raw rows carry two or more distinct titles (NULL is one),
    with the count and the title of the latest row."""
    titles = (
        raw_movies.where(F.col("movieid").isNotNull())
        .groupBy("movieid", "title")
        .agg(F.max("loaded_at").alias("last_load"))
    )
    per_movie = titles.groupBy("movieid").agg(
        F.count(F.lit(1)).alias("titles"), F.max(F.struct("last_load", "title")).alias("latest")
    )
    return per_movie.where(F.col("titles") >= 2).select(
        "movieid", "titles", F.col("latest.title").alias("latest_title")
    )


def tag_variants(raw_tags: DataFrame) -> DataFrame:
    """Folded tag forms written in two or more exact ways.

    Tags are first reduced to their distinct exact texts with counts, so the
    Python folding step sees each text once, not once per application.
    """
    exact = raw_tags.where(F.col("tag").isNotNull()).groupBy("tag").agg(F.count(F.lit(1)).alias("applications"))
    folded = exact.select(fold_text(F.col("tag")).alias("folded_tag"), "applications")
    per_form = folded.groupBy("folded_tag").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("applications").alias("applications")
    )
    return per_form.where(F.col("variants") >= 2)


QUARANTINE_REASON = "reason"


def rating_problem() -> Column:
    """The first broken rule of a raw rating row, or NULL for a good row."""
    return (
        F.when(F.col("userid").isNull() | F.col("movieid").isNull(), "null_key")
        .when(F.col("rating").isNull(), "null_rating")
        .when(~F.col("rating").isin(HALF_STARS), "bad_rating")
        .when(F.col("timestamp").isNull(), "null_timestamp")
    )


def label_ratings(raw_ratings: DataFrame) -> DataFrame:
    """Every raw rating with its quarantine reason (NULL when good)."""
    return raw_ratings.withColumn(QUARANTINE_REASON, rating_problem())


def freshness(stored: dict[str, DataFrame], keys: dict[str, list[str]]) -> DataFrame:
    """Per stored table: all its rows, its distinct keys (NULL counting as a value) and
    its newest load time, all from one grouping."""
    parts = []
    for table, df in stored.items():
        per_key = df.groupBy(*keys[table]).agg(F.count(F.lit(1)).alias("n"), F.max("loaded_at").alias("newest"))
        parts.append(per_key.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("keys"),
                                 F.max("newest").alias("newest_loaded_at"))
                     .select(F.lit(table).alias("table_name"), "rows", "keys", "newest_loaded_at"))
    return reduce(DataFrame.unionByName, parts)


def reconcile_raw_staged(raw: dict[str, DataFrame], staged: dict[str, DataFrame],
                         keys: dict[str, list[str]]) -> DataFrame:
    """Per table: raw rows, distinct raw keys (NULL a value), staged rows, and
    whether staged rows equal raw keys."""
    parts = []
    for table, df in raw.items():
        per_key = df.groupBy(*keys[table]).agg(F.count(F.lit(1)).alias("n"))
        raw_counts = per_key.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("raw_rows"),
                                 F.count(F.lit(1)).alias("raw_keys"))
        staged_rows = staged[table].agg(F.count(F.lit(1)).alias("staged_rows"))
        counts = raw_counts.unionByName(staged_rows, allowMissingColumns=True)
        one = counts.agg(
            F.max("raw_rows").alias("raw_rows"), F.max("raw_keys").alias("raw_keys"),
            F.max("staged_rows").alias("staged_rows"),
        )
        parts.append(one.select(
            F.lit(table).alias("table_name"), "raw_rows", "raw_keys", "staged_rows",
            (F.col("staged_rows") == F.col("raw_keys")).alias("balanced"),
        ))
    return reduce(DataFrame.unionByName, parts)


def _check(name: str, expected: DataFrame, actual: DataFrame) -> DataFrame:
    both = expected.select(F.col("v").alias("expected")).unionByName(
        actual.select(F.col("v").alias("actual")), allowMissingColumns=True
    )
    one = both.agg(F.max("expected").cast("bigint").alias("expected"), F.max("actual").cast("bigint").alias("actual"))
    return one.select(F.lit(name).alias("check_name"), "expected", "actual",
                      (F.col("expected") == F.col("actual")).alias("ok"))


def reconcile_curated(staged_movies: DataFrame, staged_ratings: DataFrame, staged_tags: DataFrame,
                      movie_ratings: DataFrame, user_tags: DataFrame) -> DataFrame:
    """Curated tables against the staged tables they were built from."""
    count = F.count(F.lit(1)).alias("v")
    rated = (
        staged_ratings.where(F.col("movieid").isNotNull() & F.col("rating").isNotNull())
        .select("movieid")
        .distinct()
        .join(staged_movies.select("movieid"), "movieid", "left_semi")
    )
    return reduce(DataFrame.unionByName, [
        _check("movie_rows", staged_movies.agg(count), movie_ratings.agg(count)),
        _check("rated_movies", rated.agg(count), movie_ratings.where(F.col("avg_rating").isNotNull()).agg(count)),
        _check("tag_applications", staged_tags.agg(count),
               user_tags.agg(F.coalesce(F.sum("tag_count"), F.lit(0)).alias("v"))),
    ])


# Expected results as SQL (DuckDB dialect) for the diagnostics.
def _repetition_sql(label: str, table: str, keys: str, content: str) -> str:
    return f"""
SELECT '{label}' AS table_name,
       (SELECT count(*) FROM {table}) AS rows,
       (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
       (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT {content} FROM {table}))
           AS rerun_copies,
       (SELECT count(*) FROM (SELECT {keys} FROM (SELECT DISTINCT {content} FROM {table})
                              GROUP BY {keys} HAVING count(*) >= 2)) AS conflicting_keys
"""


DUPLICATE_REPORT_SQL = "\nUNION ALL\n".join([
    _repetition_sql("movies", "raw_movies", "movieid", "movieid, title, genres"),
    _repetition_sql("ratings", "raw_ratings", "userid, movieid", "userid, movieid, rating, timestamp"),
    _repetition_sql("tags", "raw_tags", "userid, movieid, tag", "userid, movieid, tag, timestamp"),
    _repetition_sql("links", "raw_links", "movieid", "movieid, imdbid, tmdbid"),
])

_RUN_DATE_SQL = "(DATE '1970-01-01' + CAST(epoch_us(loaded_at) // 86400000000 AS INTEGER))"

LATE_ARRIVALS_SQL = f"""
WITH r AS (SELECT *, {_RUN_DATE_SQL} AS run_date FROM raw_ratings),
runs AS (SELECT run_date, min(loaded_at) AS run_start FROM r GROUP BY run_date),
prev AS (SELECT run_date, lag(run_start) OVER (ORDER BY run_date) AS previous_start FROM runs)
SELECT r.run_date, count(*) AS rows,
       count(*) FILTER (WHERE r.timestamp IS NOT NULL AND p.previous_start IS NOT NULL
                        AND r.timestamp * 1000000 < epoch_us(p.previous_start)) AS late_rows,
       count(*) FILTER (WHERE r.timestamp * 1000000 > epoch_us(r.loaded_at)) AS future_rows
FROM r JOIN prev p ON r.run_date = p.run_date
GROUP BY r.run_date
"""

LOAD_RUN_SUMMARY_SQL = f"""
WITH kr AS (SELECT userid, movieid, {_RUN_DATE_SQL} AS run_date, count(*) AS n
            FROM raw_ratings GROUP BY ALL),
per_run AS (SELECT run_date, sum(n) AS rows, count(*) AS keys FROM kr GROUP BY run_date),
firsts AS (SELECT min(run_date) AS run_date FROM kr GROUP BY userid, movieid),
new AS (SELECT run_date, count(*) AS new_keys FROM firsts GROUP BY run_date)
SELECT p.run_date, CAST(p.rows AS BIGINT) AS rows, p.keys, coalesce(n.new_keys, 0) AS new_keys,
       p.keys - coalesce(n.new_keys, 0) AS seen_keys
FROM per_run p LEFT JOIN new n ON p.run_date = n.run_date
"""

RATING_REVISIONS_SQL = """
WITH v AS (SELECT DISTINCT userid, movieid, rating, timestamp FROM raw_ratings
           WHERE userid IS NOT NULL AND movieid IS NOT NULL),
ranked AS (SELECT *, count(*) OVER (PARTITION BY userid, movieid) AS versions,
                  row_number() OVER (PARTITION BY userid, movieid
                                     ORDER BY timestamp ASC NULLS FIRST, rating ASC NULLS FIRST) AS up,
                  row_number() OVER (PARTITION BY userid, movieid
                                     ORDER BY timestamp DESC NULLS LAST, rating DESC NULLS LAST) AS down
           FROM v)
SELECT userid, movieid, any_value(versions) AS versions,
       max(rating) FILTER (WHERE up = 1) AS first_rating,
       max(rating) FILTER (WHERE down = 1) AS last_rating,
       max(timestamp) FILTER (WHERE down = 1) AS last_timestamp
FROM ranked WHERE versions >= 2
GROUP BY userid, movieid
"""

TITLE_CONFLICTS_SQL = """
WITH m AS (SELECT * FROM raw_movies WHERE movieid IS NOT NULL),
counts AS (SELECT movieid, count(*) AS titles
           FROM (SELECT DISTINCT movieid, title FROM m) GROUP BY movieid HAVING count(*) >= 2),
latest AS (SELECT movieid, title FROM (
               SELECT movieid, title, row_number() OVER (
                   PARTITION BY movieid ORDER BY loaded_at DESC NULLS LAST, title DESC NULLS LAST) AS rn
               FROM m) WHERE rn = 1)
SELECT c.movieid, c.titles, l.title AS latest_title FROM counts c JOIN latest l ON c.movieid = l.movieid
"""

TAG_VARIANTS_SQL = """
WITH exact AS (SELECT tag, count(*) AS applications FROM raw_tags WHERE tag IS NOT NULL GROUP BY tag),
folded AS (SELECT lower(trim(nfc_normalize(tag))) AS folded_tag, applications FROM exact)
SELECT folded_tag, count(*) AS variants, sum(applications) AS applications
FROM folded GROUP BY folded_tag HAVING count(*) >= 2
"""

QUARANTINE_BAD_RATINGS_SQL = """
SELECT * FROM (
    SELECT *, CASE WHEN userid IS NULL OR movieid IS NULL THEN 'null_key'
                   WHEN rating IS NULL THEN 'null_rating'
                   WHEN isnan(rating) OR rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
                        THEN 'bad_rating'
                   WHEN timestamp IS NULL THEN 'null_timestamp' END AS reason
    FROM raw_ratings)
WHERE reason IS NOT NULL
"""


def _reconcile_sql(label: str, table: str, keys: str, staged: str) -> str:
    return f"""
SELECT '{label}' AS table_name, (SELECT count(*) FROM {table}) AS raw_rows,
       (SELECT count(*) FROM (SELECT DISTINCT {keys} FROM {table})) AS raw_keys,
       (SELECT count(*) FROM {staged}) AS staged_rows,
       (SELECT count(*) FROM {staged}) = (SELECT count(*) FROM (SELECT DISTINCT {keys} FROM {table})) AS balanced
"""


def _reconcile_raw_staged_sql() -> str:
    return LAYERS_SQL + "\nUNION ALL\n".join([
        _reconcile_sql("movies", "raw_movies", "movieid", "staged_movies"),
        _reconcile_sql("ratings", "raw_ratings", "userid, movieid", "staged_ratings"),
        _reconcile_sql("tags", "raw_tags", "userid, movieid, tag", "staged_tags"),
        _reconcile_sql("links", "raw_links", "movieid", "staged_links"),
    ])


def _reconcile_curated_sql() -> str:
    return LAYERS_SQL + """
SELECT 'movie_rows' AS check_name, (SELECT count(*) FROM staged_movies) AS expected,
       (SELECT count(*) FROM movie_ratings) AS actual,
       (SELECT count(*) FROM staged_movies) = (SELECT count(*) FROM movie_ratings) AS ok
UNION ALL
SELECT 'rated_movies',
       (SELECT count(DISTINCT movieid) FROM staged_ratings r WHERE rating IS NOT NULL AND movieid IS NOT NULL
        AND EXISTS (SELECT 1 FROM staged_movies m WHERE m.movieid = r.movieid)),
       (SELECT count(*) FROM movie_ratings WHERE avg_rating IS NOT NULL),
       (SELECT count(DISTINCT movieid) FROM staged_ratings r WHERE rating IS NOT NULL AND movieid IS NOT NULL
        AND EXISTS (SELECT 1 FROM staged_movies m WHERE m.movieid = r.movieid))
       = (SELECT count(*) FROM movie_ratings WHERE avg_rating IS NOT NULL)
UNION ALL
SELECT 'tag_applications', (SELECT count(*) FROM staged_tags),
       (SELECT CAST(coalesce(sum(tag_count), 0) AS BIGINT) FROM user_tags),
       (SELECT count(*) FROM staged_tags) = (SELECT coalesce(sum(tag_count), 0) FROM user_tags)
"""


STAGED_FRESHNESS_SQL = LAYERS_SQL + "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, count(*) AS rows, count(*) AS keys, max(loaded_at) AS newest_loaded_at FROM staged_{table}"
    for table in ("movies", "ratings", "tags", "links")
)

RECONCILE_RAW_STAGED_SQL = _reconcile_raw_staged_sql()
RECONCILE_CURATED_SQL = _reconcile_curated_sql()


def _profile_sql(table: str, columns: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
        f"count(*) - count({c}) AS null_count, count(DISTINCT {c}) AS distinct_count FROM {table}"
        for c in columns
    )


RAW_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join([
    _profile_sql("raw_movies", ["movieid", "title", "genres", "loaded_at"]),
    _profile_sql("raw_ratings", ["userid", "movieid", "rating", "timestamp", "loaded_at"]),
    _profile_sql("raw_tags", ["userid", "movieid", "tag", "timestamp", "loaded_at"]),
    _profile_sql("raw_links", ["movieid", "imdbid", "tmdbid", "loaded_at"]),
])
