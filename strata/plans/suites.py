"""Quality suites of the curated tables and checks of the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators import quality as q
from strata.plans.curated import LAYERS_SQL
from strata.plans.tables import RAW_COLUMNS

MOVIE_RATINGS_SUITE = "suite_tests_movie_ratings"
USER_TAGS_SUITE = "suite_tests_user_tags"

MOVIE_RATINGS_CHECKS = [
    q.columns_match(["movieid", "title", "genres", "avg_rating"]),
    q.unique("movieid"),
    q.not_null("movieid"),
    q.between("avg_rating", 0, 5),
]

USER_TAGS_CHECKS = [
    q.columns_match(["userid", "tag", "tag_count"]),
    q.not_null("userid"),
    q.between("tag_count", 0, 1000),
]


def suite_movie_ratings(movie_ratings: DataFrame) -> DataFrame:
    return q.validate_all([(movie_ratings, MOVIE_RATINGS_SUITE, MOVIE_RATINGS_CHECKS)])


def suite_user_tags(user_tags: DataFrame) -> DataFrame:
    return q.validate_all([(user_tags, USER_TAGS_SUITE, USER_TAGS_CHECKS)])


def validate_curated(movie_ratings: DataFrame, user_tags: DataFrame) -> DataFrame:
    """The seven check rows of both suites; failures are reported, not raised."""
    return q.validate_all([
        (movie_ratings, MOVIE_RATINGS_SUITE, MOVIE_RATINGS_CHECKS),
        (user_tags, USER_TAGS_SUITE, USER_TAGS_CHECKS),
    ])


def store_and_verify(results: DataFrame, report_path: str, stage: str, run_id: str,
                     raise_on_failure: bool = False) -> DataFrame:
    """Append the labelled results to the report, then optionally fail.

    The rows, one per check, are computed once and written before any verdict,
    so a failing run still leaves its full report.  Returns and judges only the
    rows of this attempt; those of earlier attempts under the same run id stay
    in the report.
    """
    labelled = q.label_results(results, stage, run_id)
    rows = labelled.collect()
    stored = results.sparkSession.createDataFrame(rows, labelled.schema)
    q.append_report(stored, report_path)
    if raise_on_failure:
        failed = [r for r in rows if not r.success]
        if failed:
            names = ", ".join(f"{r.suite}.{r.check_type}({r.column_name or ''})" for r in failed)
            raise q.QualityError(f"{len(failed)} quality check(s) failed: {names}")
    return stored


# --- checks of the raw tables -------------------------------------------------

RAW_NAME = {t: f"raw_{t}" for t in RAW_COLUMNS}


def check_raw_columns(raw: dict[str, DataFrame]) -> DataFrame:
    """Per raw table: observed column names and whether they match the expected list."""
    spark = next(iter(raw.values())).sparkSession
    rows = []
    for table, df in raw.items():
        observed = ",".join(df.columns)
        rows.append((RAW_NAME[table], observed, list(df.columns) == RAW_COLUMNS[table]))
    return spark.createDataFrame(rows, "table_name string, observed string, success boolean")


def _per_column(results: DataFrame, table_name: str) -> DataFrame:
    return results.select(
        F.lit(table_name).alias("table_name"), "column_name", "element_count", "missing_count",
        "unexpected_count", "unexpected_percent", "success",
    )


def check_raw(targets: list[tuple[str, DataFrame, list[q.Check]]]) -> DataFrame:
    """Run checks on raw tables; one row per (table, column) target."""
    parts = [_per_column(q.validate(df, name, checks), name) for name, df, checks in targets]
    return reduce(DataFrame.unionByName, parts)


# Expected results as SQL (DuckDB dialect) for the checks.
def _check_sql(suite: str, check: str, column: str, table: str, unexpected: str, denominator: str) -> str:
    return f"""
SELECT '{suite}' AS suite, '{check}' AS check_type, '{column}' AS column_name,
       u = 0 AS success, e AS element_count, m AS missing_count, u AS unexpected_count,
       100.0 * u / nullif({denominator}, 0) AS unexpected_percent, CAST(NULL AS VARCHAR) AS observed
FROM (SELECT count(*) AS e, count(*) - count({column}) AS m, {unexpected} AS u FROM {table})
"""


def _unique_sql(suite: str, column: str, table: str) -> str:
    repeated = (f"(SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {table} "
                f"WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1))")
    return _check_sql(suite, q.UNIQUE, column, table, repeated, "e - m")


def _between_sql(suite: str, column: str, table: str, low: float, high: float) -> str:
    outside = (f"count(*) FILTER (WHERE {column} IS NOT NULL AND "
               f"(isnan({column}::DOUBLE) OR {column} < {low} OR {column} > {high}))")
    return _check_sql(suite, q.BETWEEN, column, table, outside, "e - m")


def _not_null_sql(suite: str, column: str, table: str) -> str:
    return _check_sql(suite, q.NOT_NULL, column, table, "count(*) - count(" + column + ")", "e")


def _columns_sql(suite: str, names: str) -> str:
    return (f"SELECT '{suite}' AS suite, '{q.COLUMNS_MATCH}' AS check_type, CAST(NULL AS VARCHAR) AS column_name, "
            f"true AS success, CAST(NULL AS BIGINT) AS element_count, CAST(NULL AS BIGINT) AS missing_count, "
            f"CAST(NULL AS BIGINT) AS unexpected_count, CAST(NULL AS DOUBLE) AS unexpected_percent, "
            f"'{names}' AS observed")


_MOVIE_SUITE_SELECTS = [
    _columns_sql(MOVIE_RATINGS_SUITE, "movieid,title,genres,avg_rating"),
    _unique_sql(MOVIE_RATINGS_SUITE, "movieid", "movie_ratings"),
    _not_null_sql(MOVIE_RATINGS_SUITE, "movieid", "movie_ratings"),
    _between_sql(MOVIE_RATINGS_SUITE, "avg_rating", "movie_ratings", 0, 5),
]
_USER_TAGS_SUITE_SELECTS = [
    _columns_sql(USER_TAGS_SUITE, "userid,tag,tag_count"),
    _not_null_sql(USER_TAGS_SUITE, "userid", "user_tags"),
    _between_sql(USER_TAGS_SUITE, "tag_count", "user_tags", 0, 1000),
]

SUITE_MOVIE_RATINGS_SQL = LAYERS_SQL + "\nUNION ALL\n".join(_MOVIE_SUITE_SELECTS)
SUITE_USER_TAGS_SQL = LAYERS_SQL + "\nUNION ALL\n".join(_USER_TAGS_SUITE_SELECTS)
VALIDATE_CURATED_SQL = LAYERS_SQL + "\nUNION ALL\n".join(_MOVIE_SUITE_SELECTS + _USER_TAGS_SUITE_SELECTS)

QUALITY_VERDICT_SQL = LAYERS_SQL + ", results AS (" + "\nUNION ALL\n".join(
    _MOVIE_SUITE_SELECTS + _USER_TAGS_SUITE_SELECTS) + """)
SELECT suite AS scope, bool_and(success) AS success, count(*) FILTER (WHERE NOT success) AS failed_checks
FROM results GROUP BY suite
UNION ALL
SELECT 'all', bool_and(success), count(*) FILTER (WHERE NOT success) FROM results
"""

_PER_COLUMN_SQL = ("SELECT suite AS table_name, column_name, element_count, missing_count, unexpected_count, "
                   "unexpected_percent, success ")

CHECK_UNIQUE_SQL = _PER_COLUMN_SQL + "FROM (" + (
    "\nUNION ALL\n".join([_unique_sql("raw_movies", "movieid", "raw_movies"),
                          _unique_sql("raw_links", "movieid", "raw_links")])) + ")"

CHECK_NOT_NULL_SQL = _PER_COLUMN_SQL + "FROM (" + (
    "\nUNION ALL\n".join([_not_null_sql("raw_ratings", "userid", "raw_ratings"),
                          _not_null_sql("raw_ratings", "movieid", "raw_ratings"),
                          _not_null_sql("raw_tags", "userid", "raw_tags"),
                          _not_null_sql("raw_tags", "movieid", "raw_tags")])) + ")"

CHECK_BETWEEN_SQL = ("SELECT element_count, missing_count, unexpected_count, unexpected_percent, success FROM ("
                     + _between_sql("raw_ratings", "rating", "raw_ratings", 0.5, 5.0) + ")")

REFRESH_LAYERS_SQL = (LAYERS_SQL + ", results AS (" + "\nUNION ALL\n".join(
    _MOVIE_SUITE_SELECTS + _USER_TAGS_SUITE_SELECTS) + ")\n"
    "SELECT 'ingestion' AS stage, 'run_001' AS run_id, * FROM results")

QUALITY_REPORT_SQL = (LAYERS_SQL + ", results AS (" + "\nUNION ALL\n".join(
    _MOVIE_SUITE_SELECTS + _USER_TAGS_SUITE_SELECTS) + ")\n"
    "SELECT 'ingestion' AS stage, r.run_id, results.* FROM results, "
    "(VALUES ('run_001'), ('run_002')) AS r(run_id)")

CHECK_RAW_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{RAW_NAME[t]}' AS table_name, observed, observed = '{','.join(cols)}' AS success "
    f"FROM (SELECT string_agg(column_name, ',' ORDER BY ordinal_position) AS observed "
    f"FROM information_schema.columns WHERE table_name = '{RAW_NAME[t]}')"
    for t, cols in RAW_COLUMNS.items()
)
