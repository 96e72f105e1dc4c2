"""The refresh as separate jobs, for schedulers that start each step by itself.

The jobs share nothing but stored tables.  Each registers what it wrote in a
catalog database, and the next one finds its inputs there (or at a location).  A
job that failed can simply be started again: it reads the current tables and
writes a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import catalog as cat
from strata.plans import curated, suites
from strata.plans.staging import stage_table
from strata.plans.tables import KEYS, SURVIVOR_ORDER
from strata.sources import fs, versioned


def _publish(spark: SparkSession, database: str | None, table: str, location: str, fmt: str) -> None:
    if database is not None:
        cat.move_names(spark, {f"{database}.{table}": location}, fmt)


def stage(spark: SparkSession, table: str, source: str, root: str, keys: str | None = None, fmt: str = "parquet",
          source_fmt: str = "parquet", database: str | None = None) -> str:
    """Stage one table from its raw folder and register it; return the version's location.

    ``keys`` are column names separated by commas, the table's own keys if not given.
    """
    path = stage_table(spark, spark.read.format(source_fmt).load(source), root, keys or KEYS[table],
                       SURVIVOR_ORDER[table], inputs=(source,), fmt=fmt)
    _publish(spark, database, table, path, fmt)
    return path


def build_movie_ratings(spark: SparkSession, movies: str, ratings: str, root: str, fmt: str = "parquet",
                        database: str | None = None) -> str:
    """Rebuild movie_ratings from two staged tables, given by name or location."""
    read = [versioned.read_table(spark, t, fmt) for t in (movies, ratings)]
    path = versioned.write_version(curated.movie_ratings(*read), root, inputs=_locations(movies, ratings), fmt=fmt)
    _publish(spark, database, "movie_ratings", path, fmt)
    return path


def build_user_tags(spark: SparkSession, tags: str, root: str, fmt: str = "parquet", database: str | None = None) -> str:
    """Rebuild user_tags from the staged tags, given by name or location."""
    table = curated.user_tags(versioned.read_table(spark, tags, fmt))
    path = versioned.write_version(table, root, inputs=_locations(tags), fmt=fmt)
    _publish(spark, database, "user_tags", path, fmt)
    return path


def validate_curated(spark: SparkSession, movie_ratings: str, user_tags: str, report: str, run_id: str,
                     label: str = "ingestion", fmt: str = "parquet", database: str | None = None,
                     strict: bool = False) -> DataFrame:
    """Run both suites on the curated tables, append the report, and return this attempt's rows.

    The report is registered as ``quality_report`` also when a strict run fails.
    """
    results = suites.validate_curated(*[versioned.read_table(spark, t, fmt) for t in (movie_ratings, user_tags)])
    try:
        return suites.store_and_verify(results, report, label, run_id, raise_on_failure=strict)
    finally:
        if database is not None and fs.exists(spark, report):
            cat.register_table(spark, f"{database}.quality_report", report)


def _locations(*tables: str) -> tuple[str, ...]:
    return tuple(t for t in tables if "/" in t)
