"""Catalog jobs over the rating tables: inventory, drift report, publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import catalog as cat
from strata.plans import jobs
from strata.plans.curated import LAYERS_SQL
from strata.plans.tables import TABLES, read_table

INVENTORY_TABLES = [
    "raw_movies", "raw_ratings", "raw_tags", "raw_links", "seed_movies", "seed_links", "registered_columns",
]


def table_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every table of the folder with its row count and column names in order."""
    return cat.inventory({name: read_table(spark, tables_dir, name) for name in INVENTORY_TABLES})


def present_schemas(spark: SparkSession, tables_dir: str) -> dict:
    """Schemas of the raw tables and of the curated tables built from them.

    Curated schemas come from the plans, so nothing is computed to get them.
    """
    schemas = {f"raw_{t}": read_table(spark, tables_dir, f"raw_{t}").schema for t in TABLES}
    schemas["movie_ratings"] = jobs.movie_ratings_plan(spark, tables_dir).schema
    schemas["user_tags"] = jobs.user_tags_plan(spark, tables_dir).schema
    return schemas


def schema_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered catalog columns against the columns actually present."""
    registered = read_table(spark, tables_dir, "registered_columns")
    present = cat.schema_rows(spark, present_schemas(spark, tables_dir))
    return cat.schema_drift(registered, present)


def publish_curated(spark: SparkSession, locations: dict[str, str], prefix: str = "") -> DataFrame:
    """Register each curated table under ``prefix + name`` at its location and
    describe the registered entries through SQL."""
    names = []
    for name, location in locations.items():
        cat.register_table(spark, f"{prefix}{name}", location)
        names.append(f"{prefix}{name}")
    return cat.described(spark, names)


def publish_curated_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build both curated tables, then register (or update) them by name."""
    return publish_curated(spark, jobs.build_curated_tables(spark, tables_dir))


# Expected results as SQL (DuckDB dialect).
TABLE_INVENTORY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, "
    f"(SELECT string_agg(column_name, ',' ORDER BY ordinal_position) FROM information_schema.columns "
    f"WHERE table_name = '{name}') AS column_names FROM {name}"
    for name in INVENTORY_TABLES
)

_PRESENT_COLUMNS = [
    ("raw_movies", "movieid", "bigint"), ("raw_movies", "title", "string"), ("raw_movies", "genres", "string"),
    ("raw_movies", "loaded_at", "timestamp"),
    ("raw_ratings", "userid", "bigint"), ("raw_ratings", "movieid", "bigint"), ("raw_ratings", "rating", "double"),
    ("raw_ratings", "timestamp", "bigint"), ("raw_ratings", "loaded_at", "timestamp"),
    ("raw_tags", "userid", "bigint"), ("raw_tags", "movieid", "bigint"), ("raw_tags", "tag", "string"),
    ("raw_tags", "timestamp", "bigint"), ("raw_tags", "loaded_at", "timestamp"),
    ("raw_links", "movieid", "bigint"), ("raw_links", "imdbid", "string"), ("raw_links", "tmdbid", "bigint"),
    ("raw_links", "loaded_at", "timestamp"),
    ("movie_ratings", "movieid", "bigint"), ("movie_ratings", "title", "string"),
    ("movie_ratings", "genres", "string"), ("movie_ratings", "avg_rating", "double"),
    ("user_tags", "userid", "bigint"), ("user_tags", "tag", "string"), ("user_tags", "tag_count", "bigint"),
]

# The present side is the documented layout of the tables, as text.
SCHEMA_DRIFT_SQL = "WITH present AS (SELECT * FROM (VALUES " + ", ".join(
    f"('{t}', '{c}', '{d}')" for t, c, d in _PRESENT_COLUMNS
) + """) AS p(table_name, column_name, present_type)),
reg AS (SELECT DISTINCT table_name, lower(column_name) AS column_name, data_type AS registered_type
        FROM registered_columns),
both_sides AS (SELECT coalesce(r.table_name, p.table_name) AS table_name,
                      coalesce(r.column_name, p.column_name) AS column_name,
                      r.registered_type, p.present_type
               FROM reg r FULL OUTER JOIN present p
                 ON r.table_name = p.table_name AND r.column_name = lower(p.column_name))
SELECT table_name, column_name, registered_type, present_type,
       CASE WHEN registered_type IS NULL THEN 'added'
            WHEN present_type IS NOT NULL AND registered_type <> present_type THEN 'retyped'
            WHEN present_type IS NULL AND table_name IN (SELECT table_name FROM present) THEN 'removed'
            WHEN present_type IS NULL THEN 'table_missing' END AS change
FROM both_sides
WHERE registered_type IS NULL OR present_type IS NULL OR registered_type <> present_type
"""

PUBLISH_CURATED_SQL = LAYERS_SQL + """
SELECT 'movie_ratings' AS table_name, (SELECT count(*) FROM movie_ratings) AS row_count,
       'movieid,title,genres,avg_rating' AS column_names
UNION ALL
SELECT 'user_tags', (SELECT count(*) FROM user_tags), 'userid,tag,tag_count'
"""
