"""The rating tables: names, columns, keys and survivor orders.

Raw tables are extraction snapshots; every row carries ``loaded_at``, the
time its extraction run landed it.  A folder of raw tables holds one Parquet
dataset per table, named ``raw_<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ["movies", "ratings", "tags", "links"]

RAW_COLUMNS = {
    "movies": ["movieid", "title", "genres", "loaded_at"],
    "ratings": ["userid", "movieid", "rating", "timestamp", "loaded_at"],
    "tags": ["userid", "movieid", "tag", "timestamp", "loaded_at"],
    "links": ["movieid", "imdbid", "tmdbid", "loaded_at"],
}

# Merge keys of the staged tables.  Tags key on the tag text as well: a user
# applies several tags to one movie, and a coarser key would drop all but one.
KEYS = {
    "movies": ["movieid"],
    "ratings": ["userid", "movieid"],
    "tags": ["userid", "movieid", "tag"],
    "links": ["movieid"],
}

# Which raw row survives for a key: the greatest by these columns, descending.
SURVIVOR_ORDER = {
    "movies": ["loaded_at", "title", "genres"],
    "ratings": ["timestamp", "rating", "loaded_at"],
    "tags": ["timestamp", "loaded_at"],
    "links": ["loaded_at", "imdbid", "tmdbid"],
}

CURATED_COLUMNS = {
    "movie_ratings": ["movieid", "title", "genres", "avg_rating"],
    "user_tags": ["userid", "tag", "tag_count"],
}


def raw_path(tables_dir: str, table: str) -> str:
    return f"{tables_dir.rstrip('/')}/raw_{table}.parquet"


def read_raw(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(raw_path(tables_dir, table))


def source_path(tables_dir: str, name: str) -> str:
    """Path of any table in the folder by its full name (``seed_movies``...)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(source_path(tables_dir, name))
