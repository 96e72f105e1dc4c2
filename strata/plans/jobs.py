"""Runnable jobs over a folder of raw rating tables.

Each function takes a SparkSession and the folder holding the raw tables
(``raw_movies.parquet``, ``raw_ratings.parquet``, ...), runs one job of the
layered refresh or one report over it, and returns the result as a
DataFrame.  Jobs that must store tables write them under a fresh folder of
the session's shared root (``spark.checkpoint.dir``) and return what they
wrote, read back.

Analytic reports compose the staging and curated steps lazily, so Catalyst
sees one plan from the raw scan to the answer: columns are pruned at the scan,
aggregates run before joins, and nothing is materialised that the answer
does not need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import merge as merge_ops
from strata.operators import profile, sketches
from strata.operators import quality as q
from strata.operators.changes import extend_periods, periods
from strata.operators.dedup import latest_per_key
from strata.plans import curated, diagnostics, insights, recommender, refresh, reports, suites
from strata.plans.refresh import concurrently
from strata.plans.runs import split_latest_load
from strata.plans.staging import reduce_source, stage_by_date, stage_raw_table, stage_table
from strata.plans.tables import KEYS, SURVIVOR_ORDER, TABLES, raw_path, read_raw
from strata.session import workspace
from strata.sources import versioned


# --- first-run staged and curated tables, as lazy plans ------------------------

def staged(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """The first-run staged table: the raw table reduced to one row per key."""
    return reduce_source(read_raw(spark, tables_dir, table), table)


def staged_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first-run staged ratings without their load time, which is then not read either:
    it only decides between rows of equal time and rating."""
    raw = read_raw(spark, tables_dir, "ratings").drop("loaded_at")
    return latest_per_key(raw, KEYS["ratings"], ["timestamp", "rating"])


def movie_ratings_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curated.movie_ratings(staged(spark, tables_dir, "movies"), staged_values(spark, tables_dir))


def user_tags_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curated.user_tags(staged(spark, tables_dir, "tags"))


# --- staging ------------------------------------------------------------------

def _stage(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    root = workspace(spark, "staged")
    path = stage_raw_table(spark, table, raw_path(tables_dir, table), root)
    return spark.read.parquet(path)


def stage_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create (first run) or merge the staged ratings table, key (userid, movieid)."""
    return _stage(spark, tables_dir, "ratings")


def stage_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create or merge the staged movies table, key movieid."""
    return _stage(spark, tables_dir, "movies")


def stage_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create or merge the staged tags table, key (userid, movieid, tag)."""
    return _stage(spark, tables_dir, "tags")


def stage_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create or merge the staged links table, key movieid."""
    return _stage(spark, tables_dir, "links")


def dedup_latest_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One rating per (userid, movieid), preferring the latest extraction run,
    then the latest event time, then the higher rating."""
    raw = read_raw(spark, tables_dir, "ratings")
    return latest_per_key(raw, KEYS["ratings"], ["loaded_at", "timestamp", "rating"])


# --- curated --------------------------------------------------------------------

def build_curated_tables(spark: SparkSession, tables_dir: str, tables=("movie_ratings", "user_tags"),
                         root: str | None = None) -> dict[str, str]:
    """Stage what the curated tables need, then write them; return their locations.

    The staging writes are independent Spark jobs and are submitted together,
    as are the two curated writes once staging is done.
    """
    root = root or workspace(spark, "refresh")
    needs = {"movie_ratings": ("movies", "ratings"), "user_tags": ("tags",)}
    sources = sorted({s for t in tables for s in needs[t]})
    staged_paths = concurrently({
        s: (lambda s=s: stage_raw_table(spark, s, raw_path(tables_dir, s), f"{root}/staged")) for s in sources
    })
    read = {t: spark.read.parquet(p) for t, p in staged_paths.items()}
    builders = {
        "movie_ratings": lambda: curated.write_curated(
            curated.movie_ratings(read["movies"], read["ratings"]), f"{root}/curated/movie_ratings",
            inputs=(staged_paths["movies"], staged_paths["ratings"])),
        "user_tags": lambda: curated.write_curated(
            curated.user_tags(read["tags"]), f"{root}/curated/user_tags", inputs=(staged_paths["tags"],)),
    }
    return concurrently({t: builders[t] for t in tables})


def build_movie_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage movies and ratings, then replace the curated movie_ratings table."""
    return spark.read.parquet(build_curated_tables(spark, tables_dir, ("movie_ratings",))["movie_ratings"])


def build_user_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage tags, then replace the curated user_tags table."""
    return spark.read.parquet(build_curated_tables(spark, tables_dir, ("user_tags",))["user_tags"])


# --- reports --------------------------------------------------------------------

def top_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten best mean ratings in movie_ratings, no minimum vote count."""
    return reports.top_movies(movie_ratings_plan(spark, tables_dir))


def popular_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty tags applied by the most users."""
    return reports.popular_tags(user_tags_plan(spark, tables_dir))


def top_rated_min_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten best movies with at least fifty ratings, on the rounded mean."""
    return reports.top_rated_min_votes(staged(spark, tables_dir, "movies"), staged_values(spark, tables_dir))


def movie_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title, rating count and unrounded mean of every rated movie."""
    return reports.movie_rating_stats(staged(spark, tables_dir, "movies"), staged_values(spark, tables_dir))


def unrated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged movies without any non-null rating."""
    return reports.unrated_movies(staged(spark, tables_dir, "movies"), staged_values(spark, tables_dir))


def orphan_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated movieids absent from the movies table."""
    return reports.orphan_ratings(staged(spark, tables_dir, "movies"), staged_values(spark, tables_dir))


def movies_without_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged movies that no staged link row refers to."""
    return reports.movies_without_links(staged(spark, tables_dir, "movies"), staged(spark, tables_dir, "links"))


def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many staged ratings carry each rating value, and their share."""
    return reports.rating_distribution(staged_values(spark, tables_dir))


def user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: rating counts, mean rating and first and last rating time."""
    return reports.user_activity(staged_values(spark, tables_dir))


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each raw table, labelled by table, sorted by label."""
    return reports.row_counts({t: read_raw(spark, tables_dir, t) for t in ["movies", "ratings", "tags", "links"]})


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """A quick look at up to n rows of raw_movies."""
    return reports.preview(read_raw(spark, tables_dir, "movies"), n)


def similar_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every movie's ten most similar movies by shared raters."""
    return insights.similar_movies(staged_values(spark, tables_dir))


def recommend_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten unrated movies for every user, from the neighbours of liked ones.

    The staged ratings are stored first, as both steps read them.
    """
    ratings = stage_ratings(spark, tables_dir)
    return insights.recommend_movies(ratings, insights.similar_movies(ratings))


def genre_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings, raters and mean rating per genre and year."""
    return insights.genre_trends(staged(spark, tables_dir, "movies"), staged_values(spark, tables_dir))


def movie_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every movie with year, genres, external ids, rating figures and favourite tags."""
    return insights.movie_catalog(staged(spark, tables_dir, "movies"), staged_values(spark, tables_dir),
                                  staged(spark, tables_dir, "tags"), staged(spark, tables_dir, "links"))


def train_recommender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A vector for every user and movie, stored for later predictions."""
    vectors = recommender.train(staged_values(spark, tables_dir))
    return spark.read.parquet(versioned.write_version(vectors, f"{workspace(spark, 'models')}/rating_vectors"))


def movie_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every title and genre list a movie has had, with the dates between which it held.

    The history of all runs but the latest is stored first and then extended by that
    run, as a daily job does.
    """
    states = curated.movie_states(read_raw(spark, tables_dir, "movies"))
    latest = states.select(F.max("run_date")).scalar()
    root, inputs = f"{workspace(spark, 'history')}/movies", (raw_path(tables_dir, "movies"),)
    keys, values = KEYS["movies"], ["title", "genres"]
    first = versioned.write_version(periods(states.where(F.col("run_date") < latest), keys, values, "run_date"), root, inputs)
    newest = states.where(F.col("run_date") == latest)
    return spark.read.parquet(versioned.write_version(
        extend_periods(spark.read.parquet(first), newest, keys, values, latest), root, inputs))


# --- keyed merge of a later run ---------------------------------------------------

def _run_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(first-run staged ratings over earlier runs, the latest run reduced per key)."""
    earlier, newest = split_latest_load(read_raw(spark, tables_dir, "ratings"))
    return reduce_source(earlier, "ratings"), reduce_source(newest, "ratings")


def upsert_ratings_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the earlier runs, then merge the latest run into that table."""
    earlier, newest = split_latest_load(read_raw(spark, tables_dir, "ratings"))
    root = f"{workspace(spark, 'staged')}/ratings"
    inputs = (raw_path(tables_dir, "ratings"),)
    stage_table(spark, earlier, root, KEYS["ratings"], SURVIVOR_ORDER["ratings"], inputs=inputs)
    path = stage_table(spark, newest, root, KEYS["ratings"], SURVIVOR_ORDER["ratings"], inputs=inputs)
    return spark.read.parquet(path)


def upsert_null_safe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the latest run with NULL key parts matching each other."""
    earlier, newest = split_latest_load(read_raw(spark, tables_dir, "ratings"))
    merged = merge_ops.upsert_checked(reduce_source(earlier, "ratings"), reduce_source(newest, "ratings"),
                                      KEYS["ratings"], null_safe=True, unreduced=newest)
    path = versioned.write_version(merged, f"{workspace(spark, 'staged')}/ratings",
                                   inputs=(raw_path(tables_dir, "ratings"),))
    return spark.read.parquet(path)


def merge_split_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows kept, updated and inserted when the latest run is merged."""
    target, source = _run_inputs(spark, tables_dir)
    return merge_ops.split_counts(target, source, KEYS["ratings"])


def merge_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reduced row of the latest run, flagged when the staged table has its key."""
    target, source = _run_inputs(spark, tables_dir)
    return merge_ops.mark_matches(source, target, KEYS["ratings"])


# --- quality ----------------------------------------------------------------------

def suite_movie_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four checks of the movie_ratings suite."""
    return suites.suite_movie_ratings(movie_ratings_plan(spark, tables_dir))


def suite_user_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three checks of the user_tags suite."""
    return suites.suite_user_tags(user_tags_plan(spark, tables_dir))


def _curated_written(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    built = build_curated_tables(spark, tables_dir)
    return spark.read.parquet(built["movie_ratings"]), spark.read.parquet(built["user_tags"])


def validate_curated(spark: SparkSession, tables_dir: str, run_id: str = "run_001",
                     stage: str = "ingestion") -> DataFrame:
    """Both suites on the freshly built curated tables.

    The seven result rows are appended to the quality report under ``stage``
    and ``run_id``, then returned from the stored copy; failures are
    reported, not raised.
    """
    results = suites.validate_curated(*_curated_written(spark, tables_dir))
    report = f"{workspace(spark, 'reports')}/quality"
    stored = suites.store_and_verify(results, report, stage, run_id)
    return stored.select(*q.RESULT_COLUMNS)


def quality_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass or fail per suite and overall, with failed-check counts."""
    return q.verdict(validate_curated(spark, tables_dir))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report table after two validation runs, 'run_001' and 'run_002'."""
    results = suites.validate_curated(*_curated_written(spark, tables_dir))
    report = f"{workspace(spark, 'reports')}/quality"
    for run_id in ("run_001", "run_002"):
        suites.store_and_verify(results, report, "ingestion", run_id)
    return spark.read.parquet(report)


def validate_curated_strict(spark: SparkSession, tables_dir: str, run_id: str = "run_001") -> DataFrame:
    """Store the report, then fail when any check failed."""
    results = suites.validate_curated(*_curated_written(spark, tables_dir))
    report = f"{workspace(spark, 'reports')}/quality"
    return suites.store_and_verify(results, report, "ingestion", run_id, raise_on_failure=True)


def check_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw table's column names against its expected list."""
    return suites.check_raw_columns({t: read_raw(spark, tables_dir, t) for t in ["movies", "ratings", "tags", "links"]})


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """movieid uniqueness in raw_movies and raw_links."""
    return suites.check_raw([
        ("raw_movies", read_raw(spark, tables_dir, "movies"), [q.unique("movieid")]),
        ("raw_links", read_raw(spark, tables_dir, "links"), [q.unique("movieid")]),
    ])


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """userid and movieid never NULL in raw_ratings and raw_tags."""
    return suites.check_raw([
        ("raw_ratings", read_raw(spark, tables_dir, "ratings"), [q.not_null("userid"), q.not_null("movieid")]),
        ("raw_tags", read_raw(spark, tables_dir, "tags"), [q.not_null("userid"), q.not_null("movieid")]),
    ])


def check_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw ratings within the documented 0.5 to 5.0."""
    results = q.validate(read_raw(spark, tables_dir, "ratings"), "raw_ratings", [q.between("rating", 0.5, 5.0)])
    return results.select("element_count", "missing_count", "unexpected_count", "unexpected_percent", "success")



# --- diagnostics of the raw runs ----------------------------------------------------

def _raw_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {t: read_raw(spark, tables_dir, t) for t in TABLES}


def duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole repeated rows, copies from later runs and conflicting keys per raw table."""
    return diagnostics.duplicate_report(_raw_tables(spark, tables_dir), KEYS)


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ratings run: rows, rows older than the previous run's start, rows from the future."""
    return diagnostics.late_arrivals(read_raw(spark, tables_dir, "ratings"))


def load_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ratings run: rows, keys, new keys and keys seen before."""
    return diagnostics.load_run_summary(read_raw(spark, tables_dir, "ratings"), KEYS["ratings"])


def rating_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User and movie pairs whose rating was revised."""
    return diagnostics.rating_revisions(read_raw(spark, tables_dir, "ratings"))


def title_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies whose title differs between raw rows."""
    return diagnostics.title_conflicts(read_raw(spark, tables_dir, "movies"))


def tag_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags written in several forms differing by case, blanks or Unicode composition."""
    return diagnostics.tag_variants(read_raw(spark, tables_dir, "tags"))


def quarantine_bad_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split raw ratings into a passed and a quarantined table; return the
    quarantined rows with their reason.

    One pass writes both: rows go to ``<root>/verdict=passed`` or
    ``<root>/verdict=quarantined``, each a table of its own that readers load
    by path, so the raw folder is scanned once however many rows are bad.
    """
    labelled = diagnostics.label_ratings(read_raw(spark, tables_dir, "ratings"))
    verdict = F.when(F.col(diagnostics.QUARANTINE_REASON).isNull(), "passed").otherwise("quarantined")
    root = workspace(spark, "quarantine")
    path = versioned.write_version(labelled.withColumn("verdict", verdict), root,
                                   inputs=(raw_path(tables_dir, "ratings"),), partition_by=("verdict",))
    return spark.read.parquet(f"{path}/verdict=quarantined")


def reconcile_raw_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows, distinct raw keys and the rows of the staged tables as stored."""
    stored = _refreshed(spark, tables_dir)
    return diagnostics.reconcile_raw_staged(_raw_tables(spark, tables_dir), stored, KEYS)


def reconcile_curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored curated tables against the stored staged tables they came from."""
    root = workspace(spark, "refresh")
    curated_tables = [spark.read.parquet(p) for p in build_curated_tables(spark, tables_dir, root=root).values()]
    staged_tables = [versioned.read_current(spark, f"{root}/staged/{t}") for t in ("movies", "ratings", "tags")]
    return diagnostics.reconcile_curated(*staged_tables, *curated_tables)


def staged_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct keys and newest load time of each staged table after a refresh."""
    stored = _refreshed(spark, tables_dir)
    return diagnostics.freshness({t: stored[t] for t in TABLES}, KEYS)


# --- profiles and sketches ------------------------------------------------------

def raw_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULLs and exact distinct values of every raw column."""
    return profile.profiles({f"raw_{t}": df for t, df in _raw_tables(spark, tables_dir).items()})


def approx_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and NULLs exactly, distinct values estimated, for every raw column."""
    return profile.profiles({f"raw_{t}": df for t, df in _raw_tables(spark, tables_dir).items()}, approximate=True)


def approx_distinct_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per rated movie."""
    ratings = read_raw(spark, tables_dir, "ratings").where(
        F.col("movieid").isNotNull() & F.col("userid").isNotNull()
    )
    return sketches.distinct_estimate(ratings, ["movieid"], "userid", alias="raters_estimate")


def approx_rating_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 90th-percentile rating of each movie's staged ratings."""
    ratings = staged_values(spark, tables_dir).where(
        F.col("movieid").isNotNull() & sketches.not_nan(F.col("rating"))
    )
    return sketches.quantiles(ratings, ["movieid"], "rating", {"median_rating": 0.5, "p90_rating": 0.9})


def approx_popular_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty tags with the most distinct users, estimated in one pass."""
    tags = read_raw(spark, tables_dir, "tags").where(F.col("tag").isNotNull() & F.col("userid").isNotNull())
    return sketches.top_by_distinct(tags, "tag", "userid", 20, alias="total_estimate")


# --- the whole refresh ---------------------------------------------------------

def _refresh_into(spark: SparkSession, tables_dir: str, root: str, run_id: str) -> DataFrame:
    return refresh.refresh(
        spark,
        {t: raw_path(tables_dir, t) for t in TABLES},
        staged_root=f"{root}/staged",
        curated_root=f"{root}/curated",
        report_path=f"{root}/reports/quality",
        run_id=run_id,
    )


def refresh_layers(spark: SparkSession, tables_dir: str, run_id: str = "run_001") -> DataFrame:
    """Stage the four raw tables, rebuild both curated tables, validate them and
    append the report; return this run's report rows."""
    return _refresh_into(spark, tables_dir, workspace(spark, "layers"), run_id)


def _refreshed(spark: SparkSession, tables_dir: str, runs: int = 1) -> dict[str, DataFrame]:
    """The six tables as stored after refreshing a new root ``runs`` times."""
    root = workspace(spark, "layers")
    for run in range(1, runs + 1):
        _refresh_into(spark, tables_dir, root, f"run_{run:03d}")
    return refresh.stored_tables(spark, f"{root}/staged", f"{root}/curated")


def refresh_second_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the staged and curated tables after two refreshes of the same input."""
    return refresh.all_rows(_refreshed(spark, tables_dir, runs=2))


def expire_versions(spark: SparkSession, tables_dir: str, keep: int = 2) -> DataFrame:
    """Build staged ratings up day by day, drop all but the newest versions, and
    describe those still readable."""
    root = f"{workspace(spark, 'staged')}/ratings"
    stage_by_date(spark, "ratings", raw_path(tables_dir, "ratings"), root)
    versioned.expire(spark, root, keep)
    return versioned.describe_versions(spark, root, "loaded_at")
