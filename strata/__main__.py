"""Command line: the whole refresh, or each of its steps as a job of its own.

    python -m strata refresh --raw-root R --staged S --curated C --report P --run-id ID

    python -m strata stage-ratings --source R/ratings --root S/ratings --keys "userid, movieid" --database db
    python -m strata build-movie-ratings --movies db.movies --ratings db.ratings --root C/movie_ratings --database db
    python -m strata validate-curated --movie-ratings db.movie_ratings --user-tags db.user_tags \
        --report P --run-id ID --database db

``python -m strata --help`` lists all commands.  In ``refresh``, raw folders are found
as ``--raw-pattern`` (default ``{root}/public/{table}``, the layout the snapshot landing
writes) for movies, ratings, tags and links.  Submit with ``spark-submit -m strata`` or
run directly for a local session.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from strata.plans import refresh, steps
from strata.plans.tables import TABLES
from strata.sources import versioned


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    raw = {t: args.raw_pattern.format(root=args.raw_root.rstrip("/"), table=t) for t in TABLES}
    rows = refresh.refresh(spark, raw, args.staged, args.curated, args.report, args.run_id, stage=args.stage,
                           raise_on_failure=args.strict, database=args.database, fmt=args.format)
    rows.show(truncate=False)


def _stage(spark: SparkSession, args: argparse.Namespace) -> None:
    table = args.command.removeprefix("stage-")
    print(steps.stage(spark, table, args.source, args.root, args.keys, args.format, args.source_format, args.database))


def _movie_ratings(spark: SparkSession, args: argparse.Namespace) -> None:
    print(steps.build_movie_ratings(spark, args.movies, args.ratings, args.root, args.format, args.database))


def _user_tags(spark: SparkSession, args: argparse.Namespace) -> None:
    print(steps.build_user_tags(spark, args.tags, args.root, args.format, args.database))


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    steps.validate_curated(spark, args.movie_ratings, args.user_tags, args.report, args.run_id, args.stage,
                           args.format, args.database, args.strict).show(truncate=False)


def _expired(spark: SparkSession, args: argparse.Namespace) -> None:
    print(*versioned.expire(spark, args.root, args.keep), sep="\n")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="strata")
    commands = parser.add_subparsers(dest="command", required=True)

    def command(name: str, run, text: str, *required: str) -> argparse.ArgumentParser:
        added = commands.add_parser(name, help=text)
        added.set_defaults(run=run)
        for option in required:
            added.add_argument(option, required=True)
        return added

    def stored(added: argparse.ArgumentParser) -> argparse.ArgumentParser:
        added.add_argument("--format", default="parquet", help="storage format of the tables")
        added.add_argument("--database", help="catalog database to register the result in")
        return added

    def judged(added: argparse.ArgumentParser) -> argparse.ArgumentParser:
        added.add_argument("--stage", default="ingestion", help="label of the report rows")
        added.add_argument("--strict", action="store_true", help="fail when any quality check fails")
        return added

    run = stored(judged(command("refresh", _refresh, "stage, curate, validate, report and register",
                                "--raw-root", "--staged", "--curated", "--report", "--run-id")))
    run.add_argument("--raw-pattern", default="{root}/public/{table}")
    for table in TABLES:
        stage = stored(command(f"stage-{table}", _stage, f"create or merge the staged {table}", "--source", "--root"))
        stage.add_argument("--keys", help="key columns, separated by commas")
        stage.add_argument("--source-format", default="parquet")
    stored(command("build-movie-ratings", _movie_ratings, "rebuild the curated movie means", "--movies", "--ratings", "--root"))
    stored(command("build-user-tags", _user_tags, "rebuild the curated tag counts", "--tags", "--root"))
    judged(stored(command("validate-curated", _validate, "check both curated tables and append the report",
                          "--movie-ratings", "--user-tags", "--report", "--run-id")))
    expired = command("expired-versions", _expired, "list the versions of a table that may be removed", "--root")
    expired.add_argument("--keep", type=int, default=2, help="how many of the newest versions stay")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"strata-{args.command}").getOrCreate()
    args.run(spark, args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
