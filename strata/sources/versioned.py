"""Tables stored as whole versions under one root folder.

Plain Parquet cannot change rows in place, and overwriting a folder that the
same plan reads destroys the input.  A table here is therefore a root folder
holding complete versions, each in its own sub-folder ``v<number>-<tag>``.
Numbers only grow, whatever the clocks of the writers say.  After Spark has
written all of a version, an empty ``_COMMITTED`` file is put into it; the
current version is the one with the highest number that has this file.  A run
that stops part-way leaves a folder without it that readers ignore: the previous
version stays current.

Old versions stay readable until they expire.  :func:`expire` removes those that
this process wrote itself; it never deletes what another run left, but names those
folders, so that the table's owner can remove them with the storage's own tools.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources import fs

_PREFIX = "v"
_MARKER = "_COMMITTED"
_written: set[str] = set()  # version folders that this process made


def version_number(path: str) -> int:
    """The number in a version folder's name."""
    return int(path.rstrip("/").rpartition("/")[2][1:].split("-")[0])


def _is_version(name: str) -> bool:
    return name.startswith(_PREFIX) and name[1:].split("-")[0].isdigit()


def _next_name(spark: SparkSession, root: str, tag: str | None = None) -> str:
    """A name whose number is above that of every version, finished or not."""
    numbers = [int(name[1:].split("-")[0]) for name, is_dir in fs.list_children(spark, root)
               if is_dir and _is_version(name)]
    return f"{_PREFIX}{max(numbers, default=0) + 1:012d}-{tag or uuid.uuid4().hex[:8]}"


def versions(spark: SparkSession, root: str) -> list[str]:
    """Committed version folders of the table at ``root``, oldest first."""
    names = sorted(
        name for name, is_dir in fs.list_children(spark, root) if is_dir and _is_version(name)
    )
    return [f"{root}/{n}" for n in names if fs.exists(spark, f"{root}/{n}/{_MARKER}")]


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed version, or None before the first load."""
    found = versions(spark, root)
    return found[-1] if found else None


def read_version(spark: SparkSession, root: str, number: int, fmt: str = "parquet") -> DataFrame:
    """An earlier (or the current) state of the table, by its version number."""
    for path in versions(spark, root):
        if version_number(path) == number:
            return spark.read.format(fmt).load(path)
    raise FileNotFoundError(f"no committed version {number} under {root}")


def describe_versions(spark: SparkSession, root: str, time_column: str, fmt: str = "parquet") -> DataFrame:
    """One row per readable version: ``version``, ``row_count``, the greatest value of
    the time column as ``newest_<time_column>``, and ``is_current``."""
    paths = versions(spark, root)
    if not paths:
        raise FileNotFoundError(f"no committed version under {root}")
    return reduce(DataFrame.unionByName, [
        spark.read.format(fmt).load(p)
        .agg(F.count(F.lit(1)).alias("row_count"), F.max(time_column).alias(f"newest_{time_column}"))
        .select(F.lit(version_number(p)).cast("long").alias("version"), "row_count", f"newest_{time_column}",
                F.lit(p == paths[-1]).alias("is_current"))
        for p in paths
    ])


def expire(spark: SparkSession, root: str, keep: int = 2) -> list[str]:
    """Remove all but the newest ``keep`` versions, and the folders of unfinished
    writes, as far as this process wrote them; return the expired folders that stay.

    The current version never expires, nor does an unfinished folder that is newer
    than it: its writer may still be at work.
    """
    if keep < 1:
        raise ValueError("at least the current version must be kept")
    committed = versions(spark, root)
    if not committed:
        return []
    current, kept = version_number(committed[-1]), set(committed[-keep:])
    found = [f"{root}/{name}" for name, is_dir in fs.list_children(spark, root) if is_dir and _is_version(name)]
    expired = sorted(p for p in found if p not in kept and version_number(p) < current)
    left = []
    for path in expired:
        own = fs.qualified(spark, path)
        if own in _written:
            fs.delete(spark, own)
            _written.discard(own)
        else:
            left.append(path)
    return left


def read_current(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    path = current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.format(fmt).load(path)


def read_table(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """The current state of a stored table: a catalog name, a versioned root,
    or a plain folder."""
    if "/" not in location and spark.catalog.tableExists(location):
        return spark.table(location)
    if current_version(spark, location) is not None:
        return read_current(spark, location, fmt)
    return spark.read.format(fmt).load(location)


def ensure_unused_root(spark: SparkSession, root: str) -> None:
    """Refuse a first load into a folder that already holds foreign data."""
    if current_version(spark, root) is not None:
        return
    foreign = [n for n, _ in fs.list_children(spark, root) if not n.startswith(_PREFIX)]
    if foreign:
        raise FileExistsError(
            f"{root} holds data that is not a table version ({', '.join(sorted(foreign)[:5])})"
        )


def ensure_distinct_paths(output_root: str, input_paths: list[str]) -> None:
    """Refuse to write a table where any of its inputs live, or around them."""
    out = output_root.rstrip("/")
    for path in input_paths:
        p = path.rstrip("/")
        if p == out or p.startswith(out + "/") or out.startswith(p + "/"):
            raise ValueError(f"output {output_root} overlaps input {path}")


def write_version(df: DataFrame, root: str, inputs: tuple[str, ...] = (), fmt: str = "parquet",
                  tag: str | None = None, compression: str | None = "zstd",
                  partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a new complete version of the table at ``root``; return its path.

    The write fails rather than touching an existing folder, and it refuses a
    root equal to, inside or around any of the ``inputs`` the plan reads.
    Every version holds the whole table, hence the denser compression than Spark's default.
    """
    spark = df.sparkSession
    ensure_distinct_paths(fs.qualified(spark, root), [fs.qualified(spark, p) for p in inputs])
    path = f"{root}/{_next_name(spark, root, tag)}"
    _written.add(fs.qualified(spark, path))
    writer = df.write.mode("errorifexists").format(fmt)
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    fs.write_text(spark, f"{path}/{_MARKER}", "")
    return path


def write_version_named(df: DataFrame, root: str, name_tag: str, inputs: tuple[str, ...] = (),
                        fmt: str = "parquet") -> str:
    """Write a version whose folder name ends in ``name_tag``, once.

    Used where a retried step must not write twice (a streaming batch id): if
    a committed version with this tag exists it is returned unchanged.
    """
    spark = df.sparkSession
    for path in versions(spark, root):
        if path.endswith(f"-{name_tag}"):
            return path
    return write_version(df, root, inputs=inputs, fmt=fmt, tag=name_tag)
