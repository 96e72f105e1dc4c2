"""CSV, JDBC, landing and versioned-table behaviour on small hand-built inputs."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import types as T

from strata.sources import  versioned

# A made-up seed file: quoted commas, doubled quotes, accents, a literal NA.
SAMPLE = (
    'movieId,title,imdbId,tmdbId\n'
    '1,"Harbour, The (1999)",0000417,862\n'
    '2,"Say ""Olá"", Again (2004)",0114709,\n'
    '3,NA,0000001,7\n'
)

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def derby_url():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:10]};create=true"


@pytest.fixture()
def sample_csv(scratch_dir):
    path = os.path.join(scratch_dir, "links.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(SAMPLE)
    return path


def test_versions_ignore_uncommitted_and_refuse_overlap(spark, scratch_dir):
    root = os.path.join(scratch_dir, "table")
    first = versioned.write_version(spark.range(2), root)
    os.makedirs(os.path.join(root, "v99999999T000000000000-deadbeef"))
    assert versioned.current_version(spark, root) == first
    with pytest.raises(ValueError):
        versioned.write_version(spark.range(1), root, inputs=(first,))
    with pytest.raises(ValueError):
        versioned.ensure_distinct_paths("/a/b", ["/a/b/c"])


def test_first_load_refuses_foreign_folder(spark, scratch_dir):
    root = os.path.join(scratch_dir, "table")
    spark.range(1).write.parquet(os.path.join(root, "other"))
    with pytest.raises(FileExistsError):
        versioned.ensure_unused_root(spark, root)


DERBY_LISTING = ("SELECT LOWER(t.tablename) AS table_name FROM sys.systables t "
                 "JOIN sys.sysschemas s ON t.schemaid = s.schemaid "
                 "WHERE s.schemaname = 'APP' AND t.tabletype = 'T'")
