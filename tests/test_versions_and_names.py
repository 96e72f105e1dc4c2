"""Expiry of stored versions, names that follow a refresh, and the refresh in single steps."""

from __future__ import annotations

import os
import uuid

import pytest
from strata.plans import audit, diagnostics, refresh
from strata.plans.tables import KEYS, TABLES, raw_path
from strata.sources import versioned
from tests.conftest import data_dir


@pytest.fixture()
def database(spark):
    name = f"db_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


def raw(folder="sf0.01"):  # its curated tables fail some checks
    return {t: raw_path(data_dir(folder), t) for t in TABLES}


def test_expiry_keeps_the_newest_and_what_others_wrote(spark, scratch_dir, monkeypatch):
    root = f"{scratch_dir}/t"
    written = [versioned.write_version(spark.range(n), root) for n in range(1, 5)]
    os.makedirs(f"{root}/v000000000002-stopped")  # an unfinished write of another run
    assert versioned.expire(spark, root, keep=2) == [f"{root}/v000000000002-stopped"]
    assert versioned.versions(spark, root) == written[2:]
    assert [versioned.read_version(spark, root, n).count() for n in (3, 4)] == [3, 4]
    with pytest.raises(FileNotFoundError):
        versioned.read_version(spark, root, 1)
    with pytest.raises(ValueError):
        versioned.expire(spark, root, keep=0)
    monkeypatch.setattr(versioned, "_written", set())  # as in a later process
    assert written[2] in versioned.expire(spark, root, keep=1) and versioned.versions(spark, root) == written[2:]


def test_unfinished_write_of_this_process_goes_once_a_newer_version_stands(spark, scratch_dir):
    root = f"{scratch_dir}/t"
    with pytest.raises(Exception):
        versioned.write_version(spark.range(3).selectExpr("raise_error('stop') AS x"), root)
    assert versioned.expire(spark, root) == []  # no version yet: nothing expires
    versioned.write_version(spark.range(3), root)
    assert versioned.expire(spark, root) == [] and len([d for d in os.listdir(root) if d.startswith("v")]) == 1


def test_damaged_tables_are_found_and_repaired(spark, scratch_dir):
    refresh.refresh(spark, raw(), f"{scratch_dir}/staged", f"{scratch_dir}/curated", f"{scratch_dir}/r", "run_1")
    stored = lambda: refresh.stored_tables(spark, f"{scratch_dir}/staged", f"{scratch_dir}/curated")
    links = versioned.write_version(stored()["links"].where("movieid % 2 = 0"), f"{scratch_dir}/staged/links")
    raw_tables = {t: spark.read.parquet(p) for t, p in raw().items()}
    balanced = diagnostics.reconcile_raw_staged(raw_tables, stored(), KEYS)
    assert {r.table_name for r in balanced.where("NOT balanced").collect()} == {"links"}
    before = versioned.current_version(spark, f"{scratch_dir}/staged/tags")
    findings = audit.audit_and_repair(spark, raw(), f"{scratch_dir}/staged", f"{scratch_dir}/curated")
    assert {r.table_name for r in findings.where("damaged").collect()} == {"links"}
    assert versioned.current_version(spark, f"{scratch_dir}/staged/tags") == before
    assert versioned.current_version(spark, f"{scratch_dir}/staged/links") != links
    assert audit.audit(stored(), audit.defined_tables(raw_tables)).where("damaged").isEmpty()


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_versions_are_stored_densely(spark, scratch_dir, fmt):
    path = versioned.write_version(spark.range(9), f"{scratch_dir}/t", fmt=fmt)
    assert [name for name in os.listdir(path) if name.endswith(f".{fmt}")]
    assert all(".zst" in name for name in os.listdir(path) if name.endswith(f".{fmt}"))
    assert versioned.read_current(spark, f"{scratch_dir}/t", fmt).count() == 9
