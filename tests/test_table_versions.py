"""Published tables survive failed writes, forgetful catalogs and writers at the same time."""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from pitchline.sources import sinks, versions
from pitchline.sources.scratch import intermediates, remove, shared_folder, stored
from pitchline.sources.sinks import append_table, overwrite_merging_schema, replace_table, table_exists, upsert


@pytest.fixture
def name():
    return f"versions_{uuid.uuid4().hex[:8]}.t"


def rows(spark, name):
    return sorted(tuple(r) for r in spark.table(name).collect())


def table(spark, *values):
    return spark.createDataFrame(list(values), "k int, v string")


def test_upsert_finds_rows_that_the_catalog_forgot(spark, name):
    replace_table(table(spark, (1, "a"), (2, "b")), name)
    spark.sql(f"DROP TABLE {name}")
    upsert(table(spark, (2, "B")), name, ["k"])
    assert rows(spark, name) == [(1, "a"), (2, "B")]


def test_merged_schema_keeps_columns_that_the_catalog_forgot(spark, name):
    replace_table(table(spark, (1, "a")), name)
    spark.sql(f"DROP TABLE {name}")
    overwrite_merging_schema(spark.range(1).selectExpr("CAST(5 AS INT) AS k", "1 AS extra"), name)
    assert spark.table(name).columns == ["k", "v", "extra"]


def test_failed_write_leaves_the_table_as_it_was(spark, name):
    replace_table(table(spark, (1, "a")), name)
    broken = spark.range(0, 100, 1, 4).select(
        F.expr("CAST(if(id = 99, raise_error('made to fail'), id) AS INT) AS k"), F.lit("x").alias("v")
    )
    with pytest.raises(Exception, match="made to fail"):
        replace_table(broken, name)
    spark.sql(f"DROP TABLE {name}")
    assert table_exists(spark, name) and rows(spark, name) == [(1, "a")]


def test_writers_at_the_same_time_lose_nothing(spark, name):
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda i: append_table(table(spark, (i, "x")), name), range(4)))
    assert table_exists(spark, name) and len(rows(spark, name)) == 4


def test_upserts_at_the_same_time_keep_both_writers_rows(spark, name, monkeypatch):
    """A second upsert begins and ends while the first one is merging."""
    replace_table(table(spark, (1, "a")), name)
    merge, others = sinks.merge_by_key, [table(spark, (3, "c")), table(spark, (1, "b"), (4, "d"))]

    def merge_slowly(*args):
        if others:
            upsert(others.pop(), name, ["k"])
        return merge(*args)

    monkeypatch.setattr(sinks, "merge_by_key", merge_slowly)
    upsert(table(spark, (2, "b")), name, ["k"])
    assert rows(spark, name) == [(1, "b"), (2, "b"), (3, "c"), (4, "d")]


def test_many_upserts_at_the_same_time(spark, name):
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda i: upsert(table(spark, (i, "x"), (9, str(i))), name, ["k"]), range(4)))
    found = rows(spark, name)
    assert [k for k, _ in found] == [0, 1, 2, 3, 9]


def test_a_version_number_has_one_owner(spark, scratch):
    folder = f"{scratch}/{uuid.uuid4().hex}"
    with ThreadPoolExecutor(8) as pool:
        won = list(pool.map(lambda i: versions.claim(spark, folder, 1, f"all-{i}"), range(8)))
    assert sum(won) == 1 and versions.newest(spark, folder) == (1, f"{folder}/all-{won.index(True)}")
    versions.add(spark, folder, "all-last")
    assert versions.newest(spark, folder) == (2, f"{folder}/all-last")


def test_intermediate_tables_go_and_published_ones_stay(spark, name):
    def files():
        root = shared_folder(spark).removeprefix("file://")
        return set(os.listdir(root)) if os.path.isdir(root) else set()

    before = files()
    upsert(table(spark, (1, "a")), name, ["k"])
    with intermediates(spark):
        kept = stored(table(spark, (5, "e")), "made-for-the-test")
        replace_table(kept, name)
        assert files() - before
    assert files() == before and rows(spark, name) == [(5, "e")]
    with pytest.raises(ValueError):
        remove(spark, "/tmp")
