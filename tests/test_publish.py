"""Publishing on clean rows: gold marts, views, comments, properties and schema-merging reruns."""

from __future__ import annotations

import os
import uuid
from datetime import date
from pitchline.operators.conform import silver_matches
from pitchline.operators.form import team_form
from pitchline.operators.perspectives import team_match_log
from pitchline.plans import matches as layers
from pitchline.plans.context import RunContext
from tests.test_edge_cases import NOW, game, match_rows


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_failed_gold_gate_leaves_tables_unchanged(spark, scratch):
    games = [game(1, "M1", None, "group stage", "A", "B", 1, 0), game(2, "M2", date(2001, 1, 1), "final", "B", "A", 0, 0)]
    silver = silver_matches(match_rows(spark, games), NOW)
    ctx = RunContext(root=os.path.join(scratch, "lake"), namespace=f"t{uuid.uuid4().hex[:8]}", now=NOW)
    result = layers.refresh_gold(spark, silver, ctx)
    assert not result.published
    kinds = {(r["kind"], r["table_name"], r["column_name"]) for r in result.violations.collect()}
    assert ("NULLS", "team_form", "match_date") in kinds
    assert not spark.catalog.tableExists(f"{ctx.database('gold')}.team_form")


def test_republish_when_the_catalog_forgot_the_table(spark):
    from pitchline.sources.sinks import append_table, replace_table

    name = f"pitchline_test.forgotten_{uuid.uuid4().hex[:8]}"
    replace_table(spark.createDataFrame([(1, "a")], "k int, v string"), name)
    spark.sql(f"DROP TABLE {name}")  # the entry goes, the folder stays, as in a new session
    replace_table(spark.createDataFrame([(2, "b")], "k int, v string"), name)
    assert [tuple(r) for r in spark.table(name).collect()] == [(2, "b")]

    log = f"pitchline_test.log_{uuid.uuid4().hex[:8]}"
    append_table(spark.createDataFrame([(1,)], "n int"), log)
    spark.sql(f"DROP TABLE {log}")
    append_table(spark.createDataFrame([(2,)], "n int"), log)
    assert sorted(r[0] for r in spark.table(log).collect()) == [1, 2]
