"""Corrected match records: changes in the marts, the log of values and what gets published."""

from __future__ import annotations

import os
import uuid
from datetime import date

from pitchline.operators.changes import changed_values, row_changes
from pitchline.operators.conform import silver_matches
from pitchline.plans.context import RunContext
from pitchline.plans.corrections import apply_corrections
from pitchline.plans.matches import MART_KEYS, gold_marts
from tests.test_edge_cases import NOW, game, match_rows


def test_row_changes_count_repeats_and_nulls(spark):
    before = spark.createDataFrame([(1, None), (1, None), (2, "a"), (3, "b")], "k int, v string")
    after = spark.createDataFrame([(1, None), (2, "A"), (3, "b"), (3, "b")], "k int, v string")
    assert tuple(row_changes(before, after).first()) == (4, 2, 2, 4)
    assert tuple(row_changes(before.limit(0), after.limit(0)).first()) == (0, 0, 0, 0)


def test_changed_values_of_rows_in_both_tables(spark):
    before = spark.createDataFrame([("M", 1, None), ("N", 2, "x"), ("O", 3, "x")], "id string, goals int, city string")
    after = spark.createDataFrame([("M", 1, "y"), ("N", 3, None), ("P", 3, "x")], "id string, goals int, city string")
    got = changed_values(before, after, "id", ["goals", "city"])
    assert {tuple(r) for r in got.collect()} == {("M", "city", None, "y"), ("N", "goals", "2", "3"), ("N", "city", "x", None)}


def _published(spark, ctx, name):
    return spark.table(ctx.table("gold", name))


def test_correction_reaches_every_mart_and_a_rerun_changes_none(spark, scratch):
    games = [game(i, f"M{i:02d}", date(1990 + i, 6, 1), "final", "AB"[i % 2], "CD"[i % 3 % 2], i % 3, 1) for i in range(1, 9)]
    known = match_rows(spark, games)
    arrived = match_rows(spark, [{**games[0], "key_id": 50, "home_team_score": 7}, {**games[1], "key_id": 51, "home_team_name": "E"}])
    ctx = RunContext(root=os.path.join(scratch, "lake"), namespace=f"t{uuid.uuid4().hex[:8]}", now=NOW)
    assert sorted(apply_corrections(spark, known, known.limit(0), ctx).published) == sorted(MART_KEYS)

    result = apply_corrections(spark, known, arrived, ctx)
    expected = gold_marts(silver_matches(known.unionByName(arrived), NOW))
    for name, mart in expected.items():
        assert tuple(row_changes(_published(spark, ctx, name).select(*mart.columns), mart).first())[1:3] == (0, 0), name
    changes = {r["table_name"]: tuple(r)[1:] for r in result.changes.collect()}
    assert set(changes) == set(MART_KEYS)
    assert all(after == before - removed + added for before, removed, added, after in changes.values())
    assert changes["team_form"][0] == changes["team_form"][3] == 16 and changes["team_form"][1] > 4
    log = _published(spark, ctx, "match_corrections").select("match_id", "column_name", "old_value", "new_value")
    assert {tuple(r) for r in log.collect()} == {("M01", "home_team_score", "1", "7"), ("M02", "home_team_name", "A", "E")}

    again = apply_corrections(spark, known.unionByName(arrived), arrived, ctx)
    assert again.published == [] and again.corrected_values == 0
    assert all(r["rows_removed"] == r["rows_added"] == 0 for r in again.changes.collect())


def test_failed_contract_keeps_tables_until_a_later_run_passes(spark, scratch):
    games = [game(i, f"M{i}", date(2000 + i, 6, 1), "final", "A", "B", i % 2, 1) for i in range(1, 4)]
    ctx = RunContext(root=os.path.join(scratch, "lake"), namespace=f"t{uuid.uuid4().hex[:8]}", now=NOW)
    first = match_rows(spark, games)
    apply_corrections(spark, first, first.limit(0), ctx)
    undated = match_rows(spark, [{**games[0], "key_id": 10, "match_date": None, "home_team_score": 5}])
    failed = apply_corrections(spark, first, undated, ctx)
    assert failed.published == [] and failed.changes.where("rows_added > 0").count() > 0
    goals = _published(spark, ctx, "tournament_summary").first()["total_goals"]
    assert goals == sum(g["home_team_score"] + g["away_team_score"] for g in games)

    dated = match_rows(spark, [{**games[0], "key_id": 11, "home_team_score": 5}])
    apply_corrections(spark, first.unionByName(undated), dated, ctx)
    assert _published(spark, ctx, "tournament_summary").first()["total_goals"] == goals + 4
