"""Events within matches, line-ups, honours and ids: against reference SQL and small cases worked out by hand."""

from __future__ import annotations

import os
from datetime import date

import pytest

from pitchline.operators.integrity import reference_integrity
from pitchline.operators.lineups import lineup_features
from pitchline.operators.match_events import match_timeline, player_on_pitch_goals
from pitchline.plans import event_queries as q
from pitchline.plans.event_sql import EVENT_SQL
from pitchline.sources.layouts import LAYOUTS
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(EVENT_SQL))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    assert_matches_sql(getattr(q, name)(spark, data_dir), data_dir, EVENT_SQL[name])


def table(spark, name, *rows):
    """Rows of a source table; columns that a row doesn't name are null."""
    layout = LAYOUTS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in layout.fields) for r in rows], layout)


def test_timeline_orders_events_and_keeps_the_score(spark):
    goals = table(
        spark, "goals",
        {"key_id": 2, "match_id": "M", "minute_label": "45'+2'", "home_team": 1, "away_team": 0},
        {"key_id": 1, "match_id": "M", "minute_label": "46'", "home_team": 0, "away_team": 1},
        {"key_id": 1, "match_id": "M", "minute_label": "46'", "home_team": 0, "away_team": 1},
        {"key_id": 3, "match_id": "N", "minute_label": "9' ", "home_team": 1, "away_team": 0},
    )
    cards = table(spark, "bookings", {"key_id": 1, "match_id": "M", "minute_label": "45'+2'"}, {"key_id": 2, "match_id": "N", "minute_label": "8'"})
    swaps = table(spark, "substitutions", {"key_id": 7, "match_id": "M", "minute_label": "45'"}, {"key_id": 8, "match_id": None})
    got = match_timeline(goals, cards, swaps).orderBy("match_id", "position")
    assert [tuple(r) for r in got.select("match_id", "event_type", "minute", "stoppage", "home_score", "away_score").collect()] == [
        ("M", "substitution", 45, 0, 0, 0), ("M", "goal", 45, 2, 1, 0), ("M", "card", 45, 2, 1, 0), ("M", "goal", 46, 0, 1, 1),
        ("N", "card", 8, 0, None, None), ("N", "goal", None, None, None, None),
    ]


def test_goals_count_after_coming_on_and_up_to_going_off(spark):
    listed = table(
        spark, "player_appearances",
        {"key_id": 1, "match_id": "M", "player_id": "A", "team_id": "T", "starter": 1},
        {"key_id": 2, "match_id": "M", "player_id": "B", "team_id": "T", "starter": 0},
        {"key_id": 3, "match_id": "M", "player_id": "C", "starter": 1},
    )
    swaps = table(
        spark, "substitutions",
        {"key_id": 1, "match_id": "M", "player_id": "A", "minute_regulation": 60, "going_off": 1},
        {"key_id": 2, "match_id": "M", "player_id": "B", "minute_regulation": 60, "coming_on": 1},
    )
    goals = table(
        spark, "goals",
        *[{"key_id": k, "match_id": "M", "team_id": t, "minute_regulation": m}
          for k, t, m in ((1, "T", 60), (2, "U", 61), (3, "U", 90), (4, "T", None), (5, None, 70), (1, "T", 60))],
    )
    matches = spark.sql("SELECT 'M' AS match_id, 0 AS extra_time")
    got = player_on_pitch_goals(listed, swaps, table(spark, "bookings"), matches, goals)
    assert {tuple(r) for r in got.collect()} == {("A", 1, 60, 1, 0, 1, 1.5), ("B", 1, 30, 0, 2, -2, -6.0), ("C", 1, 90, 0, 0, 0, 0.0)}


def test_lineups_know_only_earlier_days(spark):
    days = {"M1": date(2000, 1, 1), "M2": date(2000, 1, 1), "M3": date(2001, 1, 1), "M4": None}
    listed = table(spark, "player_appearances", *[
        {"key_id": i, "match_id": m, "team_id": "T", "player_id": p, "starter": s, "match_date": days[m]}
        for i, (m, p, s) in enumerate([("M1", "A", 1), ("M2", "A", 0), ("M3", "A", 1), ("M3", "B", 1), ("M3", "B", 1), ("M4", "A", 1)])
    ])
    players = table(spark, "players", {"key_id": 1, "player_id": "A", "birth_date": date(1981, 1, 1)}, {"key_id": 2, "player_id": "B"})
    goals = table(spark, "goals", *[{"key_id": k, "match_id": m, "player_id": "A", "own_goal": own}
                                    for k, m, own in ((1, "M1", 0), (1, "M1", 0), (2, "M1", 1), (3, "M2", None), (4, "M3", 0), (5, "M4", 0))])
    got = {r["match_id"]: tuple(r)[3:] for r in lineup_features(listed, players, goals).collect()}
    assert got["M1"] == (1, 1, 6939 / 365.25, 0.0, 0.0)
    assert got["M2"] == (0, 0, None, None, None)
    assert got["M3"] == (2, 1, 7305 / 365.25, 1.0, 1.0)
    assert got["M4"] == (1, None, None, None, None)


def test_integrity_counts_orphans_copies_and_empty_tables(spark):
    tables = {name: table(spark, name) for name in LAYOUTS}
    tables["teams"] = table(spark, "teams", {"key_id": 1, "team_id": "T"})
    goal = {"key_id": 1, "team_id": "t", "player_team_id": "T"}
    tables["goals"] = table(spark, "goals", goal, goal, {**goal, "key_id": 2}, {"key_id": 3, "team_id": "T "}, {"key_id": 4})
    got = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in reference_integrity(tables).collect()}
    assert got["goals", "team_id"] == ("teams", 4, 1, 3, 2, "FAIL")
    assert got["goals", "player_team_id"] == ("teams", 4, 2, 0, 0, "PASS")
    assert got["squads", "player_id"] == ("players", 0, 0, 0, 0, "PASS")
    assert len(got) == 28
