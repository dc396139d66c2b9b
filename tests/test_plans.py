"""Physical-plan properties: no Python evaluation, no Cartesian product, pruned scans."""

from __future__ import annotations

import pytest

from pitchline.operators import sequence
from pitchline.plans import match_queries, player_queries, quality_queries, team_queries

QUERIES = [
    (match_queries, "team_form"), (match_queries, "point_in_time_features"), (match_queries, "match_features"),
    (match_queries, "team_performance"), (match_queries, "upset_analysis"), (match_queries, "team_rankings"),
    (match_queries, "team_win_streaks"), (team_queries, "team_discipline_by_year"), (team_queries, "top_team_per_year"),
    (player_queries, "player_career_summary"), (player_queries, "top_scorers"),
    (quality_queries, "distinct_players_by_era_approx"),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", QUERIES, ids=[n for _, n in QUERIES])
def test_no_python_evaluation_or_cartesian_product(spark, small_dir, module, name):
    plan = _plan(getattr(module, name)(spark, small_dir))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                     "BroadcastNestedLoopJoin"):
        assert operator not in plan, f"{name} plans {operator}"


def test_form_scan_reads_only_needed_columns(spark, small_dir, monkeypatch):
    monkeypatch.setattr(sequence, "stored", lambda df, name: df)  # else the scan is in an earlier job
    plan = match_queries.team_form(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(match_id)]" in plan
    for unused in ("stadium_name", "score_penalties", "match_name", "result:"):
        assert unused not in plan
