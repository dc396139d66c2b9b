"""Two-sided contest to participant rows.

A match row has a home and an away side. ``unfold_sides`` turns it into one row per
side with a single pass over the input (``inline(array(struct, struct))``) instead
of a union of two scans.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

TEAM_MATCH_COLUMNS = (
    "match_id", "team", "team_code", "opponent", "goals_scored", "goals_conceded", "is_home",
    "result", "match_date", "tournament_name", "stage_name", "extra_time", "penalty_shootout",
)


def unfold_sides(
    df: DataFrame,
    home: Mapping[str, str],
    away: Mapping[str, str],
    shared: Sequence[str],
) -> DataFrame:
    """One output row per side: ``shared`` columns plus the side's named columns.

    ``home`` and ``away`` map the same output names to per-side SQL expressions.
    """
    if list(home) != list(away):
        raise ValueError("home and away must define the same columns in the same order")

    def side(spec: Mapping[str, str]) -> str:
        return "named_struct(" + ", ".join(f"'{name}', {expr}" for name, expr in spec.items()) + ")"

    return df.selectExpr(*shared, f"inline(array({side(home)}, {side(away)}))")


def team_match_log(matches: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Each conformed match from both teams' perspectives, with W/D/L from ``match_outcome``.

    ``carry`` names further match columns to keep on both rows.
    """
    home = {
        "team": "home_team",
        "team_code": "home_team_code",
        "opponent": "away_team",
        "goals_scored": "home_goals",
        "goals_conceded": "away_goals",
        "is_home": "TRUE",
        "result": "CASE match_outcome WHEN 'home_win' THEN 'W' WHEN 'away_win' THEN 'L' ELSE 'D' END",
    }
    away = {
        "team": "away_team",
        "team_code": "away_team_code",
        "opponent": "home_team",
        "goals_scored": "away_goals",
        "goals_conceded": "home_goals",
        "is_home": "FALSE",
        "result": "CASE match_outcome WHEN 'home_win' THEN 'L' WHEN 'away_win' THEN 'W' ELSE 'D' END",
    }
    shared = ["match_id", "match_date", "tournament_name", "stage_name", "extra_time", "penalty_shootout", *carry]
    return unfold_sides(matches, home, away, shared).select(*TEAM_MATCH_COLUMNS, *carry)
