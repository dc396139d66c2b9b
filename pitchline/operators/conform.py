"""Silver-layer operators: one clean row per match with result columns."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.functions.labels import timestamp_sql

SILVER_COLUMNS = (
    "match_id", "tournament_name", "match_date", "stage_name", "stadium_name", "city_name",
    "country_name", "home_team", "home_team_code", "away_team", "away_team_code", "home_goals",
    "away_goals", "extra_time", "penalty_shootout", "home_penalties", "away_penalties",
    "_ingestion_timestamp", "_batch_id", "_row_hash", "winner", "match_outcome",
    "goal_difference", "decided_by_penalties", "total_goals", "_silver_processed_at",
)


def keep_latest(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the row with the largest ``order_col``.

    A ``row_number`` over (key) ordered by ``order_col`` descending. Groups are a
    match's few versions, so no task sees a large group, and unlike an aggregate
    over a struct of every column, the window lets the optimizer drop columns a
    consumer never reads. Rows sharing the largest ``order_col`` are copies.
    """
    part = ", ".join(f"`{k}`" for k in keys)
    ranked = df.selectExpr("*", f"row_number() OVER (PARTITION BY {part} ORDER BY `{order_col}` DESC) AS _latest")
    return ranked.filter("_latest = 1").drop("_latest")


def conform_matches(bronze: DataFrame, now: datetime, carry: Sequence[str] = ()) -> DataFrame:
    """Select, rename and trim the match columns; null penalty scores become 0.

    Names and codes are trimmed before any result is derived from them. ``carry`` names
    further columns of the source row to keep as they are.
    """
    return bronze.selectExpr(
        "match_id",
        "trim(tournament_name) AS tournament_name",
        "match_date",
        "trim(stage_name) AS stage_name",
        "trim(stadium_name) AS stadium_name",
        "trim(city_name) AS city_name",
        "trim(country_name) AS country_name",
        "trim(home_team_name) AS home_team",
        "trim(home_team_code) AS home_team_code",
        "trim(away_team_name) AS away_team",
        "trim(away_team_code) AS away_team_code",
        "home_team_score AS home_goals",
        "away_team_score AS away_goals",
        "extra_time",
        "penalty_shootout",
        "coalesce(home_team_score_penalties, 0) AS home_penalties",
        "coalesce(away_team_score_penalties, 0) AS away_penalties",
        "_ingestion_timestamp",
        "_batch_id",
        "_row_hash",
        f"{timestamp_sql(now)} AS _silver_processed_at",
        *carry,
    )


RESULT_SQL = {
    "winner": (
        "CASE WHEN penalty_shootout = 1 AND home_penalties > away_penalties THEN home_team "
        "WHEN penalty_shootout = 1 AND away_penalties > home_penalties THEN away_team "
        "WHEN home_goals > away_goals THEN home_team "
        "WHEN away_goals > home_goals THEN away_team ELSE 'Draw' END"
    ),
    "match_outcome": (
        "CASE WHEN home_goals > away_goals THEN 'home_win' WHEN away_goals > home_goals THEN 'away_win' "
        "ELSE 'draw' END"
    ),
    "goal_difference": "abs(home_goals - away_goals)",
    "decided_by_penalties": "penalty_shootout = 1",
    "total_goals": "home_goals + away_goals",
}


def derive_results(matches: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """``winner``, ``match_outcome``, ``goal_difference``, ``decided_by_penalties``, ``total_goals``.

    winner counts a shoot-out; match_outcome is by goals only, so a shoot-out is a draw
    there. Null goals give ``Draw`` and ``draw``.
    """
    exprs = [f"{RESULT_SQL[c]} AS {c}" if c in RESULT_SQL else c for c in (*SILVER_COLUMNS, *carry)]
    return matches.selectExpr(*exprs)


def silver_matches(bronze: DataFrame, now: datetime, carry: Sequence[str] = ()) -> DataFrame:
    """Bronze rows to the conformed match table: latest row per match_id, trimmed, with results."""
    latest = keep_latest(bronze.filter("match_id IS NOT NULL"), ["match_id"], "key_id")
    return derive_results(conform_matches(latest, now, carry), carry)
