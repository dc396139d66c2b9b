"""Features of a match's starting players, as known before kick-off."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.operators.tournament_marts import distinct_events


def careers_before(appearances: DataFrame, goals: DataFrame, dates: DataFrame) -> DataFrame:
    """(player_id, match_date, caps, goals): what each player had done before every day on which they appear.

    ``dates`` holds (match_id, match_date). Matches and goals are added up per player and day
    before they are ordered, so a window never holds more rows than a career has days.
    Matches without a date belong to no career.
    """
    played = appearances.select("match_id", "player_id").distinct().selectExpr("*", "1L AS caps", "0L AS goals")
    scored = (
        distinct_events(goals, "match_id", "player_id", "own_goal")
        .filter("NOT own_goal <=> 1")
        .groupBy("match_id", "player_id").agg(F.expr("0L AS caps"), F.expr("count(1) AS goals"))
    )
    days = (
        played.unionByName(scored).filter("player_id IS NOT NULL")
        .join(dates.filter("match_date IS NOT NULL"), "match_id")
        .groupBy("player_id", "match_date").agg(F.expr("sum(caps) AS caps"), F.expr("sum(goals) AS goals"))
    )
    earlier = "(PARTITION BY player_id ORDER BY match_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return days.selectExpr(
        "player_id", "match_date", *[f"coalesce(sum({c}) OVER {earlier}, 0L) AS {c}" for c in ("caps", "goals")]
    )


def lineup_features(appearances: DataFrame, players: DataFrame, goals: DataFrame) -> DataFrame:
    """Age, debutants, earlier matches and earlier goals of each side's starters.

    Only matches on earlier days count, so later results and other matches of the same day
    never change a row. Players without a known birth date are left out of the average age.
    """
    listed = appearances.filter("match_id IS NOT NULL")
    dates = listed.groupBy("match_id").agg(F.expr("min(match_date) AS match_date"))
    births = players.groupBy("player_id").agg(F.expr("min(birth_date) AS birth_date"))
    side = ["match_id", "team_id"]
    sides = listed.filter("team_id IS NOT NULL").select(*side).distinct().join(dates, "match_id")
    starters = (
        listed.filter("starter = 1 AND team_id IS NOT NULL AND player_id IS NOT NULL")
        .select(*side, "player_id").distinct()
        .join(dates, "match_id")
        .join(careers_before(listed, goals, dates), ["player_id", "match_date"], "left")
        .join(births, "player_id", "left")
    )
    measured = starters.groupBy(*side).agg(
        F.expr("count(1) AS starters"),
        F.expr("count_if(caps = 0) AS debutants"),
        F.expr("CAST(sum(datediff(match_date, birth_date)) AS DOUBLE) / count(datediff(match_date, birth_date)) / 365.25D AS avg_age"),
        F.expr("avg(caps) AS avg_caps"),
        F.expr("avg(goals) AS avg_goals"),
    )
    return sides.join(measured, side, "left").selectExpr(
        *side, "match_date", "coalesce(starters, 0L) AS starters",
        "if(match_date IS NULL, NULL, coalesce(debutants, 0L)) AS debutants", "avg_age", "avg_caps", "avg_goals",
    )
