"""Approximate aggregates: distinct players per decade and goal-minute quartiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.functions.labels import era_sql

#: Binary logarithm of the values that a sketch keeps; up to so many distinct ones it is exact.
SKETCH_SIZE = 14


def distinct_players_by_era(appearances: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Appearances (exact) and distinct non-null players (from a theta sketch) per era, in one pass."""
    return (
        appearances.selectExpr(f"{era_sql('match_date')} AS era", "player_id")
        .groupBy("era")
        .agg(F.expr("count(1) AS appearances"), F.expr(f"theta_sketch_agg(player_id, {size}) AS sketch"))
        .selectExpr("era", "appearances", "CAST(coalesce(theta_sketch_estimate(sketch), 0) AS BIGINT) AS approx_players")
    )


def minute_quartiles(goal_events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Goals and approximate quartile minutes per match period over goals with a minute."""
    q = f"percentile_approx(minute_regulation, array(0.25, 0.5, 0.75), {accuracy})"
    agg = goal_events.filter("minute_regulation IS NOT NULL").groupBy("match_period").agg(
        F.expr("count(1) AS goals"), F.expr(f"{q} AS _q")
    )
    return agg.selectExpr(
        "match_period", "goals", "CAST(_q[0] AS INT) AS p25", "CAST(_q[1] AS INT) AS p50", "CAST(_q[2] AS INT) AS p75"
    )
