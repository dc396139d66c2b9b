"""Match marts against their reference SQL, plus the laws they promise."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitchline.plans import match_queries as q
from pitchline.plans.reference_sql import MATCH_SQL
from tests.oracle import assert_matches_sql

NAMES = sorted(MATCH_SQL)


@pytest.mark.parametrize("name", NAMES)
def test_match_query_matches_reference_sql(spark, medium_dir, name):
    df = getattr(q, name)(spark, medium_dir)
    assert_matches_sql(df, medium_dir, MATCH_SQL[name])


def test_team_log_doubles_rows_and_balances_goals(spark, small_dir):
    silver = q.silver(spark, small_dir)
    log_rows = q.team_match_log(spark, small_dir)
    assert log_rows.count() == 2 * silver.count()
    perf = q.team_performance(spark, small_dir)
    row = perf.agg(
        F.sum("total_goals_scored").alias("s"),
        F.sum("total_goals_conceded").alias("c"),
        F.sum(F.col("total_wins") + F.col("total_draws") + F.col("total_losses") - F.col("total_matches")).alias("d"),
    ).first()
    assert row["s"] == row["c"]
    assert row["d"] == 0


def test_head_to_head_ignores_home_away_swap(spark, small_dir):
    from pitchline.operators.match_marts import head_to_head

    silver = q.silver(spark, small_dir)
    swapped = silver.select(
        *[
            F.col({"home_team": "away_team", "away_team": "home_team", "home_goals": "away_goals",
                   "away_goals": "home_goals"}.get(c, c)).alias(c)
            for c in silver.columns
        ]
    )
    a = sorted(head_to_head(silver).collect())
    b = sorted(head_to_head(swapped).collect())
    assert a == b
