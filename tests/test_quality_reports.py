"""Quality reports and approximate summaries."""

from __future__ import annotations

import duckdb

from pitchline.plans import quality_queries as q
from pitchline.plans.reference_sql import QUALITY_SQL
from tests.oracle import assert_matches_sql, duck


def test_duplicate_key_report(spark, medium_dir):
    assert_matches_sql(q.duplicate_key_report(spark, medium_dir), medium_dir, QUALITY_SQL["duplicate_key_report"])


def test_distinct_players_within_five_percent(spark, medium_dir):
    got = {r["era"]: r for r in q.distinct_players_by_era_approx(spark, medium_dir).collect()}
    con = duck(medium_dir)
    exact = con.execute(
        """SELECT CAST(year(match_date) - year(match_date) % 10 AS VARCHAR) || 's' AS era, count(*),
                  count(DISTINCT player_id) FROM player_appearances GROUP BY 1"""
    ).fetchall()
    assert len(got) == len(exact)
    for era, rows, players in exact:
        r = got[era]
        assert r["appearances"] == rows
        if players < 100:
            assert r["approx_players"] == players
        else:
            assert abs(r["approx_players"] - players) <= 0.05 * players


def test_goal_minute_quartiles_near_exact_rank(spark, medium_dir):
    flags = {
        (r["match_period"]): sorted(
            m["minute_regulation"] for m in r["minutes"]
        )
        for r in q.tq.goal_flags(spark, medium_dir)
        .filter("minute_regulation IS NOT NULL")
        .groupBy("match_period")
        .agg({"*": "count"})
        .join(
            q.tq.goal_flags(spark, medium_dir).filter("minute_regulation IS NOT NULL").groupBy("match_period")
            .agg(__import__("pyspark.sql.functions", fromlist=["collect_list"]).collect_list(
                __import__("pyspark.sql.functions", fromlist=["struct"]).struct("minute_regulation")).alias("minutes")),
            "match_period",
        )
        .collect()
    }
    for r in q.goal_minute_quantiles_approx(spark, medium_dir).collect():
        minutes = flags[r["match_period"]]
        n = len(minutes)
        assert r["goals"] == n
        assert r["p25"] <= r["p50"] <= r["p75"]
        for p, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            assert v in minutes
            lo = minutes.index(v)
            hi = n - 1 - minutes[::-1].index(v)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
    assert duckdb is not None
