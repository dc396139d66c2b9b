"""Point-in-time lookup against a brute-force answer, and appearance counts."""

from __future__ import annotations

from datetime import datetime

from pitchline.operators.lookups import point_in_time_lookup, with_appearances


def test_point_in_time_lookup_matches_brute_force(spark):
    t = datetime
    features = [
        ("A", t(2020, 1, 1, 10), 1.0), ("A", t(2020, 1, 3, 9), 2.0), ("A", t(2020, 1, 3, 12), 3.0),
        ("B", t(2020, 1, 2, 0), 7.0), (None, t(2020, 1, 1, 0), 9.0),
    ]
    spine = [
        ("A", t(2019, 12, 31, 0), 0), ("A", t(2020, 1, 1, 10), 1), ("A", t(2020, 1, 3, 10), 2),
        ("A", t(2020, 1, 5, 0), 3), ("B", t(2020, 1, 1, 0), 4), ("B", t(2020, 1, 9, 0), 5),
        ("C", t(2020, 1, 9, 0), 6), (None, t(2020, 1, 2, 0), 7), ("A", t(2020, 1, 3, 9), 8),
    ]
    fdf = spark.createDataFrame(features, "team string, at timestamp, rating double")
    sdf = spark.createDataFrame(spine, "team string, at timestamp, row_id int")
    got = {r["row_id"]: r["rating"] for r in point_in_time_lookup(sdf, fdf, ["team"], "at").collect()}

    def brute(team, at):
        rows = [f for f in features if f[0] == team and f[1] <= at]
        return max(rows, key=lambda f: f[1])[2] if rows else None

    assert got == {row_id: brute(team, at) for team, at, row_id in spine}


def test_plain_lookup_and_appearance_counts(spark):
    spine = spark.createDataFrame([("A", 1), ("B", 2)], "team string, n int")
    feats = spark.createDataFrame([("A", 5.0)], "team string, rating double")
    got = {r["team"]: r["rating"] for r in point_in_time_lookup(spine, feats, ["team"]).collect()}
    assert got == {"A": 5.0, "B": None}
    apps = spark.createDataFrame(
        [("P1", "T1", "M1"), ("P1", "T1", "M2"), ("P1", "T1", None), ("P2", "T1", "M1")],
        "player_id string, tournament_id string, match_id string",
    )
    base = spark.createDataFrame([("P1", "T1"), ("P3", "T1")], "player_id string, tournament_id string")
    assert {r["player_id"]: r["num_matches"] for r in with_appearances(base, apps).collect()} == {"P1": 2, "P3": 0}
