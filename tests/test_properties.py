"""Properties of the ordered operators: partitioning independence and no leakage from later matches."""

from __future__ import annotations

from pyspark.sql import functions as F

from pitchline.operators import match_marts as mm
from pitchline.operators.form import team_form
from pitchline.operators.perspectives import team_match_log
from pitchline.plans import match_queries as q


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_form_survives_repartitioning(spark, small_dir):
    silver = q.silver(spark, small_dir)
    base = _rows(team_form(team_match_log(silver)))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        reshuffled = _rows(team_form(team_match_log(silver.repartition(5, "tournament_name"))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert reshuffled == base


def test_changing_a_match_leaves_its_own_and_earlier_features(spark, small_dir):
    silver = q.silver(spark, small_dir).filter("match_date IS NOT NULL").cache()
    last = silver.orderBy(F.col("match_date").desc(), F.col("match_id").desc()).first()
    changed = silver.withColumn(
        "home_goals", F.when(F.col("match_id") == last["match_id"], F.lit(9)).otherwise(F.col("home_goals"))
    ).withColumn(
        "match_outcome",
        F.when(F.col("match_id") == last["match_id"], F.lit("home_win")).otherwise(F.col("match_outcome")),
    ).withColumn("winner", F.when(F.col("match_id") == last["match_id"], F.col("home_team")).otherwise(F.col("winner")))

    def features(matches):
        return {r["match_id"]: r for r in mm.point_in_time_features(matches, team_form(team_match_log(matches))).collect()}

    before, after = features(silver), features(changed)
    for match_id, row in before.items():
        if match_id == last["match_id"]:
            continue
        assert after[match_id] == row
    own_before, own_after = before[last["match_id"]], after[last["match_id"]]
    for c in ("home_form_5_win_rate", "away_form_5_win_rate", "total_meetings", "h2h_team1_wins", "h2h_team2_wins"):
        assert own_before[c] == own_after[c]
    silver.unpersist()
