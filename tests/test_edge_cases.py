"""Hand-built rows for the boundary, tie and null rules of each operator."""

from __future__ import annotations

import os
import uuid
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from pitchline.functions.labels import stage_category_sql
from pitchline.functions.numeric import pct_sql, ratio_sql
from pitchline.operators import match_marts as mm
from pitchline.operators import player_marts as pm
from pitchline.operators import quality as dq
from pitchline.operators import team_marts as tm
from pitchline.operators.conform import silver_matches
from pitchline.operators.form import team_form
from pitchline.operators.lineage import row_hash_sql
from pitchline.operators.perspectives import team_match_log
from pitchline.sources.layouts import MATCHES
from pitchline.sources.readers import bind_layout, read_csv_permissive
from pitchline.sources.sinks import KeyViolation, replace_table, upsert

NOW = datetime(2026, 12, 31, 12, 0, 0)


def match_rows(spark, rows):
    """Matches in the source layout from dicts; unspecified columns are null."""
    names = [f.name for f in MATCHES.fields]
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, MATCHES).selectExpr(
        "*", "TIMESTAMP '2026-12-31 00:00:00' AS _ingestion_timestamp", "'b1' AS _batch_id", "'h' AS _row_hash"
    )


def game(key, mid, day, stage, home, away, hg, ag, shootout=0, hp=None, ap=None, tournament="T1"):
    return {
        "key_id": key, "match_id": mid, "match_date": day, "stage_name": stage, "tournament_name": tournament,
        "home_team_name": home, "home_team_code": home[:3].upper().strip(), "away_team_name": away,
        "away_team_code": away[:3].upper().strip(), "home_team_score": hg, "away_team_score": ag,
        "penalty_shootout": shootout, "home_team_score_penalties": hp, "away_team_score_penalties": ap,
        "extra_time": 0, "country_name": "X",
    }


@pytest.fixture()
def three_games(spark):
    return silver_matches(
        match_rows(
            spark,
            [
                game(1, "M1", date(2010, 6, 11), "group stage", "A", "B", 2, 0),
                game(2, "M2", date(2010, 6, 15), "group stage", "C", "A", 1, 1),
                game(3, "M3", date(2010, 6, 20), "final", "B", "A", 0, 0, shootout=1, hp=4, ap=3),
            ],
        ),
        NOW,
    )


def test_ratios_round_half_up_exactly(spark):
    row = spark.range(1).selectExpr(
        f"{pct_sql('23', '80')} AS a", f"{ratio_sql('201', '200', 2)} AS b", f"{pct_sql('-1', '16')} AS c",
        f"{pct_sql('1', '0')} AS d",
    ).first()
    assert (row["a"], row["b"], row["c"], row["d"]) == (28.8, 1.01, -6.3, None)


def test_row_hash_separates_moved_nulls(spark):
    df = spark.createDataFrame([("a", None, "b"), ("a", "b", None), ("a", None, "b")], "x string, y string, z string")
    hashes = [r[0] for r in df.selectExpr(row_hash_sql(["x", "y", "z"])).collect()]
    assert hashes[0] != hashes[1] and hashes[0] == hashes[2] and len(hashes[0]) == 32
    plain = [r[0] for r in df.selectExpr(row_hash_sql(["x", "y", "z"], null_safe=False)).collect()]
    assert plain[0] == plain[1]


def test_results_and_trimmed_winner(spark, three_games):
    padded = silver_matches(match_rows(spark, [game(9, "M9", date(2010, 1, 1), "group stage", " Alpha ", "Beta", 1, 0)]), NOW)
    assert padded.first()["winner"] == "Alpha"
    rows = {r["match_id"]: r for r in three_games.collect()}
    assert (rows["M1"]["winner"], rows["M1"]["match_outcome"]) == ("A", "home_win")
    assert (rows["M2"]["winner"], rows["M2"]["match_outcome"]) == ("Draw", "draw")
    assert (rows["M3"]["winner"], rows["M3"]["match_outcome"], rows["M3"]["decided_by_penalties"]) == ("B", "draw", True)


def test_latest_version_of_a_match_wins(spark):
    rows = match_rows(
        spark,
        [
            game(1, "M1", date(2010, 6, 11), "group stage", "A", "B", 2, 0),
            game(1, "M1", date(2010, 6, 11), "group stage", "A", "B", 2, 0),
            game(7, "M1", date(2010, 6, 11), "group stage", "A", "B", 0, 3),
        ],
    )
    out = silver_matches(rows, NOW).collect()
    assert len(out) == 1 and out[0]["winner"] == "B"


def test_hand_computed_marts(spark, three_games):
    log_rows = team_match_log(three_games)
    perf = {r["team"]: r for r in mm.team_performance(log_rows).collect()}
    a = perf["A"]
    assert (a["total_matches"], a["total_wins"], a["total_draws"], a["total_losses"]) == (3, 1, 2, 0)
    assert (a["total_goals_scored"], a["total_goals_conceded"], a["win_rate"]) == (3, 1, 33.3)
    pair = {(r["team_1"], r["team_2"]): r for r in mm.head_to_head(three_games).collect()}[("A", "B")]
    assert (pair["total_meetings"], pair["team_1_wins"], pair["team_2_wins"], pair["draws"]) == (2, 1, 1, 0)
    assert (pair["team_1_total_goals"], pair["team_2_total_goals"]) == (2, 0)
    form = {(r["team"], r["match_id"]): r for r in team_form(log_rows).collect()}
    first, third = form[("A", "M1")], form[("A", "M3")]
    assert first["form_5_matches"] == 0 and first["form_5_wins"] is None and first["form_5_win_rate"] is None
    assert (third["form_5_matches"], third["form_5_points"], third["form_5_win_rate"]) == (2, 4, 50.0)
    assert (third["form_5_avg_goals_scored"], third["days_since_last_match"], third["prev_result"]) == (1.5, 5, "D")
    upsets = {r["match_id"]: r for r in mm.upset_analysis(three_games, mm.team_performance(log_rows)).collect()}
    m3 = upsets["M3"]
    assert (m3["favorite"], m3["underdog"], m3["win_rate_gap"], m3["gap_bucket"], m3["is_upset"]) == (
        "A", "B", 33.3, "30%+", True,
    )
    full = {r["match_id"]: r for r in mm.match_features(three_games, team_form(log_rows), mm.head_to_head(three_games)).collect()}
    pit = {r["match_id"]: r for r in mm.point_in_time_features(three_games, team_form(log_rows)).collect()}
    assert full["M1"]["total_meetings"] == 2 and pit["M1"]["total_meetings"] == 0
    assert (pit["M3"]["total_meetings"], pit["M3"]["h2h_team1_wins"], pit["M3"]["h2h_team2_wins"]) == (1, 1, 0)


def test_form_frames_stop_at_five_and_ten_and_ties_break_on_match_id(spark):
    day = date(2001, 1, 1)
    games = [game(i, f"M{i:02d}", day + timedelta(days=i), "group stage", "A", f"Z{i}", 1, 0) for i in range(1, 12)]
    games.append(game(12, "M00", day + timedelta(days=11), "group stage", "A", "Z12", 0, 1))
    log_rows = team_match_log(silver_matches(match_rows(spark, games), NOW))
    form = {r["match_id"]: r for r in team_form(log_rows).filter("team = 'A'").collect()}
    # M00 and M11 share a date; M00 sorts first.
    assert form["M00"]["team_match_number"] == 11 and form["M11"]["team_match_number"] == 12
    last = form["M11"]
    assert (last["form_5_matches"], last["form_10_matches"], last["form_10_wins"], last["form_5_losses"]) == (5, 10, 9, 1)
    assert last["prev_result"] == "L" and last["days_since_last_match"] == 0


def test_stage_categories(spark):
    names = ["quarter-finals", "final round", "third-place match", "Final", "round of 16", None]
    df = spark.createDataFrame([(n,) for n in names], "stage_name string")
    got = [r[0] for r in df.selectExpr(stage_category_sql("stage_name")).collect()]
    assert got == ["quarter_final", "final", "third_place", "other_knockout", "round_of_16", "other_knockout"]


def _events(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_minute_limits_are_inclusive_and_null_gives_zero(spark):
    schema = "key_id bigint, match_id string, match_date date, minute_regulation int, yellow_card int, red_card int, " \
             "second_yellow_card int, sending_off int"
    rows = [(i, "M", date(2000, 1, 1), m, 1, 0, 0, 0) for i, m in enumerate([15, 16, 30, 31, 74, 75, None])]
    flags = {r["key_id"]: r for r in tm.booking_flags(_events(spark, rows, schema)).collect()}
    assert [flags[i]["is_early_booking"] for i in range(7)] == [1, 1, 1, 0, 0, 0, 0]
    assert [flags[i]["is_late_booking"] for i in range(7)] == [0, 0, 0, 0, 0, 1, 0]
    goals = tm.goal_flags(_events(spark, rows, schema)).orderBy("key_id").collect()
    assert [g["is_early_goal"] for g in goals] == [1, 0, 0, 0, 0, 0, 0]


def test_kick_outcomes_null_is_a_miss(spark):
    df = spark.createDataFrame([(1, 1), (2, 0), (3, None)], "key_id bigint, converted int").withColumn(
        "match_date", F.lit(date(2000, 1, 1))
    )
    got = [(r["is_penalty_scored"], r["is_penalty_missed"]) for r in tm.penalty_flags(df).orderBy("key_id").collect()]
    assert got == [(1, 0), (0, 1), (0, 1)]


def test_discipline_tactics_and_penalty_scores(spark):
    booking_schema = (
        "key_id bigint, team_id string, team_name string, team_code string, match_id string, match_date date, "
        "minute_regulation int, yellow_card int, red_card int, second_yellow_card int, sending_off int"
    )
    d = date(2002, 6, 1)
    bookings = [
        (1, "T", "Team", "TEA", "M1", d, 10, 1, 0, 0, 0),
        (2, "T", "Team", "TEA", "M1", d, 20, 1, 0, 0, 0),
        (3, "T", "Team", "TEA", "M2", d, 50, 1, 0, 0, 0),
        (4, "T", "Team", "TEA", "M2", d, 60, 0, 1, 0, 1),
    ]
    disc = tm.team_discipline_by_year(tm.booking_flags(spark.createDataFrame(bookings, booking_schema))).first()
    assert (disc["aggression_score"], disc["discipline_type"], disc["cards_per_match"]) == (13.0, "Moderate", 2.0)

    sub_schema = "key_id bigint, team_id string, team_name string, team_code string, match_id string, match_date date, " \
                 "minute_regulation int, going_off int, coming_on int"
    subs = [(i, "T", "Team", "TEA", f"M{1 + i % 2}", d, m, i % 2, 1 - i % 2) for i, m in enumerate([10, 50, 60, 80, 85, 90])]
    tac = tm.team_tactics(tm.substitution_flags(spark.createDataFrame(subs, sub_schema))).first()
    assert (tac["tactical_score"], tac["tactical_type"]) == (10.5, "Defensive Manager")

    kick_schema = "key_id bigint, team_id string, team_name string, team_code string, match_id string, match_date date, converted int"
    kicks = [(i, "T", "Team", "TEA", "M1", d, 1 if i < 4 else 0) for i in range(5)]
    pen = tm.team_penalties_by_year(tm.penalty_flags(spark.createDataFrame(kicks, kick_schema))).first()
    assert (pen["penalty_conversion_rate"], pen["clinical_score"], pen["clinical_type"]) == (0.8, 14.0, "Average")


def test_top_scorers_keep_ties(spark):
    df = spark.createDataFrame(
        [("TR1", f"P{i}", "F", "G", "Team", g, "FW") for i, g in enumerate([5, 4, 4, 3])],
        "tournament_id string, player_id string, family_name string, given_name string, team_name string, "
        "num_goals bigint, position_code string",
    )
    got = sorted((r["rank"], r["num_goals"]) for r in pm.top_scorers(df, 2).collect())
    assert got == [(1, 5), (2, 4), (2, 4)]


def test_upsert_keeps_updates_inserts_and_rejects_bad_keys(spark):
    name = f"pitchline_test.upsert_{uuid.uuid4().hex[:8]}"
    replace_table(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), name)
    source = spark.createDataFrame([(2, "B"), (3, "C")], "k int, v string")
    upsert(source, name, ["k"])
    upsert(source, name, ["k"])
    assert sorted(tuple(r) for r in spark.table(name).collect()) == [(1, "a"), (2, "B"), (3, "C")]
    for bad in ([(4, "x"), (4, "y")], [(None, "z")]):
        with pytest.raises(KeyViolation):
            upsert(spark.createDataFrame(bad, "k int, v string"), name, ["k"])
    assert spark.table(name).count() == 3


def test_null_grades(spark):
    def grade(nulls):
        df = spark.createDataFrame([(None if i < nulls else i,) for i in range(100)], "key_id bigint").selectExpr(
            "key_id", "'M' AS match_id", "CAST(NULL AS DATE) AS match_date", "'A' AS home_team_name",
            "'B' AS away_team_name", "'draw' AS result",
        )
        rows = {r["check_name"]: r["status"] for r in dq.bronze_profile(df).collect()}
        return rows["null_key_id"]

    assert [grade(0), grade(4), grade(5)] == ["PASS", "WARN", "FAIL"]


def test_freshness_boundaries(spark):
    now = datetime(2026, 12, 8, 0, 0, 0)
    def status(ts):
        df = spark.createDataFrame([(ts,)], "_ingestion_timestamp timestamp")
        return dq.freshness(df, now, max_hours=168).first()["status"]

    assert status(now - timedelta(hours=168)) == "fresh"
    assert status(now - timedelta(hours=168, seconds=1)) == "stale"
    assert status(None) == "no timestamp"
    report = dq.freshness(spark.createDataFrame([(now - timedelta(days=30),)], "_ingestion_timestamp timestamp"), now)
    with pytest.raises(dq.StaleSourceError):
        dq.enforce_freshness(report, "prod")
    assert dq.enforce_freshness(report, "dev") == "stale"


def test_csv_binds_by_name_reports_drift_and_keeps_bad_rows(spark, scratch):
    folder = os.path.join(scratch, f"csv-{uuid.uuid4().hex[:8]}")
    os.makedirs(folder)
    path = os.path.join(folder, "matches.csv")
    # Made-up rows for the test: reordered header, no key_id column, an extra column,
    # text in an integer column, a short row and a long row.
    lines = [
        "match_id,home_team_name,away_team_name,home_team_score,away_team_score,extra_col",
        "M1,A,B,2,0,x",
        "M2,C,D,two,1,x",
        "M3,E,F",
        "M4,G,H,1,1,x,surplus",
        "M5,I,J,0,0,x",
    ]
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    raw = read_csv_permissive(spark, path)
    drift = {(r["column_name"], r["drift"]) for r in dq.schema_drift(spark, raw.columns, MATCHES).collect()}
    assert ("extra_col", "unexpected") in drift and ("key_id", "missing") in drift
    bound = bind_layout(raw, MATCHES, keep_corrupt=True).cache()
    rows = {r["match_id"]: r for r in bound.collect()}
    assert rows["M1"]["home_team_score"] == 2 and rows["M1"]["_corrupt_record"] is None
    assert {m for m, r in rows.items() if r["_corrupt_record"] is not None} == {"M2", "M3", "M4"}
    bound.unpersist()
