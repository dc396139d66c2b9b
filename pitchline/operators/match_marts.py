"""Match marts over conformed matches and their team perspectives."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.functions.labels import era_sql, quote, stage_category_sql
from pitchline.functions.numeric import pct_sql, ratio_sql, tenths_sql
from pitchline.operators.ranking import global_rank, top_k
from pitchline.operators.sequence import prefix_totals

PERFORMANCE_COLUMNS = (
    "team", "team_code", "total_matches", "total_wins", "total_draws", "total_losses", "win_rate",
    "total_goals_scored", "total_goals_conceded", "goal_difference", "home_matches", "home_wins",
    "away_matches", "away_wins",
)

FEATURE_COLUMNS = (
    "match_id", "match_date", "tournament_name", "stage_name", "home_team", "away_team", "home_goals",
    "away_goals", "home_result", "home_form_5_win_rate", "home_form_10_win_rate", "home_form_5_avg_goals",
    "home_days_rest", "away_form_5_win_rate", "away_form_10_win_rate", "away_form_5_avg_goals",
    "away_days_rest", "total_meetings", "h2h_team1_wins", "h2h_team2_wins",
)


def _agg(df: DataFrame, keys: Sequence[str], aggs: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.expr(a) for a in aggs])


def team_performance(team_matches: DataFrame) -> DataFrame:
    """Career record per (team, team_code)."""
    agg = _agg(
        team_matches,
        ["team", "team_code"],
        [
            "count(1) AS total_matches",
            "count_if(result = 'W') AS total_wins",
            "count_if(result = 'D') AS total_draws",
            "count_if(result = 'L') AS total_losses",
            "CAST(sum(coalesce(goals_scored, 0)) AS BIGINT) AS total_goals_scored",
            "CAST(sum(coalesce(goals_conceded, 0)) AS BIGINT) AS total_goals_conceded",
            "count_if(is_home) AS home_matches",
            "count_if(is_home AND result = 'W') AS home_wins",
            "count_if(NOT is_home) AS away_matches",
            "count_if(NOT is_home AND result = 'W') AS away_wins",
        ],
    )
    derived = {
        "win_rate": pct_sql("total_wins", "total_matches"),
        "goal_difference": "total_goals_scored - total_goals_conceded",
    }
    return agg.selectExpr(*[f"{derived[c]} AS {c}" if c in derived else c for c in PERFORMANCE_COLUMNS])


def tournament_summary(matches: DataFrame) -> DataFrame:
    """Per tournament totals."""
    agg = _agg(
        matches,
        ["tournament_name"],
        [
            "count(1) AS total_matches",
            "CAST(sum(total_goals) AS BIGINT) AS total_goals",
            "count(total_goals) AS _goal_rows",
            "max(total_goals) AS max_goals_in_match",
            "count_if(match_outcome = 'draw') AS total_draws",
            "CAST(sum(penalty_shootout) AS BIGINT) AS penalty_shootouts",
            "CAST(sum(extra_time) AS BIGINT) AS extra_time_matches",
            "min(match_date) AS start_date",
            "max(match_date) AS end_date",
        ],
    )
    return agg.selectExpr(
        "tournament_name", "total_matches", "total_goals",
        f"{ratio_sql('total_goals', '_goal_rows', 2)} AS avg_goals_per_match",
        "max_goals_in_match", "total_draws", "penalty_shootouts", "extra_time_matches", "start_date", "end_date",
        f"{pct_sql('total_draws', 'total_matches')} AS draw_rate",
    )


PAIR_SQL = (
    "least(home_team, away_team) AS team_1",
    "greatest(home_team, away_team) AS team_2",
    "CASE WHEN home_team = least(home_team, away_team) THEN home_goals ELSE away_goals END AS _t1_goals",
    "CASE WHEN home_team = least(home_team, away_team) THEN away_goals ELSE home_goals END AS _t2_goals",
)


def with_pair(matches: DataFrame) -> DataFrame:
    """Add the unordered pair (team_1 <= team_2) and each team's goals in that order."""
    return matches.selectExpr("*", *PAIR_SQL)


def head_to_head(matches: DataFrame) -> DataFrame:
    """Record of every unordered team pair, wins by ``winner``."""
    return _agg(
        with_pair(matches),
        ["team_1", "team_2"],
        [
            "count(1) AS total_meetings",
            "count_if(winner = team_1) AS team_1_wins",
            "count_if(winner = team_2) AS team_2_wins",
            "count_if(winner = 'Draw') AS draws",
            "CAST(sum(_t1_goals) AS BIGINT) AS team_1_total_goals",
            "CAST(sum(_t2_goals) AS BIGINT) AS team_2_total_goals",
            "min(match_date) AS first_meeting",
            "max(match_date) AS last_meeting",
            "count(DISTINCT tournament_name) AS tournaments_faced",
        ],
    )


def home_advantage(matches: DataFrame) -> DataFrame:
    """Home advantage by (era, stage_name, country_name)."""
    agg = _agg(
        matches.selectExpr("*", f"{era_sql('match_date')} AS era"),
        ["era", "stage_name", "country_name"],
        [
            "count(1) AS total_matches",
            "count_if(match_outcome = 'home_win') AS home_wins",
            "count_if(match_outcome = 'away_win') AS away_wins",
            "count_if(match_outcome = 'draw') AS draws",
            "CAST(sum(home_goals) AS BIGINT) AS total_home_goals",
            "CAST(sum(away_goals) AS BIGINT) AS total_away_goals",
            "avg(home_goals) AS avg_home_goals",
            "avg(away_goals) AS avg_away_goals",
        ],
    )
    return agg.selectExpr(
        "*",
        f"{pct_sql('home_wins', 'total_matches')} AS home_win_rate",
        f"{pct_sql('away_wins', 'total_matches')} AS away_win_rate",
        f"{pct_sql('draws', 'total_matches')} AS draw_rate",
        f"{pct_sql('home_wins - away_wins', 'total_matches')} AS home_advantage_index",
    )


def home_advantage_by_era(advantage: DataFrame) -> DataFrame:
    """Home and away win percentages per era, re-aggregated from ``home_advantage``."""
    agg = _agg(
        advantage,
        ["era"],
        ["CAST(sum(total_matches) AS BIGINT) AS matches", "sum(home_wins) AS _hw", "sum(away_wins) AS _aw"],
    )
    return agg.selectExpr(
        "era", "matches",
        f"{pct_sql('_hw', 'matches')} AS home_win_pct",
        f"{pct_sql('_aw', 'matches')} AS away_win_pct",
    )


def stage_performance(team_matches: DataFrame) -> DataFrame:
    """Each team's record per stage category."""
    agg = _agg(
        team_matches.selectExpr("*", f"{stage_category_sql('stage_name')} AS stage_category"),
        ["team", "team_code", "stage_category"],
        [
            "count(1) AS matches_played",
            "count_if(result = 'W') AS wins",
            "count_if(result = 'D') AS draws",
            "count_if(result = 'L') AS losses",
            "CAST(sum(goals_scored) AS BIGINT) AS goals_scored",
            "CAST(sum(goals_conceded) AS BIGINT) AS goals_conceded",
            "count(DISTINCT tournament_name) AS tournaments_at_stage",
        ],
    )
    return agg.selectExpr(
        "team", "team_code", "stage_category", "matches_played", "wins", "draws", "losses",
        "goals_scored", "goals_conceded", "wins * 3 + draws AS points", "tournaments_at_stage",
        f"{pct_sql('wins', 'matches_played')} AS win_rate",
        f"{ratio_sql('goals_scored', 'matches_played', 2)} AS goals_per_match",
        f"{ratio_sql('goals_conceded', 'matches_played', 2)} AS goals_conceded_per_match",
    )


KNOCKOUT_STAGES = ("quarter_final", "semi_final", "final")


def knockout_specialists(stages: DataFrame, min_matches: int = 5, k: int = 10) -> DataFrame:
    """Top k teams by win rate over qualifying quarter-final, semi-final and final rows."""
    kept = stages.filter(
        f"stage_category IN ({', '.join(quote(s) for s in KNOCKOUT_STAGES)}) AND matches_played >= {min_matches}"
    )
    agg = _agg(
        kept,
        ["team"],
        ["CAST(sum(matches_played) AS BIGINT) AS knockout_matches", "CAST(sum(wins) AS BIGINT) AS knockout_wins"],
    ).selectExpr("*", f"{pct_sql('knockout_wins', 'knockout_matches')} AS knockout_win_rate")
    order = ["knockout_win_rate DESC NULLS LAST", "knockout_matches DESC", "team ASC"]
    return top_k(agg, order, k, position="position").selectExpr(
        "CAST(position AS INT) AS position", "team", "knockout_matches", "knockout_wins", "knockout_win_rate"
    )


GAP_BUCKET_SQL = (
    "CASE WHEN win_rate_gap <= 5 THEN '0-5%' WHEN win_rate_gap <= 10 THEN '5-10%' "
    "WHEN win_rate_gap <= 20 THEN '10-20%' WHEN win_rate_gap <= 30 THEN '20-30%' "
    "WHEN win_rate_gap IS NOT NULL THEN '30%+' END"
)


def upset_analysis(matches: DataFrame, performance: DataFrame) -> DataFrame:
    """Favourite and underdog by career win rate, gap bucket and upset flag per match.

    The rates side has one row per (team, team_code), bounded by the number of
    teams; adaptive execution broadcasts it when its measured size allows.
    """
    h = performance.selectExpr("team AS _h_team", "team_code AS _h_code", "win_rate AS home_win_rate")
    a = performance.selectExpr("team AS _a_team", "team_code AS _a_code", "win_rate AS away_win_rate")
    m = matches.select("match_id", "home_team", "home_team_code", "away_team", "away_team_code", "winner", "match_date")
    j = m.join(h, F.expr("home_team <=> _h_team AND home_team_code <=> _h_code"), "left").join(
        a, F.expr("away_team <=> _a_team AND away_team_code <=> _a_code"), "left"
    )
    step = j.selectExpr(
        "match_id", "home_team", "away_team", "winner", "home_win_rate", "away_win_rate",
        "CASE WHEN home_win_rate >= away_win_rate THEN home_team ELSE away_team END AS favorite",
        "CASE WHEN home_win_rate >= away_win_rate THEN away_team ELSE home_team END AS underdog",
        f"CAST(abs({tenths_sql('home_win_rate')} - {tenths_sql('away_win_rate')}) AS DOUBLE) / 10 AS win_rate_gap",
        "match_date",
    )
    return step.selectExpr(
        "match_id", "home_team", "away_team", "winner", "home_win_rate", "away_win_rate", "favorite", "underdog",
        "win_rate_gap",
        "coalesce(winner = underdog AND win_rate_gap > 0, FALSE) AS is_upset",
        "winner = 'Draw' AS is_draw",
        f"{GAP_BUCKET_SQL} AS gap_bucket",
        f"{era_sql('match_date')} AS era",
    )


def upset_summary(upsets: DataFrame) -> DataFrame:
    """Upset counts and rates per gap bucket."""
    agg = _agg(upsets, ["gap_bucket"], ["count(1) AS total_matches", "count_if(is_upset) AS upsets"])
    return agg.selectExpr("*", f"{pct_sql('upsets', 'total_matches')} AS upset_rate_pct")


def era_trends(matches: DataFrame) -> DataFrame:
    """Per-decade trends; ``distinct_teams`` counts home teams only."""
    agg = _agg(
        matches.selectExpr("*", f"{era_sql('match_date')} AS era"),
        ["era"],
        [
            "count(1) AS total_matches",
            "count(DISTINCT tournament_name) AS tournaments",
            "CAST(sum(total_goals) AS BIGINT) AS total_goals",
            "count(total_goals) AS _goal_rows",
            "max(total_goals) AS max_goals_in_match",
            "count_if(match_outcome = 'home_win') AS home_wins",
            "count_if(match_outcome = 'away_win') AS away_wins",
            "count_if(match_outcome = 'draw') AS draws",
            "CAST(sum(extra_time) AS BIGINT) AS extra_time_matches",
            "CAST(sum(penalty_shootout) AS BIGINT) AS penalty_shootouts",
            "count_if(goal_difference <= 1) AS close_matches",
            "count_if(goal_difference >= 4) AS blowouts",
            "count(DISTINCT home_team) AS distinct_teams",
        ],
    )
    return agg.selectExpr(
        "era", "total_matches", "tournaments", "total_goals",
        f"{ratio_sql('total_goals', '_goal_rows', 2)} AS avg_goals_per_match",
        "max_goals_in_match", "home_wins", "away_wins", "draws", "extra_time_matches", "penalty_shootouts",
        "close_matches", "blowouts", "distinct_teams",
        f"{pct_sql('home_wins', 'total_matches')} AS home_win_rate",
        f"{pct_sql('draws', 'total_matches')} AS draw_rate",
        f"{pct_sql('penalty_shootouts', 'total_matches')} AS penalty_rate",
        f"{pct_sql('close_matches', 'total_matches')} AS close_match_rate",
        f"{pct_sql('blowouts', 'total_matches')} AS blowout_rate",
    )


def team_rankings(performance: DataFrame, min_matches: int = 5) -> DataFrame:
    """Teams with enough matches ranked by win rate and goals, ties sharing a rank."""
    kept = performance.filter(f"total_matches >= {min_matches}")
    ranked = global_rank(kept, "win_rate", "win_rate_rank", descending=True, dense=False)
    return global_rank(ranked, "total_goals_scored", "goals_rank", descending=True, dense=False)


def tournament_dashboard(summary: DataFrame, eras: DataFrame) -> DataFrame:
    """Tournament rows with their decade's home-win and close-match rates."""
    s = summary.selectExpr("*", f"{era_sql('start_date')} AS era")
    e = eras.selectExpr("era AS _era", "home_win_rate AS era_home_win_rate", "close_match_rate AS era_close_match_rate")
    return s.join(e, F.expr("era = _era"), "left").drop("_era")


def recent_form(form: DataFrame, team: str, k: int = 10) -> DataFrame:
    """One team's latest k pre-match form rows, newest first."""
    return top_k(form.filter(f"team = {quote(team)}"), ["match_date DESC NULLS LAST", "match_id DESC"], k)


def _side_features(form: DataFrame) -> DataFrame:
    """Both sides' form rows of each match in one row, via one aggregation by match_id."""
    feats = (
        "named_struct('result', result, 'f5', form_5_win_rate, 'f10', form_10_win_rate, "
        "'g5', form_5_avg_goals_scored, 'rest', days_since_last_match)"
    )
    return _agg(
        form,
        ["match_id"],
        [f"max(CASE WHEN is_home THEN {feats} END) AS _home", f"max(CASE WHEN NOT is_home THEN {feats} END) AS _away"],
    )


_FEATURE_SELECT = (
    "match_id", "match_date", "tournament_name", "stage_name", "home_team", "away_team", "home_goals",
    "away_goals", "_home.result AS home_result", "_home.f5 AS home_form_5_win_rate",
    "_home.f10 AS home_form_10_win_rate", "_home.g5 AS home_form_5_avg_goals", "_home.rest AS home_days_rest",
    "_away.f5 AS away_form_5_win_rate", "_away.f10 AS away_form_10_win_rate", "_away.g5 AS away_form_5_avg_goals",
    "_away.rest AS away_days_rest", "CAST(total_meetings AS BIGINT) AS total_meetings",
    "CAST(h2h_team1_wins AS BIGINT) AS h2h_team1_wins", "CAST(h2h_team2_wins AS BIGINT) AS h2h_team2_wins",
)


def match_features(matches: DataFrame, form: DataFrame, h2h: DataFrame) -> DataFrame:
    """Model feature row per match: both sides' form and rest plus the pair's full head-to-head.

    The head-to-head figures include this and later meetings.
    """
    sides = _side_features(form)
    m = with_pair(matches)
    h = h2h.selectExpr(
        "team_1 AS _h1", "team_2 AS _h2", "total_meetings",
        "team_1_wins AS h2h_team1_wins", "team_2_wins AS h2h_team2_wins",
    )
    j = m.join(sides, "match_id", "left").join(h, F.expr("team_1 <=> _h1 AND team_2 <=> _h2"), "left")
    return j.selectExpr(*_FEATURE_SELECT)


def prior_meetings(matches: DataFrame) -> DataFrame:
    """Per match, the pair's meetings and wins strictly before it in (match_date, match_id) order.

    Null-dated matches neither count as earlier meetings nor get any (all 0).
    A frequent pairing is spread over many tasks.
    """
    m = matches.selectExpr(
        "match_id", "match_date", "winner",
        "least(home_team, away_team) AS team_1", "greatest(home_team, away_team) AS team_2",
    )
    dated = "match_date IS NOT NULL"
    totals = prefix_totals(
        m,
        keys=["team_1", "team_2"],
        order=["match_date", "match_id"],
        values={
            "total_meetings": f"CAST(CASE WHEN {dated} THEN 1 ELSE 0 END AS BIGINT)",
            "h2h_team1_wins": f"CAST(CASE WHEN {dated} AND winner = team_1 THEN 1 ELSE 0 END AS BIGINT)",
            "h2h_team2_wins": f"CAST(CASE WHEN {dated} AND winner = team_2 THEN 1 ELSE 0 END AS BIGINT)",
        },
        inclusive=False,
    )
    return totals.selectExpr(
        "match_id",
        *[f"CASE WHEN {dated} THEN {c} ELSE CAST(0 AS BIGINT) END AS {c}" for c in ("total_meetings", "h2h_team1_wins", "h2h_team2_wins")],
    )


def point_in_time_features(matches: DataFrame, form: DataFrame) -> DataFrame:
    """As ``match_features`` but head-to-head counts only the pair's earlier meetings (leak-free)."""
    sides = _side_features(form)
    prior = prior_meetings(matches)
    j = matches.join(sides, "match_id", "left").join(prior, "match_id", "left")
    return j.selectExpr(*_FEATURE_SELECT)
