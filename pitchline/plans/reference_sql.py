"""Reference SQL (DuckDB dialect) stating what the match and event results contain.

Each statement reads the source datasets registered as views under their own
names (``matches``, ``goals``, ...) and recomputes a result from scratch with
plain window functions and aggregates. The tests compare every Spark result with
its statement, so the statements are written for clarity, not for scale.

Rates use the same exact half-up integer rounding as the Spark side.
"""

from __future__ import annotations


def ratio(num: str, den: str, decimals: int, scale: int = 1) -> str:
    """SQL for ``scale * num / den`` rounded half up (away from zero); null when den is 0."""
    mult = scale * 10**decimals
    n = f"CAST(({num}) AS BIGINT)"
    d = f"CAST(({den}) AS BIGINT)"
    q = f"((2 * abs({n}) * {mult} + abs({d})) // (2 * abs({d})))"
    sign = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -1 ELSE 1 END)"
    return f"(CASE WHEN {d} <> 0 THEN CAST({sign} * {q} AS DOUBLE) / {10**decimals} END)"


def pct(num: str, den: str) -> str:
    return ratio(num, den, 1, 100)


def era(date_expr: str) -> str:
    return f"(CAST(year({date_expr}) - year({date_expr}) % 10 AS VARCHAR) || 's')"


def with_ctes(final: str, *names: str) -> str:
    parts = ",\n".join(f"{n} AS (\n{CTE[n]}\n)" for n in names)
    return f"WITH {parts}\n{final}"


CTE: dict[str, str] = {}

CTE["silver"] = """
SELECT match_id, trim(tournament_name) AS tournament_name, match_date, trim(stage_name) AS stage_name,
       trim(stadium_name) AS stadium_name, trim(city_name) AS city_name, trim(country_name) AS country_name,
       trim(home_team_name) AS home_team, trim(home_team_code) AS home_team_code,
       trim(away_team_name) AS away_team, trim(away_team_code) AS away_team_code,
       home_team_score AS home_goals, away_team_score AS away_goals, extra_time, penalty_shootout,
       coalesce(home_team_score_penalties, 0) AS home_penalties,
       coalesce(away_team_score_penalties, 0) AS away_penalties,
       CASE WHEN penalty_shootout = 1 AND coalesce(home_team_score_penalties, 0) > coalesce(away_team_score_penalties, 0)
                 THEN trim(home_team_name)
            WHEN penalty_shootout = 1 AND coalesce(away_team_score_penalties, 0) > coalesce(home_team_score_penalties, 0)
                 THEN trim(away_team_name)
            WHEN home_team_score > away_team_score THEN trim(home_team_name)
            WHEN away_team_score > home_team_score THEN trim(away_team_name)
            ELSE 'Draw' END AS winner,
       CASE WHEN home_team_score > away_team_score THEN 'home_win'
            WHEN away_team_score > home_team_score THEN 'away_win'
            ELSE 'draw' END AS match_outcome,
       CAST(abs(home_team_score - away_team_score) AS INTEGER) AS goal_difference,
       (penalty_shootout = 1) AS decided_by_penalties,
       CAST(home_team_score + away_team_score AS INTEGER) AS total_goals
FROM (
    SELECT * FROM matches WHERE match_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY key_id DESC) = 1
) latest
"""

CTE["team_log"] = """
SELECT match_id, home_team AS team, home_team_code AS team_code, away_team AS opponent,
       home_goals AS goals_scored, away_goals AS goals_conceded, TRUE AS is_home,
       CASE match_outcome WHEN 'home_win' THEN 'W' WHEN 'away_win' THEN 'L' ELSE 'D' END AS result,
       match_date, tournament_name, stage_name, extra_time, penalty_shootout
FROM silver
UNION ALL
SELECT match_id, away_team, away_team_code, home_team, away_goals, home_goals, FALSE,
       CASE match_outcome WHEN 'home_win' THEN 'L' WHEN 'away_win' THEN 'W' ELSE 'D' END,
       match_date, tournament_name, stage_name, extra_time, penalty_shootout
FROM silver
"""


def _form_cols(n: int) -> str:
    frame = f"(PARTITION BY team ORDER BY match_date ASC NULLS FIRST, match_id, is_home DESC ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"
    cols = [f"count(*) OVER {frame} AS form_{n}_matches"]
    for label, code in (("wins", "W"), ("draws", "D"), ("losses", "L")):
        cols.append(f"CAST(sum(CASE WHEN result = '{code}' THEN 1 ELSE 0 END) OVER {frame} AS BIGINT) AS form_{n}_{label}")
    cols.append(f"CAST(sum(points) OVER {frame} AS BIGINT) AS form_{n}_points")
    cols.append(f"CAST(sum(goals_scored) OVER {frame} AS BIGINT) AS form_{n}_goals_scored")
    cols.append(f"CAST(sum(goals_conceded) OVER {frame} AS BIGINT) AS form_{n}_goals_conceded")
    return ",\n       ".join(cols)


CTE["form_raw"] = f"""
SELECT team, team_code, match_id, match_date, result, goals_scored, goals_conceded, is_home,
       CAST(row_number() OVER (PARTITION BY team ORDER BY match_date ASC NULLS FIRST, match_id, is_home DESC) AS INTEGER)
           AS team_match_number,
       CAST(date_diff('day', lag(match_date) OVER (PARTITION BY team ORDER BY match_date ASC NULLS FIRST, match_id, is_home DESC), match_date) AS INTEGER)
           AS days_since_last_match,
       lag(result) OVER (PARTITION BY team ORDER BY match_date ASC NULLS FIRST, match_id, is_home DESC) AS prev_result,
       points,
       {_form_cols(5)},
       {_form_cols(10)}
FROM (SELECT *, CAST(CASE result WHEN 'W' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS INTEGER) AS points FROM team_log) t
"""

CTE["form"] = f"""
SELECT team, team_code, match_id, match_date, result, goals_scored, goals_conceded, is_home, team_match_number,
       days_since_last_match, prev_result, points,
       form_5_matches, form_5_wins, form_5_draws, form_5_losses, form_5_points, form_5_goals_scored,
       form_5_goals_conceded, {pct('form_5_wins', 'form_5_matches')} AS form_5_win_rate,
       form_10_matches, form_10_wins, form_10_draws, form_10_losses, form_10_points, form_10_goals_scored,
       form_10_goals_conceded, {pct('form_10_wins', 'form_10_matches')} AS form_10_win_rate,
       {ratio('form_5_goals_scored', 'form_5_matches', 2)} AS form_5_avg_goals_scored,
       {ratio('form_5_goals_conceded', 'form_5_matches', 2)} AS form_5_avg_goals_conceded
FROM form_raw
"""

CTE["performance"] = f"""
SELECT team, team_code, total_matches, total_wins, total_draws, total_losses,
       {pct('total_wins', 'total_matches')} AS win_rate,
       total_goals_scored, total_goals_conceded, total_goals_scored - total_goals_conceded AS goal_difference,
       home_matches, home_wins, away_matches, away_wins
FROM (
    SELECT team, team_code, count(*) AS total_matches,
           count(*) FILTER (WHERE result = 'W') AS total_wins,
           count(*) FILTER (WHERE result = 'D') AS total_draws,
           count(*) FILTER (WHERE result = 'L') AS total_losses,
           CAST(sum(coalesce(goals_scored, 0)) AS BIGINT) AS total_goals_scored,
           CAST(sum(coalesce(goals_conceded, 0)) AS BIGINT) AS total_goals_conceded,
           count(*) FILTER (WHERE is_home) AS home_matches,
           count(*) FILTER (WHERE is_home AND result = 'W') AS home_wins,
           count(*) FILTER (WHERE NOT is_home) AS away_matches,
           count(*) FILTER (WHERE NOT is_home AND result = 'W') AS away_wins
    FROM team_log GROUP BY team, team_code
) a
"""

CTE["summary"] = f"""
SELECT tournament_name, total_matches, total_goals,
       {ratio('total_goals', 'goal_rows', 2)} AS avg_goals_per_match,
       max_goals_in_match, total_draws, penalty_shootouts, extra_time_matches, start_date, end_date,
       {pct('total_draws', 'total_matches')} AS draw_rate
FROM (
    SELECT tournament_name, count(*) AS total_matches, CAST(sum(total_goals) AS BIGINT) AS total_goals,
           count(total_goals) AS goal_rows, max(total_goals) AS max_goals_in_match,
           count(*) FILTER (WHERE match_outcome = 'draw') AS total_draws,
           CAST(sum(penalty_shootout) AS BIGINT) AS penalty_shootouts,
           CAST(sum(extra_time) AS BIGINT) AS extra_time_matches,
           min(match_date) AS start_date, max(match_date) AS end_date
    FROM silver GROUP BY tournament_name
) a
"""

CTE["paired"] = """
SELECT *, least(home_team, away_team) AS team_1, greatest(home_team, away_team) AS team_2,
       CASE WHEN home_team = least(home_team, away_team) THEN home_goals ELSE away_goals END AS t1_goals,
       CASE WHEN home_team = least(home_team, away_team) THEN away_goals ELSE home_goals END AS t2_goals
FROM silver
"""

CTE["h2h"] = """
SELECT team_1, team_2, count(*) AS total_meetings,
       count(*) FILTER (WHERE winner = team_1) AS team_1_wins,
       count(*) FILTER (WHERE winner = team_2) AS team_2_wins,
       count(*) FILTER (WHERE winner = 'Draw') AS draws,
       CAST(sum(t1_goals) AS BIGINT) AS team_1_total_goals, CAST(sum(t2_goals) AS BIGINT) AS team_2_total_goals,
       min(match_date) AS first_meeting, max(match_date) AS last_meeting,
       count(DISTINCT tournament_name) AS tournaments_faced
FROM paired GROUP BY team_1, team_2
"""

CTE["advantage"] = f"""
SELECT era, stage_name, country_name, total_matches, home_wins, away_wins, draws, total_home_goals,
       total_away_goals, avg_home_goals, avg_away_goals,
       {pct('home_wins', 'total_matches')} AS home_win_rate,
       {pct('away_wins', 'total_matches')} AS away_win_rate,
       {pct('draws', 'total_matches')} AS draw_rate,
       {pct('home_wins - away_wins', 'total_matches')} AS home_advantage_index
FROM (
    SELECT {era('match_date')} AS era, stage_name, country_name, count(*) AS total_matches,
           count(*) FILTER (WHERE match_outcome = 'home_win') AS home_wins,
           count(*) FILTER (WHERE match_outcome = 'away_win') AS away_wins,
           count(*) FILTER (WHERE match_outcome = 'draw') AS draws,
           CAST(sum(home_goals) AS BIGINT) AS total_home_goals, CAST(sum(away_goals) AS BIGINT) AS total_away_goals,
           avg(home_goals) AS avg_home_goals, avg(away_goals) AS avg_away_goals
    FROM silver GROUP BY ALL
) a
"""

CTE["stages"] = f"""
SELECT team, team_code, stage_category, matches_played, wins, draws, losses, goals_scored, goals_conceded,
       wins * 3 + draws AS points, tournaments_at_stage,
       {pct('wins', 'matches_played')} AS win_rate,
       {ratio('goals_scored', 'matches_played', 2)} AS goals_per_match,
       {ratio('goals_conceded', 'matches_played', 2)} AS goals_conceded_per_match
FROM (
    SELECT team, team_code,
           CASE WHEN contains(stage_name, 'group') THEN 'group_stage'
                WHEN contains(stage_name, 'round of 16') THEN 'round_of_16'
                WHEN contains(stage_name, 'quarter') THEN 'quarter_final'
                WHEN contains(stage_name, 'semi') THEN 'semi_final'
                WHEN contains(stage_name, 'final') THEN 'final'
                WHEN contains(stage_name, 'third') OR contains(stage_name, 'play-off') THEN 'third_place'
                ELSE 'other_knockout' END AS stage_category,
           count(*) AS matches_played,
           count(*) FILTER (WHERE result = 'W') AS wins,
           count(*) FILTER (WHERE result = 'D') AS draws,
           count(*) FILTER (WHERE result = 'L') AS losses,
           CAST(sum(goals_scored) AS BIGINT) AS goals_scored, CAST(sum(goals_conceded) AS BIGINT) AS goals_conceded,
           count(DISTINCT tournament_name) AS tournaments_at_stage
    FROM team_log GROUP BY ALL
) a
"""

CTE["upsets"] = f"""
SELECT match_id, home_team, away_team, winner, home_win_rate, away_win_rate, favorite, underdog, win_rate_gap,
       coalesce(winner = underdog AND win_rate_gap > 0, FALSE) AS is_upset,
       winner = 'Draw' AS is_draw,
       CASE WHEN win_rate_gap <= 5 THEN '0-5%' WHEN win_rate_gap <= 10 THEN '5-10%'
            WHEN win_rate_gap <= 20 THEN '10-20%' WHEN win_rate_gap <= 30 THEN '20-30%'
            WHEN win_rate_gap IS NOT NULL THEN '30%+' END AS gap_bucket,
       {era('match_date')} AS era
FROM (
    SELECT s.match_id, s.home_team, s.away_team, s.winner, s.match_date,
           h.win_rate AS home_win_rate, a.win_rate AS away_win_rate,
           CASE WHEN h.win_rate >= a.win_rate THEN s.home_team ELSE s.away_team END AS favorite,
           CASE WHEN h.win_rate >= a.win_rate THEN s.away_team ELSE s.home_team END AS underdog,
           CAST(abs(round(h.win_rate * 10) - round(a.win_rate * 10)) AS DOUBLE) / 10 AS win_rate_gap
    FROM silver s
    LEFT JOIN performance h ON h.team IS NOT DISTINCT FROM s.home_team AND h.team_code IS NOT DISTINCT FROM s.home_team_code
    LEFT JOIN performance a ON a.team IS NOT DISTINCT FROM s.away_team AND a.team_code IS NOT DISTINCT FROM s.away_team_code
) j
"""

CTE["eras"] = f"""
SELECT era, total_matches, tournaments, total_goals, {ratio('total_goals', 'goal_rows', 2)} AS avg_goals_per_match,
       max_goals_in_match, home_wins, away_wins, draws, extra_time_matches, penalty_shootouts, close_matches,
       blowouts, distinct_teams,
       {pct('home_wins', 'total_matches')} AS home_win_rate,
       {pct('draws', 'total_matches')} AS draw_rate,
       {pct('penalty_shootouts', 'total_matches')} AS penalty_rate,
       {pct('close_matches', 'total_matches')} AS close_match_rate,
       {pct('blowouts', 'total_matches')} AS blowout_rate
FROM (
    SELECT {era('match_date')} AS era, count(*) AS total_matches, count(DISTINCT tournament_name) AS tournaments,
           CAST(sum(total_goals) AS BIGINT) AS total_goals, count(total_goals) AS goal_rows,
           max(total_goals) AS max_goals_in_match,
           count(*) FILTER (WHERE match_outcome = 'home_win') AS home_wins,
           count(*) FILTER (WHERE match_outcome = 'away_win') AS away_wins,
           count(*) FILTER (WHERE match_outcome = 'draw') AS draws,
           CAST(sum(extra_time) AS BIGINT) AS extra_time_matches,
           CAST(sum(penalty_shootout) AS BIGINT) AS penalty_shootouts,
           count(*) FILTER (WHERE goal_difference <= 1) AS close_matches,
           count(*) FILTER (WHERE goal_difference >= 4) AS blowouts,
           count(DISTINCT home_team) AS distinct_teams
    FROM silver GROUP BY 1
) a
"""

CTE["features"] = """
SELECT s.match_id, s.match_date, s.tournament_name, s.stage_name, s.home_team, s.away_team, s.home_goals,
       s.away_goals, h.result AS home_result,
       h.form_5_win_rate AS home_form_5_win_rate, h.form_10_win_rate AS home_form_10_win_rate,
       h.form_5_avg_goals_scored AS home_form_5_avg_goals, h.days_since_last_match AS home_days_rest,
       a.form_5_win_rate AS away_form_5_win_rate, a.form_10_win_rate AS away_form_10_win_rate,
       a.form_5_avg_goals_scored AS away_form_5_avg_goals, a.days_since_last_match AS away_days_rest,
       p.total_meetings, p.team_1_wins AS h2h_team1_wins, p.team_2_wins AS h2h_team2_wins
FROM silver s
LEFT JOIN form h ON h.match_id = s.match_id AND h.is_home
LEFT JOIN form a ON a.match_id = s.match_id AND NOT a.is_home
LEFT JOIN h2h p ON p.team_1 IS NOT DISTINCT FROM least(s.home_team, s.away_team)
               AND p.team_2 IS NOT DISTINCT FROM greatest(s.home_team, s.away_team)
"""

CTE["prior"] = """
SELECT match_id,
       CASE WHEN match_date IS NULL THEN 0 ELSE CAST(coalesce(sum(CASE WHEN match_date IS NOT NULL THEN 1 ELSE 0 END)
            OVER w, 0) AS BIGINT) END AS total_meetings,
       CASE WHEN match_date IS NULL THEN 0 ELSE CAST(coalesce(sum(CASE WHEN match_date IS NOT NULL AND winner = team_1 THEN 1 ELSE 0 END)
            OVER w, 0) AS BIGINT) END AS h2h_team1_wins,
       CASE WHEN match_date IS NULL THEN 0 ELSE CAST(coalesce(sum(CASE WHEN match_date IS NOT NULL AND winner = team_2 THEN 1 ELSE 0 END)
            OVER w, 0) AS BIGINT) END AS h2h_team2_wins
FROM paired
WINDOW w AS (PARTITION BY team_1, team_2 ORDER BY match_date ASC NULLS FIRST, match_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

CTE["pit_features"] = """
SELECT s.match_id, s.match_date, s.tournament_name, s.stage_name, s.home_team, s.away_team, s.home_goals,
       s.away_goals, h.result AS home_result,
       h.form_5_win_rate AS home_form_5_win_rate, h.form_10_win_rate AS home_form_10_win_rate,
       h.form_5_avg_goals_scored AS home_form_5_avg_goals, h.days_since_last_match AS home_days_rest,
       a.form_5_win_rate AS away_form_5_win_rate, a.form_10_win_rate AS away_form_10_win_rate,
       a.form_5_avg_goals_scored AS away_form_5_avg_goals, a.days_since_last_match AS away_days_rest,
       CAST(p.total_meetings AS BIGINT) AS total_meetings, CAST(p.h2h_team1_wins AS BIGINT) AS h2h_team1_wins,
       CAST(p.h2h_team2_wins AS BIGINT) AS h2h_team2_wins
FROM silver s
LEFT JOIN form h ON h.match_id = s.match_id AND h.is_home
LEFT JOIN form a ON a.match_id = s.match_id AND NOT a.is_home
LEFT JOIN prior p ON p.match_id = s.match_id
"""

_FORM_CHAIN = ("silver", "team_log", "form_raw", "form")
_PAIR_CHAIN = ("silver", "paired", "h2h")

MATCH_SQL: dict[str, str] = {
    "team_match_log": with_ctes("SELECT * FROM team_log", "silver", "team_log"),
    "team_form": with_ctes("SELECT * FROM form", *_FORM_CHAIN),
    "team_performance": with_ctes("SELECT * FROM performance", "silver", "team_log", "performance"),
    "tournament_summary": with_ctes("SELECT * FROM summary", "silver", "summary"),
    "head_to_head": with_ctes("SELECT * FROM h2h", *_PAIR_CHAIN),
    "match_features": with_ctes("SELECT * FROM features", *_FORM_CHAIN, "paired", "h2h", "features"),
    "point_in_time_features": with_ctes("SELECT * FROM pit_features", *_FORM_CHAIN, "paired", "prior", "pit_features"),
    "home_advantage": with_ctes("SELECT * FROM advantage", "silver", "advantage"),
    "home_advantage_by_era": with_ctes(
        f"""SELECT era, CAST(sum(total_matches) AS BIGINT) AS matches,
                  {pct('sum(home_wins)', 'sum(total_matches)')} AS home_win_pct,
                  {pct('sum(away_wins)', 'sum(total_matches)')} AS away_win_pct
           FROM advantage GROUP BY era""",
        "silver",
        "advantage",
    ),
    "stage_performance": with_ctes("SELECT * FROM stages", "silver", "team_log", "stages"),
    "knockout_specialists": with_ctes(
        f"""SELECT CAST(row_number() OVER (ORDER BY knockout_win_rate DESC NULLS LAST, knockout_matches DESC, team) AS INTEGER)
                      AS position, team, knockout_matches, knockout_wins, knockout_win_rate
           FROM (SELECT team, CAST(sum(matches_played) AS BIGINT) AS knockout_matches,
                        CAST(sum(wins) AS BIGINT) AS knockout_wins,
                        {pct('sum(wins)', 'sum(matches_played)')} AS knockout_win_rate
                 FROM stages
                 WHERE stage_category IN ('quarter_final', 'semi_final', 'final') AND matches_played >= 5
                 GROUP BY team) k
           ORDER BY position LIMIT 10""",
        "silver",
        "team_log",
        "stages",
    ),
    "upset_analysis": with_ctes("SELECT * FROM upsets", "silver", "team_log", "performance", "upsets"),
    "upset_summary": with_ctes(
        f"""SELECT gap_bucket, count(*) AS total_matches, count(*) FILTER (WHERE is_upset) AS upsets,
                  {pct("count(*) FILTER (WHERE is_upset)", 'count(*)')} AS upset_rate_pct
           FROM upsets GROUP BY gap_bucket""",
        "silver",
        "team_log",
        "performance",
        "upsets",
    ),
    "era_trends": with_ctes("SELECT * FROM eras", "silver", "eras"),
    "team_rankings": with_ctes(
        """SELECT *, CAST(rank() OVER (ORDER BY win_rate DESC NULLS LAST) AS INTEGER) AS win_rate_rank,
                  CAST(rank() OVER (ORDER BY total_goals_scored DESC NULLS LAST) AS INTEGER) AS goals_rank
           FROM performance WHERE total_matches >= 5""",
        "silver",
        "team_log",
        "performance",
    ),
    "tournament_dashboard": with_ctes(
        f"""SELECT t.*, {era('t.start_date')} AS era, e.home_win_rate AS era_home_win_rate,
                  e.close_match_rate AS era_close_match_rate
           FROM summary t LEFT JOIN eras e ON e.era = {era('t.start_date')}""",
        "silver",
        "summary",
        "eras",
    ),
    "recent_form": with_ctes(
        """SELECT * FROM form
           WHERE team = (SELECT team_name FROM teams WHERE team_id = 'T-001')
           ORDER BY match_date DESC NULLS LAST, match_id DESC LIMIT 10""",
        *_FORM_CHAIN,
    ),
    "schema_drift_report": "SELECT CAST(NULL AS VARCHAR) AS column_name, CAST(NULL AS VARCHAR) AS drift WHERE FALSE",
}


# ----------------------------------------------------------------------------- events and team marts


def minute_int(col: str) -> str:
    """Trimmed digit text to INTEGER, anything else null."""
    return (
        f"(CASE WHEN regexp_full_match(trim(CAST({col} AS VARCHAR)), '[0-9]+') "
        f"THEN TRY_CAST(trim(CAST({col} AS VARCHAR)) AS INTEGER) END)"
    )


def _distinct(table: str) -> str:
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY key_id) = 1)"


def _typed_events(table: str) -> str:
    return (
        f"SELECT * REPLACE ({minute_int('minute_regulation')} AS minute_regulation, "
        f"{minute_int('minute_stoppage')} AS minute_stoppage) FROM {_distinct(table)} e"
    )


CTE["goal_flags"] = f"""
SELECT *, CAST(year(match_date) AS INTEGER) AS year,
       CASE WHEN minute_regulation <= 15 THEN 1 ELSE 0 END AS is_early_goal
FROM ({_typed_events('goals')}) g
"""

CTE["booking_flags"] = f"""
SELECT *, CAST(year(match_date) AS INTEGER) AS year,
       CASE WHEN yellow_card = 1 THEN 1 ELSE 0 END AS is_yellow_card,
       CASE WHEN red_card = 1 OR second_yellow_card = 1 THEN 1 ELSE 0 END AS is_red_card,
       CASE WHEN red_card = 1 THEN 1 ELSE 0 END AS is_direct_red,
       CASE WHEN second_yellow_card = 1 THEN 1 ELSE 0 END AS is_indirect_red,
       CASE WHEN sending_off = 1 THEN 1 ELSE 0 END AS is_sending_off,
       CASE WHEN minute_regulation <= 30 THEN 1 ELSE 0 END AS is_early_booking,
       CASE WHEN minute_regulation >= 75 THEN 1 ELSE 0 END AS is_late_booking
FROM ({_typed_events('bookings')}) b
"""

CTE["substitution_flags"] = f"""
SELECT *, CAST(year(match_date) AS INTEGER) AS year,
       CASE WHEN minute_regulation <= 30 THEN 1 ELSE 0 END AS is_early_sub,
       CASE WHEN minute_regulation >= 75 THEN 1 ELSE 0 END AS is_late_sub,
       CASE WHEN coming_on = 1 THEN 1 ELSE 0 END AS is_player_in,
       CASE WHEN going_off = 1 THEN 1 ELSE 0 END AS is_player_out
FROM ({_typed_events('substitutions')}) s
"""

CTE["penalty_flags"] = f"""
SELECT *, CAST(year(match_date) AS INTEGER) AS year,
       CASE WHEN converted = 1 THEN 1 ELSE 0 END AS converted_clean,
       CASE WHEN converted = 1 THEN 1 ELSE 0 END AS is_penalty_scored,
       1 - CASE WHEN converted = 1 THEN 1 ELSE 0 END AS is_penalty_missed
FROM {_distinct('penalty_kicks')} k
"""


def ratio_units(num: str, den: str, decimals: int, scale: int = 1) -> str:
    mult = scale * 10**decimals
    n = f"CAST(({num}) AS BIGINT)"
    d = f"CAST(({den}) AS BIGINT)"
    q = f"((2 * abs({n}) * {mult} + abs({d})) // (2 * abs({d})))"
    return f"(CASE WHEN {d} <> 0 THEN (CASE WHEN ({n} < 0) <> ({d} < 0) THEN -1 ELSE 1 END) * {q} END)"


def _dense(value: str, desc: bool) -> str:
    return f"CAST(dense_rank() OVER (ORDER BY {value} {'DESC' if desc else 'ASC'} NULLS LAST) AS INTEGER)"


def _discipline(keys: str, by_year: bool) -> str:
    reds = (
        "CAST(sum(is_direct_red) AS BIGINT) AS direct_red_cards, CAST(sum(is_indirect_red) AS BIGINT) AS indirect_red_cards,"
        if by_year
        else ""
    )
    dates = ", min(match_date) AS first_match_date, max(match_date) AS last_match_date" if by_year else ""
    return f"""
SELECT *, CAST(score AS DOUBLE) / 100 AS aggression_score,
       CASE WHEN score >= 1500 THEN 'Highly Aggressive' WHEN score >= 800 THEN 'Moderate' ELSE 'Disciplined Team' END
           AS discipline_type
FROM (
    SELECT *, CAST(cpm AS DOUBLE) / 100 AS cards_per_match,
           yellow_cards * 100 + red_cards * 300 + early_fouls * 150 + cpm * 2 AS score
    FROM (
        SELECT *, yellow_cards + red_cards AS total_cards,
               {ratio_units('yellow_cards + red_cards', 'matches_played', 2)} AS cpm
        FROM (
            SELECT {keys}, CAST(sum(is_yellow_card) AS BIGINT) AS yellow_cards,
                   CAST(sum(is_red_card) AS BIGINT) AS red_cards, {reds}
                   count(*) AS total_fouls, count(DISTINCT match_id) AS matches_played,
                   CAST(sum(is_early_booking) AS BIGINT) AS early_fouls,
                   CAST(sum(is_late_booking) AS BIGINT) AS late_fouls {dates}
            FROM booking_flags GROUP BY {keys}
        ) a
    ) b
) c
"""


CTE["discipline_year"] = _discipline("team_id, team_name, team_code, year", True)
CTE["discipline_all"] = _discipline("team_name, team_code", False)

CTE["tactics"] = f"""
SELECT *, CAST(spm AS DOUBLE) / 100 AS subs_per_match, CAST(score AS DOUBLE) / 100 AS tactical_score,
       CASE WHEN early_substitutions > late_substitutions THEN 'Aggressive Manager'
            WHEN late_substitutions > early_substitutions THEN 'Defensive Manager'
            ELSE 'Balanced Strategy' END AS tactical_type
FROM (
    SELECT *, early_substitutions * 150 + late_substitutions * 100 + spm * 2 AS score
    FROM (
        SELECT *, {ratio_units('total_substitutions', 'matches_played', 2)} AS spm
        FROM (
            SELECT team_id, team_name, team_code, year, count(*) AS total_substitutions,
                   count(DISTINCT match_id) AS matches_played,
                   CAST(sum(is_early_sub) AS BIGINT) AS early_substitutions,
                   CAST(sum(is_late_sub) AS BIGINT) AS late_substitutions,
                   CAST(sum(is_player_in) AS BIGINT) AS players_in,
                   CAST(sum(is_player_out) AS BIGINT) AS players_out,
                   min(match_date) AS first_match_date, max(match_date) AS last_match_date
            FROM substitution_flags GROUP BY team_id, team_name, team_code, year
        ) a
    ) b
) c
"""


def _penalties(keys: str, by_year: bool) -> str:
    dates = ", min(match_date) AS first_match_date, max(match_date) AS last_match_date" if by_year else ""
    return f"""
SELECT *, CAST(rate AS DOUBLE) / 100 AS penalty_conversion_rate, CAST(per AS DOUBLE) / 100 AS penalties_per_match,
       rate * 5 + per * 2 AS score
FROM (
    SELECT *, {ratio_units('penalties_scored', 'total_penalties', 2)} AS rate,
           {ratio_units('total_penalties', 'matches_played', 2)} AS per
    FROM (
        SELECT {keys}, count(*) AS total_penalties, CAST(sum(is_penalty_scored) AS BIGINT) AS penalties_scored,
               CAST(sum(is_penalty_missed) AS BIGINT) AS penalties_missed,
               count(DISTINCT match_id) AS matches_played {dates}
        FROM penalty_flags GROUP BY {keys}
    ) a
) b
"""


CTE["penalties_year"] = _penalties("team_id, team_name, team_code, year", True)
CTE["penalties_all"] = _penalties("team_name, team_code", False)

TEAM_SQL: dict[str, str] = {
    "goal_flags": with_ctes("SELECT * FROM goal_flags", "goal_flags"),
    "booking_flags": with_ctes("SELECT * FROM booking_flags", "booking_flags"),
    "substitution_flags": with_ctes("SELECT * FROM substitution_flags", "substitution_flags"),
    "penalty_flags": with_ctes("SELECT * FROM penalty_flags", "penalty_flags"),
    "team_goal_ranking": with_ctes(
        f"""SELECT team_name, team_code, total_goals, {_dense('total_goals', True)} AS rank,
                  CASE WHEN {_dense('total_goals', True)} = 1 THEN 'Yes' ELSE 'No' END AS is_top_team
           FROM (SELECT team_name, team_code, count(*) AS total_goals FROM goal_flags GROUP BY ALL) a""",
        "goal_flags",
    ),
    "top_team_per_year": with_ctes(
        """SELECT year, team_name, team_code, total_goals, matches_played
           FROM (SELECT year, team_name, team_code, count(*) AS total_goals, count(DISTINCT match_id) AS matches_played
                 FROM goal_flags GROUP BY ALL) a
           QUALIFY row_number() OVER (PARTITION BY year ORDER BY total_goals DESC, matches_played ASC,
                                      team_name ASC NULLS LAST, team_code ASC NULLS LAST) = 1""",
        "goal_flags",
    ),
    "team_discipline_by_year": with_ctes(
        f"""SELECT team_id, team_name, team_code, year, yellow_cards, red_cards, direct_red_cards, indirect_red_cards,
                  total_fouls, matches_played, early_fouls, late_fouls, first_match_date, last_match_date,
                  total_cards, cards_per_match, aggression_score, discipline_type,
                  {_dense('score', True)} AS rank,
                  CASE WHEN {_dense('score', True)} = 1 THEN 'Yes' ELSE 'No' END AS is_most_aggressive_team,
                  {_dense('score', False)} AS discipline_rank,
                  CASE WHEN {_dense('score', False)} = 1 THEN 'Yes' ELSE 'No' END AS is_most_disciplined_team
           FROM discipline_year""",
        "booking_flags",
        "discipline_year",
    ),
    "team_discipline": with_ctes(
        f"""SELECT team_name, team_code, yellow_cards, red_cards, total_fouls, matches_played, early_fouls, late_fouls,
                  total_cards, cards_per_match, aggression_score, discipline_type,
                  {_dense('score', True)} AS aggression_rank,
                  CASE WHEN {_dense('score', True)} = 1 THEN 'Yes' ELSE 'No' END AS is_most_aggressive_team,
                  {_dense('score', False)} AS discipline_rank,
                  CASE WHEN {_dense('score', False)} = 1 THEN 'Yes' ELSE 'No' END AS is_most_disciplined_team
           FROM discipline_all""",
        "booking_flags",
        "discipline_all",
    ),
    "team_tactics": with_ctes(
        f"""SELECT team_id, team_name, team_code, year, total_substitutions, matches_played, early_substitutions,
                  late_substitutions, players_in, players_out, first_match_date, last_match_date, subs_per_match,
                  tactical_score, tactical_type, {_dense('score', True)} AS rank,
                  CASE WHEN {_dense('score', True)} = 1 THEN 'Yes' ELSE 'No' END AS is_best_tactical_team
           FROM tactics""",
        "substitution_flags",
        "tactics",
    ),
    "team_penalties_by_year": with_ctes(
        f"""SELECT team_id, team_name, team_code, year, total_penalties, penalties_scored, penalties_missed,
                  matches_played, first_match_date, last_match_date, penalty_conversion_rate, penalties_per_match,
                  CAST(score AS DOUBLE) / 100 AS clinical_score,
                  CASE WHEN rate >= 85 THEN 'Highly Clinical' WHEN rate >= 65 THEN 'Average' ELSE 'Wasteful' END
                      AS clinical_type,
                  {_dense('score', True)} AS rank,
                  CASE WHEN {_dense('score', True)} = 1 THEN 'Yes' ELSE 'No' END AS is_best_clinical_team,
                  {_dense('rate', False)} AS waste_rank,
                  CASE WHEN {_dense('rate', False)} = 1 THEN 'Yes' ELSE 'No' END AS is_most_wasteful_team
           FROM penalties_year""",
        "penalty_flags",
        "penalties_year",
    ),
    "team_penalties": with_ctes(
        f"""SELECT team_name, team_code, total_penalties, penalties_scored, penalties_missed, matches_played,
                  penalty_conversion_rate, penalties_per_match, {_dense('total_penalties', True)} AS penalty_rank,
                  CASE WHEN {_dense('total_penalties', True)} = 1 THEN 'Yes' ELSE 'No' END AS is_most_penalty_team
           FROM penalties_all""",
        "penalty_flags",
        "penalties_all",
    ),
}


# ----------------------------------------------------------------------------- player analysis

CTE["gender"] = """
SELECT player_id AS g_player_id, CASE WHEN female = 1 THEN 'Female' ELSE 'Male' END AS gender
FROM players QUALIFY row_number() OVER (PARTITION BY player_id) = 1
"""

CTE["positions"] = """
SELECT player_id AS s_player_id, tournament_id AS s_tournament_id, position_name, position_code
FROM squads WHERE position_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY player_id, tournament_id ORDER BY position_code, position_name NULLS FIRST) = 1
"""

_PLAYER_KEY = "player_id, family_name, given_name, team_name"

_PLAYER_MEASURES = {
    "goals": ("goals", "count(*) AS num_goals"),
    "bookings": (
        "bookings",
        "count(*) AS num_bookings, count(*) FILTER (WHERE yellow_card = 1) AS yellow_cards, "
        "count(*) FILTER (WHERE red_card = 1) AS red_cards",
    ),
    "substitutions": (
        "substitutions",
        "CAST(sum(coming_on) AS BIGINT) AS times_subbed_on, CAST(sum(going_off) AS BIGINT) AS times_subbed_off",
    ),
    "penalties": (
        "penalty_kicks",
        "count(*) FILTER (WHERE converted = 1) AS penalty_shootout_goals, count(*) AS num_penalty_kicks",
    ),
}


def _player_agg(kind: str, per_tournament: bool) -> str:
    table, measures = _PLAYER_MEASURES[kind]
    keys = _PLAYER_KEY + (", tournament_id" if per_tournament else "")
    base = f"SELECT {keys}, {measures} FROM {_distinct(table)} e GROUP BY {keys}"
    if per_tournament:
        return f"""
SELECT a.*, g.gender, p.position_name, p.position_code
FROM ({base}) a
LEFT JOIN gender g ON g.g_player_id = a.player_id
LEFT JOIN positions p ON p.s_player_id = a.player_id AND p.s_tournament_id = a.tournament_id
"""
    return f"""
SELECT a.*, g.gender FROM ({base}) a LEFT JOIN gender g ON g.g_player_id = a.player_id
"""


for _kind in _PLAYER_MEASURES:
    CTE[f"{_kind}_by_tournament"] = _player_agg(_kind, True)
    CTE[f"{_kind}_all"] = _player_agg(_kind, False)

CTE["latest_position"] = """
SELECT player_id, tournament_id, position_name, position_code FROM squads WHERE player_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY tournament_id DESC NULLS LAST,
                           position_code ASC NULLS LAST, position_name ASC NULLS LAST) = 1
"""

_DISPLAY = "CASE WHEN given_name = 'not applicable' THEN family_name ELSE given_name || ' ' || family_name END"

CTE["career"] = f"""
SELECT g.player_id, g.family_name, g.given_name, g.team_name, {_DISPLAY.replace('given_name', 'g.given_name').replace('family_name', 'g.family_name')} AS player_name,
       g.gender, g.num_goals AS career_goals,
       CAST(coalesce(b.career_bookings, 0) AS BIGINT) AS career_bookings,
       CAST(coalesce(b.yellow_cards, 0) AS BIGINT) AS yellow_cards,
       CAST(coalesce(b.red_cards, 0) AS BIGINT) AS red_cards,
       CAST(coalesce(s.career_subs_on, 0) AS BIGINT) AS career_subs_on,
       CAST(coalesce(s.career_subs_off, 0) AS BIGINT) AS career_subs_off,
       CAST(coalesce(k.penalty_shootout_goals, 0) AS BIGINT) AS penalty_shootout_goals,
       CAST(coalesce(k.num_penalty_kicks, 0) AS BIGINT) AS num_penalty_kicks,
       l.position_name, l.position_code
FROM goals_all g
LEFT JOIN (SELECT player_id, team_name, sum(num_bookings) AS career_bookings, sum(yellow_cards) AS yellow_cards,
                  sum(red_cards) AS red_cards FROM bookings_all GROUP BY ALL) b
       ON b.player_id = g.player_id AND b.team_name = g.team_name
LEFT JOIN (SELECT player_id, team_name, sum(times_subbed_on) AS career_subs_on, sum(times_subbed_off) AS career_subs_off
           FROM substitutions_all GROUP BY ALL) s
       ON s.player_id = g.player_id AND s.team_name = g.team_name
LEFT JOIN (SELECT player_id, team_name, sum(penalty_shootout_goals) AS penalty_shootout_goals,
                  sum(num_penalty_kicks) AS num_penalty_kicks FROM penalties_all GROUP BY ALL) k
       ON k.player_id = g.player_id AND k.team_name = g.team_name
LEFT JOIN latest_position l ON l.player_id = g.player_id
"""


def _coverage(cte: str, name: str) -> str:
    return (
        f"SELECT '{name}' AS table_name, count(*) AS total_rows, count(position_code) AS rows_with_position, "
        f"{pct('count(position_code)', 'count(*)')} AS coverage_pct FROM {cte}"
    )


PLAYER_SQL: dict[str, str] = {
    "player_goals_by_tournament": with_ctes("SELECT * FROM goals_by_tournament", "gender", "positions", "goals_by_tournament"),
    "player_goals": with_ctes("SELECT * FROM goals_all", "gender", "goals_all"),
    "player_bookings_by_tournament": with_ctes(
        "SELECT * FROM bookings_by_tournament", "gender", "positions", "bookings_by_tournament"
    ),
    "player_bookings": with_ctes("SELECT * FROM bookings_all", "gender", "bookings_all"),
    "player_substitutions_by_tournament": with_ctes(
        "SELECT * FROM substitutions_by_tournament", "gender", "positions", "substitutions_by_tournament"
    ),
    "player_substitutions": with_ctes("SELECT * FROM substitutions_all", "gender", "substitutions_all"),
    "player_penalties_by_tournament": with_ctes(
        "SELECT * FROM penalties_by_tournament", "gender", "positions", "penalties_by_tournament"
    ),
    "player_penalties": with_ctes("SELECT * FROM penalties_all", "gender", "penalties_all"),
    "top_scorers": with_ctes(
        f"""SELECT tournament_id, rank, player_id, {_DISPLAY} AS player_name, team_name, num_goals, position_code
           FROM (SELECT *, CAST(rank() OVER (PARTITION BY tournament_id ORDER BY num_goals DESC) AS INTEGER) AS rank
                 FROM goals_by_tournament) r
           WHERE rank <= 5""",
        "gender",
        "positions",
        "goals_by_tournament",
    ),
    "latest_position": with_ctes("SELECT * FROM latest_position", "latest_position"),
    "player_career_summary": with_ctes(
        "SELECT * FROM career", "gender", "goals_all", "bookings_all", "substitutions_all", "penalties_all",
        "latest_position", "career",
    ),
    "player_appearance_counts": f"""
        SELECT player_id, tournament_id, count(match_id) AS num_matches,
               count(*) FILTER (WHERE starter = 1) AS starts, count(*) FILTER (WHERE substitute = 1) AS sub_appearances
        FROM {_distinct('player_appearances')} a GROUP BY player_id, tournament_id""",
    "position_enrichment_coverage": with_ctes(
        " UNION ALL ".join(
            _coverage(cte, name)
            for cte, name in (
                ("goals_by_tournament", "player_goals_by_tournament"),
                ("bookings_by_tournament", "player_bookings_by_tournament"),
                ("substitutions_by_tournament", "player_substitutions_by_tournament"),
                ("penalties_by_tournament", "player_penalties_by_tournament"),
            )
        ),
        "gender", "positions", "goals_by_tournament", "bookings_by_tournament", "substitutions_by_tournament",
        "penalties_by_tournament",
    ),
}


# ----------------------------------------------------------------------------- model data

MODEL_FEATURES = (
    "home_form_5_win_rate", "home_form_10_win_rate", "home_form_5_avg_goals", "home_days_rest",
    "away_form_5_win_rate", "away_form_10_win_rate", "away_form_5_avg_goals", "away_days_rest",
    "total_meetings", "h2h_team1_wins", "h2h_team2_wins",
)
_LABEL = "CASE home_result WHEN 'W' THEN 0 WHEN 'D' THEN 1 WHEN 'L' THEN 2 END"

CTE["training"] = f"""
SELECT match_id, match_date, {', '.join(MODEL_FEATURES)}, CAST({_LABEL} AS INTEGER) AS label,
       CASE WHEN year(match_date) < 2014 THEN 'train' ELSE 'test' END AS split
FROM pit_features
WHERE match_date IS NOT NULL AND {_LABEL} IS NOT NULL AND {' AND '.join(f'{c} IS NOT NULL' for c in MODEL_FEATURES)}
"""

_PIT_CHAIN = (*_FORM_CHAIN, "paired", "prior", "pit_features")

MODEL_SQL: dict[str, str] = {
    "outcome_training_set": with_ctes("SELECT * FROM training", *_PIT_CHAIN, "training"),
    "class_distribution": with_ctes(
        f"""SELECT s.split, CAST(l.label AS INTEGER) AS label, CAST(coalesce(c.n, 0) AS BIGINT) AS rows,
                  {ratio('coalesce(c.n, 0)', 'sum(coalesce(c.n, 0)) OVER (PARTITION BY s.split)', 3)} AS share
           FROM (VALUES ('train'), ('test'), ('all')) s(split)
           CROSS JOIN (VALUES (0), (1), (2)) l(label)
           LEFT JOIN (SELECT split, label, count(*) AS n FROM training GROUP BY ALL
                      UNION ALL SELECT 'all', label, count(*) FROM training GROUP BY label) c
             ON c.split = s.split AND c.label = l.label""",
        *_PIT_CHAIN,
        "training",
    ),
    "feature_profile": with_ctes(
        " UNION ALL ".join(
            f"SELECT '{c}' AS feature, count(*) AS total_rows, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
            f"min(match_date) AS min_date, max(match_date) AS max_date FROM pit_features"
            for c in MODEL_FEATURES
        ),
        *_PIT_CHAIN,
    ),
    "target_correlation": with_ctes(
        " UNION ALL ".join(
            f"""SELECT '{c}' AS feature,
                       CASE WHEN count(*) FILTER (WHERE {c} IS NOT NULL AND y IS NOT NULL) >= 2
                                 AND var_samp(CASE WHEN y IS NOT NULL THEN CAST({c} AS DOUBLE) END) > 0
                                 AND var_samp(CASE WHEN {c} IS NOT NULL THEN y END) > 0
                            THEN corr(CAST({c} AS DOUBLE), y) END AS correlation,
                       count(*) FILTER (WHERE {c} IS NOT NULL AND y IS NOT NULL) AS pairs
                FROM (SELECT *, CAST({_LABEL} AS DOUBLE) AS y FROM pit_features WHERE match_date IS NOT NULL) f"""
            for c in MODEL_FEATURES
        ),
        *_PIT_CHAIN,
    ),
}


QUALITY_SQL: dict[str, str] = {
    "duplicate_key_report": " UNION ALL ".join(
        f"""SELECT '{name}' AS table_name, total_rows, distinct_keys, total_rows - distinct_keys AS duplicate_rows,
                   CASE WHEN total_rows = distinct_keys THEN 'PASS' ELSE 'FAIL' END AS status
            FROM (SELECT (SELECT count(*) FROM {name}) AS total_rows,
                         (SELECT count(*) FROM (SELECT DISTINCT {keys} FROM {name}) d) AS distinct_keys) t"""
        for name, keys in (
            ("matches", "match_id"), ("teams", "team_id"), ("players", "player_id"),
            ("squads", "tournament_id, player_id"), ("player_appearances", "match_id, player_id"),
            ("goals", "goal_id"), ("bookings", "booking_id"), ("substitutions", "substitution_id"),
            ("penalty_kicks", "penalty_kick_id"),
        )
    ),
}


PLAYER_SQL["player_scoring_rates"] = f"""
SELECT player_id, matches_played, goals, goals_per_match,
       CAST(rank() OVER (ORDER BY goals_per_match DESC NULLS LAST) AS INTEGER) AS rate_rank
FROM (
    SELECT p.player_id, p.matches_played, CAST(coalesce(g.goals, 0) AS BIGINT) AS goals,
           {ratio('coalesce(g.goals, 0)', 'p.matches_played', 2)} AS goals_per_match
    FROM (SELECT player_id, count(DISTINCT match_id) AS matches_played
          FROM {_distinct('player_appearances')} a WHERE player_id IS NOT NULL GROUP BY player_id) p
    LEFT JOIN (SELECT player_id, count(*) AS goals FROM {_distinct('goals')} g
               WHERE player_id IS NOT NULL AND coalesce(own_goal, 0) <> 1 GROUP BY player_id) g
           ON g.player_id = p.player_id
    WHERE p.matches_played >= 5
) r
"""
