"""Reference SQL (DuckDB dialect) of the results that join matches with events, squads and hosts."""

from __future__ import annotations

from pitchline.plans.reference_sql import (
    _FORM_CHAIN,
    _PIT_CHAIN,
    MODEL_FEATURES,
    _distinct,
    minute_int,
    pct,
    ratio,
    with_ctes,
)

# The feed's row behind each conformed match.
_ORIGIN = """(SELECT * FROM matches WHERE match_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY key_id DESC) = 1)"""


def _minute(alias: str) -> str:
    m = minute_int(f"{alias}.minute_regulation")
    return f"(CASE WHEN {m} BETWEEN 0 AND 120 THEN {m} END)"


def _host_side(side: str, cond: str) -> str:
    wins = f"count(*) FILTER (WHERE {cond} AND result = 'W')"
    played = f"count(*) FILTER (WHERE {cond})"
    return (
        f"{played} AS {side}_matches, {wins} AS {side}_wins, count(*) FILTER (WHERE {cond} AND result = 'D') AS {side}_draws, "
        f"count(*) FILTER (WHERE {cond} AND result = 'L') AS {side}_losses, {pct(wins, played)} AS {side}_win_rate"
    )


def _count(table: str, cond: str, keys: str = "player_id = k.player_id AND e.tournament_id = k.tournament_id") -> str:
    return f"(SELECT count(*) FROM {_distinct(table)} e WHERE e.{keys} AND {cond})"


def _drift(feature: str) -> str:
    limits = ", ".join(
        f"(SELECT min(v) FROM ranked WHERE 10 * upto >= {k} * total)" for k in range(1, 10)
    )
    return f"""
SELECT y.year, '{feature}' AS feature, y.year_rows, t.train_mean, y.year_mean, s.psi
FROM (SELECT CAST(year(match_date) AS INTEGER) AS year, count(*) AS year_rows, avg(CAST({feature} AS DOUBLE)) AS year_mean
      FROM training WHERE split = 'test' GROUP BY 1) y
CROSS JOIN (SELECT avg(CAST({feature} AS DOUBLE)) AS train_mean FROM training WHERE split = 'train') t
LEFT JOIN (
    WITH ranked AS (
        SELECT CAST({feature} AS DOUBLE) AS v, count(*) OVER (ORDER BY {feature}) AS upto, count(*) OVER () AS total
        FROM training WHERE split = 'train'),
    placed AS (
        SELECT CASE WHEN split = 'test' THEN year(match_date) END AS year,
               len(list_filter((SELECT [{limits}]), lambda l: l < CAST({feature} AS DOUBLE))) AS place
        FROM training),
    shares AS (
        SELECT p.year, i.place, greatest(count(*) FILTER (WHERE p.place = i.place) / count(*), 0.0001) AS share
        FROM placed p CROSS JOIN range(10) i(place) GROUP BY p.year, i.place)
    SELECT q.year, sum((q.share - p.share) * ln(q.share / p.share)) AS psi
    FROM shares q JOIN shares p ON p.year IS NULL AND q.year IS NOT NULL AND p.place = q.place GROUP BY q.year
) s ON s.year = y.year"""


TOURNAMENT_SQL: dict[str, str] = {
    "group_standings": with_ctes(
        f"""SELECT *, CAST(rank() OVER (PARTITION BY tournament_id, stage_name, group_name
                           ORDER BY points DESC, goal_difference DESC, goals_for DESC) AS INTEGER) AS position
        FROM (SELECT *, goals_for - goals_against AS goal_difference, 3 * wins + draws AS points
              FROM (SELECT o.tournament_id, l.stage_name, o.group_name, l.team, count(*) AS played,
                           count(*) FILTER (WHERE l.result = 'W') AS wins, count(*) FILTER (WHERE l.result = 'D') AS draws,
                           count(*) FILTER (WHERE l.result = 'L') AS losses,
                           CAST(coalesce(sum(l.goals_scored), 0) AS BIGINT) AS goals_for,
                           CAST(coalesce(sum(l.goals_conceded), 0) AS BIGINT) AS goals_against
                    FROM team_log l JOIN {_ORIGIN} o USING (match_id) WHERE o.group_stage = '1' GROUP BY ALL) s) t""",
        "silver", "team_log",
    ),
    "host_country_advantage": with_ctes(
        f"""SELECT team_id, team_name, tournaments_hosted, host_matches, host_wins, host_draws, host_losses, host_win_rate,
                   other_matches, other_wins, other_draws, other_losses, other_win_rate,
                   round(host_win_rate - other_win_rate, 1) AS win_rate_gain
        FROM (SELECT h.team_id, (SELECT min(team_name) FROM teams t WHERE t.team_id = h.team_id) AS team_name,
                     (SELECT count(DISTINCT tournament_id) FROM host_countries c WHERE c.team_id = h.team_id) AS tournaments_hosted,
                     {_host_side('host', 'at_home')}, {_host_side('other', 'NOT at_home')}
              FROM (SELECT DISTINCT team_id FROM host_countries) h
              LEFT JOIN (SELECT CASE WHEN l.is_home THEN o.home_team_id ELSE o.away_team_id END AS team_id, l.result,
                                EXISTS (SELECT 1 FROM host_countries c WHERE c.tournament_id = o.tournament_id AND c.team_id =
                                        CASE WHEN l.is_home THEN o.home_team_id ELSE o.away_team_id END) AS at_home
                         FROM team_log l JOIN {_ORIGIN} o USING (match_id)) r ON r.team_id = h.team_id
              GROUP BY h.team_id) x""",
        "silver", "team_log",
    ),
    "match_event_reconciliation": with_ctes(
        f"""SELECT * EXCLUDE known, CASE WHEN NOT known THEN 'no_match' WHEN home_goals IS NULL OR away_goals IS NULL THEN 'no_score'
                          WHEN home_goals <> home_goal_events OR away_goals <> away_goal_events THEN 'goals_differ'
                          WHEN home_penalties <> home_kicks_scored OR away_penalties <> away_kicks_scored
                              THEN 'shootout_differs' ELSE 'ok' END AS status
        FROM (SELECT i.match_id, s.home_goals, s.away_goals, coalesce(g.h, 0) AS home_goal_events,
                     coalesce(g.a, 0) AS away_goal_events, s.home_penalties, s.away_penalties,
                     coalesce(k.h, 0) AS home_kicks_scored, coalesce(k.a, 0) AS away_kicks_scored, s.match_id IS NOT NULL AS known
              FROM (SELECT match_id FROM silver UNION SELECT match_id FROM goals UNION SELECT match_id FROM penalty_kicks) i
              LEFT JOIN silver s USING (match_id)
              LEFT JOIN (SELECT match_id, count(*) FILTER (WHERE home_team = 1) AS h, count(*) FILTER (WHERE away_team = 1) AS a
                         FROM {_distinct('goals')} e GROUP BY 1) g USING (match_id)
              LEFT JOIN (SELECT match_id, count(*) FILTER (WHERE home_team = 1) AS h, count(*) FILTER (WHERE away_team = 1) AS a
                         FROM {_distinct('penalty_kicks')} e WHERE converted = 1 GROUP BY 1) k USING (match_id)
              WHERE i.match_id IS NOT NULL) j""",
        "silver",
    ),
    "player_minutes_played": with_ctes(
        f"""SELECT *, CASE WHEN minute_on IS NOT NULL AND minute_off IS NOT NULL
                          THEN CAST(greatest(minute_off - minute_on, 0) AS INTEGER) END AS minutes_played
        FROM (SELECT p.match_id, p.player_id,
                     CAST(CASE WHEN p.started THEN 0 WHEN i.n = i.known THEN i.first END AS INTEGER) AS minute_on,
                     CAST(CASE WHEN coalesce(o.n = o.known, TRUE)
                               THEN least(CASE WHEN s.extra_time = 1 THEN 120 ELSE 90 END, coalesce(o.first, 999)) END AS INTEGER) AS minute_off
              FROM (SELECT match_id, player_id, coalesce(bool_or(starter = 1), FALSE) AS started FROM player_appearances
                    WHERE match_id IS NOT NULL AND player_id IS NOT NULL GROUP BY ALL) p
              LEFT JOIN (SELECT match_id, player_id, count(*) AS n, count({_minute('e')}) AS known, min({_minute('e')}) AS first
                         FROM substitutions e WHERE coming_on = 1 GROUP BY ALL) i USING (match_id, player_id)
              LEFT JOIN (SELECT match_id, player_id, count(*) AS n, count(m) AS known, min(m) AS first
                         FROM (SELECT match_id, player_id, {_minute('e')} AS m FROM substitutions e WHERE going_off = 1
                               UNION ALL SELECT match_id, player_id, {_minute('e')} FROM bookings e WHERE sending_off = 1) u
                         GROUP BY ALL) o USING (match_id, player_id)
              LEFT JOIN silver s USING (match_id)) x""",
        "silver",
    ),
    "player_tournament_record": f"""
        SELECT *, {ratio('num_goals', 'num_matches', 2)} AS goals_per_match, {ratio('num_bookings', 'num_matches', 2)} AS bookings_per_match
        FROM (SELECT k.player_id, k.tournament_id,
                     {_count('player_appearances', 'match_id IS NOT NULL')} AS num_matches,
                     {_count('player_appearances', 'starter = 1')} AS starts, {_count('goals', 'TRUE')} AS num_goals,
                     {_count('bookings', 'TRUE')} AS num_bookings, {_count('bookings', 'yellow_card = 1')} AS yellow_cards,
                     {_count('bookings', 'red_card = 1')} AS red_cards,
                     {_count('substitutions', 'coming_on = 1')} AS times_subbed_on,
                     {_count('substitutions', 'going_off = 1')} AS times_subbed_off,
                     {_count('penalty_kicks', 'TRUE')} AS num_penalty_kicks,
                     {_count('penalty_kicks', 'converted = 1')} AS penalty_shootout_goals
              FROM ({' UNION '.join(f'SELECT player_id, tournament_id FROM {t}' for t in
                    ('player_appearances', 'goals', 'bookings', 'substitutions', 'penalty_kicks'))}) k
              WHERE k.player_id IS NOT NULL AND k.tournament_id IS NOT NULL) r""",
    "tournament_entry_form": with_ctes(
        f"""SELECT q.tournament_id, q.team, q.as_of_date, f.match_id AS feature_match_id, f.match_date AS feature_date,
                   f.form_5_matches, f.form_5_points, f.form_5_win_rate, f.form_10_win_rate, f.form_5_avg_goals_scored,
                   f.form_5_avg_goals_conceded
        FROM (SELECT DISTINCT tournament_id, trim(team_name) AS team, d.as_of_date FROM squads
              LEFT JOIN (SELECT o.tournament_id, min(match_date) AS as_of_date FROM {_ORIGIN} o GROUP BY 1) d USING (tournament_id)
              WHERE tournament_id IS NOT NULL AND team_name IS NOT NULL) q
        LEFT JOIN form f ON f.team = q.team AND f.match_date <= q.as_of_date
        QUALIFY row_number() OVER (PARTITION BY q.tournament_id, q.team
                                   ORDER BY f.match_date DESC NULLS LAST, f.team_match_number DESC NULLS LAST) = 1""",
        *_FORM_CHAIN,
    ),
    "team_head_to_head_form": with_ctes(
        f"""SELECT match_id, is_home, team, opponent, match_date, n AS h2h_5_matches, wins AS h2h_5_wins, draws AS h2h_5_draws,
                   losses AS h2h_5_losses, scored AS h2h_5_goals_scored, conceded AS h2h_5_goals_conceded, {pct('wins', 'n')} AS h2h_5_win_rate
        FROM (SELECT l.match_id, l.is_home, l.team, l.opponent, l.match_date, count(p.match_id) AS n,
                     CAST(sum(CASE WHEN p.winner = l.team THEN 1 WHEN p.match_id IS NOT NULL THEN 0 END) AS BIGINT) AS wins,
                     CAST(sum(CASE WHEN p.winner = 'Draw' THEN 1 WHEN p.match_id IS NOT NULL THEN 0 END) AS BIGINT) AS draws,
                     CAST(sum(CASE WHEN p.winner = l.opponent THEN 1 WHEN p.match_id IS NOT NULL THEN 0 END) AS BIGINT) AS losses,
                     CAST(sum(CASE WHEN p.home_team = l.team THEN p.home_goals ELSE p.away_goals END) AS BIGINT) AS scored,
                     CAST(sum(CASE WHEN p.home_team = l.team THEN p.away_goals ELSE p.home_goals END) AS BIGINT) AS conceded
              FROM team_log l
              LEFT JOIN (SELECT c.match_id AS later, p.*, row_number() OVER (PARTITION BY c.match_id
                                ORDER BY p.match_date DESC, p.match_id DESC) AS back
                         FROM paired c JOIN paired p ON p.team_1 = c.team_1 AND p.team_2 = c.team_2
                              AND c.team_1 <> c.team_2 AND (p.match_date, p.match_id) < (c.match_date, c.match_id)
                              AND p.match_date IS NOT NULL AND c.match_date IS NOT NULL
                              AND c.home_team IS NOT NULL AND c.away_team IS NOT NULL
                              AND p.home_team IS NOT NULL AND p.away_team IS NOT NULL) p ON p.later = l.match_id AND p.back <= 5
              GROUP BY ALL) x""",
        "silver", "team_log", "paired",
    ),
    "feature_drift_report": with_ctes(
        " UNION ALL ".join(f"SELECT * FROM ({_drift(c)})" for c in MODEL_FEATURES), *_PIT_CHAIN, "training"
    ),
}

TOURNAMENT_SQL["tournament_cross_summary"] = with_ctes(
    f"""SELECT t.*, s.top_scorer_goals, s.top_scorer_ids, {_count('bookings', 'TRUE', 'tournament_id = t.tournament_id')} AS total_bookings,
               {_count('bookings', 'yellow_card = 1', 'tournament_id = t.tournament_id')} AS yellow_cards,
               {_count('bookings', 'red_card = 1', 'tournament_id = t.tournament_id')} AS red_cards,
               {_count('substitutions', 'coming_on = 1', 'tournament_id = t.tournament_id')} AS substitutions,
               {_count('penalty_kicks', 'TRUE', 'tournament_id = t.tournament_id')} AS shootout_kicks,
               {_count('penalty_kicks', 'converted = 1', 'tournament_id = t.tournament_id')} AS shootout_goals
    FROM (SELECT o.tournament_id, min(m.tournament_name) AS tournament_name, count(*) AS total_matches,
                 CAST(sum(m.total_goals) AS BIGINT) AS total_goals, CAST(sum(m.penalty_shootout) AS BIGINT) AS penalty_shootouts
          FROM silver m JOIN {_ORIGIN} o USING (match_id) WHERE o.tournament_id IS NOT NULL GROUP BY 1) t
    LEFT JOIN (SELECT tournament_id, n AS top_scorer_goals, list(player_id ORDER BY player_id) AS top_scorer_ids
               FROM (SELECT tournament_id, player_id, count(*) AS n FROM {_distinct('goals')} e WHERE player_id IS NOT NULL GROUP BY 1, 2
                     QUALIFY rank() OVER (PARTITION BY tournament_id ORDER BY count(*) DESC) = 1) w GROUP BY ALL) s
           ON s.tournament_id = t.tournament_id""",
    "silver",
)
