"""Reference SQL (DuckDB dialect) of the results about events within matches, line-ups and ids."""

from __future__ import annotations

from pitchline.plans.reference_sql import _distinct, with_ctes
from pitchline.plans.tournament_sql import _ORIGIN

_EVENT_TABLES = (("goal", "goals"), ("card", "bookings"), ("substitution", "substitutions"))
_TIMELINE = " UNION ALL ".join(
    f"SELECT match_id, '{kind}' AS event_type, key_id, minute_label, team_id, player_id, home_team, away_team FROM {_distinct(table)} e"
    for kind, table in _EVENT_TABLES
)
_LABEL = "regexp_full_match(minute_label, '[0-9]{1,3}''(\\+[0-9]{1,3}'')?')"


def _score(side: str) -> str:
    earlier = "(g.minute, g.stoppage, g.key_id) <= (e.minute, e.stoppage, CASE e.event_type WHEN 'goal' THEN e.key_id ELSE 9e18 END)"
    return f"""CASE WHEN NOT EXISTS (FROM timed g WHERE g.match_id = e.match_id AND g.event_type = 'goal' AND g.minute IS NULL)
        THEN (SELECT CAST(count(*) AS INTEGER) FROM timed g WHERE g.match_id = e.match_id AND g.event_type = 'goal'
              AND g.{side}_team = 1 AND (e.minute IS NULL OR {earlier})) END AS {side}_score"""


def _reference(table: str, column: str) -> str:
    kind = "team_id" if column.endswith("_team_id") else column
    parent = {"match_id": "matches", "tournament_id": "matches", "player_id": "players", "team_id": "teams"}[kind]
    orphan = f"{column} IS NOT NULL AND NOT EXISTS (FROM {parent} p WHERE p.{kind} = e.{column})"
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{parent}' AS parent_table, count(*) AS total_rows,
        count(*) FILTER (WHERE {column} IS NULL) AS null_rows, count(*) FILTER (WHERE {orphan}) AS orphan_rows,
        count(DISTINCT {column}) FILTER (WHERE {orphan}) AS orphan_ids,
        CASE WHEN orphan_rows = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM {_distinct(table)} e"""


_EVENT_IDS = ("tournament_id", "match_id", "team_id", "player_id")
_REFERENCES = {
    "matches": ("home_team_id", "away_team_id"),
    "squads": ("tournament_id", "team_id", "player_id"),
    "player_appearances": _EVENT_IDS,
    "goals": (*_EVENT_IDS, "player_team_id"),
    "bookings": _EVENT_IDS,
    "substitutions": _EVENT_IDS,
    "penalty_kicks": _EVENT_IDS,
    "host_countries": ("tournament_id", "team_id"),
}


def _last(stage: str) -> str:
    return f"""(SELECT m.*, o.tournament_id FROM silver m JOIN {_ORIGIN} o USING (match_id)
        WHERE m.stage_name = '{stage}' AND m.winner <> 'Draw'
        QUALIFY row_number() OVER (PARTITION BY o.tournament_id ORDER BY m.match_date DESC NULLS LAST, match_id DESC) = 1)"""


def _place(n: int) -> str:
    return f"""(SELECT max(team) FROM final_table t WHERE t.tournament_id = i.tournament_id AND t.place = {n} HAVING count(*) = 1)"""


EVENT_SQL: dict[str, str] = {
    "match_timeline": f"""
        WITH timed AS (
            SELECT *, CASE WHEN {_LABEL} THEN CAST(string_split(minute_label, '''')[1] AS INTEGER) END AS minute,
                   CASE WHEN {_LABEL} THEN coalesce(TRY_CAST(ltrim(string_split(minute_label, '''')[2], '+') AS INTEGER), 0) END AS stoppage
            FROM ({_TIMELINE}) u WHERE match_id IS NOT NULL)
        SELECT match_id, CAST(row_number() OVER (PARTITION BY match_id ORDER BY minute NULLS LAST, stoppage,
                   list_position(['goal', 'card', 'substitution'], event_type), key_id) AS INTEGER) AS position,
               event_type, key_id, minute, stoppage, team_id, player_id, {_score('home')}, {_score('away')}
        FROM timed e""",
    "lineup_features": f"""
        WITH dates AS (SELECT match_id, min(match_date) AS match_date FROM player_appearances WHERE match_id IS NOT NULL GROUP BY 1),
        caps AS (SELECT DISTINCT match_id, player_id, d.match_date AS day FROM player_appearances JOIN dates d USING (match_id)),
        scored AS (SELECT player_id, d.match_date AS day FROM {_distinct('goals')} e JOIN dates d USING (match_id)
                   WHERE own_goal IS DISTINCT FROM 1),
        starters AS (
            SELECT s.*, (SELECT count(*) FROM caps c WHERE c.player_id = s.player_id AND c.day < s.match_date) AS caps,
                   (SELECT count(*) FROM scored c WHERE c.player_id = s.player_id AND c.day < s.match_date) AS goals,
                   (SELECT min(birth_date) FROM players p WHERE p.player_id = s.player_id) AS born
            FROM (SELECT DISTINCT match_id, team_id, player_id, d.match_date FROM player_appearances JOIN dates d USING (match_id)
                  WHERE starter = 1 AND player_id IS NOT NULL) s)
        SELECT i.match_id, i.team_id, d.match_date, count(s.player_id) AS starters,
               CASE WHEN d.match_date IS NOT NULL THEN count(*) FILTER (WHERE s.caps = 0) END AS debutants,
               avg((d.match_date - s.born) / 365.25) AS avg_age,
               CASE WHEN d.match_date IS NOT NULL THEN avg(s.caps) END AS avg_caps,
               CASE WHEN d.match_date IS NOT NULL THEN avg(s.goals) END AS avg_goals
        FROM (SELECT DISTINCT match_id, team_id FROM player_appearances WHERE match_id IS NOT NULL AND team_id IS NOT NULL) i
        JOIN dates d USING (match_id) LEFT JOIN starters s ON s.match_id = i.match_id AND s.team_id = i.team_id
        GROUP BY i.match_id, i.team_id, d.match_date""",
    "tournament_honours": with_ctes(
        f""", final_table AS (
            SELECT tournament_id, team, rank() OVER (PARTITION BY tournament_id ORDER BY points DESC, difference DESC, scored DESC) AS place
            FROM (SELECT o.tournament_id, team, sum(CASE l.result WHEN 'W' THEN 3 WHEN 'D' THEN 1 ELSE 0 END) AS points,
                         coalesce(sum(goals_scored), 0) - coalesce(sum(goals_conceded), 0) AS difference,
                         coalesce(sum(goals_scored), 0) AS scored
                  FROM team_log l JOIN {_ORIGIN} o USING (match_id) WHERE l.stage_name = 'final round' GROUP BY ALL) s)
        SELECT i.tournament_id,
               CASE WHEN f.match_id IS NULL AND i.ranked THEN {_place(1)} ELSE f.winner END AS champion,
               CASE WHEN f.match_id IS NULL AND i.ranked THEN {_place(2)}
                    WHEN f.winner = f.home_team THEN f.away_team ELSE f.home_team END AS runner_up,
               CASE WHEN f.match_id IS NULL AND i.ranked THEN {_place(3)} ELSE t.winner END AS third_place,
               f.match_id AS final_match_id
        FROM (SELECT o.tournament_id, coalesce(bool_or(m.stage_name = 'final round'), FALSE) AS ranked
              FROM silver m JOIN {_ORIGIN} o USING (match_id) WHERE o.tournament_id IS NOT NULL GROUP BY 1) i
        LEFT JOIN {_last('final')} f USING (tournament_id) LEFT JOIN {_last('third-place match')} t USING (tournament_id)""",
        "silver", "team_log",
    ).replace("\n)\n, final_table", "\n), final_table"),
    "reference_integrity_report": " UNION ALL ".join(
        _reference(table, column) for table, columns in _REFERENCES.items() for column in columns
    ),
}
