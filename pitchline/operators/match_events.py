"""What happened within matches: their course event by event, and goals while a player was on the pitch.

The events of one match are few by nature, so a window over a match is small. Rows without a
match are left out before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.operators.tournament_marts import distinct_events, known_minute_sql, pitch_spans

#: Kinds of events in the order in which those of the same minute are told.
KINDS = ("goal", "card", "substitution")
# 67' or 45'+2'
MINUTE_LABEL = r"\A([0-9]{1,3})'(?:\+([0-9]{1,3})')?\z"


def match_timeline(goals: DataFrame, bookings: DataFrame, substitutions: DataFrame) -> DataFrame:
    """Every event of every match in order of time, with the score after it.

    Events without a readable minute come last. One goal among them leaves the whole
    match without a running score, as it could belong anywhere.
    """
    def number(group: int) -> str:
        return f'CAST(nullif(regexp_extract(minute_label, r"{MINUTE_LABEL}", {group}), \'\') AS INT)'

    columns = ("match_id", "minute_label", "team_id", "player_id")
    scored = distinct_events(goals, *columns, "home_team", "away_team").selectExpr(
        "*", "0 AS kind", "coalesce(home_team = 1, FALSE) AS _home", "coalesce(away_team = 1, FALSE) AS _away"
    ).drop("home_team", "away_team")
    others = [
        distinct_events(rows, *columns).selectExpr("*", f"{kind} AS kind", "FALSE AS _home", "FALSE AS _away")
        for kind, rows in ((1, bookings), (2, substitutions))
    ]
    events = scored.unionByName(others[0]).unionByName(others[1]).filter("match_id IS NOT NULL")
    timed = events.selectExpr("*", f"{number(1)} AS minute", f"{number(2)} AS _extra").selectExpr(
        "*", "if(minute IS NULL, NULL, coalesce(_extra, 0)) AS stoppage"
    )
    order = "PARTITION BY match_id ORDER BY minute NULLS LAST, stoppage, kind, key_id"
    so_far = f"({order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    unclear = "count_if(kind = 0 AND minute IS NULL) OVER (PARTITION BY match_id) > 0"
    names = ", ".join(f"'{k}'" for k in KINDS)
    return timed.selectExpr(
        "match_id",
        f"CAST(row_number() OVER ({order}) AS INT) AS position",
        f"element_at(array({names}), kind + 1) AS event_type",
        "key_id", "minute", "stoppage", "team_id", "player_id",
        *[f"if({unclear}, NULL, CAST(count_if(_{side}) OVER {so_far} AS INT)) AS {side}_score" for side in ("home", "away")],
    )


def player_on_pitch_goals(
    appearances: DataFrame, substitutions: DataFrame, bookings: DataFrame, matches: DataFrame, goals: DataFrame
) -> DataFrame:
    """Goals for and against each player's team while the player was on the pitch.

    Goals are first counted per match, minute and team. A match then has one short list of
    counts, which each of its players reads for their own minutes, so no pairs of players
    and goals are written out. Matches whose minutes are unknown for a player don't count.
    """
    spans = pitch_spans(appearances, substitutions, bookings, matches).filter("minutes_played IS NOT NULL")
    timed = distinct_events(goals, "match_id", "team_id", "minute_regulation").selectExpr(
        "match_id", "team_id AS scorer", f"{known_minute_sql()} AS minute"
    )
    scored = (
        timed.filter("match_id IS NOT NULL AND scorer IS NOT NULL AND minute IS NOT NULL")
        .groupBy("match_id", "scorer", "minute").agg(F.expr("count(1) AS n"))
        .groupBy("match_id").agg(F.expr("collect_list(struct(scorer, minute, n)) AS goals"))
    )

    def seen(team: str) -> str:
        during = "g.minute > minute_on AND g.minute <= minute_off"
        return f"aggregate(goals, 0L, (total, g) -> total + if({during} AND {team}, g.n, 0L))"

    record = spans.join(scored, "match_id", "left").selectExpr(
        "player_id", "minutes_played", f"{seen('g.scorer = team_id')} AS own", f"{seen('g.scorer <> team_id')} AS other"
    )
    sums = record.groupBy("player_id").agg(
        F.expr("count(1) AS matches"), F.expr("sum(minutes_played) AS minutes"),
        F.expr("coalesce(sum(own), 0L) AS goals_for"), F.expr("coalesce(sum(other), 0L) AS goals_against"),
    )
    return sums.selectExpr("*", "goals_for - goals_against AS goal_difference").selectExpr(
        "*", "CAST(90 * goal_difference AS DOUBLE) / nullif(minutes, 0) AS difference_per_90"
    )
