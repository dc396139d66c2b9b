"""Player analysis: per-player aggregates, enrichment and gold tables.

A player key is (player_id, family_name, given_name, team_name) as given, so a
career splits by team name; own goals count for the player who scored them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.functions.labels import display_name_sql
from pitchline.operators.team_marts import distinct_events

PLAYER_KEY = ("player_id", "family_name", "given_name", "team_name")


def bypass_null_key(df: DataFrame, key: str, build, added: Sequence[tuple[str, str]]) -> DataFrame:
    """Run ``build`` (a chain of left joins on ``key``) only over rows whose key is set.

    Rows with a null key can never match; in a shuffle join they would all hash to
    one task. They skip the joins and get typed nulls for the ``added`` (name,
    type) columns instead.
    """
    keyed = build(df.filter(f"`{key}` IS NOT NULL"))
    unkeyed = df.filter(f"`{key}` IS NULL").selectExpr("*", *[f"CAST(NULL AS {t}) AS `{n}`" for n, t in added])
    return keyed.unionByName(unkeyed.select(*keyed.columns))


def enrich_with_gender(df: DataFrame, players: DataFrame) -> DataFrame:
    """``gender``: Female when the player's row has female = 1, Male for any other value, null without a row.

    Players hold one row per player_id; the dimension side is reduced to
    (player_id, gender) before the join.
    """
    dim = players.selectExpr(
        "player_id AS _g_player_id", "CASE WHEN female = 1 THEN 'Female' ELSE 'Male' END AS gender"
    ).dropDuplicates(["_g_player_id"])
    return df.join(dim, F.expr("player_id = _g_player_id"), "left").drop("_g_player_id")


def squad_positions(squads: DataFrame) -> DataFrame:
    """One position per (player_id, tournament_id): the smallest position code, then name."""
    return (
        squads.filter("position_code IS NOT NULL")
        .groupBy("player_id", "tournament_id")
        .agg(F.expr("min(struct(position_code, position_name)) AS _pos"))
        .selectExpr("player_id", "tournament_id", "_pos.position_name AS position_name", "_pos.position_code AS position_code")
    )


def enrich_with_position(df: DataFrame, squads: DataFrame) -> DataFrame:
    """Squad position of (player_id, tournament_id); null when the squad lists none."""
    pos = squad_positions(squads).selectExpr(
        "player_id AS _s_player_id", "tournament_id AS _s_tournament_id", "position_name", "position_code"
    )
    cond = F.expr("player_id = _s_player_id AND tournament_id = _s_tournament_id")
    return df.join(pos, cond, "left").drop("_s_player_id", "_s_tournament_id")


def _aggregate(events: DataFrame, per_tournament: bool, aggs: Sequence[str]) -> DataFrame:
    keys = list(PLAYER_KEY) + (["tournament_id"] if per_tournament else [])
    return distinct_events(events).groupBy(*keys).agg(*[F.expr(a) for a in aggs])


def goals_per_player(goals: DataFrame, per_tournament: bool) -> DataFrame:
    """``num_goals`` per player key (and tournament)."""
    return _aggregate(goals, per_tournament, ["count(1) AS num_goals"])


def bookings_per_player(bookings: DataFrame, per_tournament: bool) -> DataFrame:
    """Bookings, yellow cards and straight red cards per player key."""
    return _aggregate(
        bookings,
        per_tournament,
        ["count(1) AS num_bookings", "count_if(yellow_card = 1) AS yellow_cards", "count_if(red_card = 1) AS red_cards"],
    )


def substitutions_per_player(subs: DataFrame, per_tournament: bool) -> DataFrame:
    """Times subbed on and off per player key."""
    return _aggregate(
        subs,
        per_tournament,
        ["CAST(sum(coming_on) AS BIGINT) AS times_subbed_on", "CAST(sum(going_off) AS BIGINT) AS times_subbed_off"],
    )


def penalties_per_player(kicks: DataFrame, per_tournament: bool) -> DataFrame:
    """Shoot-out kicks scored and taken per player key."""
    return _aggregate(
        kicks,
        per_tournament,
        ["count_if(converted = 1) AS penalty_shootout_goals", "count(1) AS num_penalty_kicks"],
    )


def enrich(df: DataFrame, players: DataFrame, squads: DataFrame | None) -> DataFrame:
    """Gender always; squad position for per-tournament aggregates. Rows without a player id skip the joins."""
    added = [("gender", "string")]
    if squads is not None:
        added += [("position_name", "string"), ("position_code", "string")]

    def build(rows: DataFrame) -> DataFrame:
        out = enrich_with_gender(rows, players)
        return enrich_with_position(out, squads) if squads is not None else out

    return bypass_null_key(df, "player_id", build, added)


def top_scorers(goals_by_tournament: DataFrame, n: int = 10) -> DataFrame:
    """Top scorers per tournament with ties kept: rank by goals (1, 2, 2, 4) and keep rank <= n.

    A tournament's group is its scorers, bounded by its squads; the rank filter is
    planned as a per-group limit before the window.
    """
    ranked = goals_by_tournament.selectExpr(
        "*", "rank() OVER (PARTITION BY tournament_id ORDER BY num_goals DESC) AS _rank"
    ).filter(f"_rank <= {n}")
    return ranked.selectExpr(
        "tournament_id", "CAST(_rank AS INT) AS rank", "player_id",
        f"{display_name_sql('given_name', 'family_name')} AS player_name", "team_name", "num_goals", "position_code",
    )


def latest_position(squads: DataFrame) -> DataFrame:
    """Each player's position in their greatest tournament_id; smallest position code on ties."""
    order = "tournament_id DESC NULLS LAST, position_code ASC NULLS LAST, position_name ASC NULLS LAST"
    return (
        squads.filter("player_id IS NOT NULL")
        .selectExpr(
            "player_id", "tournament_id", "position_name", "position_code",
            f"row_number() OVER (PARTITION BY player_id ORDER BY {order}) AS _r",
        )
        .filter("_r = 1")
        .drop("_r")
    )


def _per_player_team(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sum a career aggregate to one row per (player_id, team_name) so a join never multiplies rows."""
    return (
        df.filter("player_id IS NOT NULL AND team_name IS NOT NULL")
        .groupBy("player_id", "team_name")
        .agg(*[F.expr(f"CAST(sum({c}) AS BIGINT) AS {c}") for c in cols])
    )


CAREER_COLUMNS = (
    "player_id", "family_name", "given_name", "team_name", "player_name", "gender", "career_goals",
    "career_bookings", "yellow_cards", "red_cards", "career_subs_on", "career_subs_off",
    "penalty_shootout_goals", "num_penalty_kicks", "position_name", "position_code",
)


def player_career_summary(
    player_goals: DataFrame,
    player_bookings: DataFrame,
    player_subs: DataFrame,
    player_kicks: DataFrame,
    squads: DataFrame,
) -> DataFrame:
    """Career line per scoring player and team; non-scorers are absent."""
    b = _per_player_team(
        player_bookings.withColumnRenamed("num_bookings", "career_bookings"),
        ["career_bookings", "yellow_cards", "red_cards"],
    )
    s = _per_player_team(
        player_subs.withColumnRenamed("times_subbed_on", "career_subs_on").withColumnRenamed(
            "times_subbed_off", "career_subs_off"
        ),
        ["career_subs_on", "career_subs_off"],
    )
    k = _per_player_team(player_kicks, ["penalty_shootout_goals", "num_penalty_kicks"])
    pos = latest_position(squads).selectExpr("player_id AS _l_player_id", "position_name", "position_code")
    def build(rows: DataFrame) -> DataFrame:
        for side in (b, s, k):
            renamed = side.withColumnRenamed("player_id", "_r_player_id").withColumnRenamed("team_name", "_r_team_name")
            cond = F.expr("player_id = _r_player_id AND team_name = _r_team_name")
            rows = rows.join(renamed, cond, "left").drop("_r_player_id", "_r_team_name")
        return rows.join(pos, F.expr("player_id = _l_player_id"), "left").drop("_l_player_id")

    added = [(c, "bigint") for c in ("career_bookings", "yellow_cards", "red_cards", "career_subs_on",
                                     "career_subs_off", "penalty_shootout_goals", "num_penalty_kicks")]
    added += [("position_name", "string"), ("position_code", "string")]
    out = bypass_null_key(player_goals.withColumnRenamed("num_goals", "career_goals"), "player_id", build, added)
    zero_filled = (
        "career_bookings", "yellow_cards", "red_cards", "career_subs_on", "career_subs_off",
        "penalty_shootout_goals", "num_penalty_kicks",
    )
    exprs = {c: f"CAST(coalesce({c}, 0) AS BIGINT) AS {c}" for c in zero_filled}
    exprs["player_name"] = f"{display_name_sql('given_name', 'family_name')} AS player_name"
    return out.selectExpr(*[exprs.get(c, f"`{c}`") for c in CAREER_COLUMNS])


def appearance_counts(appearances: DataFrame) -> DataFrame:
    """Matches, starts and substitute appearances per (player_id, tournament_id)."""
    return distinct_events(appearances).groupBy("player_id", "tournament_id").agg(
        F.expr("count(match_id) AS num_matches"),
        F.expr("count_if(starter = 1) AS starts"),
        F.expr("count_if(substitute = 1) AS sub_appearances"),
    )


def scoring_rates(goals: DataFrame, appearances: DataFrame, min_matches: int = 5) -> DataFrame:
    """Goals per match played for every player with at least ``min_matches`` matches, ranked.

    Matches played are the distinct match ids of a player's appearance rows; goals
    are the player's goals excluding own goals. The rate is rounded half up to two
    decimals and ranked over all kept players, ties sharing a rank (1, 2, 2, 4).
    """
    from pitchline.functions.numeric import ratio_sql
    from pitchline.operators.ranking import global_rank

    played = (
        distinct_events(appearances)
        .filter("player_id IS NOT NULL")
        .groupBy("player_id")
        .agg(F.expr("count(DISTINCT match_id) AS matches_played"))
    )
    scored = (
        distinct_events(goals)
        .filter("player_id IS NOT NULL AND coalesce(own_goal, 0) <> 1")
        .groupBy(F.expr("player_id AS _g_player_id"))
        .agg(F.expr("count(1) AS goals"))
    )
    kept = played.filter(f"matches_played >= {min_matches}").join(scored, F.expr("player_id = _g_player_id"), "left")
    rates = kept.selectExpr(
        "player_id", "matches_played", "coalesce(goals, 0) AS goals",
        f"{ratio_sql('coalesce(goals, 0)', 'matches_played', 2)} AS goals_per_match",
    )
    return global_rank(rates, "goals_per_match", "rate_rank", descending=True, dense=False)
