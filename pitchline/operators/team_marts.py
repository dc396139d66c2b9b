"""Team analysis: flagged event tables and team marts.

Scores combine ratios that are first rounded to two decimals. They are summed in
exact hundredths, so thresholds and ranks never depend on binary rounding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.functions.labels import band_sql, flag_sql
from pitchline.functions.numeric import ratio_units_sql, units_to_double_sql
from pitchline.operators.ranking import rank_and_flag


def distinct_events(events: DataFrame, key: str = "key_id") -> DataFrame:
    """One row per event key; rows repeated with the same key are copies and count once.

    Nearly all keys differ, so rows are dealt out by key before they are compared: comparing
    them where they are read would hold a whole part of a file in memory and remove little.
    """
    return events.repartition(key).dropDuplicates([key])


def with_year(df: DataFrame) -> DataFrame:
    """``year`` of ``match_date``."""
    cols = [f"`{c}`" for c in df.columns if c != "year"]
    return df.selectExpr(*cols, "year(match_date) AS year")


def _flags(df: DataFrame, flags: dict[str, str]) -> DataFrame:
    return with_year(distinct_events(df)).selectExpr("*", *[f"{flag_sql(c)} AS {n}" for n, c in flags.items()])


def goal_flags(goals: DataFrame) -> DataFrame:
    """Goals with year and ``is_early_goal`` (minute <= 15)."""
    return _flags(goals, {"is_early_goal": "minute_regulation <= 15"})


def booking_flags(bookings: DataFrame) -> DataFrame:
    """Bookings with year and card, sending-off and timing flags.

    ``is_red_card`` counts straight reds and second yellows.
    """
    return _flags(
        bookings,
        {
            "is_yellow_card": "yellow_card = 1",
            "is_red_card": "red_card = 1 OR second_yellow_card = 1",
            "is_direct_red": "red_card = 1",
            "is_indirect_red": "second_yellow_card = 1",
            "is_sending_off": "sending_off = 1",
            "is_early_booking": "minute_regulation <= 30",
            "is_late_booking": "minute_regulation >= 75",
        },
    )


def substitution_flags(subs: DataFrame) -> DataFrame:
    """Substitutions with year, timing and in / out flags."""
    return _flags(
        subs,
        {
            "is_early_sub": "minute_regulation <= 30",
            "is_late_sub": "minute_regulation >= 75",
            "is_player_in": "coming_on = 1",
            "is_player_out": "going_off = 1",
        },
    )


def penalty_flags(kicks: DataFrame) -> DataFrame:
    """Shoot-out kicks with scored / missed flags; a null outcome is a miss."""
    scored = flag_sql("converted = 1")
    return with_year(distinct_events(kicks)).selectExpr(
        "*", f"{scored} AS converted_clean", f"{scored} AS is_penalty_scored", f"1 - {scored} AS is_penalty_missed"
    )


# ----------------------------------------------------------------------------- marts


def team_goal_ranking(goal_events: DataFrame) -> DataFrame:
    """Teams by all-time goals credited, dense-ranked, leader flagged."""
    agg = goal_events.groupBy("team_name", "team_code").agg(F.expr("count(1) AS total_goals"))
    return rank_and_flag(agg, "total_goals", "rank", "is_top_team").select(
        "team_name", "team_code", "total_goals", "rank", "is_top_team"
    )


def top_team_per_year(goal_events: DataFrame) -> DataFrame:
    """The single highest-scoring team of each year.

    Ties go to fewer matches played, then the smaller team name and code. The
    window runs over the aggregated (year, team) table, whose size is bounded by
    years x teams.
    """
    agg = with_year(goal_events).groupBy("year", "team_name", "team_code").agg(
        F.expr("count(1) AS total_goals"), F.expr("count(DISTINCT match_id) AS matches_played")
    )
    order = "total_goals DESC, matches_played ASC, team_name ASC NULLS LAST, team_code ASC NULLS LAST"
    return agg.selectExpr("*", f"row_number() OVER (PARTITION BY year ORDER BY {order}) AS _r").filter("_r = 1").selectExpr(
        "CAST(year AS INT) AS year", "team_name", "team_code", "total_goals", "matches_played"
    )


def _agg(df: DataFrame, keys: list[str], aggs: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.expr(a) for a in aggs])


def _discipline_agg(flags: DataFrame, keys: list[str], split_reds: bool, dates: bool) -> DataFrame:
    aggs = ["CAST(sum(is_yellow_card) AS BIGINT) AS yellow_cards", "CAST(sum(is_red_card) AS BIGINT) AS red_cards"]
    if split_reds:
        aggs += [
            "CAST(sum(is_direct_red) AS BIGINT) AS direct_red_cards",
            "CAST(sum(is_indirect_red) AS BIGINT) AS indirect_red_cards",
        ]
    aggs += [
        "count(1) AS total_fouls",
        "count(DISTINCT match_id) AS matches_played",
        "CAST(sum(is_early_booking) AS BIGINT) AS early_fouls",
        "CAST(sum(is_late_booking) AS BIGINT) AS late_fouls",
    ]
    if dates:
        aggs += ["min(match_date) AS first_match_date", "max(match_date) AS last_match_date"]
    step = _agg(flags, keys, aggs).selectExpr(
        "*", "yellow_cards + red_cards AS total_cards",
        f"{ratio_units_sql('yellow_cards + red_cards', 'matches_played', 2)} AS _cpm",
    ).selectExpr("*", "yellow_cards * 100 + red_cards * 300 + early_fouls * 150 + _cpm * 2 AS _score")
    return step.selectExpr(
        "*",
        f"{units_to_double_sql('_cpm')} AS cards_per_match",
        f"{units_to_double_sql('_score')} AS aggression_score",
        f"{band_sql('_score', [(1500, 'Highly Aggressive'), (800, 'Moderate')], 'Disciplined Team')} AS discipline_type",
    )


def team_discipline_by_year(booking_events: DataFrame) -> DataFrame:
    """Team discipline per year, ranked both ways across all years."""
    keys = ["team_id", "team_name", "team_code", "year"]
    agg = _discipline_agg(booking_events, keys, split_reds=True, dates=True)
    ranked = rank_and_flag(agg, "_score", "rank", "is_most_aggressive_team", descending=True)
    ranked = rank_and_flag(ranked, "_score", "discipline_rank", "is_most_disciplined_team", descending=False)
    return ranked.selectExpr(
        "team_id", "team_name", "team_code", "CAST(year AS INT) AS year", "yellow_cards", "red_cards",
        "direct_red_cards", "indirect_red_cards", "total_fouls", "matches_played", "early_fouls", "late_fouls",
        "first_match_date", "last_match_date", "total_cards", "cards_per_match", "aggression_score",
        "discipline_type", "rank", "is_most_aggressive_team", "discipline_rank", "is_most_disciplined_team",
    )


def team_discipline(booking_events: DataFrame) -> DataFrame:
    """All-time team discipline, ranked most and least aggressive."""
    agg = _discipline_agg(booking_events, ["team_name", "team_code"], split_reds=False, dates=False)
    ranked = rank_and_flag(agg, "_score", "aggression_rank", "is_most_aggressive_team", descending=True)
    ranked = rank_and_flag(ranked, "_score", "discipline_rank", "is_most_disciplined_team", descending=False)
    return ranked.select(
        "team_name", "team_code", "yellow_cards", "red_cards", "total_fouls", "matches_played", "early_fouls",
        "late_fouls", "total_cards", "cards_per_match", "aggression_score", "discipline_type", "aggression_rank",
        "is_most_aggressive_team", "discipline_rank", "is_most_disciplined_team",
    )


def team_tactics(sub_events: DataFrame) -> DataFrame:
    """Substitution habits per team and year with a tactical score and manager type."""
    agg = _agg(
        sub_events,
        ["team_id", "team_name", "team_code", "year"],
        [
            "count(1) AS total_substitutions",
            "count(DISTINCT match_id) AS matches_played",
            "CAST(sum(is_early_sub) AS BIGINT) AS early_substitutions",
            "CAST(sum(is_late_sub) AS BIGINT) AS late_substitutions",
            "CAST(sum(is_player_in) AS BIGINT) AS players_in",
            "CAST(sum(is_player_out) AS BIGINT) AS players_out",
            "min(match_date) AS first_match_date",
            "max(match_date) AS last_match_date",
        ],
    )
    step = agg.selectExpr("*", f"{ratio_units_sql('total_substitutions', 'matches_played', 2)} AS _spm").selectExpr(
        "*", "early_substitutions * 150 + late_substitutions * 100 + _spm * 2 AS _score"
    )
    typed = step.selectExpr(
        "*",
        f"{units_to_double_sql('_spm')} AS subs_per_match",
        f"{units_to_double_sql('_score')} AS tactical_score",
        "CASE WHEN early_substitutions > late_substitutions THEN 'Aggressive Manager' "
        "WHEN late_substitutions > early_substitutions THEN 'Defensive Manager' "
        "ELSE 'Balanced Strategy' END AS tactical_type",
    )
    ranked = rank_and_flag(typed, "_score", "rank", "is_best_tactical_team", descending=True)
    return ranked.selectExpr(
        "team_id", "team_name", "team_code", "CAST(year AS INT) AS year", "total_substitutions", "matches_played",
        "early_substitutions", "late_substitutions", "players_in", "players_out", "first_match_date",
        "last_match_date", "subs_per_match", "tactical_score", "tactical_type", "rank", "is_best_tactical_team",
    )


def _penalty_agg(kick_events: DataFrame, keys: list[str], dates: bool) -> DataFrame:
    aggs = [
        "count(1) AS total_penalties",
        "CAST(sum(is_penalty_scored) AS BIGINT) AS penalties_scored",
        "CAST(sum(is_penalty_missed) AS BIGINT) AS penalties_missed",
        "count(DISTINCT match_id) AS matches_played",
    ]
    if dates:
        aggs += ["min(match_date) AS first_match_date", "max(match_date) AS last_match_date"]
    step = _agg(kick_events, keys, aggs).selectExpr(
        "*",
        f"{ratio_units_sql('penalties_scored', 'total_penalties', 2)} AS _rate",
        f"{ratio_units_sql('total_penalties', 'matches_played', 2)} AS _per",
    )
    return step.selectExpr(
        "*",
        f"{units_to_double_sql('_rate')} AS penalty_conversion_rate",
        f"{units_to_double_sql('_per')} AS penalties_per_match",
    )


def team_penalties_by_year(kick_events: DataFrame) -> DataFrame:
    """Shoot-out finishing per team and year: clinical score, class and two ranks."""
    agg = _penalty_agg(kick_events, ["team_id", "team_name", "team_code", "year"], dates=True)
    agg = agg.selectExpr("*", "_rate * 5 + _per * 2 AS _score").selectExpr(
        "*",
        f"{units_to_double_sql('_score')} AS clinical_score",
        f"{band_sql('_rate', [(85, 'Highly Clinical'), (65, 'Average')], 'Wasteful')} AS clinical_type",
    )
    ranked = rank_and_flag(agg, "_score", "rank", "is_best_clinical_team", descending=True)
    ranked = rank_and_flag(ranked, "_rate", "waste_rank", "is_most_wasteful_team", descending=False)
    return ranked.selectExpr(
        "team_id", "team_name", "team_code", "CAST(year AS INT) AS year", "total_penalties", "penalties_scored",
        "penalties_missed", "matches_played", "first_match_date", "last_match_date", "penalty_conversion_rate",
        "penalties_per_match", "clinical_score", "clinical_type", "rank", "is_best_clinical_team", "waste_rank",
        "is_most_wasteful_team",
    )


def team_penalties(kick_events: DataFrame) -> DataFrame:
    """All-time shoot-out kicks, conversion and volume rank per team."""
    agg = _penalty_agg(kick_events, ["team_name", "team_code"], dates=False)
    ranked = rank_and_flag(agg, "total_penalties", "penalty_rank", "is_most_penalty_team", descending=True)
    return ranked.select(
        "team_name", "team_code", "total_penalties", "penalties_scored", "penalties_missed", "matches_played",
        "penalty_conversion_rate", "penalties_per_match", "penalty_rank", "is_most_penalty_team",
    )
