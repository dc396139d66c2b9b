"""Pre-match form per team.

Order per team: match_date (nulls first), then match_id. Form over the N previous
matches counts only matches strictly before the current one, so a match never
leaks into its own features.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.functions.numeric import pct_sql, ratio_sql
from pitchline.operators.sequence import in_blocks, prefix_totals

FORM_COLUMNS = (
    "team", "team_code", "match_id", "match_date", "result", "goals_scored", "goals_conceded",
    "is_home", "team_match_number", "days_since_last_match", "prev_result", "points",
    "form_5_matches", "form_5_wins", "form_5_draws", "form_5_losses", "form_5_points",
    "form_5_goals_scored", "form_5_goals_conceded", "form_5_win_rate",
    "form_10_matches", "form_10_wins", "form_10_draws", "form_10_losses", "form_10_points",
    "form_10_goals_scored", "form_10_goals_conceded", "form_10_win_rate",
    "form_5_avg_goals_scored", "form_5_avg_goals_conceded",
)

_BASE = (
    "team", "team_code", "match_id", "match_date", "result", "goals_scored", "goals_conceded", "is_home",
)

POINTS_SQL = "CAST(CASE result WHEN 'W' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS INT)"


def match_sequence(team_matches: DataFrame) -> DataFrame:
    """Add ``team_match_number`` (1-based position per team in date, id order)."""
    numbered = prefix_totals(
        team_matches,
        keys=["team"],
        order=["match_date", "match_id"],
        ties=["is_home DESC"],
        values={"team_match_number": "CAST(1 AS BIGINT)"},
        inclusive=True,
    )
    return numbered.selectExpr(*team_matches.columns, "CAST(team_match_number AS INT) AS team_match_number")


def _form_from_numbered(numbered: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Trailing-window form of rows that already carry ``team_match_number`` and ``points``."""
    short = min(windows)
    ordered = "PARTITION BY team, _block ORDER BY team_match_number"
    aggs = [f"lag({c}) OVER ({ordered}) AS {n}" for c, n in (("result", "prev_result"), ("match_date", "_prev_date"))]
    for n in windows:
        past = f"OVER ({ordered} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"
        aggs.append(f"count(1) {past} AS form_{n}_matches")
        for name, letter in (("wins", "W"), ("draws", "D"), ("losses", "L")):
            aggs.append(f"sum(CASE WHEN result = '{letter}' THEN 1L ELSE 0L END) {past} AS form_{n}_{name}")
        for name in ("points", "goals_scored", "goals_conceded"):
            aggs.append(f"CAST(sum({name}) {past} AS BIGINT) AS form_{n}_{name}")
    grouped = in_blocks(numbered, "team_match_number", max(windows)).selectExpr("*", *aggs).filter("NOT _copy").drop("_copy")

    derived = {
        "days_since_last_match": "CAST(datediff(match_date, _prev_date) AS INT)",
        f"form_{short}_avg_goals_scored": ratio_sql(f"form_{short}_goals_scored", f"form_{short}_matches", 2),
        f"form_{short}_avg_goals_conceded": ratio_sql(f"form_{short}_goals_conceded", f"form_{short}_matches", 2),
    }
    for n in windows:
        derived[f"form_{n}_win_rate"] = pct_sql(f"form_{n}_wins", f"form_{n}_matches")
    extra = [c for c in numbered.columns if c not in FORM_COLUMNS]
    if tuple(windows) == (5, 10):
        out_cols = list(FORM_COLUMNS) + extra
    else:
        present = [c for c in grouped.columns if c not in ("_block", "_prev_date")]
        out_cols = present + [c for c in derived if c not in present]
    return grouped.selectExpr(*[f"{derived[c]} AS {c}" if c in derived else f"`{c}`" for c in out_cols])


def team_form(team_matches: DataFrame, windows: Sequence[int] = (5, 10)) -> DataFrame:
    """Each team's form going into every match, one row per team-match row."""
    base = team_matches.selectExpr(*_BASE, f"{POINTS_SQL} AS points")
    return _form_from_numbered(match_sequence(base), windows)


def extend_team_form(existing: DataFrame, new_matches: DataFrame, windows: Sequence[int] = (5, 10)) -> DataFrame:
    """Form rows for newly arrived team-match rows, continuing each team's existing sequence.

    Only the last ``max(windows)`` existing rows of each team are read back as
    history; earlier rows are neither recomputed nor changed. New matches must come
    after every existing match of their teams in (match_date, match_id) order.
    Rows of ``existing`` for the same (team, match_id) as a new row are treated as
    replaced, so applying the same batch twice gives the same rows.
    """
    widest = max(windows)
    keys = new_matches.selectExpr("team AS _n_team", "match_id AS _n_match").distinct()
    kept = existing.join(keys, F.expr("team <=> _n_team AND match_id = _n_match"), "left_anti")
    last = kept.groupBy("team").agg(F.expr("max(team_match_number) AS _last")).withColumnRenamed("team", "_l_team")
    history = (
        kept.join(last, F.expr("team <=> _l_team"), "inner")
        .filter(f"team_match_number > _last - {widest}")
        .selectExpr(*_BASE, "points", "team_match_number", "FALSE AS _is_new")
    )
    fresh = match_sequence(new_matches.selectExpr(*_BASE, f"{POINTS_SQL} AS points"))
    fresh = fresh.join(last, F.expr("team <=> _l_team"), "left").selectExpr(
        *_BASE, "points", "CAST(team_match_number + coalesce(_last, 0) AS INT) AS team_match_number", "TRUE AS _is_new"
    )
    form = _form_from_numbered(history.unionByName(fresh), windows)
    return form.filter("_is_new").drop("_is_new")


STREAK_COLUMNS = (
    "team", "longest_win_streak", "first_match_id", "last_match_id", "start_date", "end_date", "streaks",
)


def win_streaks(team_matches: DataFrame) -> DataFrame:
    """Each team's longest run of consecutive wins, in the team's (match_date, match_id) order.

    Gaps and islands on the skew-safe running totals: within a run of wins the
    position minus the running win count is constant, so a run is one group of
    (team, that difference). The longest run per team (the earliest on ties) is a
    ``max(struct(...))`` aggregate, combined on the map side, not a per-team window.
    ``streaks`` counts the team's winning runs.
    """
    totals = prefix_totals(
        team_matches.selectExpr(*_BASE),
        keys=["team"],
        order=["match_date", "match_id"],
        ties=["is_home DESC"],
        values={"_n": "CAST(1 AS BIGINT)", "_wins": "CAST(CASE WHEN result = 'W' THEN 1 ELSE 0 END AS BIGINT)"},
        inclusive=True,
    )
    runs = (
        totals.filter("result = 'W'")
        .groupBy("team", F.expr("_n - _wins AS _island"))
        .agg(
            F.expr("count(1) AS _len"),
            F.expr("min(_n) AS _start"),
            F.expr("min_by(match_id, _n) AS _first"),
            F.expr("max_by(match_id, _n) AS _last"),
            F.expr("min_by(match_date, _n) AS _from"),
            F.expr("max_by(match_date, _n) AS _to"),
        )
    )
    best = runs.groupBy("team").agg(
        F.expr("max(struct(_len, -_start AS _neg_start, _first, _last, _from, _to)) AS _best"),
        F.expr("count(1) AS streaks"),
    )
    return best.selectExpr(
        "team", "_best._len AS longest_win_streak", "_best._first AS first_match_id", "_best._last AS last_match_id",
        "_best._from AS start_date", "_best._to AS end_date", "streaks",
    )
