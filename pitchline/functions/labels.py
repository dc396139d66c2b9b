"""Labels, flags and bands as Spark SQL expression text (and Columns built from it)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stage categories: the first case-sensitive substring found in stage_name wins.
STAGE_RULES: tuple[tuple[tuple[str, ...], str], ...] = (
    (("group",), "group_stage"),
    (("round of 16",), "round_of_16"),
    (("quarter",), "quarter_final"),
    (("semi",), "semi_final"),
    (("final",), "final"),
    (("third", "play-off"), "third_place"),
)
STAGE_DEFAULT = "other_knockout"


def quote(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def flag_sql(condition: str) -> str:
    """1 when the condition holds, 0 otherwise (a null condition gives 0)."""
    return f"(CASE WHEN {condition} THEN 1 ELSE 0 END)"


def era_sql(date_expr: str) -> str:
    """Decade label such as ``1990s``; null for a null date."""
    return f"concat(CAST(year({date_expr}) - year({date_expr}) % 10 AS STRING), 's')"


def stage_category_sql(stage: str) -> str:
    """Map a stage name onto one of seven stage categories."""
    whens = []
    for needles, label in STAGE_RULES:
        cond = " OR ".join(f"contains({stage}, {quote(n)})" for n in needles)
        whens.append(f"WHEN {cond} THEN {quote(label)}")
    return f"(CASE {' '.join(whens)} ELSE {quote(STAGE_DEFAULT)} END)"


def band_sql(value: str, thresholds: Sequence[tuple[float, str]], default: str) -> str:
    """First threshold with ``value >= threshold`` gives its label, else ``default``."""
    whens = " ".join(f"WHEN {value} >= {limit} THEN {quote(label)}" for limit, label in thresholds)
    return f"(CASE {whens} ELSE {quote(default)} END)"


def digits_to_int_sql(text: str) -> str:
    """Minute text to INT: trimmed text made only of digits gives its value, anything else null."""
    t = f"trim(CAST({text} AS STRING))"
    return f"(CASE WHEN {t} RLIKE '^[0-9]+$' THEN try_cast({t} AS INT) END)"


def display_name_sql(given: str = "given_name", family: str = "family_name") -> str:
    """Family name alone for single-named players, else ``given family``; null if a needed part is null."""
    return f"(CASE WHEN {given} = 'not applicable' THEN {family} ELSE concat({given}, ' ', {family}) END)"


def timestamp_sql(moment) -> str:
    """A timestamp literal in the session time zone (``moment`` is a naive datetime)."""
    return f"TIMESTAMP '{moment.isoformat(sep=' ')}'"


def flag(condition: str) -> Column:
    return F.expr(flag_sql(condition))


def era_of(date_expr: str) -> Column:
    return F.expr(era_sql(date_expr))


def stage_category(stage: str) -> Column:
    return F.expr(stage_category_sql(stage))


def band(value: str, thresholds: Sequence[tuple[float, str]], default: str) -> Column:
    return F.expr(band_sql(value, thresholds, default))


def digits_to_int(text: str) -> Column:
    return F.expr(digits_to_int_sql(text))


def display_name(given: str = "given_name", family: str = "family_name") -> Column:
    return F.expr(display_name_sql(given, family))
