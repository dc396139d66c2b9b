"""Exact decimal rounding of ratios.

Rates such as ``100 * wins / matches`` are published rounded half up (away from
zero) to one or two decimals. Rounding the double ``wins / matches * 100`` is not
exact: ``23 / 80 * 100`` is 28.749999... in binary and rounds to 28.7, while the
true 28.75 rounds to 28.8. These helpers round the rational value itself with
64-bit integer arithmetic (``div`` is exact integral division).

Every helper takes Spark SQL expression text and returns text (``*_sql``) or a
Column built from that text in a single call.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_units_sql(num: str, den: str, decimals: int, scale: int = 1) -> str:
    """``scale * num / den`` rounded half up, as a BIGINT count of ``10**-decimals``; null when den is 0."""
    mult = scale * 10**decimals
    n = f"CAST(({num}) AS BIGINT)"
    d = f"CAST(({den}) AS BIGINT)"
    q = f"((2 * abs({n}) * {mult} + abs({d})) div (2 * abs({d})))"
    return f"(CASE WHEN {d} <> 0 THEN (CASE WHEN ({n} < 0) <> ({d} < 0) THEN -1 ELSE 1 END) * {q} END)"


def ratio_sql(num: str, den: str, decimals: int, scale: int = 1) -> str:
    """``scale * num / den`` rounded half up to ``decimals`` as a DOUBLE; null when den is 0."""
    return f"(CAST({ratio_units_sql(num, den, decimals, scale)} AS DOUBLE) / {10**decimals})"


def pct_sql(num: str, den: str) -> str:
    """``100 * num / den`` rounded half up to one decimal."""
    return ratio_sql(num, den, 1, 100)


def ratio_half_up(num: str, den: str, decimals: int, scale: int = 1) -> Column:
    return F.expr(ratio_sql(num, den, decimals, scale))


def ratio_units(num: str, den: str, decimals: int, scale: int = 1) -> Column:
    return F.expr(ratio_units_sql(num, den, decimals, scale))


def tenths_sql(value: str) -> str:
    """A double that carries one exact decimal as a BIGINT count of 0.1."""
    return f"CAST(round(({value}) * 10) AS BIGINT)"


def units_to_double_sql(units: str, decimals: int = 2) -> str:
    return f"(CAST(({units}) AS DOUBLE) / {10**decimals})"
