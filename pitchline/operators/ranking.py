"""Global ranks and top-k.

A rank over a whole table needs one ordered pass. Instead of ordering every row
in a single task, the ranks are computed on the *distinct values* of the ranked
column (with their row counts) and joined back, so only the distinct-value table
passes through the single ordered window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def global_rank(df: DataFrame, value: str, name: str, descending: bool = True, dense: bool = True) -> DataFrame:
    """Add ``name``: the rank of ``value`` over all rows (nulls rank last).

    ``dense`` gives 1, 2, 2, 3; otherwise equal values share a rank and the next
    rank skips (1, 2, 2, 4).
    """
    counts = df.groupBy(F.expr(f"`{value}` AS _rank_value")).agg(F.expr("count(1) AS _n"))
    order = f"_rank_value {'DESC' if descending else 'ASC'} NULLS LAST"
    if dense:
        rank = f"dense_rank() OVER (ORDER BY {order})"
    else:
        rank = f"coalesce(sum(_n) OVER (ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + 1"
    ranks = counts.selectExpr("_rank_value", f"CAST({rank} AS INT) AS `{name}`")
    cols = df.columns
    joined = df.join(ranks, F.expr(f"`{value}` <=> _rank_value"), "left")
    return joined.selectExpr(*[f"`{c}`" for c in cols], f"`{name}`")


def rank_and_flag(
    df: DataFrame, value: str, rank_name: str, flag_name: str, descending: bool = True
) -> DataFrame:
    """Dense global rank plus a ``Yes`` / ``No`` flag on every rank-1 row."""
    ranked = global_rank(df, value, rank_name, descending=descending, dense=True)
    return ranked.selectExpr("*", f"CASE WHEN `{rank_name}` = 1 THEN 'Yes' ELSE 'No' END AS `{flag_name}`")


def sort_key(item: str) -> Column:
    """A sort Column from an order item such as ``match_date DESC NULLS LAST``."""
    words = item.split()
    col = F.col(words[0])
    desc = len(words) > 1 and words[1].upper() == "DESC"
    nulls = words[-1].upper() if len(words) > 2 and words[-2].upper() == "NULLS" else None
    if desc:
        return col.desc_nulls_first() if nulls == "FIRST" else col.desc_nulls_last()
    return col.asc_nulls_last() if nulls == "LAST" else col.asc_nulls_first()


def top_k(df: DataFrame, order: Sequence[str], k: int, position: str | None = None) -> DataFrame:
    """The first k rows in ``order`` (order items; a distributed take-ordered), optionally numbered."""
    head = df.orderBy(*[sort_key(o) for o in order]).limit(k)
    if position is None:
        return head
    return head.selectExpr("*", f"row_number() OVER (ORDER BY {', '.join(order)}) AS `{position}`")
