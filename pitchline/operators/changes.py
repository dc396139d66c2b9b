"""What differs between two states of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: ``rows_before``, ``rows_removed``, ``rows_added``, ``rows_after``.

    Whole rows are compared, a null equals a null and repeated rows count one by one. Both
    states are stacked and counted per distinct row, so equal rows meet before the shuffle
    and nothing is joined.
    """
    both = before.selectExpr("*", "1L AS _before", "0L AS _after").unionByName(after.selectExpr("*", "0L AS _before", "1L AS _after"))
    counted = both.groupBy(*[f"`{c}`" for c in before.columns]).agg(F.expr("sum(_before) AS _b"), F.expr("sum(_after) AS _a"))
    sums = {"rows_before": "_b", "rows_removed": "greatest(_b - _a, 0L)", "rows_added": "greatest(_a - _b, 0L)", "rows_after": "_a"}
    return counted.agg(*[F.expr(f"coalesce(sum({v}), 0L) AS {n}") for n, v in sums.items()])


def changed_values(before: DataFrame, after: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """(``key``, column_name, old_value, new_value) for every value that differs in rows of both tables.

    ``key`` is unique in each table. Values are given as text; rows that only one table has
    don't appear.
    """
    pairs = ", ".join(
        f"struct('{c}' AS column_name, CAST(b.`{c}` AS STRING) AS old_value, CAST(a.`{c}` AS STRING) AS new_value)" for c in columns
    )
    joined = before.alias("b").join(after.alias("a"), F.expr(f"b.`{key}` = a.`{key}`"))
    differing = f"filter(array({pairs}), v -> NOT v.old_value <=> v.new_value)"
    return joined.selectExpr(f"b.`{key}` AS `{key}`", f"inline({differing})")
