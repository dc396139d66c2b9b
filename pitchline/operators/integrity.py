"""Ids that point to rows which don't exist."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.operators.tournament_marts import distinct_events

#: The table and column in which the ids of each kind are defined.
PARENTS = {
    "match_id": ("matches", "match_id"),
    "tournament_id": ("matches", "tournament_id"),
    "player_id": ("players", "player_id"),
    "team_id": ("teams", "team_id"),
}


def references(name: str, columns: list[str]) -> dict[str, str]:
    """Id columns of the table ``name`` that refer to another table, with the kind of their ids."""
    kinds = {c: "team_id" if c.endswith("_team_id") else c for c in columns}
    return {c: kind for c, kind in kinds.items() if kind in PARENTS and PARENTS[kind][0] != name}


def reference_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and ids without a parent, for every id column of every table.

    Rows with the same ``key_id`` are copies and count once. The columns of all tables are
    counted per id first, so that each id meets the known ids once, however many rows hold it.
    A column of an empty table keeps its row.
    """
    counted, empty = [], []
    for name, table in tables.items():
        checked = references(name, table.columns)
        if not checked:
            continue
        ids = ", ".join(f"struct('{c}' AS column_name, '{kind}' AS kind, `{c}` AS id)" for c, kind in checked.items())
        rows = distinct_events(table, *checked).selectExpr(f"'{name}' AS table_name", f"inline(array({ids}))")
        counted.append(rows.groupBy("table_name", "column_name", "kind", "id").agg(F.expr("count(1) AS n")))
        empty += [f"struct('{name}' AS table_name, '{c}' AS column_name, '{kind}' AS kind)" for c, kind in checked.items()]
    session = next(iter(tables.values())).sparkSession
    every = session.range(1).selectExpr(f"inline(array({', '.join(empty)}))").selectExpr("*", "CAST(NULL AS STRING) AS id", "0L AS n")
    known = reduce(DataFrame.unionByName, [
        tables[parent].selectExpr(f"'{kind}' AS kind", f"{column} AS id").filter("id IS NOT NULL").distinct()
        for kind, (parent, column) in PARENTS.items()
    ]).withColumn("_known", F.lit(True))
    joined = reduce(DataFrame.unionByName, [*counted, every]).join(known, ["kind", "id"], "left")
    parents = " ".join(f"WHEN '{kind}' THEN '{parent}'" for kind, (parent, _) in PARENTS.items())
    orphan = "id IS NOT NULL AND _known IS NULL"
    return joined.groupBy("table_name", "column_name", "kind").agg(
        F.expr("sum(n) AS total_rows"),
        F.expr("sum(if(id IS NULL, n, 0L)) AS null_rows"),
        F.expr(f"sum(if({orphan}, n, 0L)) AS orphan_rows"),
        F.expr(f"count_if({orphan}) AS orphan_ids"),
    ).selectExpr(
        "table_name", "column_name", f"CASE kind {parents} END AS parent_table", "total_rows", "null_rows",
        "orphan_rows", "orphan_ids", "if(orphan_rows = 0, 'PASS', 'FAIL') AS status",
    )
