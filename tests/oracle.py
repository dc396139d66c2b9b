"""Compare a Spark result with a DuckDB statement over the same Parquet datasets."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

DATASETS = (
    "matches", "teams", "players", "squads", "player_appearances", "goals", "bookings",
    "substitutions", "penalty_kicks", "host_countries",
)

_DUCK_TO_SPARK = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "DATE": "date",
    "BOOLEAN": "boolean",
    "TIMESTAMP": "timestamp",
    "VARCHAR[]": "array<string>",
}


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in DATASETS:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9) + 0.0
    return v


def run_sql(data_dir: str, sql: str):
    con = duck(data_dir)
    rel = con.sql(sql)
    types = [_DUCK_TO_SPARK.get(str(t), str(t)) for t in rel.types]
    return rel.columns, types, rel.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Same columns, types and multiset of rows (floats compared to 9 decimals)."""
    cols, types, expected = run_sql(data_dir, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    spark_types = [f.dataType.simpleString() for f in df.schema.fields]
    assert spark_types == types, f"types differ: {list(zip(cols, spark_types, types))}"
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    want = Counter(tuple(_norm(v) for v in r) for r in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:2]} unexpected {list(extra)[:2]}"
    )
