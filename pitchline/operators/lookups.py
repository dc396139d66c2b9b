"""Keyed lookups: appearance counts per key pair and point-in-time feature lookup.

``point_in_time_lookup`` is an as-of join: for every spine row, the latest
feature row of the same key at or before the spine time. It never orders a whole
key in one task. Feature rows are reduced to the latest per (key, day) first;
the latest day strictly before each spine day comes from a running maximum over
that (key, day) table, whose size is bounded by keys x calendar days, and
same-day matches are resolved within the (key, day) group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_appearances(df: DataFrame, appearances: DataFrame, keys: Sequence[str] = ("player_id", "tournament_id")) -> DataFrame:
    """Add ``num_matches`` = appearance rows with a match id per key tuple (0 when none)."""
    counts = appearances.groupBy(*keys).agg(F.expr("count(match_id) AS num_matches"))
    renamed = counts.select(*[F.col(k).alias(f"_a_{k}") for k in keys], "num_matches")
    cond = " AND ".join(f"`{k}` <=> `_a_{k}`" for k in keys)
    j = df.join(renamed, F.expr(cond), "left")
    return j.drop(*[f"_a_{k}" for k in keys]).withColumn("num_matches", F.expr("coalesce(num_matches, 0)"))


def point_in_time_lookup(
    spine: DataFrame, features: DataFrame, keys: Sequence[str], time_col: str | None = None
) -> DataFrame:
    """Spine rows with the feature columns of the latest feature row at or before their time.

    Without ``time_col`` it is a plain left lookup by key. Feature keys must be
    unique per (key, time) (checked upstream); spine rows without a match get nulls.
    """
    value_cols = [c for c in features.columns if c not in keys and c != time_col]
    key_cond = " AND ".join(f"`{k}` <=> `_f_{k}`" for k in keys)
    if time_col is None:
        f = features.select(*[F.col(k).alias(f"_f_{k}") for k in keys], *value_cols)
        return spine.join(f, F.expr(key_cond), "left").drop(*[f"_f_{k}" for k in keys])

    ts = f"`{time_col}`"
    key_list = ", ".join(f"`{k}`" for k in keys)
    spine_cols = spine.columns
    feat_row = f"struct({ts} AS t, {', '.join(f'`{c}`' for c in value_cols)})"
    spine_part = spine.selectExpr(
        *[f"`{k}`" for k in keys], f"{ts} AS _t", "1 AS _is_spine",
        f"struct({', '.join(f'`{c}`' for c in spine_cols)}) AS _s", f"CAST(NULL AS {_struct_type(features, time_col, value_cols)}) AS _f",
    )
    feat_part = features.selectExpr(
        *[f"`{k}`" for k in keys], f"{ts} AS _t", "0 AS _is_spine",
        f"CAST(NULL AS {_struct_type(spine, None, spine_cols)}) AS _s", f"{feat_row} AS _f",
    )
    both = spine_part.unionByName(feat_part).selectExpr("*", "to_date(_t) AS _day")
    same_day = both.selectExpr(
        "*",
        f"max(_f) OVER (PARTITION BY {key_list}, _day ORDER BY _t, _is_spine "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _same_day",
    )
    daily = both.groupBy(*keys, "_day").agg(F.expr("max(_f) AS _day_last"))
    before = daily.selectExpr(
        *[f"`{k}` AS `_d_{k}`" for k in keys], "_day AS _d_day",
        f"max(_day_last) OVER (PARTITION BY {key_list} ORDER BY _day "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _before",
    )
    cond = " AND ".join([f"`{k}` <=> `_d_{k}`" for k in keys] + ["_day <=> _d_day"])
    spine_rows = same_day.filter("_is_spine = 1")
    j = spine_rows.join(before, F.expr(cond), "left")
    best = "coalesce(_same_day, _before)"
    return j.selectExpr(*[f"_s.`{c}` AS `{c}`" for c in spine_cols], *[f"{best}.`{c}` AS `{c}`" for c in value_cols])


def _struct_type(df: DataFrame, time_col: str | None, cols: Sequence[str]) -> str:
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    fields = ([f"t: {types[time_col]}"] if time_col else []) + [f"`{c}`: {types[c]}" for c in cols]
    return f"struct<{', '.join(fields)}>"
