"""Ordered per-key computations that stay balanced when one key is hot.

A ``Window.partitionBy(team)`` sends every row of a team to one task; a team that
plays in a quarter of all matches would make that task a quarter of the job. Two
operators avoid it:

* ``prefix_totals`` sorts all rows by range, which cuts a hot key into as many pieces as
  it needs at boundaries taken from the data. Totals run within a piece, and the few
  totals of whole pieces tell where each one starts.
* ``in_blocks`` gives numbered rows to blocks of a fixed number of positions and copies the
  last few of each block into the next, so that an ordinary window over (key, block)
  sees all the rows before a row that it may ask for.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.sources.scratch import stored

#: Positions of a key that one window sorts together.
BLOCK = 1000


def _cols(names: Sequence[str]) -> str:
    return ", ".join(f"`{n}`" for n in names)


def prefix_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Mapping[str, str],
    inclusive: bool,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add running totals of ``values`` (SQL expressions) per key in the order of the columns ``order``.

    ``inclusive`` counts the row itself; otherwise only earlier rows count. Nulls come
    first; ``ties`` (SQL text) orders rows that are equal in ``order``. Totals of no rows are 0.
    The sorted rows are written once to the shared folder, as their pieces must not
    change between the two steps.
    """
    names = list(values)
    sorted_rows = df.selectExpr("*", *[f"{values[n]} AS _v_{n}" for n in names]).repartitionByRange(*keys, *order)
    pieces = stored(sorted_rows.withColumn("_piece", F.spark_partition_id()), "sorted")

    whole = pieces.groupBy(*keys, "_piece").agg(*[F.expr(f"sum(_v_{n}) AS _v_{n}") for n in names])
    before = f"PARTITION BY {_cols(keys)} ORDER BY _piece ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    starts = whole.selectExpr(
        *[f"`{k}` AS `_o_{k}`" for k in keys],
        "_piece AS _o_piece",
        *[f"coalesce(sum(_v_{n}) OVER ({before}), 0) AS _o_{n}" for n in names],
    )
    upper = "CURRENT ROW" if inclusive else "1 PRECEDING"
    within = (
        f"PARTITION BY {_cols([*keys, '_piece'])} ORDER BY {', '.join([*order, *ties])} "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND {upper}"
    )
    running = pieces.selectExpr("*", *[f"coalesce(sum(_v_{n}) OVER ({within}), 0) AS _w_{n}" for n in names])
    same = " AND ".join([f"`{k}` <=> `_o_{k}`" for k in keys] + ["_piece = _o_piece"])
    return running.join(starts, F.expr(same)).selectExpr(
        *[f"`{c}`" for c in df.columns], *[f"_w_{n} + _o_{n} AS `{n}`" for n in names]
    )


def in_blocks(df: DataFrame, position: str, width: int, block: int = BLOCK) -> DataFrame:
    """Add ``_block`` and ``_copy``: every row in its own block, the last ``width`` of each also in the next.

    ``position`` numbers rows from 1 per key. A window over (key, ``_block``) in this order
    sees the ``width`` rows before every row whose ``_copy`` is false; drop the others after it.
    """
    own = f"CAST((`{position}` - 1) div {block} AS BIGINT)"
    late = f"(`{position}` - 1) % {block} >= {block} - {width}"
    return df.selectExpr("*", f"explode(if({late}, array({own}, {own} + 1), array({own}))) AS _block").selectExpr(
        "*", f"_block != {own} AS _copy"
    )
