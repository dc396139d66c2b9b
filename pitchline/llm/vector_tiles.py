"""Vectors packed into pages, and pages dealt out so that every pair of tiles meets in one task.

A page is one row that holds the numbers of many vectors as bytes. A tile is a set of
pages that fits into a task. Comparing all vectors with all others then moves few, large
rows, and no task ever holds more than two tiles, however alike the vectors are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.sources.scratch import stored

#: Vectors in a page.
PAGE = 2048
#: Bytes of a tile, of which a task holds two.
TILE_BYTES = 32 << 20


def matrices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, vectors) for each number of dimensions in a column of lists.

    Vectors that are null or empty, or hold a null or non-finite number, are left out.
    """
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    numbers = column.flatten().to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    for size in np.unique(lengths[lengths > 0]):
        places = np.flatnonzero(lengths == size)
        found = numbers[starts[places][:, None] + np.arange(size)]
        finite = np.isfinite(found.astype(np.float64)).all(axis=1)
        if finite.any():
            yield places[finite], found[finite]


def numbered(pages: DataFrame, name: str) -> DataFrame:
    """``pages`` written once, with a ``page`` number that deals them evenly to any number of tiles."""
    order = F.monotonically_increasing_id()  # the partition in the upper bits, the row in the lower 33
    number = F.shiftright(order, 33) + order.bitwiseAND((1 << 33) - 1)
    return stored(pages.withColumn("page", number), name)


def tiles_for(pages: DataFrame, size: str, tasks: int) -> int:
    """How many tiles ``pages`` need so that each stays within TILE_BYTES and ``tasks`` of them can be worked on."""
    count, total = pages.agg(F.count("*"), F.coalesce(F.sum(F.expr(size)), F.lit(0))).first()
    return max(1, -(-int(total) // TILE_BYTES), min(int(count), tasks))
