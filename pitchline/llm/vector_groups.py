"""Near-duplicate vectors by quantised products of tiles with exact error bounds."""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.llm.columns import map_batches
from pitchline.llm.components import components
from pitchline.llm.vector_tiles import PAGE, matrices, numbered, tiles_for
from pitchline.sources.scratch import stored

#: Cosine from which two vectors are near copies.
ALIKE = 0.9
#: Rows of a tile multiplied at a time, which bounds the memory of a product.
ROWS = 512
#: Pairs recomputed in full precision at a time.
PAIRS = 1 << 16
#: Covers the rounding of single-precision arithmetic on cosines.
ROUNDING = 1e-6
#: Dimensions up to which a sum of products of codes is exact in single precision.
EXACT_DIMENSIONS = (1 << 24) // 127**2


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(codes, steps, errors, lengths): each vector at length one is its codes times its step, but for an error of that length."""
    exact = vectors.astype(np.float64)
    largest = np.abs(exact).max(axis=1)
    lengths = largest * np.sqrt(((exact / largest[:, None]) ** 2).sum(axis=1))
    exact /= lengths[:, None]
    steps = np.abs(exact).max(axis=1) / 127
    codes = np.rint(exact / steps[:, None])
    errors = np.sqrt(((exact - codes * steps[:, None]) ** 2).sum(axis=1))
    return codes.astype(np.int8), steps, errors, lengths


def _pages(vectors: DataFrame) -> DataFrame:
    """Pages of (vec_id, vector): ids, the vectors as given, their codes and three measures each."""

    def make(batch):
        out = {"dims": [], "ids": [], "vectors": [], "codes": [], "measures": []}
        ids = batch.column("vec_id").to_numpy()
        for places, found in matrices(batch.column("vector")):
            some = found.any(axis=1)
            if some.any():
                codes, *measures = quantised(found[some])
                out["dims"].append(found.shape[1])
                out["ids"].append(ids[places[some]].tobytes())
                out["vectors"].append(found[some].tobytes())
                out["codes"].append(codes.tobytes())
                out["measures"].append(np.stack(measures, axis=1).tobytes())
        return out

    return map_batches(vectors, make, "dims int, ids binary, vectors binary, codes binary, measures binary", PAGE)


class Tile:
    """The vectors of some pages."""

    def __init__(self, pages: list[dict]):
        dims = pages[0]["dims"]
        joined = {name: b"".join(p[name] for p in pages) for name in ("ids", "codes", "measures")}
        self.ids = np.frombuffer(joined["ids"], np.int64)
        kind = np.float32 if len(pages[0]["vectors"]) == 4 * dims * (len(pages[0]["ids"]) // 8) else np.float64
        self.vectors = np.frombuffer(b"".join(p["vectors"] for p in pages), kind).reshape(-1, dims)
        whole = np.float32 if dims <= EXACT_DIMENSIONS else np.float64
        self.codes = np.frombuffer(joined["codes"], np.int8).reshape(-1, dims).astype(whole)
        self.steps, self.errors, self.lengths = np.frombuffer(joined["measures"], np.float64).reshape(-1, 3).T


def _links(a: Tile, b: Tile, alike: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (in ``a``, in ``b``) of vectors whose cosine is at least ``alike``.

    The product of two vectors differs from that of their codes by at most e + (1 + e) * f,
    where e and f are the lengths of their errors. Only pairs for which that leaves both
    answers open are multiplied in full precision.
    """
    most = a.errors.max()
    limit = ((alike - ROUNDING - most - (1 + most) * b.errors) / b.steps).astype(a.codes.dtype)
    for start in range(0, len(a.ids), ROWS):
        rows = slice(start, start + ROWS)
        product = a.codes[rows] @ b.codes.T
        product *= a.steps[rows, None].astype(product.dtype)
        left, right = np.nonzero(product >= limit)
        about = product[left, right] * b.steps[right]
        left = left + start
        slack = a.errors[left] + (1 + a.errors[left]) * b.errors[right] + ROUNDING
        linked = about - slack >= alike
        open_ones = np.flatnonzero(~linked & (about + slack >= alike))
        for i in range(0, len(open_ones), PAIRS):
            at = open_ones[i : i + PAIRS]
            x, y = a.vectors[left[at]].astype(np.float64), b.vectors[right[at]].astype(np.float64)
            x /= a.lengths[left[at], None]
            y /= b.lengths[right[at], None]
            linked[at] = np.einsum("ij,ij->i", x, y) >= alike
        yield left[linked], right[linked]


def united(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``roots`` (the smallest node that each node is known to reach) after linking the nodes ``a`` with ``b``."""
    while True:
        a, b = roots[a], roots[b]
        apart = a != b
        if not apart.any():
            return roots
        a, b = a[apart], b[apart]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]


def compared(first: list[dict], second: list[dict] | None, alike: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(vec_id, links, smallest vec_id reached) of the vectors in two tiles, or in one, that have a link between or in them."""
    a = Tile(first)
    b = a if second is None else Tile(second)
    ids = a.ids if second is None else np.concatenate((a.ids, b.ids))
    order = np.argsort(ids, kind="stable")
    node = np.empty(len(ids), np.int64)
    node[order] = np.arange(len(ids))
    links, roots = np.zeros(len(ids), np.int64), np.arange(len(ids))
    offset = 0 if second is None else len(a.ids)
    for left, right in _links(a, b, alike):
        right = right + offset
        other = left != right
        left, right = node[left[other]], node[right[other]]
        links += np.bincount(left, minlength=len(ids))
        if second is not None:
            links += np.bincount(right, minlength=len(ids))
        roots = united(roots, left, right)
    ids, some = ids[order], links > 0
    return ids[some], links[some], ids[roots[some]]


def near_vectors(embeddings: DataFrame, alike: float = ALIKE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every vector in ``embeddings`` (vec_id, embedding).

    Two vectors link if their cosine is at least ``alike`` (above 0); ``n_links`` counts the
    others that a vector links with, ``component_id`` is the smallest vec_id that a chain of
    links reaches, itself included, and ``kept`` is true for that vector alone.

    Vectors are quantised to bytes, all tiles are multiplied with all others, and a bound on
    each vector's error tells which pairs need full precision. A task returns a count and one
    link per vector, never the pairs, so large groups of copies cost no more than other rows.

    Vectors that are null, empty or zero or hold a null or non-finite number link with nothing,
    and so do vectors with different numbers of dimensions. Of rows that share a vec_id the one
    with the smallest vector counts; rows without a vec_id are left out, and so are other columns.
    An empty table gives no rows.
    """
    spark = embeddings.sparkSession
    known = embeddings.where("vec_id IS NOT NULL").selectExpr("CAST(vec_id AS LONG) AS vec_id", "embedding AS vector")
    pages = numbered(_pages(known.groupBy("vec_id").agg(F.min("vector").alias("vector"))), "vector-pages")
    tasks = 2 * spark.sparkContext.defaultParallelism
    tiles = tiles_for(pages, "length(vectors) + length(codes)", isqrt(2 * tasks))
    met = pages.selectExpr("*", f"page % {tiles} AS tile", f"explode(sequence(0L, {tiles - 1}L)) AS other").selectExpr(
        "dims", "tile", "least(tile, other) AS low", "greatest(tile, other) AS high", "ids", "vectors", "codes", "measures"
    )

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        low, high = key[1].as_py(), key[2].as_py()
        pages = table.to_pylist()
        sides = [[p for p in pages if p["tile"] == tile] for tile in dict.fromkeys((low, high))]
        found = (np.empty(0, np.int64),) * 3
        if all(sides):
            found = compared(sides[0], sides[1] if high > low else None, alike)
        return pa.table(dict(zip(("vec_id", "links", "least"), found)))

    pairs = tiles * (tiles + 1) // 2
    found = met.repartition(pairs, "dims", "low", "high").groupBy("dims", "low", "high")
    found = stored(found.applyInArrow(compare, "vec_id long, links long, least long"), "vector-links")
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = components(found.selectExpr("vec_id AS a", "least AS b")).withColumnRenamed("node", "vec_id")
    return (
        known.select("vec_id")
        .distinct()
        .join(links, "vec_id", "left")
        .join(groups, "vec_id", "left")
        .selectExpr("vec_id", "coalesce(links, 0L) AS n_links", "coalesce(component, vec_id) AS component_id")
        .selectExpr("*", "vec_id = component_id AS kept")
    )
