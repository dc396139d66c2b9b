"""Hard negatives for contrastive training: wrong answers that score close to the right ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchline.llm.columns import map_batches
from pitchline.llm.vector_tiles import PAGE, matrices, numbered, tiles_for

#: Components are multiplied by this and rounded down to whole numbers.
SCALE = 256
POSITIVES = 5
NEGATIVES = 3
#: A negative's score in percent of the positive's, at least and at most.
SCORES = (50, 95)
#: An anchor's largest coordinates, whose sorted lists are searched.
FOCUS = 3
#: Share of a bucket up to which an anchor's candidates are multiplied one by one, not with the whole bucket.
FEW = 1 / 8
#: Anchors multiplied with a bucket at a time.
ROWS = 512
#: Covers the rounding of cosines.
ROUNDING = 1e-9
#: Scores are limited to this, so that they can be multiplied by percentages.
LARGEST = 1 << 56

ROW = "vec_id long, label long, dims int, length double, numbers binary"


def _whole_numbers(embeddings: DataFrame) -> DataFrame:
    """(vec_id, label, dims, length, numbers) of the rows that take part, once for each vec_id."""

    def make(batch):
        out = {"vec_id": [], "label": [], "dims": [], "length": [], "numbers": []}
        ids, labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
        for places, found in matrices(batch.column("embedding")):
            whole = np.clip(np.floor(found.astype(np.float64) * SCALE), -1e100, 1e100)
            small = whole.astype(np.float32) if np.abs(whole).max() <= 1 << 24 else whole
            out["vec_id"] += ids[places].tolist()
            out["label"] += labels[places].tolist()
            out["dims"] += [whole.shape[1]] * len(whole)
            out["length"] += np.sqrt((whole**2).sum(axis=1)).tolist()
            out["numbers"] += [row.tobytes() for row in small]
        return out

    given = embeddings.where("vec_id IS NOT NULL AND label IS NOT NULL").selectExpr(
        "CAST(vec_id AS LONG) AS vec_id", "CAST(label AS LONG) AS label", "embedding"
    )
    rows = map_batches(given, make, ROW).groupBy("vec_id")
    return rows.agg(F.min(F.struct("label", "dims", "length", "numbers")).alias("row")).select("vec_id", "row.*")


class Bucket:
    """Vectors of similar length, with a list for each coordinate that sorts them by its share of the length."""

    def __init__(self, page: dict):
        self.ids, self.labels = (np.frombuffer(page[name], np.int64) for name in ("ids", "labels"))
        self.lengths = np.frombuffer(page["lengths"], np.float64)
        kind = np.float32 if len(page["numbers"]) == 4 * page["dims"] * len(self.ids) else np.float64
        self.numbers = np.frombuffer(page["numbers"], kind).reshape(len(self.ids), -1)
        self.shares = self.numbers / np.maximum(self.lengths, 1e-300)[:, None]
        self.longest = float(self.lengths.max())
        if page["sorted"]:
            self.sorted = np.frombuffer(page["sorted"], np.uint16).reshape(-1, len(self.ids))


def _pages(rows: DataFrame, sort: bool) -> DataFrame:
    """Pages of ``rows``; with ``sort``, each has its coordinates' sorted lists."""

    def make(batch):
        out = {name: [] for name in ("dims", "ids", "labels", "lengths", "numbers", "sorted", "searches")}
        dims = batch.column("dims").to_numpy()
        numbers = batch.column("numbers").to_pylist()
        sizes = np.array(list(map(len, numbers)), np.int64)
        columns = {new: batch.column(old).to_numpy() for new, old in (("ids", "vec_id"), ("labels", "label"), ("lengths", "length"))}
        searches = batch.column("searches").to_pylist()
        for size, width in set(zip(sizes.tolist(), dims.tolist())):
            at = np.flatnonzero((sizes == size) & (dims == width))
            joined = b"".join(numbers[i] for i in at)
            out["dims"].append(width)
            out["numbers"].append(joined)
            for name, values in columns.items():
                out[name].append(values[at].tobytes())
            lists = b""
            if sort:
                found = np.frombuffer(joined, np.float32 if size == 4 * width else np.float64).reshape(len(at), -1)
                shares = found / np.maximum(columns["lengths"][at], 1e-300)[:, None]
                lists = np.argsort(shares, axis=0).T.astype(np.uint16).tobytes()
            out["sorted"].append(lists)
            out["searches"].append([searches[i] for i in at])
        return out

    schema = "dims int, ids binary, labels binary, lengths binary, numbers binary, sorted binary, searches array<array<array<long>>>"
    return map_batches(rows, make, schema, PAGE)


def feasible(share: np.ndarray, cosine: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest share that a coordinate can have in a vector at this cosine or more to one where it is ``share``."""
    angle, spread = np.arccos(np.clip(share, -1, 1)), np.arccos(np.clip(cosine, -1, 1))
    return np.cos(np.minimum(np.pi, angle + spread)) - ROUNDING, np.cos(np.maximum(0, angle - spread)) + ROUNDING


def candidates(anchors: Bucket, bucket: Bucket, needed: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray | slice]]:
    """Places of anchors, with those of all vectors in ``bucket`` that can score what each of the anchors needs.

    A bucket is skipped if even its longest vector is too short. Otherwise the needed score is a
    least cosine, and that a range for each focus coordinate: its sorted list gives the vectors
    in the range, and the ranges of the other coordinates thin them out.
    """
    limit = anchors.lengths * bucket.longest
    able = np.flatnonzero(needed <= limit * (1 + ROUNDING))
    if not len(able):
        return
    cosine = np.where(needed[able] > 0, needed[able] / np.maximum(limit[able], 1e-300) - ROUNDING, -1)
    width = min(FOCUS, anchors.shares.shape[1])
    focus = np.argsort(-np.abs(anchors.shares[able]), axis=1)[:, :width]
    least, most = feasible(np.take_along_axis(anchors.shares[able], focus, axis=1), cosine[:, None])
    first, last = np.zeros(focus.shape, np.int64), np.full(focus.shape, len(bucket.ids))
    bounded = (cosine > 0)[:, None] & np.ones(width, bool)
    for coordinate in np.unique(focus[bounded]):
        at = bounded & (focus == coordinate)
        values = bucket.shares[bucket.sorted[coordinate], coordinate]
        first[at], last[at] = np.searchsorted(values, least[at]), np.searchsorted(values, most[at], "right")
    sizes = last - first
    few = sizes.min(axis=1) <= FEW * len(bucket.ids)
    for i in np.flatnonzero(few):
        k = sizes[i].argmin()
        found = bucket.sorted[focus[i, k], first[i, k] : last[i, k]]
        shares = bucket.shares[found[:, None], focus[i]]
        found = found[((shares >= least[i]) & (shares <= most[i])).all(axis=1)]
        if len(found):
            yield able[i : i + 1], found
    rest = able[~few]
    for i in range(0, len(rest), ROWS):
        yield rest[i : i + ROWS], slice(None)


def _scores(anchors: Bucket, rows: np.ndarray, bucket: Bucket, columns: np.ndarray | slice) -> np.ndarray:
    a, b = anchors.numbers[rows], bucket.numbers[columns]
    if anchors.longest * bucket.longest > 1 << 24:  # beyond that single precision doesn't hold every whole number
        a, b = a.astype(np.float64), b.astype(np.float64)
    return np.clip((a @ b.T).astype(np.float64), -LARGEST, LARGEST)


def best(
    anchors: Bucket, buckets: list[Bucket], low: np.ndarray, high: np.ndarray, count: int, same: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(search, vec_id, score): the ``count`` best vectors for each search, ties going to the smaller vec_id.

    Row i of ``low`` and ``high`` has the least and largest scores that the searches of anchor i
    allow; they are numbered row by row. ``same`` asks for vectors with the anchor's label, otherwise
    for those with another. The longest vectors come first, and the worst score kept so far is
    what later buckets have to reach.
    """
    per_anchor = low.shape[1]
    floor = low.astype(np.float64)
    search, ids, scores = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    for bucket in sorted(buckets, key=lambda b: -b.longest):
        parts = [(search, ids, scores)]
        for rows, columns in candidates(anchors, bucket, floor.min(axis=1)):
            found = _scores(anchors, rows, bucket, columns)
            fits = (anchors.labels[rows, None] == bucket.labels[columns]) == same
            fits &= anchors.ids[rows, None] != bucket.ids[columns]
            for k in range(per_anchor):
                inside = fits & (found >= floor[rows, k, None]) & (found <= high[rows, k, None])
                kept = np.where(inside, found, -np.inf)
                if kept.shape[1] > count:
                    inside &= kept >= np.partition(kept, -count, axis=1)[:, -count, None]
                i, j = np.nonzero(inside)
                parts.append((rows[i] * per_anchor + k, bucket.ids[columns][j], kept[i, j]))
        search, ids, scores = map(np.concatenate, zip(*parts))
        order = np.lexsort((ids, -scores, search))
        search, ids, scores = search[order], ids[order], scores[order]
        rank = np.arange(len(search)) - np.searchsorted(search, search)
        full = rank == count - 1
        floor.reshape(-1)[search[full]] = scores[full]
        search, ids, scores = (x[rank < count] for x in (search, ids, scores))
    return search, ids, scores


def _found(anchors: DataFrame, buckets: DataFrame, tiles: int, count: int, same: bool) -> DataFrame:
    """(anchor_id, positive_id, positive_score, vec_id, score, rank) for every search of ``anchors``.

    ``searches`` has (positive_id, positive_score, least score, largest score) for each of an
    anchor's searches. Every tile of anchors meets every tile of buckets in a task of its own.
    """
    pages = numbered(_pages(anchors, sort=False), "anchor-pages")
    groups = tiles_for(pages, "length(numbers)", 1)
    columns = "dims, ids, labels, lengths, numbers, sorted, searches".split(", ")
    met = pages.selectExpr(f"page % {groups} AS left", f"explode(sequence(0L, {tiles - 1}L)) AS right", "true AS asks", *columns)
    met = met.unionByName(
        buckets.selectExpr(f"explode(sequence(0L, {groups - 1}L)) AS left", f"page % {tiles} AS right", "false AS asks", *columns)
    )

    def search(key: tuple, table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        buckets = [Bucket(r) for r in rows if not r["asks"]]
        parts = [(np.empty(0, np.int64),) * 5]
        for page in (r for r in rows if r["asks"]) if buckets else ():
            asked = max(map(len, page["searches"]))
            limits = np.array([s + [[0, 0, 1, 0]] * (asked - len(s)) for s in page["searches"]], np.int64)
            anchors = Bucket(page)
            which, ids, scores = best(anchors, buckets, limits[:, :, 2], limits[:, :, 3], count, same)
            positives = limits.reshape(-1, 4)[which]
            parts.append((anchors.ids[which // asked], positives[:, 0], positives[:, 1], ids, scores.astype(np.int64)))
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score", "vec_id", "score"), map(np.concatenate, zip(*parts)))))

    schema = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
    found = met.repartition(2 * groups * tiles, "dims", "left", "right").groupBy("dims", "left", "right").applyInArrow(search, schema)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(f"rank <= {count}")


def hard_negatives(
    embeddings: DataFrame,
    anchors: str,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    scores: tuple[int, int] = SCORES,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows chosen by the SQL condition ``anchors``.

    ``embeddings`` has (vec_id, label, embedding). Components become whole numbers, floor(256 x),
    and two vectors score their inner product. The positives of an anchor are the best others of
    its label. For each of them the negatives are the best vectors with another label whose score
    lies between the two percentages ``scores`` of the positive's. Ties go to the smaller vec_id;
    where there are fewer than asked for, all are returned.

    Vectors are dealt by length into buckets with a sorted list for each coordinate. An anchor's
    worst score so far gives a range for its largest coordinates, only vectors within all ranges
    are multiplied, and the results are exact.

    Rows with a null id or label, or with a null, empty or non-finite vector, take no part. Vectors with
    different numbers of dimensions never meet. Of rows that share a vec_id the one with the smallest
    label, then the smallest vector counts. Scores above 2**53 are rounded, and limited to 2**56. Other columns
    are left out, and an empty table or no anchors give no rows.
    """
    rows = _whole_numbers(embeddings)
    none = "CAST(array() AS ARRAY<ARRAY<BIGINT>>) AS searches"
    sorted_rows = rows.selectExpr("*", none).repartitionByRange("dims", "length", "vec_id")
    buckets = numbered(_pages(sorted_rows.sortWithinPartitions("dims", "length", "vec_id"), sort=True), "buckets")
    tiles = tiles_for(buckets, "length(numbers) + length(sorted)", 2 * rows.sparkSession.sparkContext.defaultParallelism)
    asking = rows.where(anchors)
    every = f"array(array(0L, 0L, {-LARGEST}L, {LARGEST}L)) AS searches"
    found = _found(asking.selectExpr("*", every), buckets, tiles, positives, same=True)
    least, most = scores
    limits = f"(IF(score < 0, 1L, ({least} * score + 99) div 100), IF(score < 0, 0L, {most} * score div 100))"
    searches = found.groupBy("anchor_id").agg(F.expr(f"collect_list(array(vec_id, score, {limits[1:-1]})) AS searches"))
    found = _found(asking.join(searches, asking.vec_id == searches.anchor_id), buckets, tiles, negatives, same=False)
    return found.selectExpr(
        "anchor_id", "positive_id", "rank", "vec_id AS negative_id", "positive_score", "score AS negative_score"
    )
