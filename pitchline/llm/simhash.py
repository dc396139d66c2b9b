"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.llm.columns import document_bytes, map_batches
from pitchline.llm.components import components
from pitchline.sources.scratch import stored

#: Shingles hashed before their bits are counted, which bounds the memory of a long text.
BLOCK = 1 << 16
BYTES = 8
#: Entries of a posting list up to which all its pairs are tallied; longer lists are split by further bytes.
LONG_LIST = 64
#: Tasks among which the documents with one fingerprint are dealt.
SHARES = 16


def fingerprint(text: bytes, width: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 without words.

    Words are what ASCII white space separates, with A-Z in lower case. A bit is set
    if it is set in more than half of the shingles' hashes.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(width, len(words))
    starts, ends = starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()
    digest, total = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(starts), BLOCK):
        part = np.array([digest(joined[a:b], 42) for a, b in zip(starts[i : i + BLOCK], ends[i : i + BLOCK])], "<u8")
        total += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, width: int = 3) -> DataFrame:
    """(doc_id, bits) of every document, bits being the fingerprint as a signed long."""

    def make(batch):
        prints = np.array([fingerprint(t, width) for t in batch.column("text").to_pylist()], np.uint64)
        return {"doc_id": batch.column("doc_id"), "bits": prints.view(np.int64)}

    return map_batches(document_bytes(documents), make, "doc_id long, bits long")


def _tallied(postings: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between the entries of short posting lists.

    The bytes that two fingerprints share in place are counted. Only pairs with the number that
    ``distance`` bits guarantee are kept, and of these only those that differ in so few bits.
    """

    def make(batch):
        lists = batch.column("entries")
        flat = lists.flatten()
        bits = flat.field("bits").to_numpy(zero_copy_only=False).view(np.uint64)
        docs = flat.field("doc_id").to_numpy(zero_copy_only=False)
        sizes = np.diff(lists.offsets.to_numpy())
        which = np.repeat(np.arange(len(lists)), sizes)
        found = [np.empty((2, 0), np.int64)]
        for apart in range(1, int(sizes.max(initial=0))):
            at = np.flatnonzero(which[apart:] == which[:-apart])
            differ = bits[at] ^ bits[at + apart]
            shared = (differ.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
            enough = np.flatnonzero(shared >= BYTES - distance)
            at = at[enough[np.bitwise_count(differ[enough]) <= distance]]
            found.append(np.stack((docs[at], docs[at + apart])))
        a, b = np.concatenate(found, axis=1)
        return {"a": a, "b": b}

    return map_batches(postings, make, "a long, b long")


def _spread(postings: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between the entries of long posting lists after their split.

    The entries of a list agree in all bytes but ``distance``, so it has at most
    256 ** distance of them, and meeting in it is the guaranteed number of matches. Entries are
    compared through the values one flip away: two values are up to two flips apart exactly
    if they share such a neighbour, and one flip apart if it is one of them. Each entry links
    to the smallest entry of every neighbourhood, which keeps all connections without writing
    all pairs.
    """
    steps = np.array([0, *(1 << i for i in range(64))], np.uint64)

    def make(batch):
        lists = batch.column("entries")
        flat = lists.flatten()
        bits = flat.field("bits").to_numpy(zero_copy_only=False).view(np.uint64)
        docs = flat.field("doc_id").to_numpy(zero_copy_only=False)
        which = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
        free = ~batch.column("mask").to_numpy(zero_copy_only=False).view(np.uint64)[which]
        found = [np.empty((2, 0), np.int64)]
        keys, ids, groups, own = [], [], [], []
        for step in steps:
            use = (free & step) == step
            keys.append(bits[use] ^ step)
            ids.append(docs[use])
            groups.append(which[use])
            own.append(np.full(len(keys[-1]), step == 0))
        keys, ids, groups, own = map(np.concatenate, (keys, ids, groups, own))
        if len(keys):
            order = np.lexsort((ids, keys, groups))
            keys, ids, groups, own = keys[order], ids[order], groups[order], own[order]
            new = np.concatenate(([True], (keys[1:] != keys[:-1]) | (groups[1:] != groups[:-1])))
            heads, place = np.flatnonzero(new), np.cumsum(new) - 1
            least, present = ids[heads][place], np.logical_or.reduceat(own, heads)[place]
            pairs = np.stack((ids, least))[:, (ids != least) & (present | (distance > 1))]
            found.append(np.unique(pairs, axis=1))
        a, b = np.concatenate(found, axis=1)
        return {"a": a, "b": b}

    return map_batches(postings, make, "a long, b long")


def near_duplicates(documents: DataFrame, width: int = 3, distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Documents link if their fingerprints differ in at most ``distance`` bits (0, 1 or
    2); ``component_id`` is the smallest doc_id that a chain of links reaches, the
    document itself included. Documents without words have fingerprint zero and link
    like any others. Documents without a doc_id link to nothing and have a null ``component_id``.

    An inverted index finds the links. Two fingerprints within ``distance`` bits share at least
    ``8 - distance`` of their eight bytes in place. Of four pairs of bytes two are then whole, so
    the posting lists are kept by each choice of two pairs, with their values. In a list the shared
    bytes are tallied for each pair of entries. A list with more than LONG_LIST entries, as many
    near copies make, is split by two further bytes until its entries can't be many.

    Equal fingerprints are indexed once, through their smallest doc_id, and the documents that
    have one are dealt to SHARES tasks when they get their component. Repeated rows are each
    returned, an empty table gives no rows, and other columns are left out.
    """
    if distance not in (0, 1, 2):
        raise ValueError("distance is 0, 1 or 2")
    prints = stored(fingerprints(documents, width), "fingerprints")
    distinct = stored(
        prints.where("doc_id IS NOT NULL").groupBy("bits").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")),
        "different-fingerprints",
    )
    found = components(stored(_links(distinct.select("bits", "doc_id"), distance).distinct(), "links"))
    shared = distinct.join(found, distinct.doc_id == found.node, "left").where("copies > 1 OR component IS NOT NULL")
    shared = shared.selectExpr(
        "bits AS shared_bits", "coalesce(component, doc_id) AS least", f"explode(sequence(0, {SHARES - 1})) AS share"
    )
    same = (prints.bits == shared.shared_bits) & (F.pmod(prints.doc_id, F.lit(SHARES)) == shared.share)
    return prints.join(shared, same, "left").selectExpr(
        "doc_id", "lower(lpad(hex(bits), 16, '0')) AS fingerprint", "coalesce(least, doc_id) AS component_id"
    )


def _mask(kept: Iterable[int]) -> int:
    """The bits of the bytes at the positions ``kept``, as a signed number."""
    mask = sum(0xFF << 8 * i for i in kept)
    return mask - (1 << 64) if mask >> 63 else mask


def _lists(entries: DataFrame) -> DataFrame:
    """Posting lists of (mask, bits, doc_id): entries that agree in the bytes of ``mask``."""
    lists = entries.groupBy("mask", F.expr("bits & mask AS shared")).agg(F.collect_list(F.struct("bits", "doc_id")).alias("entries"))
    return lists.where("size(entries) > 1").select("mask", "entries")


def _links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between different fingerprints; see ``near_duplicates``."""
    pairs = [(2 * i, 2 * i + 1) for i in range(BYTES // 2)]
    halves = {_mask(a + b): a + b for a, b in combinations(pairs, 2)}
    entries = distinct.selectExpr("bits", "doc_id", f"explode(array({', '.join(f'{m}L' for m in halves)})) AS mask")
    entries = entries.selectExpr("*", "bits & mask AS value")
    sizes = entries.groupBy("mask", "value").count().where(f"count > {LONG_LIST}").drop("count")
    sizes = stored(sizes, "long-lists")
    short = _lists(entries.join(sizes, ["mask", "value"], "left_anti"))
    splits = []
    for mask, kept in halves.items():
        free = [i for i in range(BYTES) if i not in kept]
        further = ", ".join(f"{_mask((*kept, *more))}L" for more in combinations(free, len(free) - distance))
        splits.append(f"WHEN {mask}L THEN array({further})")
    split = entries.join(sizes, ["mask", "value"]).selectExpr("bits", "doc_id", f"explode(CASE mask {' '.join(splits)} END) AS mask")
    return _tallied(short, distance).unionByName(_spread(_lists(split.distinct()), distance))
