"""Removal of passages that an earlier place of the corpus already holds.

The text is parsed into prefix-free phrases: a rolling hash over ``TRIGGER`` bytes picks
the places where phrases begin, by content alone, and so densely that every string of
``LENGTH`` bytes holds at least one. Equal strings therefore hold equal triggers at equal
places. A trigger with the bytes around it, as far as a string that holds it can reach,
is an entry of the dictionary; the parse is the list of places where entries occur.
An entry that occurs again is settled by the parse alone. Only the first occurrences of
different entries with one trigger are compared: a suffix array of these entries brings
equal strings of ``LENGTH`` bytes together, and the parse tells which of them came first.
Entries are told apart by 64-bit hashes, and so are the suffixes of the few triggers that
are too common for one task; there, equal hashes count as equal text.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.llm.columns import document_bytes, map_batches
from pitchline.sources.scratch import stored

LENGTH = 100
TRIGGER = 32
#: Bytes before a trigger that a string of LENGTH bytes holding it can reach.
REACH = LENGTH - TRIGGER
#: Entries of one trigger that a task sorts together; the suffixes of more are dealt out one by one.
TOGETHER = 10_000
#: Bytes of a text that are parsed at once.
BLOCK = 1 << 20
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(20).integers(0, 1 << 64, 256, np.uint64)


def _power(n: int) -> np.uint64:
    return np.uint64(pow(BASE, n, 1 << 64))


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def rolling_hashes(text: np.ndarray, sizes: tuple[int, ...]) -> list[np.ndarray]:
    """Hashes of the strings of each size at every place of ``text`` where they fit."""
    levels, size = {1: BYTE_VALUES[text]}, 1
    while 2 * size <= max(sizes):
        x = levels[size]
        levels[2 * size] = x[:-size] * _power(size) + x[size:] if len(x) > size else x[:0]
        size *= 2
    out = []
    for wanted in sizes:
        count = max(0, len(text) - wanted + 1)
        total, at = np.zeros(count, np.uint64), 0
        for size, x in sorted(levels.items(), reverse=True):
            if wanted & size:
                total = total * _power(size) + x[at : at + count]
                at += size
        out.append(_mix(total))
    return out


def suffix_ranks(text: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """The suffix array of ``text`` as the rank of each suffix by its first ``length`` bytes; equal ones share a rank.

    Suffixes are sorted by 8 bytes first. Then pairs of ranks sort them by up to twice as many each time.
    Those that are shorter than ``length`` are left out.
    """
    if len(text) < length:
        return np.empty(0, np.int64)
    first = np.lib.stride_tricks.sliding_window_view(text, 8).copy().view(">u8")[:, 0]
    ranks, size = np.unique(first.astype(np.uint64), return_inverse=True)[1], 8
    while size < length:
        step = min(size, length - size)
        pairs = ranks[:-step] * (len(ranks) + 1) + ranks[step:]
        ranks, size = np.unique(pairs, return_inverse=True)[1], size + step
    return ranks


def _extreme(x: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values."""
    size, now = 1, x
    while 2 * size <= width:
        now, size = pick(now[:-size], now[size:]), 2 * size
    count = len(x) - width + 1
    return pick(now[:count], now[width - size : width - size + count])


def _parse_block(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    short, long = rolling_hashes(data, (TRIGGER, LENGTH))
    width = REACH + 1
    edge = np.zeros(width - 1, np.uint64)
    least = np.concatenate((edge, _extreme(short, width, np.minimum), edge))
    at = np.flatnonzero(short == _extreme(least, width, np.maximum))
    first, last = np.maximum(at - REACH, 0), np.minimum(at + LENGTH, len(data)) - LENGTH
    sides = ((at - first) * 1000 + last - first).astype(np.uint64)
    return at, short[at], _mix(long[first] * np.uint64(3) + long[last] + sides * np.uint64(BASE))


def parse(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the triggers in ``text``, their hashes, and those of their dictionary entries.

    A place is a trigger if its hash is the least in some string of LENGTH bytes. Long
    texts are parsed in blocks that overlap as far as a decision looks, with the same result.
    """
    data, parts = np.frombuffer(text, np.uint8), [(np.empty(0, np.int64), *[np.empty(0, np.uint64)] * 2)]
    if len(data) >= LENGTH:
        for low in range(0, len(data), BLOCK):
            start = max(0, low - 2 * LENGTH)
            at, trigger, entry = _parse_block(data[start : low + BLOCK + 2 * LENGTH])
            own = (at + start >= low) & (at + start < low + BLOCK)
            parts.append((at[own] + start, trigger[own], entry[own]))
    at, trigger, entry = (np.concatenate(x) for x in zip(*parts))
    return at, trigger, entry


def _repeats(keys: tuple[np.ndarray, ...], doc: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows are the first of their keys in corpus order, and which repeat an earlier place."""
    order = np.lexsort((at, doc, *keys))
    same = np.ones(len(order) - 1, bool) if len(order) else np.empty(0, bool)
    for k in keys:
        same &= k[order][1:] == k[order][:-1]
    moved = (doc[order][1:] != doc[order][:-1]) | (at[order][1:] != at[order][:-1])
    first, again = np.zeros(len(order), bool), np.zeros(len(order), bool)
    first[order] = np.concatenate(([True], ~same))[: len(order)]
    again[order] = np.concatenate(([False], same & moved))[: len(order)]
    return first, again


def _spans(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge spans of one document that touch or overlap."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    if not len(doc):
        return doc, start, end
    shift = np.concatenate(([0], np.cumsum(doc[1:] != doc[:-1]))) * (1 << 40)
    until = np.maximum.accumulate(end + shift)
    new = np.concatenate(([True], start[1:] + shift[1:] > until[:-1]))
    heads = np.flatnonzero(new)
    tails = np.append(heads[1:], len(doc)) - 1
    return doc[heads], start[heads], until[tails] - shift[tails]


def _occurrences(documents: DataFrame) -> DataFrame:
    """The parse: a row per dictionary entry and place, keyed by trigger, and spans known to repeat.

    What repeats within a batch is settled there, so an entry has at most one row per
    batch however many copies exist. A trigger with many different entries in a batch is
    dealt out by entry (``common`` 1) and leaves one witness under its own key (2).
    """

    def make(batch):
        docs = batch.column("doc_id").to_numpy(zero_copy_only=False)
        texts = [t.as_py() for t in batch.column("text")]
        parsed = [parse(t) for t in texts]
        at, trigger, entry = (np.concatenate(x) for x in zip(*parsed)) if parsed else [np.empty(0, np.int64)] * 3
        counts = [len(p[0]) for p in parsed]
        doc, size = np.repeat(docs, counts), np.repeat(np.array([len(t) for t in texts], np.int64), counts)
        first, again = _repeats((entry, trigger), doc, at)
        known = _spans(doc[again], np.maximum(at[again] - REACH, 0), np.minimum(at[again] + LENGTH, size[again]))
        doc, at, trigger, entry = doc[first], at[first], trigger[first], entry[first]
        kinds, which, many = np.unique(trigger, return_inverse=True, return_counts=True)
        hot = many > max(8, len(docs) // 32)
        common = hot[which]
        key = np.where(common, _mix(trigger + entry * np.uint64(BASE)), trigger)
        n, m = len(known[0]), int(hot.sum())
        spread = _mix(known[0].astype(np.uint64) * np.uint64(BASE) + known[1].astype(np.uint64))
        return {
            "key": np.concatenate((key, kinds[hot], spread)).view(np.int64),
            "entry": np.concatenate((entry.view(np.int64), np.zeros(m + n, np.int64))),
            "doc_id": np.concatenate((doc, np.full(m, -1), known[0])),
            "start": np.concatenate((at, np.zeros(m, np.int64), known[1])),
            "until": np.concatenate((np.zeros(len(at) + m, np.int64), known[2])),
            "common": np.concatenate((common.astype(np.int64), np.full(m, 2), np.zeros(n, np.int64))),
        }

    return map_batches(
        documents.where("doc_id IS NOT NULL"),
        make,
        "key long, entry long, doc_id long, start long, until long, common long",
        rows=4000,
    )


def _settled(places: DataFrame) -> DataFrame:
    """(doc_id, start, until, compare): spans that repeat (compare 0) and triggers still to compare.

    ``compare`` is 1 for triggers whose entries one task can sort and 2 for those with more.
    """
    return places.selectExpr(
        "*",
        "lag(struct(entry, doc_id, start)) OVER (PARTITION BY key ORDER BY entry, doc_id, start) AS before",
        "min(entry) OVER (PARTITION BY key) != max(entry) OVER (PARTITION BY key) AS varied",
        f"count(*) OVER (PARTITION BY key) > {TOGETHER} OR max(common) OVER (PARTITION BY key) > 0 AS many",
    ).selectExpr(
        "doc_id",
        "start",
        "until",
        """CASE WHEN common = 2 THEN NULL
                WHEN until > 0 THEN 0
                WHEN before.entry = entry THEN IF(before.doc_id = doc_id AND before.start = start, NULL, 0)
                WHEN many THEN 2
                WHEN varied THEN 1 END AS compare""",
    ).where("compare IS NOT NULL").selectExpr(
        "doc_id",
        f"IF(compare = 0 AND until = 0, greatest(start - {REACH}, 0), start) AS start",
        f"IF(compare = 0 AND until = 0, start + {LENGTH}, until) AS until",
        "compare",
    )


ENTRY = "key long, doc_id long, start long, until long, entry binary"


def _entries(found: DataFrame) -> DataFrame:
    """The entries to compare, with their bytes, keyed by trigger.

    Entries of very common triggers are dealt out as single suffixes, keyed by their own
    hash and without bytes; what repeats within a batch has ``until`` set at once.
    """

    def make(batch):
        doc_ids, texts, places = (batch.column(n) for n in ("doc_id", "text", "places"))
        keys, docs, starts, untils, entries, suffixes = [], [], [], [], [], []
        for i in np.flatnonzero(places.is_valid().to_numpy(zero_copy_only=False)).tolist():
            text, doc_id = texts[i].as_py(), doc_ids[i].as_py()
            for place in places[i].as_py():
                at, first = place["start"], max(place["start"] - REACH, 0)
                entry = text[first : at + LENGTH]
                if place["compare"] == 1:
                    keys.append(entry[at - first : at - first + TRIGGER])
                    docs.append(doc_id)
                    starts.append(first)
                    entries.append(entry)
                else:
                    (h,) = rolling_hashes(np.frombuffer(entry, np.uint8), (LENGTH,))
                    suffixes.append((h, np.full(len(h), doc_id), np.arange(first, first + len(h))))
        hashed = rolling_hashes(np.frombuffer(b"".join(keys), np.uint8), (TRIGGER,))[0][::TRIGGER]
        parts = [(hashed, np.array(docs, np.int64), np.array(starts, np.int64), np.zeros(len(docs), np.int64))]
        if suffixes:
            h, doc, start = (np.concatenate(x) for x in zip(*suffixes))
            first, again = _repeats((h,), doc, start)
            parts.append((h[first], doc[first], start[first], np.zeros(int(first.sum()), np.int64)))
            doc, start, until = _spans(doc[again], start[again], start[again] + LENGTH)
            parts.append((_mix((doc * 1_000_003 + start).astype(np.uint64)), doc, start, until))
        key, doc, start, until = (np.concatenate(x) for x in zip(*parts))
        return {
            "key": key.view(np.int64),
            "doc_id": doc,
            "start": start,
            "until": until,
            "entry": entries + [None] * (len(key) - len(entries)),
        }

    return map_batches(found, make, ENTRY)


def _compared(groups: DataFrame) -> DataFrame:
    """Spans of the entries' suffixes that also begin earlier in the corpus."""

    def make(batch):
        lists = batch.column("entries")
        flat, bounds = lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
        doc, start, until = (flat.field(n).to_numpy(zero_copy_only=False) for n in ("doc_id", "start", "until"))
        texts = flat.field("entry").to_pylist()
        group = np.repeat(np.arange(len(lists), dtype=np.uint64), np.diff(bounds))
        sizes = np.array([len(t or b"") for t in texts], np.int64)
        known, single = until > 0, (until == 0) & (sizes == 0)
        found = [(doc[known], start[known], until[known])]
        _, again = _repeats((group[single],), doc[single], start[single])
        found.append((doc[single][again], start[single][again], start[single][again] + LENGTH))
        total, low = np.concatenate(([0], np.cumsum(sizes)))[bounds], 0
        while low < len(lists):  # whole groups, about a megabyte at a time
            high = max(low + 1, int(np.searchsorted(total, total[low] + BLOCK, "right")) - 1)
            part = np.arange(bounds[low], bounds[high])
            part, low = part[sizes[part] > 0], high
            count, begins = sizes[part] - LENGTH + 1, np.cumsum(sizes[part]) - sizes[part]
            which = np.repeat(np.arange(len(part)), count)
            inner = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
            ranks = suffix_ranks(np.frombuffer(b"".join(texts[i] for i in part), np.uint8))
            d, s = doc[part][which], start[part][which] + inner
            _, again = _repeats((ranks[begins[which] + inner], group[part][which]), d, s)
            found.append(_spans(d[again], s[again], s[again] + LENGTH))
        doc, start, until = (np.concatenate(x) for x in zip(*found))
        return {"doc_id": doc, "start": start, "until": until}

    return map_batches(groups, make, "doc_id long, start long, until long")


def _cut(found: DataFrame) -> DataFrame:
    """Take the spans out of the texts."""

    def make(batch):
        spans = batch.column("spans")
        texts = [t.as_py() for t in batch.column("text")]
        sizes, removed, runs = [len(t) for t in texts], [0] * len(texts), [0] * len(texts)
        for i in np.flatnonzero(spans.is_valid().to_numpy(zero_copy_only=False)).tolist():
            own = spans[i].values
            start, until = (own.field(n).to_numpy(zero_copy_only=False) for n in ("start", "until"))
            _, start, until = _spans(np.zeros(len(start), np.int64), start, np.minimum(until, sizes[i]))
            edges = [0, *np.stack((start, until), 1).ravel().tolist(), sizes[i]]
            parts = [texts[i][a:b] for a, b in zip(edges[::2], edges[1::2])]
            removed[i], runs[i] = sizes[i] - sum(map(len, parts)), len(start)
            if "row" in batch.schema.names:  # whole characters only
                parts = [p.decode("utf-8", "ignore").encode() for p in parts]
            texts[i] = b"".join(parts)
        rest = {"row": batch.column("row")} if "row" in batch.schema.names else {}
        return {
            "doc_id": batch.column("doc_id"), "kept": texts, "n_bytes": sizes, "n_removed": removed, "n_spans": runs
        } | rest

    row = f", row {found.schema['row'].dataType.simpleString()}" if "row" in found.columns else ""
    return map_batches(found, make, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long" + row)


def without_repeats(documents: DataFrame, whole_rows: bool = False) -> DataFrame:
    """Every document without the bytes of strings that also begin earlier in the corpus.

    A byte goes if a string of LENGTH bytes covers it that starts at an earlier place too:
    in a document with a smaller doc_id, or further up in the same one. Strings are
    judged on the input, may overlap, and never cross documents. Returns ``doc_id``, the
    bytes ``kept``, ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal removed runs), and with
    ``whole_rows`` the other columns as the struct ``row``; then characters cut in half go too.

    A null text is empty. Rows that share a doc_id and text count as one document, so they
    don't remove each other. Rows without a doc_id are returned whole and remove nothing.
    """
    texts = document_bytes(documents)
    if whole_rows:
        texts = documents.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"),
            F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "text"]).alias("row"),
        )
    settled = stored(_settled(_occurrences(document_bytes(documents))), "repeats")
    places = settled.where("compare > 0").groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "compare")).alias("places")
    )
    groups = (
        _entries(texts.join(places.hint("shuffle_hash"), "doc_id", "left"))
        .groupBy("key")
        .agg(F.collect_list(F.struct("doc_id", "start", "until", "entry")).alias("entries"))
        .where("size(entries) > 1 OR entries[0].until > 0")
        .select("entries")
    )
    spans = (
        settled.where("compare = 0")
        .select("doc_id", "start", "until")
        .unionByName(_compared(groups))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "until")).alias("spans"))
    )
    return _cut(texts.join(spans.hint("shuffle_hash"), "doc_id", "left"))


def unrepeated(documents: DataFrame) -> DataFrame:
    """``documents`` with the same columns, repeats cut out of ``text`` and ``n_chars``, if there is one, counted anew.

    Null texts become empty ones; a document that repeats others throughout stays as an empty text.
    """
    found = without_repeats(documents, whole_rows=True)
    text = F.col("kept").cast("string")
    new = {"text": text, "n_chars": F.char_length(text).cast(dict(documents.dtypes).get("n_chars", "long"))}
    return found.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in documents.columns])
