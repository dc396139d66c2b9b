"""Benchmark passages in the corpus, found also where their numbers, names and units were changed."""

from __future__ import annotations

from array import array
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from pitchline.llm.columns import document_bytes, map_batches
from pitchline.sources.scratch import stored

#: Words in a window.
WINDOW = 8
#: Share of an item's words that matching windows must cover.
COVERED = 0.5
#: Words by which the distance between a passage and the item may change from one match to the next.
SHIFTED = 4
#: Distinct benchmark windows up to which tasks get them all, to drop other windows early.
HELD_WINDOWS = 4_000_000

NUMBER, NAME, UNIT = 1, 2, 3
UNITS = frozenset(
    b"mm cm m km mg g kg t ml cl l s min h hr hrs mph kph hz khz w kw v a k c f inch inches foot feet yard yards "
    b"mile miles ounce ounces pound pounds ton tons gram grams liter liters litre litres meter meters metre metres "
    b"second seconds minute minutes hour hours day days week weeks month months year years percent "
    b"cent cents dollar dollars euro euros usd eur gbp".split()
)
MARKS = b".,;:!?\"'()[]{}<>*#$%&|-_=+/\\~`^@"
DIGITS = frozenset(b"0123456789")
ENDS = frozenset(b".!?:")
_BASE = 0x9E3779B97F4A7C15


class _Words(dict):
    """The number of each word as written; ``facts`` has four values for each number.

    They are the literal value, the word's own kind, whether it ends a sentence and
    whether it is a unit.
    """

    limit = 150_000

    def __init__(self):
        super().__init__()
        self.facts = array("q")

    def clear(self) -> None:
        super().clear()
        self.facts = array("q")

    def __missing__(self, word: bytes) -> int:
        core = word.strip(MARKS)
        low = core.lower() if core.isascii() else core.decode("utf-8", "replace").casefold().encode()
        literal = xxh3_64_intdigest(low) >> 1 | 16 if core else 0
        kind = 0
        if not DIGITS.isdisjoint(core):
            kind = NUMBER
        elif len(core) > 1 and not 97 <= core[0] <= 122 and core.decode("utf-8", "replace").istitle():
            kind = NAME
        n = self[word] = len(self)
        self.facts.extend((literal, kind, word[-1] in ENDS, low in UNITS))
        return n


_words = _Words()


def template(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(template, values): a code per word, with placeholders for numbers, names and units, and its literal value.

    A capitalised word is a name unless it begins a sentence or line, a unit counts only after
    a number. Punctuation is left out, and so is case in the values and in the codes of other words.
    """
    if len(_words) > _words.limit:
        _words.clear()
    which = list(map(_words.__getitem__, text.replace(b"\n", b" . ").split()))
    if not which:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    literal, kind, ends, unit = np.frombuffer(_words.facts, np.int64).reshape(-1, 4)[which].T
    begins = np.concatenate(([1], ends[:-1]))
    kind = np.where((kind == NAME) & (begins == 1), 0, kind)
    kind = np.where((unit == 1) & (np.concatenate(([0], kind[:-1])) == NUMBER), UNIT, kind)
    said = literal != 0
    return np.where(kind > 0, kind, literal)[said], literal[said]


def collapsed(codes: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(codes, values, places) after runs of names or numbers became one placeholder each, whatever their length.

    ``places`` has the first word of each, and at the end the number of words.
    """
    run = np.concatenate(([False], (codes[1:] == codes[:-1]) & (codes[1:] <= NAME)))
    first = np.flatnonzero(~run)
    place = np.arange(len(codes)) - first[np.cumsum(~run) - 1]
    mixed = values * (1 + place * (_BASE >> 2))  # a value alone stays as it is
    return codes[first], np.add.reduceat(mixed, first), np.append(first, len(codes))


def _windows(texts: DataFrame, sizes: frozenset[int] = frozenset(), wanted: np.ndarray | None = None) -> DataFrame:
    """(window, doc_id, start, until, length, values, slots, places) of each window, by the hash of its words and by that of its template.

    Windows have WINDOW words or, in a shorter text, all of them; ``sizes`` names other numbers
    of words. Templates count only at full size, with at least one placeholder and at most half
    of them, where a run of names or numbers is one. ``start`` and ``until`` are places of
    words, ``length`` is the number of words in the text. ``values`` has the literal values of
    the parts, ``slots`` those behind placeholders and 0 elsewhere, ``places`` their first words. Given ``wanted``, in ascending order, only those windows are returned.
    """
    if wanted is not None:
        likely = np.zeros(1 << 22, bool)  # by the first 22 bits, which spares most windows the search
        likely[wanted.view(np.uint64) >> np.uint64(42)] = True

    def make(batch):
        parts = [(np.empty(0, np.int64),) * 5 + (np.empty((0, WINDOW), np.int64),) * 3]
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            codes, values = template(text.as_py())
            n = len(codes)
            if not n or doc_id is None:
                continue
            for changed, (tokens, said, places) in enumerate(((values, values, np.arange(n + 1)), collapsed(codes, values))):
                asked = sizes if sizes and not changed else (min(WINDOW, len(tokens)),)
                hashed = np.zeros(len(tokens), np.uint64)
                for size in range(1, min(WINDOW, len(tokens)) + 1):
                    hashed = hashed[: len(tokens) - size + 1] ^ tokens[size - 1 :].view(np.uint64)
                    hashed *= np.uint64(_BASE)
                    hashed ^= hashed >> np.uint64(29)
                    if size not in asked or changed and size < WINDOW:
                        continue
                    at = np.arange(len(hashed)) if wanted is None else np.flatnonzero(likely[hashed >> np.uint64(42)])
                    window = hashed[at].view(np.int64)
                    if wanted is not None and len(at):
                        known = wanted[np.minimum(np.searchsorted(wanted, window), len(wanted) - 1)] == window
                        at, window = at[known], window[known]
                    if not len(at):
                        continue
                    within = at[:, None] + np.arange(size)
                    free = (tokens[within] <= UNIT) & bool(changed)
                    if changed:
                        fits = free.any(1) & (2 * free.sum(1) <= WINDOW)
                        at, window, within, free = at[fits], window[fits], within[fits], free[fits]
                    lists = [np.pad(x, ((0, 0), (0, WINDOW - size))) for x in (said[within], said[within] * free, places[within])]
                    alike = np.ones(len(at), np.int64)
                    parts.append((window, alike * doc_id, places[at], places[at + size], alike * n, *lists))
        columns = [np.concatenate(x) for x in zip(*parts)]
        names = "window", "doc_id", "start", "until", "length", "values", "slots", "places"
        return {name: x if x.ndim == 1 else list(x) for name, x in zip(names, columns)}

    return map_batches(
        texts,
        make,
        "window long, doc_id long, start long, until long, length long, "
        "values array<long>, slots array<long>, places array<long>",
    )


def agreeing(slots: list[tuple[int, int]]) -> int:
    """How many of the (item value, document value) pairs agree with each other.

    Two values may have become one, or one have become two, by chance. So of the pairs that share
    a value on one side the most frequent agree, for the side on which more do.
    """
    counts, sums = Counter(slots), []
    for side in (0, 1):
        most = Counter()
        for pair, n in counts.items():
            most[pair[side]] = max(most[pair[side]], n)
        sums.append(most.total())
    return max(sums)


def _judged(passages: DataFrame) -> DataFrame:
    """``passages`` with the number of values that differ outside unchanged windows and whether more slots agree than disagree."""

    def make(batch):
        changed, agree = [], []
        for slots in batch.column("slots").to_pylist():
            pairs = [(s["was"], s["now"]) for s in slots]
            changed.append(len({(s["was"], s["now"]) for s in slots if s["was"] != s["now"] and not s["same"]}))
            agree.append(not pairs or 2 * agreeing(pairs) > len(pairs))
        kept = ("doc_id", "item_id", "item_words", "matched_words", "same_words")
        return {n: batch.column(n) for n in kept} | {"changed_slots": changed, "agree": agree}

    return map_batches(
        passages,
        make,
        "doc_id long, item_id long, item_words long, matched_words long, same_words long, changed_slots long, agree boolean",
    )


def _words_in(spans: str) -> str:
    """SQL for the number of words in the array ``spans`` of (start, until), each word counted once."""
    longer = "struct(seen.words + greatest(0L, s.until - greatest(s.start, seen.end)) AS words, greatest(seen.end, s.until) AS end)"
    return f"aggregate(sort_array({spans}), struct(0L AS words, 0L AS end), (seen, s) -> {longer}, seen -> seen.words)"


def leaks(documents: DataFrame, benchmark: DataFrame, covered: float = COVERED) -> DataFrame:
    """(doc_id, item_id, item_words, matched_words, changed_slots) of the benchmark items that documents hold.

    Windows of both sides are joined by hash, once by their words without case and once as
    templates. Windows of one document and item form a passage as long as the distance between
    their places changes by SHIFTED words at most from one to the next, as words that were added
    or names of another length make it. It counts if its unchanged windows cover at least the share ``covered`` of the item's words,
    or if all its windows do and more of its slots agree than disagree: a value of the item
    should stand for one value of the document throughout. So a question with other names or
    numbers is found, while a chance mix of them is not. ``changed_slots`` counts the values
    that differ.

    Items of fewer than WINDOW words are found only unchanged and whole, wherever their words
    occur in a row. Documents and items without an id are left out, and so are other columns. Texts that are null or without words match nothing, repeated items are each
    reported, repeated documents once, and an empty table on either side gives no rows.
    """
    items = benchmark.selectExpr("item_id AS doc_id", "text")
    known = stored(_windows(document_bytes(items)), "benchmark-windows")
    sizes = frozenset(r[0] for r in known.selectExpr(f"least(length, {WINDOW})").distinct().collect())
    distinct = known.select("window").distinct()
    wanted = None
    if distinct.count() <= HELD_WINDOWS:
        wanted = np.sort(np.array([r[0] for r in distinct.collect()], np.int64))
        if not len(wanted):
            wanted = np.zeros(1, np.int64)
    found = _windows(document_bytes(documents), sizes, wanted).select("window", "doc_id", "start", "values")
    known = known.selectExpr(
        "window", "doc_id AS item_id", "start AS item_start", "until AS item_until", "length AS item_words", "slots", "places"
    )
    by_shift = (
        found.join(known, "window")
        .selectExpr(
            "doc_id",
            "item_id",
            "item_words",
            "start - item_start AS shift",
            "struct(item_start AS start, item_until AS until) AS span",
            "filter(transform(slots, (v, i) -> struct(places[i] AS at, v AS was, values[i] AS now)), s -> s.was != 0)"
            " AS slots",
        )
        .groupBy("doc_id", "item_id", "item_words", "shift")
        .agg(
            F.collect_set("span").alias("spans"),
            F.expr("collect_set(IF(size(slots) = 0, span, NULL)) AS same_spans"),
            F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"),
        )
    )
    of_item = "PARTITION BY doc_id, item_id, item_words ORDER BY shift"
    passages = (
        by_shift.selectExpr("*", f"coalesce(shift - lag(shift) OVER ({of_item}) > {SHIFTED}, true) AS begins")
        .selectExpr("*", f"count_if(begins) OVER ({of_item}) AS passage")
        .groupBy("doc_id", "item_id", "item_words", "passage")
        .agg(*[F.flatten(F.collect_list(c)).alias(c) for c in ("spans", "same_spans", "slots")])
        .selectExpr(
            "doc_id",
            "item_id",
            "item_words",
            f"{_words_in('spans')} AS matched_words",
            f"{_words_in('same_spans')} AS same_words",
            "transform(array_distinct(slots), v -> struct(v.was, v.now, "
            "exists(same_spans, s -> v.at BETWEEN s.start AND s.until - 1) AS same)) AS slots",
        )
        .where(f"matched_words >= {covered} * item_words")
    )
    return (
        _judged(passages)
        .where(f"agree OR same_words >= {covered} * item_words")
        .groupBy("doc_id", "item_id", "item_words")
        .agg(F.expr("max_by(struct(matched_words, changed_slots), struct(matched_words, -changed_slots))").alias("best"))
        .select("doc_id", "item_id", "item_words", "best.matched_words", "best.changed_slots")
    )
