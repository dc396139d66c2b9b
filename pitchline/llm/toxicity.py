"""Toxicity by class-conditional Kneser-Ney models of words and word pairs."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.llm.columns import document_bytes, map_batches
from pitchline.llm.labelled import labelled_sample
from pitchline.sources.scratch import stored

#: Labelled documents at most from which the models learn.
LEARNED = 20_000
#: Labelled documents that hold a word, pair or word beginning before it gets a count of its own.
LEAST = 3
#: One in so many documents of each class is kept for fitting the score's curve.
HELD = 3
#: Letters of a word's beginning, on which rare words fall back.
BEGINNING = 4
DISCOUNT = 0.75
#: Score from which a document counts as toxic.
TOXIC = 0.7
#: Figures on which a score rests.
SIGNS = 4
#: Words of a passage over which likelihoods are compared.
PASSAGE = 8
MARKS = b".,;:!?\"'()[]{}<>*#$%&|-_=+/\\~`^@"
CACHED_WORDS = 150_000


class _Hashes(dict):
    """Hash of each word as written, without case and the marks around it, and that of its beginning; 0 for marks alone."""

    def __missing__(self, word: bytes) -> int:
        low = word.strip(MARKS).decode("utf-8", "replace").lower()
        value = self[word] = (crc32(low.encode()) or 1) << 31 | crc32(low[:BEGINNING].encode()) >> 1 if low else 0
        return value


_hashes = _Hashes()


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the text's words, and of their beginnings."""
    if len(_hashes) > CACHED_WORDS:
        _hashes.clear()
    found = np.array(list(map(_hashes.__getitem__, text.split())), np.int64)
    found = found[found > 0]
    return found >> 31, found & 0x7FFFFFFF


def _pairs(words: np.ndarray) -> np.ndarray:
    """One number for each word and the one before it."""
    before = np.concatenate(([0], words[:-1])).astype(np.uint64)
    return ((before * np.uint64(0x9E3779B97F4A7C15)) ^ (words.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))).view(np.int64)


def _look(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Place of each key in the ascending ``table``, or its length where it is missing."""
    if not len(table):
        return np.zeros(len(keys), np.int64)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, len(table))


def _counted(sample: DataFrame) -> DataFrame:
    """(kind, key, before, toxic, ordinary): documents of each class that hold a word (kind 1), pair (2) or beginning (3).

    A word's key has its beginning in the low 31 bits.
    """

    def make(batch):
        parts = [np.empty((5, 0), np.int64)]
        for label, text in zip(batch.column("label").to_pylist(), batch.column("text")):
            words, starts = word_hashes(text.as_py())
            for kind, keys in ((1, words << 31 | starts), (2, _pairs(words)), (3, starts)):
                known, first = np.unique(keys, return_index=True)
                before = np.where(first > 0, words[first - 1], 0) if kind == 2 else np.zeros(len(known), np.int64)
                one = np.ones(len(known), np.int64)
                parts.append(np.stack((kind * one, known, before, label * one, (1 - label) * one)))
        kind, key, before, bad, good = np.concatenate(parts, axis=1)
        return {"kind": kind, "key": key, "before": before, "toxic": bad, "ordinary": good}

    counts = map_batches(sample, make, "kind long, key long, before long, toxic long, ordinary long")
    return counts.groupBy("kind", "key", "before").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def _continuations(documents: DataFrame, words: np.ndarray) -> np.ndarray:
    """How many different words come before each of ``words``, estimated over all documents to within a few percent.

    Each batch gives its different pairs of words; a sketch per word, whose size doesn't depend
    on the corpus, counts them.
    """

    def make(batch):
        pairs = [np.empty(0, np.int64)]
        for text in batch.column("text"):
            found, _ = word_hashes(text.as_py())
            if len(found) > 1:
                place = _look(words, found[1:])
                known = place < len(words)
                pairs.append(place[known] << 32 | found[:-1][known])
        different = np.unique(np.concatenate(pairs))
        return {"place": different >> 32, "before": different & 0xFFFFFFFF}

    pairs = map_batches(document_bytes(documents), make, "place int, before long")
    found = pairs.groupBy("place").agg(F.approx_count_distinct("before").alias("n")).toArrow()
    out = np.zeros(len(words))
    out[found["place"].to_numpy()] = found["n"].to_numpy()
    return out


def _smoothed(counts: np.ndarray, base: np.ndarray) -> np.ndarray:
    """Kneser-Ney probabilities by class: discounted counts, and what the discounts leave spread as ``base``."""
    totals = np.maximum(counts.sum(0), 1)
    left = np.maximum(DISCOUNT * (counts > 0).sum(0), 1) / totals
    return np.maximum(counts - DISCOUNT, 0) / totals + left * base


def _logistic(x: np.ndarray, labels: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Weights of the columns of ``x`` by ridge logistic regression, where each row counts for its share."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (shares * (p - labels)) + 0.5 * w
        w -= np.linalg.solve((x * (shares * p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(len(w)), slope)
    return w


class ToxicityModel:
    """Kneser-Ney models of toxic and ordinary text, and how their difference makes a score.

    Column 0 of every table is for toxic, column 1 for ordinary text. Pairs fall back on
    words, words on their beginnings, and these on what both classes share: ``shared`` holds
    the continuation counts of the words.
    """

    def __init__(self, words: tuple, pairs: tuple, starts: tuple, shared: np.ndarray):
        (self.words, counts, first_letters), (self.pairs, pair_counts, before), (self.starts, start_counts) = words, pairs, starts
        pool = (start_counts.sum(1) + 1) / (start_counts.sum() + len(start_counts) + 1)
        lean = _smoothed(start_counts, pool[:, None]) / pool[:, None]
        self.lean = np.vstack((lean, (1, 1)))
        base = (shared + 1) / (shared + 1).sum()
        self.single = _smoothed(counts, base[:, None] * self.lean[_look(self.starts, first_letters)])
        first = _look(self.words, before)
        self.seen = np.maximum(pair_counts - DISCOUNT, 0) / np.maximum(counts[first], 1)
        taken = np.stack([np.bincount(first, self.seen[:, c], len(counts)) for c in (0, 1)], 1)
        self.rest = np.vstack((np.clip(1 - taken, 0.05, 1), (1, 1)))
        self.seen = np.vstack((self.seen, (0, 0)))
        self.centre, self.spread, self.weights = np.zeros(SIGNS), np.ones(SIGNS), np.ones(SIGNS + 1)

    def signs(self, text: bytes) -> tuple[float, ...]:
        """Length-normalised difference of the log-likelihoods: over the text, its most toxic passage, three words and word."""
        words, starts = word_hashes(text)
        if not len(words):
            return (0.0,) * SIGNS
        at = _look(self.words, words)
        before = np.concatenate(([len(self.words)], at[:-1]))
        known = at < len(self.words)
        chance = self.lean[_look(self.starts, starts)]
        chance[known] = self.seen[_look(self.pairs, _pairs(words)[known])] + self.rest[before[known]] * self.single[at[known]]
        ratio = np.log(chance[:, 0] / chance[:, 1])
        total = np.concatenate(([0], np.cumsum(ratio)))
        size, top = min(PASSAGE, len(ratio)), np.sort(ratio)[-3:]
        return total[-1] / len(ratio), (total[size:] - total[:-size]).max() / size, top.mean(), top[-1]

    def learn(self, signs: np.ndarray, labels: np.ndarray) -> None:
        """Fit the logistic curve that turns signs into a score.

        Few toxic examples say little about where the curve lies. So no sign may count against
        toxicity, and the curve is lowered until an ordinary text needs to lie three standard
        deviations above the mean to count as toxic.
        """
        self.centre, self.spread = signs.mean(0), np.maximum(signs.std(0), 1e-6)
        x = np.column_stack((np.ones(len(signs)), (signs - self.centre) / self.spread))
        odds = np.sqrt((labels == 0).sum() / (labels == 1).sum())  # toxic examples are few, so each counts for more
        used = np.arange(x.shape[1])
        w = _logistic(x, labels, np.where(labels == 1, odds, 1))
        while (w[1:] < 0).any():
            used = np.delete(used, 1 + w[1:].argmin())
            w = _logistic(x[:, used], labels, np.where(labels == 1, odds, 1))
        ordinary = (x[:, used] @ w)[labels == 0]
        w[0] -= max(0, ordinary.mean() + 3 * ordinary.std() - np.log(TOXIC / (1 - TOXIC)))
        self.weights = np.zeros(x.shape[1])
        self.weights[used] = w

    def score(self, text: bytes) -> float:
        x = (np.array(self.signs(text)) - self.centre) / self.spread
        return float(1 / (1 + np.exp(-np.clip(self.weights[0] + x @ self.weights[1:], -50, 50))))


def fit(documents: DataFrame, labels: DataFrame, limit: int = LEARNED) -> ToxicityModel | None:
    """Learn from at most ``limit`` documents of ``labels`` (doc_id, label 1 if toxic).

    Words and pairs are counted on two thirds of each class, and the score's curve is fitted on
    the rest. The counts to fall back on cover all documents. Unless each class has two different
    texts at least, there is nothing to fit the curve on, and the model is None.
    """
    sample = stored(labelled_sample(documents, labels, limit), "toxicity-sample").where("label IN (0, 1)")
    texts = sample.groupBy("label", F.xxhash64("text").alias("text_hash")).agg(F.min("doc_id").alias("doc_id"))
    place = "shiftrightunsigned(text_hash, 12)"  # as many bits as a percentile keeps
    ends = texts.groupBy("label").agg(F.expr(f"percentile({place}, {1 / HELD}) AS upto"), F.expr(f"max({place}) AS most"))
    held = texts.join(F.broadcast(ends), "label").selectExpr("doc_id", "label", f"{place} <= upto AND {place} != most AS held")
    sample = sample.join(F.broadcast(held), ["doc_id", "label"])
    if held.where("held").agg(F.countDistinct("label")).first()[0] < 2:
        return None
    learned = sample.where("NOT held")
    rows = _counted(learned).where(f"toxic + ordinary >= {LEAST}").toArrow().to_pandas().sort_values("key")
    one, two, three = (rows[rows.kind == k] for k in (1, 2, 3))
    words = (one.key.to_numpy(np.int64) >> 31, one.key.to_numpy(np.int64) & 0x7FFFFFFF)
    two = two[two.before.isin(words[0])]
    counts = [x[["toxic", "ordinary"]].to_numpy(float) for x in (one, two, three)]
    model = ToxicityModel(
        (words[0], counts[0], words[1]),
        (two.key.to_numpy(np.int64), counts[1], two.before.to_numpy(np.int64)),
        (three.key.to_numpy(np.int64), counts[2]),
        _continuations(documents, words[0]),
    )
    schema = "label int, " + ", ".join(f"sign{i} double" for i in range(SIGNS))

    def make(batch):
        signs = np.array([model.signs(t.as_py()) for t in batch.column("text")]).reshape(-1, SIGNS)
        return {"label": batch.column("label")} | {f"sign{i}": signs[:, i] for i in range(SIGNS)}

    known = map_batches(sample.where("held"), make, schema).toPandas()
    model.learn(known.drop(columns="label").to_numpy(), known.label.to_numpy(float))
    return model


def toxicity(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """(doc_id, score) of every document, read whole: how likely it is toxic, from 0 to 1.

    A null text counts as empty; an empty text shows no sign of toxicity and gets the low
    score of such texts. Without a model the score is 0. Repeated rows are each scored and
    other columns are left out.
    """

    def make(batch):
        scores = [model.score(t.as_py()) if model else 0.0 for t in batch.column("text")]
        return {"doc_id": batch.column("doc_id"), "score": scores}

    return map_batches(document_bytes(documents), make, "doc_id long, score double")


def without_toxic(documents: DataFrame, model: ToxicityModel | None, limit: float = TOXIC) -> DataFrame:
    """The rows of ``documents``, with all their columns, whose score is below ``limit``.

    Rows are scored and kept where they lie, without a shuffle; null texts stay.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            low = [model is None or model.score((t.as_py() or "").encode("utf-8", "replace")) < limit for t in texts]
            yield batch.filter(pa.array(low, pa.bool_()))
        _hashes.clear()  # the worker goes on to other tasks

    return documents.mapInArrow(keep, documents.schema)
