"""Text quality by the votes of labelled neighbours in a latent-semantic space."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.llm.columns import document_bytes, map_batches
from pitchline.llm.labelled import labelled_sample

#: Places for hashed strings of three bytes.
TERMS = 1 << 12
#: Extra terms: words in windows seen before, capital letters, symbols.
MARKERS = 3
LATENT = 48
#: Labelled documents at most, and the nearest of them that vote.
LEARNED, NEIGHBOURS = 3000, 15
ROWS = 512
#: Score from which a text counts as good.
GOOD = 0.3


def terms(text: bytes) -> np.ndarray:
    """Counts of the text's hashed strings, then its markers as shares."""
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    out = np.zeros(TERMS + MARKERS, np.float32)
    if len(data) > 2:
        key = (data[:-2] * np.uint32(65599) + data[1:-1]) * np.uint32(65599) + data[2:]
        out[:TERMS] = np.bincount((key * np.uint32(0x9E3779B1)) >> np.uint32(20), minlength=TERMS)
    words = text.split()
    if words:
        windows = set(zip(words, words[1:], words[2:]))
        out[TERMS] = 1 - len(windows) / max(1, len(words) - 2) if len(words) > 2 else 0
        kinds = np.bincount(data, minlength=256)
        out[TERMS + 1] = kinds[65:91].sum() / len(data)
        out[TERMS + 2] = kinds[list(b"#*$%&|<>!")].sum() / len(data)
    return out


def _weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Log counts by rarity, at length one, with the markers beside them."""
    out = np.log1p(counts)
    out[:, :TERMS] *= rarity
    out[:, :TERMS] /= np.maximum(np.linalg.norm(out[:, :TERMS], axis=1, keepdims=True), 1e-9)
    out[:, TERMS:] = 3 * np.sqrt(counts[:, TERMS:])
    return out


class Neighbours:
    """Labelled documents as unit vectors in the space of the strongest latent topics."""

    def __init__(self, counts: np.ndarray, labels: np.ndarray, rarity: np.ndarray):
        self.rarity, self.labels = rarity, labels.astype(np.float32)
        rows = _weighted(counts, rarity)
        found = np.random.default_rng(1).standard_normal((rows.shape[1], LATENT + 16), np.float32)
        for _ in range(8):  # subspace iteration, which needs no matrix of terms by terms
            found = np.linalg.qr(rows.T @ (rows @ found))[0]
        turn = np.linalg.svd(rows @ found, full_matrices=False)[2]
        self.topics = (found @ turn.T)[:, :LATENT]
        self.vectors = self._placed(rows)

    def _placed(self, rows: np.ndarray) -> np.ndarray:
        latent = rows @ self.topics
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def votes(self, texts: list[bytes]) -> np.ndarray:
        """For each text the share of its nearest neighbours' similarity that votes for label 1."""
        out = np.zeros(len(texts))
        near = min(NEIGHBOURS, len(self.labels))
        for i in range(0, len(texts), ROWS):
            counts = np.stack([terms(t) for t in texts[i : i + ROWS]])
            cosine = self._placed(_weighted(counts, self.rarity)) @ self.vectors.T
            top = np.argpartition(-cosine, near - 1, axis=1)[:, :near]
            weight = np.maximum(np.take_along_axis(cosine, top, 1), 1e-6) ** 4
            out[i : i + ROWS] = (weight * self.labels[top]).sum(1) / weight.sum(1)
        return np.clip(out, 0, 1)


def _rarity(documents: DataFrame) -> np.ndarray:
    """Inverse document frequency of each hashed string over all documents."""

    def make(batch):
        held = np.zeros(TERMS, np.int64)
        for text in batch.column("text"):
            data = np.frombuffer(text.as_py(), np.uint8).astype(np.uint32)
            if len(data) > 2:
                key = (data[:-2] * np.uint32(65599) + data[1:-1]) * np.uint32(65599) + data[2:]
                seen = np.zeros(TERMS, bool)
                seen[(key * np.uint32(0x9E3779B1)) >> np.uint32(20)] = True
                held += seen
        return {"term": np.arange(-1, TERMS), "held": np.concatenate(([batch.num_rows], held))}

    counted = map_batches(document_bytes(documents), make, "term int, held long").groupBy("term").agg(F.sum("held"))
    held = dict(tuple(r) for r in counted.collect())
    total = held.get(-1, 0)
    return np.log((1 + total) / (1 + np.array([held.get(i, 0) for i in range(TERMS)]))).astype(np.float32) + 1


def fit(documents: DataFrame, labels: DataFrame, limit: int = LEARNED) -> Neighbours | None:
    """Place at most ``limit`` documents of ``labels`` (doc_id, label 0 or 1) in the latent space; None without any.

    How rare each string is comes from all documents.
    """

    def make(batch):
        counts = [terms(t.as_py()).tobytes() for t in batch.column("text")]
        return {"doc_id": batch.column("doc_id"), "label": batch.column("label"), "counts": counts}

    rows = map_batches(labelled_sample(documents, labels, limit), make, "doc_id long, label int, counts binary").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: r.doc_id)
    counts = np.stack([np.frombuffer(r.counts, np.float32) for r in rows])
    return Neighbours(counts, np.array([r.label for r in rows]), _rarity(documents))


def quality(documents: DataFrame, model: Neighbours | None) -> DataFrame:
    """(doc_id, score) of every document, read whole: how likely label 1 is, from 0 to 1.

    Each document is compared with all labelled vectors, block by block. A null text counts
    as empty; without labels the score is 0.5. Repeated rows are each scored and other
    columns are left out.
    """

    def make(batch):
        texts = [t.as_py() for t in batch.column("text")]
        return {"doc_id": batch.column("doc_id"), "score": model.votes(texts) if model else [0.5] * len(texts)}

    return map_batches(document_bytes(documents), make, "doc_id long, score double")
