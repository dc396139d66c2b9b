"""Language identification with string kernels and kernel ridge regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from pitchline.llm.columns import document_bytes, map_batches
from pitchline.llm.labelled import labelled_sample

#: Places for the hashed strings of one to MOST bytes.
PLACES = 1 << 14
MOST = 4
LANDMARKS = 128
#: Labelled documents at most from which the model learns.
LEARNED = 4000
RIDGE = 1e-3
ROWS = 256
UNKNOWN = "und"


def presence(text: bytes) -> np.ndarray:
    """Which strings of one to MOST bytes the lower-case text holds, by hashed place."""
    seen = np.zeros(PLACES, np.float32)
    data = np.frombuffer(text.lower(), np.uint8).astype(np.uint32)
    key = np.zeros(len(data), np.uint32)
    for n in range(MOST):
        key = (key[: len(data) - n] * np.uint32(0x01000193)) ^ data[n:]
        seen[(key * np.uint32(0x9E3779B1)) >> np.uint32(32 - 14)] = 1
    return seen


def _kernel(rows: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Strings that two texts share, over the geometric mean of what each holds."""
    sizes = np.sqrt(np.maximum(rows.sum(1), 1)[:, None] * np.maximum(landmarks.sum(1), 1)[None])
    return rows @ landmarks.T / sizes


def _has_letter(text: bytes) -> bool:
    return text.upper() != text.lower() or any(c.isalpha() for c in text.decode("utf-8", "replace"))


class LanguageModel:
    """One ridge regression for each language on kernel values with landmark texts."""

    def __init__(self, packed: np.ndarray, languages: list[str]):
        self.languages = sorted(set(languages))
        kinds = np.array([self.languages.index(x) for x in languages])
        turn = np.zeros(len(kinds), np.int64)  # landmarks come from all languages in turn
        for k in range(len(self.languages)):
            turn[kinds == k] = np.arange((kinds == k).sum())
        chosen = np.lexsort((kinds, turn))[:LANDMARKS]
        self.landmarks = np.unpackbits(packed[chosen], axis=1).astype(np.float32)
        values, vectors = np.linalg.eigh(_kernel(self.landmarks, self.landmarks).astype(np.float64))
        root = vectors / np.sqrt(np.maximum(values, 1e-6)) @ vectors.T
        mapped = np.concatenate(
            [
                _kernel(np.unpackbits(packed[i : i + ROWS], axis=1).astype(np.float32), self.landmarks) @ root
                for i in range(0, len(packed), ROWS)
            ]
        )
        wanted = 2.0 * np.eye(len(self.languages))[kinds] - 1
        inverse = np.linalg.inv(mapped.T @ mapped + RIDGE * len(mapped) * np.eye(mapped.shape[1]))
        self.weights = (root @ (inverse @ (mapped.T @ wanted))).astype(np.float32)

    def predict(self, texts: list[bytes]) -> tuple[list[str], list[float]]:
        languages, scores = [], []
        for i in range(0, len(texts), ROWS):
            block = texts[i : i + ROWS]
            values = _kernel(np.stack([presence(t) for t in block]), self.landmarks) @ self.weights
            best = values.argmax(1)
            certain = np.clip((values[np.arange(len(block)), best] + 1) / 2, 0, 1)
            for text, b, c in zip(block, best, certain):
                known = _has_letter(text)
                languages.append(self.languages[b] if known else UNKNOWN)
                scores.append(float(c) if known else 0.0)
        return languages, scores


def fit(documents: DataFrame, labels: DataFrame, limit: int = LEARNED) -> LanguageModel | None:
    """Learn from at most ``limit`` documents whose language ``labels`` (doc_id, label) tells; None without any."""

    def make(batch):
        packed = [np.packbits(presence(t.as_py()).astype(bool)).tobytes() for t in batch.column("text")]
        return {"doc_id": batch.column("doc_id"), "label": batch.column("label"), "packed": packed}

    rows = map_batches(labelled_sample(documents, labels, limit), make, "doc_id long, label string, packed binary").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: r.doc_id)
    return LanguageModel(np.stack([np.frombuffer(r.packed, np.uint8) for r in rows]), [r.label for r in rows])


def languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """(doc_id, lang_pred, score) of every document, read whole.

    ``lang_pred`` is one of the learned languages, or ``und`` with score 0 where the text is
    null or has no letter and where nothing was learned. Repeated rows are each scored and
    other columns are left out.
    """

    def make(batch):
        texts = [t.as_py() for t in batch.column("text")]
        found, scores = model.predict(texts) if model else ([UNKNOWN] * len(texts), [0.0] * len(texts))
        return {"doc_id": batch.column("doc_id"), "lang_pred": found, "score": scores}

    return map_batches(document_bytes(documents), make, "doc_id long, lang_pred string, score double")
