"""The corpus pipeline on planted documents, and held-out results of the classifiers on the given tables."""

from __future__ import annotations

import os
import random
from zlib import crc32

import numpy as np
import pytest

import corpus_pipeline
from pitchline.llm import queries, quality_votes, toxicity


def auc(scores: list[float], labels: list[int]) -> float:
    """Share of (label 1, label 0) pairs in which the first scores higher; ties count half."""
    ones = np.array([s for s, y in zip(scores, labels) if y == 1])
    zeros = np.array([s for s, y in zip(scores, labels) if y == 0])
    return float(((ones[:, None] > zeros) + 0.5 * (ones[:, None] == zeros)).mean())


@pytest.mark.parametrize(
    "result, label, folds, held, limit",
    [(queries.toxicity_scores, "toxic", 3, 1, toxicity.TOXIC), (queries.quality_scores, "quality", 5, 0, quality_votes.GOOD)],
)
def test_scores_rank_documents_whose_labels_were_held_back(spark, medium_dir, result, label, folds, held, limit):
    labels = {r["doc_id"]: r[label] for r in spark.read.parquet(f"{medium_dir}/labels.parquet").collect()}
    rows = result(spark, medium_dir).collect()
    assert len(rows) == spark.read.parquet(f"{medium_dir}/documents.parquet").count()
    for r in rows:
        assert r["held_out"] == (crc32(str(r["doc_id"]).encode()) % folds == held)
        assert r["predicted"] == int(r["score"] >= limit) and 0 <= r["score"] <= 1
    tested = [(r["score"], labels[r["doc_id"]]) for r in rows if r["held_out"] and labels.get(r["doc_id"]) is not None]
    assert auc(*zip(*tested)) > 0.8  # few labels, and some toxic documents show no sign that others share
    chosen = {y: np.mean([s >= limit for s, known in tested if known == y]) for y in (0, 1)}
    assert chosen[1] > 0.5 and chosen[0] < 0.1


def test_languages_of_held_back_documents(spark, medium_dir):
    known = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "lang").collect()}
    rows = queries.document_languages(spark, medium_dir).collect()
    assert all(r["held_out"] == (crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in rows) and len(rows) == len(known)
    tested = [r["lang_pred"] == known[r["doc_id"]] for r in rows if r["held_out"] and known[r["doc_id"]] and r["lang_pred"] != "und"]
    assert np.mean(tested) > 0.95


def test_pipeline_removes_what_is_planted_and_keeps_the_rest(spark, scratch):
    """Made-up documents: invented insults, near and exact copies, a shared passage and a benchmark question."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abdeghiklmnoprstu", k=draw.randint(3, 8))) for _ in range(3000)]

    def text(n: int) -> list[str]:
        return draw.choices(words, k=n)

    docs = {i: text(draw.randint(60, 200)) for i in range(300)}
    toxic = set(range(0, 300, 10))
    for i in toxic:
        docs[i][5:5] = draw.choices(("vilezz", "rottezz", "grimezz", "nastezz"), k=8)
    docs[301] = docs[1]
    question, passage = text(30), text(60)
    docs[2][20:20] = question
    docs[3][10:10] = docs[4][30:30] = passage
    folder = f"{scratch}/planted"
    rows = [(i, "web", "xx", len(" ".join(t)), " ".join(t)) for i, t in docs.items()] + [(400, None, None, None, None), (401, "web", "xx", 0, "")]
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i in toxic), 1) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(0, " ".join(question))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    pieces = corpus_pipeline.run(spark, folder).collect()
    kept = {p["doc_id"] for p in pieces}
    assert not kept & (toxic | {2, 301})
    assert kept >= set(range(300)) - toxic - {2}
    sizes = {p["doc_id"]: p["doc_tokens"] for p in pieces}
    whole = {p["doc_id"]: sum(q["length"] for q in pieces if q["doc_id"] == p["doc_id"]) for p in pieces}
    assert sizes == whole

    before = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id IN (3, 4)")
    cut = {r["doc_id"]: r["text"] for r in corpus_pipeline.cut_repeats(spark, before, folder).collect()}
    shared = " ".join(passage)
    assert shared in cut[3] and shared not in cut[4] and os.path.isdir(folder)
