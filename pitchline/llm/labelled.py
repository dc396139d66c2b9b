"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchline.llm.columns import document_bytes


def fold(folds: int) -> Column:
    """A document's fold: the crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """(doc_id, text, label) of at most ``limit`` documents with a label in ``labels`` (doc_id, label).

    The choice depends on the ids alone, so it is the same on every run, and of several labels
    of a document the smallest counts. Only the ids are
    sorted; they are few enough to go to every task that reads the texts.
    """
    chosen = (
        labels.where("label IS NOT NULL AND doc_id IS NOT NULL")
        .select(F.col("doc_id").cast("long").alias("doc_id"), "label")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    return document_bytes(documents).join(F.broadcast(chosen), "doc_id")
