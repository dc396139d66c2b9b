"""From raw web documents to packed training windows.

``run`` takes the documents through five stages. Each is written as Parquet and read back
before the next one starts, so a lost executor costs one stage at most, and what it needed on the way is removed. All stages but the
last keep the columns of the documents. Run it on a folder that holds the tables
``documents``, ``labels`` and ``benchmark``::

    spark-submit --py-files pitchline.zip corpus_pipeline.py /data/corpus /data/packed
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.llm.decontamination import leaks
from pitchline.llm.packing import pack_documents
from pitchline.llm.repeated_text import unrepeated
from pitchline.llm.simhash import near_duplicates
from pitchline.llm.tokens import word_tokenizer
from pitchline.llm.toxicity import fit, without_toxic
from pitchline.sources.scratch import Rounds, intermediates


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the model, learned from the ``labels`` table, scores as toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").selectExpr("doc_id", "toxic AS label")
    return without_toxic(docs, fit(docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and all documents without an id."""
    copies = near_duplicates(docs).groupBy("doc_id").agg(F.max("component_id").alias("last"))  # rows may share an id
    return docs.join(copies.where("last < doc_id").select("doc_id"), "doc_id", "left_anti")


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occur earlier in the corpus out of the texts."""
    return unrepeated(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table; those without an id go by a hash of their text."""
    key = F.coalesce("doc_id", F.xxhash64("text").bitwiseOR(-(1 << 63)))
    found = leaks(docs.select(key.alias("doc_id"), "text"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(found.select(F.col("doc_id").alias("leak")).distinct(), key == F.col("leak"), "left_anti")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every remaining token in a training window."""
    return pack_documents(docs, word_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("repeated_text", cut_repeats),
    ("decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``data_dir``; returns the packed pieces."""
    docs, results = spark.read.parquet(f"{data_dir}/documents.parquet"), Rounds("corpus")
    for _, stage in STAGES:
        with intermediates(spark):
            docs = results.store(stage(spark, docs, data_dir))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
