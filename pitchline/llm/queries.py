"""One result per operator over a folder that holds the corpus tables as Parquet.

Every function takes the session and that folder, reads its tables whole and applies
its operator with the parameters meant for production.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.llm import language_id, quality_votes, toxicity
from pitchline.llm.decontamination import leaks
from pitchline.llm.html_content import page_texts
from pitchline.llm.labelled import fold
from pitchline.llm.packing import pack_documents
from pitchline.llm.quality_rules import judge
from pitchline.llm.repeated_text import without_repeats
from pitchline.llm.simhash import near_duplicates
from pitchline.llm.token_files import read_token_files, token_digests, write_token_files
from pitchline.llm.tokens import word_tokenizer
from pitchline.llm.vector_groups import near_vectors


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, names or units."""
    return leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judge(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two of three folds of the labels."""
    documents, held = _table(spark, data_dir, "documents"), fold(3) == 1
    labels = _table(spark, data_dir, "labels").where(~held).selectExpr("doc_id", "toxic AS label")
    return toxicity.toxicity(documents, toxicity.fit(documents, labels)).select(
        "doc_id", held.alias("held_out"), "score", (F.col("score") >= toxicity.TOXIC).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three of four folds."""
    documents, held = _table(spark, data_dir, "documents"), fold(4) == 2
    model = language_id.fit(documents, documents.where(~held).selectExpr("doc_id", "lang AS label"))
    return language_id.languages(documents, model).select("doc_id", held.alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four of five folds of the labels."""
    documents, held = _table(spark, data_dir, "documents"), fold(5) == 0
    labels = _table(spark, data_dir, "labels").where(~held).selectExpr("doc_id", "quality AS label")
    return quality_votes.quality(documents, quality_votes.fit(documents, labels)).select(
        "doc_id", held.alias("held_out"), "score", (F.col("score") >= quality_votes.GOOD).cast("int").alias("predicted")
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    return page_texts(_table(spark, data_dir, "pages"))


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and checksum of every document once strings seen earlier in the corpus are removed."""
    kept = without_repeats(_table(spark, data_dir, "documents"))
    return kept.selectExpr("doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept, 256) AS kept_sha256")


def packed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in training windows of 2048 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"), word_tokenizer())


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of each document's ids, as read back from the token files."""
    files = write_token_files(_table(spark, data_dir, "documents"), word_tokenizer())
    return token_digests(read_token_files(files))


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of near copies of every embedding."""
    return near_vectors(_table(spark, data_dir, "embeddings"))
