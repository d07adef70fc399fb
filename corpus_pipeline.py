"""Prepare a corpus for training: keep good text, drop near-copies and repeated passages, and pack the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm.jobs import trusted_documents
from gridlake.llm.minhash import near_duplicates
from gridlake.llm.packing import pack_documents
from gridlake.llm.quality import document_verdicts
from gridlake.llm.repeats import remove_repeats
from gridlake.llm.storage import stored
from gridlake.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules. Null texts fail, and so do rows without a doc_id."""
    kept = document_verdicts(docs, trusted_documents(spark, folder)).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near-duplicates.

    A row that is there twice with one doc_id is one document, and stays as it is.
    """
    return docs.join(near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; a character cut in two goes as a whole.

    Every document stays, with an empty text if nothing of it is left, and n_chars follows the text. A null text stays
    null.
    """
    null_mark = "text_is_null" + "_" * max(map(len, docs.columns))  # longer than any column's name, so new
    left = remove_repeats(docs.withColumn(null_mark, F.col("text").isNull()), whole_characters=True)
    text = F.when(~F.col(f"others.{null_mark}"), F.col("kept").cast("string"))
    changed = {"doc_id": F.col("doc_id"), "text": text, "n_chars": F.length(text).cast("long")}
    return left.select(*(changed.get(name, F.col(f"others.`{name}`")).alias(name) for name in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in sequences of 2048."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_text),
    ("near-duplicates", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the documents of ``folder``; each reads what the one before has stored."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
