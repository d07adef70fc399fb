"""Jobs over a folder of tables: each takes (spark, folder) and runs one operator over a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm import bpe, chat, extraction, matrices, minhash, packing, privacy, quality, repeats, vectors
from gridlake.sources.tables import read_table


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every dialogue once from the view of each participant, with the spans to learn from."""
    return chat.rotate_perspectives(read_table(spark, folder, "conversations"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place all documents in as few sequences of 2048 tokens as best fit finds."""
    packed = packing.pack_documents(read_table(spark, folder, "documents"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, and return digests of the ids and of the decoded bytes."""
    encoded = read_table(spark, folder, "documents").select("doc_id", bpe.encode(F.col("text")).alias("ids"))
    return encoded.withColumn("decoded", bpe.decode(F.col("ids"))).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents labelled as good and harmless."""
    return read_table(spark, folder, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Figures, score and verdict of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return quality.quality_verdicts(docs, trusted_documents(spark, folder)).drop("text")


def vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all vectors at a cosine of 0.9 or more."""
    return vectors.near_vectors(read_table(spark, folder, "embeddings"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 bytes that an earlier one has."""
    return repeats.remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return minhash.near_duplicates(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = extraction.extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def packed_id_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed rows of 2048 token ids."""
    return matrices.packed_matrices(read_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, counted by kind, and the terms that reveal it."""
    found = privacy.find_personal_data(read_table(spark, folder, "documents"))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    kinds = F.transform("base", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(kind).__eq__)).cast("long").alias(f"n_{kind}") for kind in privacy.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
