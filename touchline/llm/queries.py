"""One function per published table, taking ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.exact_duplicates import exact_duplicates
from touchline.llm.hard_negatives import hard_negatives
from touchline.llm.impact_search import nearest_vectors
from touchline.llm.language_id import identify, train
from touchline.llm.near_duplicates import near_duplicates
from touchline.llm.packing import pack
from touchline.llm.personal_data import find_personal_data
from touchline.llm.personal_data import span_text as personal_text
from touchline.llm.phrases import collocations
from touchline.llm.repeated_passages import repeated_passages
from touchline.llm.secret_scan import find_secrets, span_text
from touchline.llm.storage import fresh_folder, read_table
from touchline.llm.text_codec import encode_and_decode
from touchline.llm.token_counts import count_tokens
from touchline.llm.token_files import token_file_index, write_token_files


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4096 tokens."""
    return pack(read_table(spark, root, "documents"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 1024 tokens."""
    return count_tokens(read_table(spark, root, "documents"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    return encode_and_decode(read_table(spark, root, "documents"))


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_duplicates(read_table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by 85 % or more common three-word shingles."""
    return near_duplicates(read_table(spark, root, "documents"), words=3, percent=85)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return nearest_vectors(read_table(spark, root, "embeddings"), every=50, k=5)


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where secrets stand in each document."""
    found = find_secrets(read_table(spark, root, "documents").select("doc_id", "text"))
    counts = (F.expr(f"CAST(size(filter(base, s -> s.kind = '{k}')) AS BIGINT)").alias(f"n_{k}") for k in ("assign", "access", "hex"))
    return found.select("doc_id", *counts, F.sha2(span_text("base"), 256).alias("base_sha256"), span_text("secrets").alias("spans"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train(docs.where(~held_out).select("text", "lang"))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score", "accepted"
    )


def personal_data_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where personal data stands in each document."""
    found = find_personal_data(read_table(spark, root, "documents"))
    counts = (F.expr(f"CAST(size(filter(known, s -> s.kind = '{k}')) AS BIGINT)").alias(f"n_{k}") for k in ("email", "ip", "card", "phone"))
    found = found.withColumn("spans", F.concat("known", "added"))
    return found.select("doc_id", *counts, F.sha2(personal_text("known"), 256).alias("base_sha256"), personal_text("spans").alias("spans"))


def passages_repeated_across_documents(spark: SparkSession, root: str) -> DataFrame:
    """Passages that stand in several documents, and which copy stays."""
    return repeated_passages(read_table(spark, root, "documents"))


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's ids lie in the written token files, with their checksum."""
    return token_file_index(write_token_files(read_table(spark, root, "documents"), fresh_folder(spark, "token-files")))


def hard_negative_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, with a seventh of all labels moved on by one."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(read_table(spark, root, "embeddings").withColumn("label", moved))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words hold together best."""
    return collocations(read_table(spark, root, "documents"))
