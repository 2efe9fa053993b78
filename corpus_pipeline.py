"""From raw documents to packed training sequences.

Each stage takes all documents that the one before it kept. All but the last
return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.exact_duplicates import exact_duplicates
from touchline.llm.language_id import identify, train
from touchline.llm.near_duplicates import near_duplicates
from touchline.llm.packing import pack
from touchline.llm.secret_scan import redact
from touchline.llm.storage import read_table, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language the model cannot tell, such as those without letters.

    The model learns from the documents that carry a language.
    """
    # Other columns travel as one, so that none has the name of an added one; the text is not copied.
    rest = [f"`{c}`" for c in docs.columns if c != "text"]
    guessed = identify(docs.select(F.struct(*rest).alias("doc"), "text"), train(docs.select("text", "lang")))
    return guessed.where("accepted").select("text", "doc.*").select(*(f"`{c}`" for c in docs.columns))


def _keep_one_of_each(docs: DataFrame, group) -> DataFrame:
    """The rows that ``group`` keeps. Rows get numbers of their own, as ``doc_id`` may repeat or be null."""
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered")
    grouped = group(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    dropped = grouped.where("NOT kept").select(F.col("doc_id").alias("row"))
    return rows.join(dropped, "row", "left_anti").select("doc.*")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of the documents whose texts are equal but for white space."""
    return _keep_one_of_each(docs, exact_duplicates)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by 80 % or more common five-word shingles."""
    return _keep_one_of_each(docs, near_duplicates)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mask in place of every secret; all documents stay."""
    return redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 4096 tokens."""
    return pack(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
