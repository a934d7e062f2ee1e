"""From raw documents to packed training sequences, one written table per stage.

Each stage takes (spark, docs, base folder) and returns the documents that it keeps, with all their columns; the
last returns token pieces and their places in the training sequences. ``run`` takes the documents table of a
folder through all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorgraph.llm.boilerplate import drop_boilerplate
from sensorgraph.llm.decontaminate import drop_contaminated
from sensorgraph.llm.language import UNKNOWN, language_of, learn_profiles
from sensorgraph.llm.packing import packed_tokens
from sensorgraph.llm.similar_documents import keep_one_of_each
from sensorgraph.llm.tables import saved


def in_known_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents in one of the labelled languages; texts that are null or have no letter go.

    Where no document has a lang, there is no language to reject, and every text with a letter stays.
    """
    profiles = learn_profiles(docs)
    return docs.where(language_of(F.col("text"), profiles)["lang"] != UNKNOWN if profiles else F.col("text").rlike(r"\p{L}"))


def without_boilerplate(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, without the lines that a large share of their source's documents repeat; null texts stay null."""
    return drop_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long"))


def without_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of similar ones; null and empty texts are similar to nothing."""
    return keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that hold no item of the benchmark; null and empty texts hold none, and equal rows share their fate."""
    return drop_contaminated(docs, spark.read.parquet(f"{base}/benchmark.parquet"))


def into_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token pieces of all documents, packed into training sequences; a null or empty text is its end token alone."""
    return packed_tokens(docs)


STAGES = [
    ("language", in_known_language),
    ("boilerplate", without_boilerplate),
    ("near_copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("sequences", into_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """The packed sequences of the documents table in ``base``; every stage starts from the last one's files."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base), name)
    return docs
