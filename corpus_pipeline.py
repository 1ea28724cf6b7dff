"""Preparing a corpus for training: five stages from raw documents to packed sequences.

Each stage takes the documents that the one before it kept and returns them with
the same columns; the last returns the packed pieces.
"""

from pyspark.sql import DataFrame, SparkSession

from aerofare.llm import exact_copies, language, near_texts, packing, repeats
from aerofare.llm.stage import Stage
from aerofare.llm.tokens import tokenizer_file
from aerofare.sources.tables import read_table


def in_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that the corpus labels; texts without letters go."""
    return language.in_known_language(docs)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One of each group of texts that are equal but for white space."""
    return exact_copies.distinct_documents(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One of each group of near-duplicate texts."""
    return near_texts.one_of_each(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without the passages that an earlier document has."""
    return repeats.trimmed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", in_known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents, each stored before the next reads it."""
    stage, docs = Stage(spark, "corpus"), read_table(spark, folder, "documents")
    for k, (_, step) in enumerate(STAGES):
        docs = stage.keep(step(spark, docs, folder), f"stage-{k}")
    return docs
