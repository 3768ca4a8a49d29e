"""Preparing a text corpus for language-model training, from raw documents to packed sequences.

Stages run in order; each gets what the one before kept, as a written table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entiflow.llm import packing, personal_data, quality, repeats, simhash
from entiflow.session import materialize
from entiflow.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return quality.keep_good_documents(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.keep_one_each(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts long passages that an earlier document holds too."""
    # The other columns travel as one, so that none can clash with the counts of words.
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("document")
    cut = repeats.remove_repeats(docs.select("doc_id", "text", others))
    return cut.select("document.*", "text").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts the kind of personal data in its place."""
    return personal_data.mask_personal_data(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("repeated passages", without_repeats),
    ("personal data", without_personal_data),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents; each result is written and read again by the next.

    Documents without text are dropped as too short. Ids may be missing or repeat, and columns
    besides ``doc_id``, ``text`` and ``lang`` may have any name. An empty table gives no sequences.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "stage")
    return docs
