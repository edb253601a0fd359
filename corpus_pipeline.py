"""From raw documents to packed training sequences, one stage after another.

``run(spark, folder)`` reads ``documents`` from ``folder`` and applies STAGES
in order.  Every stage works on all that its predecessor kept, and its result
is stored before the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from batchgate.llm.exact_copies import drop_exact_copies
from batchgate.llm.mixing import mixed_documents
from batchgate.llm.near_copies import drop_near_copies
from batchgate.llm.packing import pack_documents
from batchgate.llm.tables import read_table, settle
from batchgate.llm.toxicity import drop_toxic


def clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents, as the folder's labels teach."""
    return drop_toxic(docs, read_table(spark, folder, "labels"))


def unique(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_copies(docs)


def distinct_enough(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target shares."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents into pieces and place them in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", clean),
    ("exact copies", unique),
    ("near copies", distinct_enough),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
