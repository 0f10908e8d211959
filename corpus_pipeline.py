"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is
written and read again as the next stage's docs.  All but the last return the
columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from keelson.llm.credentials import mask_secrets
from keelson.llm.mixing import TARGETS, labelled_languages, mix_documents
from keelson.llm.packing import pack_documents
from keelson.llm.quality import keep_good_documents
from keelson.llm.tables import read_table, staged
from keelson.llm.text_copies import one_per_group


def reject_poor_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model accepts."""
    return keep_good_documents(docs, read_table(spark, folder, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_per_group(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials masked in their texts."""
    return mask_secrets(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, repeated where their language is short of its target weight."""
    return mix_documents(docs, labelled_languages(docs, read_table(spark, folder, "labels")), TARGETS)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's pieces with their places in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", reject_poor_text),
    ("near copies", drop_near_copies),
    ("secrets", hide_secrets),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
