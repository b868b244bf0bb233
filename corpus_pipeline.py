"""Prepare a training corpus: good documents once each, mixed by source, as token ids.

Each stage takes the session, the documents so far and the folder of the input
tables.  Its result is written to the shared folder and read by the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriesqc.llm.common import read_table, stored
from seriesqc.llm.exact import drop_exact_duplicates
from seriesqc.llm.mixing import mix_documents
from seriesqc.llm.nearby import drop_near_duplicates
from seriesqc.llm.quality import drop_low_quality
from seriesqc.llm.tokens import encode_documents, tokenizer_definition, tokenizer_path


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the documents that the quality classifier rejects."""
    return drop_low_quality(docs, read_table(spark, data_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_duplicates(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return drop_near_duplicates(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mix_documents(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return encode_documents(docs, tokenizer_definition(tokenizer_path()))


STAGES = [
    ("quality", good_documents),
    ("exact duplicates", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("mixing", mixed_documents),
    ("encoding", encoded_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
