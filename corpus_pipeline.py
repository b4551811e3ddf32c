"""From raw documents to encoded training data, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame. All but the
last return the columns of ``documents``, so stages can be left out or added.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from transitlag.inputs import read_table
from transitlag.llm.bpe import encode_documents
from transitlag.llm.lines import without_repeated_lines
from transitlag.llm.mixing import mixed_documents
from transitlag.llm.quality import quality_documents
from transitlag.llm.simhash import without_near_duplicates
from transitlag.session import cut_lineage


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_near_duplicates(docs, shingle=3, max_distance=3)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources at their target weights; documents taken twice appear twice."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, and the text they decode to."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each written to the shared folder before the next."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs, _ = cut_lineage(spark, stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
