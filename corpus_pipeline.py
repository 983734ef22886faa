"""Prepare a training corpus: filter, clean and pack the documents table.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents that it keeps, with
the same columns; the last returns packed sequences. ``run`` writes every stage's result
as Parquet to the shared checkpoint folder and reads it again for the next one, so a lost
executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.llm.line_templates import drop_recurring_lines
from tarmac.llm.near_copies import keep_one_of_each_class
from tarmac.llm.packing import pack_documents
from tarmac.llm.personal_data import mask_personal_data
from tarmac.llm.quality_rules import keep_good_texts
from tarmac.session import new_work_dir
from tarmac.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the base rules and the rules learned from the labels."""
    return keep_good_texts(docs, read_table(spark, sf_dir, "labels"))


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop boilerplate lines from the texts."""
    return drop_recurring_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of copies and near copies."""
    return keep_one_of_each_class(docs)


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack related documents into sequences of 1024 token ids."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("quality rules", filter_quality),
    ("line dedup", clean_lines),
    ("near-copy dedup", drop_near_copies),
    ("personal data", mask_people),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed sequences."""
    folder, docs = new_work_dir(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
