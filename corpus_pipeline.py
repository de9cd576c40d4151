"""From raw documents to packed training sequences.

Each stage takes (spark, documents, folder of the other tables) and returns a DataFrame that
is written as Parquet and read again before the next stage begins, so a stage can be
repeated alone. All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.config import fresh_warehouse_root
from larder.llm.decontamination import without_benchmark
from larder.llm.jaccard import one_per_class
from larder.llm.packing import pack_documents
from larder.llm.personal_data import mask_personal_data, train_personal_data
from larder.llm.queries import read, tokenizer_file
from larder.llm.toxicity import train_toxicity, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model of the labels does not call toxic."""
    return without_toxic(docs, train_toxicity(docs, read(spark, folder, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_per_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return without_benchmark(docs, read(spark, folder, "benchmark"))


def mask_personal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return mask_personal_data(docs, train_personal_data(docs))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", mask_personal),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents`; intermediate tables go to the shared folder."""
    root = fresh_warehouse_root(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{root}/{number}_{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
