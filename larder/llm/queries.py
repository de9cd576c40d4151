"""Runnable jobs over the tables of one folder; each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.config import shared_folder
from larder.llm.chat import conversation_digests, format_turns
from larder.llm.decontamination import benchmark_matches
from larder.llm.jaccard import jaccard_classes
from larder.llm.lexical_search import search
from larder.llm.packing import pack_documents
from larder.llm.pages import extract_main_text
from larder.llm.periods import collapse_runs
from larder.llm.personal_data import KINDS, personal_data, train_personal_data
from larder.llm.shards import assign_shards
from larder.llm.token_counts import token_counts
from larder.llm.toxicity import toxicity_scores, train_toxicity
from larder.llm.vector_search import top_k


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    shared_folder(spark)  # a local session without a checkpoint folder gets one
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and a digest of pattern matches, and all spans."""
    docs = read(spark, folder, "documents")
    found = personal_data(docs, train_personal_data(docs))
    by_pattern = F.filter("spans", lambda s: s["by_pattern"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform(by_pattern, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(by_pattern).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of near-duplicates of every document."""
    return jaccard_classes(read(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size and token count of every document."""
    return token_counts(read(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return benchmark_matches(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all vectors."""
    return top_k(read(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read(spark, folder, "pages"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels."""
    docs = read(spark, folder, "documents")
    return toxicity_scores(docs, train_toxicity(docs, read(spark, folder, "labels")))


def chat_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation formatted for training and digested from what is read back."""
    return conversation_digests(format_turns(read(spark, folder, "conversations")))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: how many runs of repeated words it has, the most repeated one, and digests of all runs and of the text without repeats."""
    found = collapse_runs(docs)
    more = lambda best, run: run["length"] * best["period"] > best["length"] * run["period"]
    best = F.reduce(F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))), F.try_element_at("runs", F.lit(1)), lambda best, run: F.when(more(best, run), run).otherwise(best))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    rows = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), digest(lines).alias("runs_sha256"), digest(F.col("collapsed")).alias("collapsed_sha256"))
    exponent = F.expr("1000 * best.length DIV best.period").alias("exponent_milli")
    return rows.select("doc_id", "n_runs", "best.start", "best.length", "best.period", exponent, "runs_sha256", "collapsed_sha256")


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, by weighted words."""
    return search(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards along a curve through language, source and size."""
    shards = assign_shards(read(spark, folder, "documents"))
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
