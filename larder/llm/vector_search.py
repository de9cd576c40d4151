"""Exact top-k search by integer inner product, scored term at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.batches import sorted_groups

BLOCK_VECTORS = 4096
BLOCK_QUERIES = 1024


def _postings(lists: pa.ListArray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each component (term): the rows where it is not zero, and its values there."""
    values = lists.flatten().to_numpy(zero_copy_only=False)
    lengths = np.diff(lists.offsets.to_numpy())
    rows = np.repeat(np.arange(lengths.size), lengths)
    terms = np.arange(values.size) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    kept = values != 0
    rows, terms, values = rows[kept], terms[kept], values[kept]
    order = np.argsort(terms, kind="stable")
    cuts = np.searchsorted(terms[order], np.arange(int(lengths.max(initial=0)) + 1))
    return [(rows[order[a:b]], values[order[a:b]]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _score(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The k best candidates of each query within its pair of blocks."""
    for group in sorted_groups(batches, ["query_block", "block"]):
        asks = group.column("is_query").to_numpy()
        if asks.all() or not asks.any():
            continue
        queries, candidates = (group.filter(pa.array(side)).combine_chunks() for side in (asks, ~asks))
        ids, order = np.sort(x := candidates.column("vec_id").to_numpy()), np.argsort(x, kind="stable")
        postings = _postings(candidates.column("terms").chunk(0).take(pa.array(order)))
        out = []
        for query, terms in zip(queries.column("vec_id").to_numpy(), queries.column("terms").to_pylist(), strict=True):
            scores = np.zeros(ids.size, np.int64)
            for weight, (rows, values) in zip(terms, postings, strict=False):
                if weight:
                    if rows.size == ids.size:
                        scores += weight * values
                    else:
                        scores[rows] += weight * values
            others = np.flatnonzero(ids != query)
            if others.size > k:
                least = np.partition(scores[others], -k)[-k]
                others = others[scores[others] >= least]
            best = others[np.argsort(-scores[others], kind="stable")[:k]]  # ids ascend, so ties go to the smaller
            out.append((np.full(best.size, query), ids[best], scores[best]))
        query_id, vec_id, score = (np.concatenate(x) for x in zip(*out, strict=True))
        yield pa.record_batch({"query_id": query_id, "vec_id": vec_id, "score": score})


def integer_terms(embedding: Column, scale: int = 1024) -> Column:
    """floor(scale * x) of each component, as longs."""
    return F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """query_id, rank, vec_id and score of the k best other vectors for every query row.

    Components become floor(scale * x) and the score is their integer inner product; ties
    go to the smaller vec_id. Vectors that are null, hold a null or non-finite component or
    have no id take no part. Vectors of different lengths meet on their common components.
    A repeated row counts once. Fewer than k other vectors give all of them, an empty table
    gives no rows, and other columns are ignored.

    Queries and candidates are dealt into blocks and every pair of blocks is scored in one
    task, which keeps k rows per query; a last step merges them.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL").where(finite)
    rows = rows.select("vec_id", integer_terms(F.col("embedding"), scale).alias("terms"), F.coalesce(is_query, F.lit(False)).alias("asks")).dropDuplicates(["vec_id"])
    n, asked = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, query_blocks = -(-n // BLOCK_VECTORS) or 1, -(-asked // BLOCK_QUERIES) or 1
    deal = lambda count, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    queries = rows.where("asks").select("vec_id", "terms", F.lit(True).alias("is_query"), deal(query_blocks, 1).alias("query_block"), every(blocks).alias("block"))
    candidates = rows.select("vec_id", "terms", F.lit(False).alias("is_query"), deal(blocks, 2).alias("block"), every(query_blocks).alias("query_block"))
    keys = ["query_block", "block"]
    scored = candidates.unionByName(queries).repartition(*keys).sortWithinPartitions(*keys).mapInArrow(lambda b: _score(b, k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
