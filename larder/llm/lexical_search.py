"""Ranked word search of many items at once, sharing what the items have in common.

An item's score for a document is the sum of the weights of its terms there. Items that quote
the same phrases share many sums, so these are found first: terms that occur in the same items
form one group, then the pair of groups that most items hold becomes a new group, and so on
until every item is a single group. The groups form a graph in which each partial sum has one
place. For a block of documents every partial sum is computed once, whoever needs it.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.batches import text_slices
from larder.llm.words import IS_WORD, hash_runs

#: a term's weight in a document rises with its count up to this unit; long documents need more of it
UNIT = 10**9
LENGTH_SHARE = 50  # percent of the slowdown that comes from a document's length
BLOCK_ITEMS = 1024
BLOCK_SUMS = 1 << 22  # partial sums held at once
NEIGHBOURS = 16  # groups of an item that each group may be paired with
MERGE_TASKS = 32

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def term_hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms in order, and len(texts) + 1 bounds of each text's terms.

    A term is a run of ASCII letters, digits and characters above ASCII; only A to Z are
    lower-cased.
    """
    data = LOWER[np.frombuffer(b"\n".join([*(t or b"" for t in texts), b""]), np.uint8)]
    edges = np.flatnonzero(np.diff(IS_WORD[data].view(np.int8), prepend=np.int8(0)))
    starts, ends = edges[::2], edges[1::2]
    hashes = hash_runs(data, starts, ends) if starts.size else np.zeros(0, np.uint64)
    return hashes, np.searchsorted(starts, np.concatenate([[0], np.cumsum([len(t or b"") + 1 for t in texts])]))


@dataclass
class SharedSums:
    """The graph of partial sums: `group` of each term, then per level which two groups make the next ones."""

    group: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    items: np.ndarray | None = None  # the group that is each item's whole sum

    @property
    def size(self) -> int:
        return int(self.group.max()) + 1 + sum(left.size for left, _ in self.levels)

    def totals(self, terms: np.ndarray, rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
        """Sums of each item (rows) for n documents (columns) from values of terms in documents."""
        sums = np.zeros((self.size, n), np.int64)
        np.add.at(sums.reshape(-1), self.group[terms] * n + rows, values)
        at = int(self.group.max()) + 1
        for left, right in self.levels:
            np.add(sums[left], sums[right], out=sums[at : at + left.size])
            at += left.size
        return sums[self.items]


def _best_pairs(held: list[list[int]], shared: bool) -> dict[tuple[int, int], list[int]]:
    """Pairs of groups to join next with the items that join them; an item joins each group once at most."""
    holders = defaultdict(list)
    for item, groups in enumerate(held):
        for i, a in enumerate(groups):
            for b in groups[i + 1 : i + 1 + (NEIGHBOURS if shared else 1)]:
                holders[a, b].append(item)
    chosen, taken = {}, [set() for _ in held]
    for pair in sorted(holders, key=lambda p: (-len(holders[p]), p)):
        if shared and len(holders[pair]) < 2:
            break
        free = [item for item in holders[pair] if taken[item].isdisjoint(pair)]
        if len(free) > shared:
            chosen[pair] = free
            for item in free:
                taken[item].update(pair)
    return chosen


def share_sums(terms: list[np.ndarray], n_terms: int) -> SharedSums:
    """Mine the groups of terms that items share; `terms` are each item's term numbers, not empty."""
    holders = defaultdict(list)
    for item, own in enumerate(terms):
        for term in own.tolist():
            holders[term].append(item)
    groups: dict[tuple[int, ...], int] = {}
    group = np.array([groups.setdefault(tuple(holders[term]), len(groups)) for term in range(n_terms)])
    held: list[list[int]] = [[] for _ in terms]
    for items, number in sorted(groups.items(), key=lambda entry: (-len(entry[0]), entry[1])):
        for item in items:
            held[item].append(number)
    sums, size, shared = SharedSums(group), len(groups), True
    while any(len(own) > 1 for own in held):
        pairs = _best_pairs(held, shared)
        if not pairs:
            shared = False  # what is left belongs to single items
            continue
        for number, ((a, b), items) in enumerate(pairs.items(), size):
            for item in items:
                held[item] = [number, *(g for g in held[item] if g not in (a, b))]
        left, right = np.array(list(pairs)).T
        sums.levels.append((left, right))
        size += len(pairs)
    sums.items = np.array([own[0] for own in held])
    return sums


def _postings(batches: Iterable[pa.RecordBatch], known: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each document's number of terms, and its counts of the known ones (sorted hashes)."""
    for batch in text_slices(batches):
        hashes, bounds = term_hashes(batch.column("text").cast(pa.binary()).to_pylist())
        at = np.minimum(np.searchsorted(known, hashes), known.size - 1)
        hit = known[at] == hashes
        rows = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
        pairs, times = np.unique(rows[hit] * known.size + at[hit], return_counts=True)
        offsets = pa.array(np.searchsorted(pairs, np.arange(batch.num_rows + 1) * known.size), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (pairs % known.size, times)]
        yield pa.record_batch([batch.column("doc_id"), pa.array(np.diff(bounds)), *lists], names=["doc_id", "length", "terms", "times"])


class _Best:
    """The k best documents of each item so far; equal scores go to the smaller id."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.ones(items, np.int64)  # a document needs this score at least
        self.rows = np.zeros((3, 0), np.int64)  # item, doc_id, score

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        item, at = np.nonzero(scores >= self.least[:, None])
        self.rows = np.concatenate([self.rows, [item, docs[at], scores[item, at]]], axis=1)
        item, doc, score = self.rows
        order = np.lexsort((doc, -score, item))
        first = np.searchsorted(item[order], np.arange(self.least.size))
        rank = np.arange(order.size) - first[item[order]]
        self.rows = self.rows[:, order[rank < self.k]]
        last = order[rank == self.k - 1]
        self.least[item[last]] = score[last]


def _score(batches: Iterable[pa.RecordBatch], sums: SharedSums, weights: np.ndarray, items: np.ndarray, corpus: tuple[int, int], k: int) -> Iterator[pa.RecordBatch]:
    best, (n_docs, n_terms) = _Best(items.size, k), corpus
    step = max(1, BLOCK_SUMS // sums.size)
    for batch in batches:
        for start in range(0, batch.num_rows, step):
            part = batch.slice(start, step)
            length = part.column("length").to_numpy()
            slow = 100 - LENGTH_SHARE + (LENGTH_SHARE * length * n_docs) // n_terms
            rows = np.repeat(np.arange(part.num_rows), part.column("terms").value_lengths().to_numpy())
            terms, times = (part.column(name).flatten().to_numpy().astype(np.int64) for name in ("terms", "times"))
            values = weights[terms] * ((UNIT * times) // (1000 * times + 20 * slow[rows]))
            best.add(part.column("doc_id").to_numpy(), sums.totals(terms, rows, values, part.num_rows))
    item, doc, score = best.rows
    yield pa.record_batch({"item_id": items[item], "doc_id": doc, "score": score})


def _ranked(scored: DataFrame, k: int, *part: str) -> DataFrame:
    best = Window.partitionBy("item_id", *part).orderBy(F.desc("score"), "doc_id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _search_block(docs: DataFrame, items: list[tuple[int, bytes]], k: int) -> DataFrame | None:
    """The k best documents for each of some items; None if no item has a term."""
    own: dict[int, list[np.ndarray]] = defaultdict(list)
    hashes, bounds = term_hashes([text for _, text in items])
    for (item_id, _), start, stop in zip(items, bounds[:-1], bounds[1:], strict=True):
        own[item_id].append(hashes[start:stop])
    terms = {item_id: np.unique(np.concatenate(parts)) for item_id, parts in own.items() if any(map(len, parts))}
    if not terms:
        return None
    known = np.unique(np.concatenate(list(terms.values())))
    schema = "doc_id long, length long, terms array<int>, times array<int>"
    postings = docs.select("doc_id", "text").mapInArrow(lambda b: _postings(b, known), schema).checkpoint()
    n_docs, n_terms = postings.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    if not n_terms:
        return None
    df = np.zeros(known.size, np.int64)
    for term, count in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # terms of one block of items
        df[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(count) + 1))) for count in df])
    sums = share_sums([np.searchsorted(known, own) for own in terms.values()], known.size)
    ids = np.array(list(terms))
    scored = postings.where("doc_id IS NOT NULL").mapInArrow(lambda b: _score(b, sums, weights, ids, (n_docs, n_terms), k), "item_id long, doc_id long, score long")
    # every task sends k documents an item, so they are thinned out in many tasks before one ranks the rest
    thinned = _ranked(scored.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_TASKS))), k, "part")
    return _ranked(thinned.drop("part", "rank"), k).select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """item_id, rank, doc_id and score of the k best documents (text) for every item (text).

    A term weighs floor(1000 ln((2N+2) / (2df+1))) of N documents with terms, df of which hold
    it. In a document it counts tf / (tf + m/50) of that, where m is 50 for an empty document
    and 100 for one of average length. Scores are integers, those of 0 are left out, and equal
    ones go to the smaller doc_id.

    Items are searched in blocks of about a thousand, each against all documents; only one
    block's items and terms are on the driver at a time. Null and empty texts have no terms:
    such items have no rows and such documents are never found. Several rows of one item
    count as one text. Repeated documents are ranked each; documents without an id count for
    the weights but are not returned; other columns are ignored.
    """
    items = items.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", F.col("text").cast("binary").alias("text"))
    blocks = -(-items.count() // BLOCK_ITEMS) or 1
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = None
    for number in range(blocks):
        part = _search_block(docs, [tuple(row) for row in items.where(block == number).orderBy("item_id", "text").collect()], k)
        if part is not None:
            found = part if found is None else found.unionByName(part)
    return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long") if found is None else found
