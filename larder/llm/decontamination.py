"""Benchmark passages inside documents, found by SimHash over item-sized windows.

Each benchmark item has a 64-bit fingerprint of its word shingles. Every window of a
document that is as long as an item gets the same kind of fingerprint, from running sums
over the document. Fingerprints are cut into one block more than the allowed distance, so
any pair within it agrees on a block (pigeonhole) and is found by that block's index. The
pairs found are then compared exactly on their weighted shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.batches import text_slices, texts_of
from larder.llm.words import hash_words, shingles

RECALL = 0.9999  # share of windows at the threshold whose fingerprints are near enough to be compared
ITEMS_AT_ONCE = 20_000
PAIRS_AT_ONCE = 1 << 22


def radius_for(threshold: float) -> int:
    """The distance in bits within which `RECALL` of all pairs of this similarity lie.

    Bags of equal size and similarity s have a cosine of 2s / (1 + s); each bit of their
    fingerprints differs with a chance of their angle over pi.
    """
    differs = math.acos(min(1.0, 2 * threshold / (1 + threshold))) / math.pi
    within = accumulate(math.comb(64, k) * differs**k * (1 - differs) ** (64 - k) for k in range(65))
    return next((k for k, share in enumerate(within) if share >= RECALL), 64)


def fingerprints(sums: np.ndarray) -> np.ndarray:
    """The 64-bit SimHash of each row of 64 weighted bit sums."""
    return np.packbits(sums > 0, axis=1).view(np.uint64).ravel()


def signed_bits(grams: np.ndarray) -> np.ndarray:
    """+1 or -1 for each bit of each shingle hash."""
    return np.unpackbits(grams.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1


class BlockIndex:
    """Finds all stored fingerprints within `radius` bits of others."""

    def __init__(self, stored: np.ndarray, radius: int):
        self.stored, self.radius = stored, radius
        cuts = np.linspace(0, 64, radius + 2).astype(int)
        self.blocks = []
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            shift, mask = np.uint64(low), np.uint64((1 << int(high - low)) - 1)
            values = (stored >> shift) & mask
            order = np.argsort(values, kind="stable")
            self.blocks.append((shift, mask, values[order], order))

    def near(self, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indexes (asked, stored) of all pairs within the radius, each pair once."""
        pairs = []
        for shift, mask, values, order in self.blocks:
            own = (asked >> shift) & mask
            first, last = np.searchsorted(values, own, "left"), np.searchsorted(values, own, "right")
            counts = last - first
            a = np.repeat(np.arange(asked.size), counts)
            b = order[np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(a.size)]
            close = np.bitwise_count(asked[a] ^ self.stored[b]) <= self.radius
            pairs.append(a[close] * self.stored.size + b[close])
        found = np.unique(np.concatenate(pairs))
        return found // self.stored.size, found % self.stored.size


def weighted_similarity(left: np.ndarray, right: np.ndarray) -> float:
    """Jaccard similarity of two bags of shingles, each weighted by how often it occurs."""
    values, inverse = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = np.bincount(inverse[: left.size], minlength=values.size), np.bincount(inverse[left.size :], minlength=values.size)
    return float(np.minimum(a, b).sum() / np.maximum(a, b).sum())


@dataclass
class _Items:
    """Benchmark items of one length in words."""

    ids: np.ndarray
    grams: list[np.ndarray]
    index: BlockIndex


class Benchmark:
    """The items by length, and a quick test for shingles that any item has."""

    def __init__(self, items: list[tuple[int, str]], size: int, threshold: float):
        self.size, self.threshold = size, threshold
        words, bounds = hash_words([text or "" for _, text in items])
        grams, starts = shingles(words, bounds, size)
        lengths, ids = np.diff(bounds), np.array([i for i, _ in items], np.int64)
        self.shingles = np.unique(grams)
        self.begun = np.zeros(1 << 22, bool)  # by the first 22 bits: rules out nearly all others at once
        self.begun[grams >> np.uint64(42)] = True
        self.by_length: dict[int, _Items] = {}
        for length in np.unique(lengths[lengths > 0]).tolist():
            own = np.flatnonzero(lengths == length)
            bags = [grams[starts[i] : starts[i + 1]] for i in own]
            prints = fingerprints(np.stack([signed_bits(bag).sum(axis=0) for bag in bags]))
            self.by_length[length] = _Items(ids[own], bags, BlockIndex(prints, radius_for(threshold)))

    def has(self, grams: np.ndarray) -> np.ndarray:
        found = self.begun[grams >> np.uint64(42)]
        likely = np.flatnonzero(found)
        at = np.minimum(np.searchsorted(self.shingles, grams[likely]), self.shingles.size - 1)
        found[likely] = self.shingles[at] == grams[likely]
        return found

    def matches(self, words: np.ndarray) -> dict[int, tuple[float, int, int]]:
        """Per item found in one document: similarity, first word and number of words."""
        found: dict[int, tuple[float, int, int]] = {}
        full, _ = shingles(words, np.array([0, words.size]), self.size)
        full_shared = np.concatenate([[0], np.cumsum(self.has(full))])
        for length, items in self.by_length.items():
            if words.size < length:
                continue
            grams, shared, per_window = full, full_shared, length - self.size + 1
            if length < self.size:  # shorter than a shingle: its words form a single one
                grams, per_window = short_shingles(words, length), 1
                shared = np.concatenate([[0], np.cumsum(self.has(grams))])
            # similarity is at most the share of a window's shingles that the benchmark has
            starts = np.flatnonzero(shared[per_window:] - shared[:-per_window] >= self.threshold * per_window - 1e-9)
            if not starts.size:
                continue
            step = min(1 << 14, max(1, PAIRS_AT_ONCE // items.ids.size))
            for at in range(0, starts.size, step):
                self._search(grams, starts[at : at + step], per_window, length, items, found)
        return found

    def _search(self, grams: np.ndarray, starts: np.ndarray, per_window: int, length: int, items: _Items, found: dict) -> None:
        runs = np.split(starts, np.flatnonzero(np.diff(starts) > per_window) + 1)
        sums = []
        for run in runs:
            summed = np.zeros((run[-1] - run[0] + per_window + 1, 64), np.int32)
            np.cumsum(signed_bits(grams[run[0] : run[-1] + per_window]), axis=0, out=summed[1:])
            sums.append(summed[run - run[0] + per_window] - summed[run - run[0]])
        for window, item in zip(*items.index.near(fingerprints(np.concatenate(sums))), strict=True):
            start = int(starts[window])
            similarity = weighted_similarity(grams[start : start + per_window], items.grams[item])
            key = int(items.ids[item])
            if similarity >= self.threshold and similarity > found.get(key, (0.0,))[0]:
                found[key] = (similarity, start, length)


def short_shingles(words: np.ndarray, length: int) -> np.ndarray:
    """The single shingle of each window of `length` words, as a text of so few words has it."""
    bounds = np.arange(0, length * (words.size - length + 1) + 1, length)
    return shingles(np.lib.stride_tricks.sliding_window_view(words, length).ravel(), bounds, length + 1)[0]


FOUND = "doc_id long, item_id long, similarity double, first_word long, n_words long"


def _matches(batch: pa.RecordBatch, benchmark: Benchmark) -> Iterator[tuple[int, dict[int, tuple[float, int, int]]]]:
    """Row number and matches of each row that contains an item."""
    words, bounds = hash_words(texts_of(batch))
    grams, starts = shingles(words, bounds, benchmark.size)
    hits = np.concatenate([[0], np.cumsum(benchmark.has(grams))])
    short = min(benchmark.by_length) < benchmark.size
    for i in np.flatnonzero((hits[starts[1:]] > hits[starts[:-1]]) | short).tolist():
        if found := benchmark.matches(words[bounds[i] : bounds[i + 1]]):
            yield i, found


def _search(batches: Iterable[pa.RecordBatch], items: list[tuple[int, str]], size: int, threshold: float) -> Iterator[pa.RecordBatch]:
    benchmark = Benchmark(items, size, threshold)
    names = [field.split()[0] for field in FOUND.split(", ")]
    for batch in text_slices(batches):
        doc_ids = batch.column("doc_id").to_pylist()
        rows = [(doc_ids[i], item, *match) for i, found in _matches(batch, benchmark) for item, match in found.items()]
        if rows:
            yield pa.record_batch(dict(zip(names, map(pa.array, zip(*rows, strict=True)), strict=True)))


def _clean(batches: Iterable[pa.RecordBatch], items: list[tuple[int, str]], size: int, threshold: float) -> Iterator[pa.RecordBatch]:
    benchmark = Benchmark(items, size, threshold)
    for batch in text_slices(batches):
        keep = np.ones(batch.num_rows, bool)
        keep[[i for i, _ in _matches(batch, benchmark)]] = False
        yield batch.filter(pa.array(keep))


def _parts(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items that have an id and words, in parts of bounded size."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    parts = -(-items.count() // ITEMS_AT_ONCE) or 1
    for part in range(parts):
        rows = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()]
        if rows := [r for r in rows if hash_words([r[1]])[0].size]:
            yield rows


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """One row per document and benchmark item that it contains.

    An item counts as contained where a window of as many words has a weighted similarity
    of at least `threshold` on shingles of `size` words (items of fewer words: on all their
    words). The row gives the best window: similarity, first_word and n_words. Upper and
    lower case and punctuation make no difference. Null texts and items without words match
    nothing; repeated items are reported each by their id, repeated documents each; items
    without an id are left out. Empty tables give no rows; other columns are ignored.

    The benchmark is sent to the tasks in parts of a bounded number of items, with one pass
    over the documents for each part, so neither side is ever shuffled.
    """
    found = docs.sparkSession.createDataFrame([], FOUND)
    for rows in _parts(benchmark):
        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(lambda b, rows=rows: _search(b, rows, size, threshold), FOUND))
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """The rows that contain no benchmark item, with all their columns."""
    for rows in _parts(benchmark):
        docs = docs.mapInArrow(lambda b, rows=rows: _clean(b, rows, size, threshold), docs.schema)
    return docs
