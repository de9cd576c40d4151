"""Passages that repeat with a fixed period: a text pasted again and again, line noise, loops.

A run is a stretch of words in which every word equals the one `period` places before it and
which no neighbouring word extends. A run of three periods at least holds a place where a grid
with a spacing of two periods meets it, so for each period only the places of its grid are
looked at (the grids together have about n log n places). From a place where a word comes
again one period later, the run ends where the two copies stop agreeing, in both directions.

How far two places agree is answered without comparing them word by word. Of all suffixes only
those at places of a difference cover are sorted: whatever two places lie apart, both meet
sorted suffixes after the same few words. From there the answer is the least common prefix
between the two in sorted order, which a sparse table holds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from larder.llm.batches import text_slices

#: any two places lie apart as two of the cover's residues do: powers of two modulo 73
MODULUS = 73
COVER = sorted({pow(2, k, MODULUS) for k in range(9)})
LEAST_WORDS, LEAST_REPEATS = 24, 3
LEAST_MATCHES = 2 * LEAST_WORDS // 3  # words of any run that come again one period later
AT_ONCE = 1 << 19


class CommonPrefixes:
    """How many words agree from two places of a sequence on; word numbers are not negative."""

    def __init__(self, words: np.ndarray):
        n = words.size + MODULUS
        self.words = np.concatenate([words, -1 - np.arange(2 * MODULUS)]).astype(np.int32)
        in_cover = np.zeros(MODULUS, bool)
        in_cover[COVER] = True
        places = np.flatnonzero(in_cover[np.arange(n) % MODULUS])
        number = np.full(n, -1)
        number[places] = np.arange(places.size)
        self.residue = np.zeros(MODULUS, np.int64)  # for each distance, where in the cover its first place lies
        for a in COVER:
            self.residue[(np.array(COVER) - a) % MODULUS] = a

        blocks = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(self.words, MODULUS)[places])
        ranks = [np.unique(blocks.view(np.dtype((np.void, blocks.dtype.itemsize * MODULUS))).ravel(), return_inverse=True)[1]]
        reach = MODULUS
        while ranks[-1].max() + 1 < places.size:  # order twice as many words each time
            rank, ahead = ranks[-1], places + reach
            after = np.where(ahead < n, rank[number[np.minimum(ahead, n - 1)]], -1)
            ranks.append(np.unique(rank * (places.size + 1) + after + 1, return_inverse=True)[1])
            reach *= 2
        order = np.argsort(ranks[-1])
        left, right = places[order[:-1]], places[order[1:]]
        common = np.zeros(left.size, np.int64)
        for level in range(len(ranks) - 1, -1, -1):
            equal = ranks[level][number[left + common]] == ranks[level][number[right + common]]
            common += equal * (MODULUS << level)
        common += (blocks[number[left + common]] != blocks[number[right + common]]).argmax(axis=1)
        self.rank = np.full(n, -1)
        self.rank[places] = ranks[-1]
        self.least = [common]  # least common prefix of 1, 2, 4, ... neighbours in sorted order
        while self.least[-1].size > 1 << (len(self.least) - 1):
            half = 1 << (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def __call__(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The number of agreeing words for each pair of places, which must differ."""
        delay = (self.residue[(second - first) % MODULUS] - first) % MODULUS
        common, active = delay.copy(), np.arange(first.size)
        for k in range(MODULUS - 1):
            active = active[delay[active] > k]
            if not active.size:
                break
            equal = self.words[first[active] + k] == self.words[second[active] + k]
            common[active[~equal]] = k
            delay[active[~equal]] = -1
            active = active[equal]
        met = np.flatnonzero(delay >= 0)
        a, b = self.rank[first[met] + delay[met]], self.rank[second[met] + delay[met]]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            of = level == k
            common[met[of]] += np.minimum(self.least[k][low[of]], self.least[k][high[of] - (1 << int(k))])
        return common


def _meetings(words: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods of all grids that may lie in a run: enough words around a place come again one period later.

    `words` has LEAST_MATCHES words that occur nowhere else on either side.
    """
    periods = np.arange(1, longest // LEAST_REPEATS + 1)
    steps = np.maximum(LEAST_WORDS - periods, (LEAST_REPEATS - 1) * periods)
    inner = words.size - 2 * LEAST_MATCHES
    counts = np.maximum(0, -(-(inner - periods) // steps))
    ends = np.cumsum(counts)
    start = 0
    while start < periods.size:
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + AT_ONCE, "right")))
        own = counts[start:stop]
        nth = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
        place = LEAST_MATCHES + nth * np.repeat(steps[start:stop], own)
        period = np.repeat(periods[start:stop], own)
        start = stop
        equal = words[place] == words[place + period]
        place, period = place[equal], period[equal]
        matches = np.ones(place.size, np.int64)
        for way in (1, -1):
            active = np.arange(place.size)
            for k in range(1, LEAST_MATCHES):
                active = active[words[place[active] + way * k] == words[place[active] + period[active] + way * k]]
                if not active.size:
                    break
                matches[active] += 1
        enough = matches >= LEAST_MATCHES
        if enough.any():
            yield place[enough], period[enough]


def _joined(numbers: np.ndarray, bounds: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of some texts, each after a word of its own, and where each text starts."""
    lengths = np.diff(bounds)[texts]
    edge = int(numbers.max(initial=0)) + 1 + np.arange(2 * LEAST_MATCHES + texts.size)
    starts = LEAST_MATCHES + np.cumsum(lengths + 1) - lengths
    words = np.empty(2 * LEAST_MATCHES + int((lengths + 1).sum()), np.int64)
    words[:LEAST_MATCHES], words[words.size - LEAST_MATCHES :] = edge[:LEAST_MATCHES], edge[LEAST_MATCHES : 2 * LEAST_MATCHES]
    words[starts - 1] = edge[2 * LEAST_MATCHES :]
    at = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    words[np.repeat(starts, lengths) + at] = numbers[np.repeat(bounds[texts], lengths) + at]
    return words, starts


def find_runs(numbers: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """text, start, length and period (one column each) of every run, in this order.

    `numbers` are the word numbers of all texts and `bounds` the texts' ends, from 0 on.
    """
    long_enough = np.flatnonzero(np.diff(bounds) >= LEAST_WORDS)
    if not long_enough.size:
        return np.zeros((0, 4), np.int64)
    words, starts = _joined(numbers, bounds, long_enough)
    longest = int(np.diff(bounds).max())
    touched = np.zeros(long_enough.size, bool)
    for place, _ in _meetings(words, longest):
        touched[np.searchsorted(starts, place, "right") - 1] = True
    texts = long_enough[touched]
    if not texts.size:
        return np.zeros((0, 4), np.int64)
    words, starts = _joined(numbers, bounds, texts)
    words = np.unique(words, return_inverse=True)[1]
    forward, backward, n = CommonPrefixes(words), CommonPrefixes(words[::-1]), words.size
    known_end, known_period = np.zeros(n, np.int64), np.ones(n, np.int64)
    found = [np.zeros((0, 3), np.int64)]
    for place, period in _meetings(words, int(np.diff(bounds)[texts].max())):
        # a place that a known run covers together with the word one period later leads to the same run
        new = (known_end[place] <= place + period) | (period % known_period[place] != 0)
        place, period = place[new], period[new]
        before = backward(n - place - period, n - place)
        length = before + forward(place, place + period) + period
        enough = length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
        runs = np.unique(np.stack([place - before, length, period], axis=1)[enough], axis=0)
        for start, size, every in runs[::-1]:
            known_end[start : start + size], known_period[start : start + size] = start + size, every
        found.append(runs)
    runs = np.unique(np.concatenate(found), axis=0)
    runs = runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)])[: len(runs)]]  # the smallest period of each stretch
    own = np.searchsorted(starts, runs[:, 0], "right") - 1
    runs[:, 0] -= starts[own]
    runs = np.column_stack([texts[own], runs])
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _collapse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        texts = [(t or b"").split() for t in batch.column("text").cast(pa.binary()).to_pylist()]
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        words = np.empty(bounds[-1], object)
        words[:] = [word for text in texts for word in text]
        runs = find_runs(pd.factorize(words)[0], bounds)
        change = np.zeros(words.size + 1, np.int64)
        np.add.at(change, bounds[runs[:, 0]] + runs[:, 1] + runs[:, 3], 1)
        np.add.at(change, bounds[runs[:, 0]] + runs[:, 1] + runs[:, 2], -1)
        kept = np.cumsum(change[:-1]) == 0
        for i in np.unique(runs[:, 0]):
            texts[i] = words[bounds[i] : bounds[i + 1]][kept[bounds[i] : bounds[i + 1]]]
        fields = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], ["start", "length", "period"])
        offsets = pa.array(np.searchsorted(runs[:, 0], np.arange(len(texts) + 1)), pa.int32())
        collapsed = pa.array([b" ".join(t) for t in texts], pa.binary()).cast(pa.string())
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "runs": pa.ListArray.from_arrays(offsets, fields), "collapsed": collapsed})


def collapse_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs (start, length and period in words) and the text without repeats, for every row.

    Words are what white space separates. A run is a stretch of at least 24 words and three
    periods whose words equal those one period before, as long as it can be; its period is the
    smallest one. `collapsed` keeps the first period of each run and all words outside runs,
    joined by single spaces.

    A null or empty text has no runs and collapses to the empty text. Repeated rows are
    treated each, null ids stay null, an empty table gives no rows, and other columns are
    ignored. Texts are treated whole, one slice of about two megabytes or one longer text at a
    time, so memory grows with the longest text only.
    """
    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(_collapse, schema)
