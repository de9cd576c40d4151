"""Runs of repeated words against a search over all periods and places."""

import random

import numpy as np

from larder.llm.periods import CommonPrefixes, collapse_runs, find_runs


def runs_of(words):
    """start, length and smallest period of every run, found by trying every period at every place."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def periodic_words(chosen):
    """Random words, some of them repeated with a period, over alphabets of different sizes."""
    words = []
    while chosen.random() < 0.75:
        block = [chosen.randrange(chosen.choice([1, 2, 40])) for _ in range(chosen.randint(1, 70))]
        words += (block * 7)[: chosen.randint(len(block), 6 * len(block))]
    return words


def test_common_prefixes_equal_word_by_word_comparison():
    chosen = random.Random(3)
    words = np.array(periodic_words(chosen) + [7] * 200 + periodic_words(chosen) + [7] * 100)
    first = np.array([chosen.randrange(words.size - 1) for _ in range(500)])
    second = np.array([chosen.randrange(a + 1, words.size + 1) for a in first])
    plain = [next((k for k in range(words.size - b) if words[a + k] != words[b + k]), words.size - b) for a, b in zip(first, second, strict=True)]
    assert CommonPrefixes(words)(first, second).tolist() == plain


def test_runs_equal_a_search_over_all_periods():
    chosen = random.Random(1)
    for _ in range(60):
        texts = [periodic_words(chosen) for _ in range(chosen.randint(1, 6))]
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(int)
        found = find_runs(np.array(sum(texts, []), np.int64), bounds)
        assert sorted(map(tuple, found.tolist())) == [(i, *run) for i, text in enumerate(texts) for run in runs_of(text)]


def test_collapsed_texts_keep_one_period(spark):
    repeated = " ".join(["buy  it\nnow"] * 20)
    texts = [f"a b {repeated} c", None, "", " \t", "x " * 30_000, "one two", "one two", "\x1cé\x85 " * 24]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "a", "x", 1)], "doc_id long, text string, runs string, collapsed int")
    got = {r.doc_id: ([tuple(run) for run in r.runs], r.collapsed) for r in collapse_runs(docs).collect()}
    assert got == {
        0: ([(2, 60, 3)], "a b buy it now c"), 1: ([], ""), 2: ([], ""), 3: ([], ""), 4: ([(0, 30_000, 1)], "x"),
        5: ([], "one two"), 6: ([], "one two"), 7: ([(0, 24, 1)], "\x1cé\x85"), None: ([], "a"),
    }
    assert collapse_runs(docs.where("false")).count() == 0
