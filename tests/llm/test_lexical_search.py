"""Ranked word search against scores summed term by term."""

import math
import random
import re
from collections import Counter

import numpy as np

from larder.llm import lexical_search
from larder.llm.lexical_search import search, share_sums

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def ranking(docs, items, k):
    counts = {i: terms_of(text) for i, text in docs}
    lengths = {i: sum(c.values()) for i, c in counts.items()}
    n, total = sum(map(bool, counts.values())), sum(lengths.values())
    df = Counter(term for c in counts.values() for term in c)
    rows = []
    for item, text in items:
        scores = []
        for i, held in counts.items():
            m = 50 + 50 * lengths[i] * n // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * held[t] // (1000 * held[t] + 20 * m)) for t in terms_of(text) if t in held)
            if score > 0:
                scores.append((-score, i))
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return rows


def test_search_equals_scores_summed_term_by_term(spark, monkeypatch):
    chosen = random.Random(6)
    words = [f"w{k}" for k in range(60)] + ["É", "é", "ß", "The", "THE", "x_y", "a-b", "7", "的"]
    text = lambda n: " ".join(words[min(int(chosen.expovariate(0.06)), len(words) - 1)] for _ in range(n))
    docs = [(i, text(chosen.randint(0, 60))) for i in range(300)] + [(300, None), (301, ""), (302, "the " * 40_000), (303, "?!")]
    docs += [(400 + i, t) for i, t in docs[:20]]  # equal texts have equal scores
    phrase = text(12)
    items = [(i, f"{phrase} {text(8)}") for i in range(25)] + [(30, None), (31, "..."), (32, "unseen"), (33, phrase), (34, phrase), (35, "the")]
    rows = spark.createDataFrame([(t, i, 1.0, 2) for i, t in docs], "text string, doc_id long, score double, item_id int").repartition(5)
    asked = spark.createDataFrame([(i, t, "x") for i, t in items + [items[3]]], "item_id long, text string, terms string")
    expected = ranking(docs, items, 9)
    assert sorted(map(tuple, search(rows, asked, 9).collect())) == expected
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", 7)  # several blocks of items
    assert sorted(map(tuple, search(rows, asked, 9).collect())) == expected
    assert search(rows, asked.where("false")).count() == 0 == search(rows.where("false"), asked).count()


def test_every_item_is_the_sum_of_its_terms_and_shared_parts_are_summed_once():
    chosen = np.random.default_rng(2)
    common = np.arange(10)
    items = [np.unique(np.concatenate([common, chosen.integers(10, 80, 9)])) for _ in range(30)] + [np.array([5]), common]
    sums = share_sums(items, 80)
    values = chosen.integers(0, 100, 80)
    totals = sums.totals(np.arange(80), np.zeros(80, np.int64), values, 1)[:, 0]
    assert totals.tolist() == [values[item].sum() for item in items]
    assert sums.size - len(set(sums.group)) < sum(len(item) - 1 for item in items) / 2
