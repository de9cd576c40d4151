"""Trained operators and the vector search: accuracy on held-out rows, and odd rows."""

import math
import random
import re

import numpy as np
import pyarrow as pa
from larder.llm.personal_data import find_by_pattern, find_spans, fit, mask_personal_data, personal_data, train_personal_data
from larder.llm.toxicity import toxicity_scores, train_toxicity, without_toxic
from larder.llm.vector_search import top_k

from tests.llm.test_texts import sentence

DOCS = "doc_id long, text string, lang string, score double, n_chars long"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", 1.0, 0) for i, t in enumerate(texts)], DOCS)


def test_toxicity_is_learned_from_labels(spark):
    # made-up insults for the test; some held-out ones have a letter put in
    chosen, insults = random.Random(1), ["blorkface", "grumpfish", "zwackel"]
    texts, toxic = [], []
    for k in range(400):
        words, bad = sentence(k, chosen.randint(5, 60)).split(), k % 4 == 0
        if bad:
            insult = chosen.choice(insults)
            words.insert(chosen.randrange(len(words)), insult[:4] + "x" + insult[4:] if k % 16 == 0 else insult)
        texts.append(" ".join(words))
        toxic.append(int(bad))
    docs = documents(spark, [*texts, None, "", "?"])
    labels = spark.createDataFrame([*enumerate(toxic), (None, 1), (1, None)], "doc_id long, toxic int")
    model = train_toxicity(docs, labels)
    rows = {r.doc_id: r for r in toxicity_scores(docs, model).collect()}
    held = [i for i in range(400) if rows[i].held_out]
    assert 40 < len(held) < 120
    assert np.mean([rows[i].predicted == toxic[i] for i in held]) > 0.95
    assert all(rows[i].predicted == 0 and 0 <= rows[i].score <= 1 for i in (400, 401, 402))
    kept = without_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == sum(r.predicted == 0 for r in rows.values())
    empty = train_toxicity(docs, labels.where("false"))
    assert toxicity_scores(docs, empty).where("score BETWEEN 0 AND 0.5").count() == docs.count()


#: the definitions of the kinds, searched the plain way
PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def _plain(text):
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = [int(d) for d in m[0] if d in "0123456789"]
            luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
            fits = (True, kind != 1 or all(int(p) <= 255 for p in m[0].split(".")), 14 <= len(digits) <= 19 and luhn, 10 <= len(digits) <= 15)[kind]
            found += [(m.start(), m.end(), kind)] * fits
    return sorted(found, key=lambda s: (s[0], s[2]))


def test_patterns_match_their_definitions():
    chosen = random.Random(3)
    for _ in range(30000):
        text = "".join(chosen.choices("a.@-+%1234567 0() x\n_é٣", k=chosen.randint(0, 40)))
        assert find_by_pattern(text) == _plain(text)


def test_repeated_entities_get_one_label_across_a_document(spark):
    # all contact data is made up for the test
    texts = [f"write to user{k}.x@mail{k % 7}.example.com or +1 (555) 555-{1000 + k}, version 2.{k}" for k in range(50)]
    model = fit(texts)
    text = "Call +1 (456) 555-2186 or jane.doe7@example.com. Later: 555-2186, and jane.doe7 again; version 2.0"
    assert [text[a:b] for a, b, _, known in find_spans([text], model)[0] if not known] == ["555-2186", "jane.doe7"]
    docs = documents(spark, [text, None, "", "nothing here 12", "1" * 100000, *texts])
    trained = train_personal_data(docs)
    spans = {r.doc_id: r.spans for r in personal_data(docs, trained).collect()}
    assert [s.kind for s in spans[0]] == ["phone", "email", "phone", "email"] and not spans[1] and not spans[2] and not spans[3]
    masked = mask_personal_data(docs, trained)
    first = masked.where("doc_id = 0").first()
    assert masked.schema == docs.schema
    assert first.text == "Call [PHONE] or [EMAIL]. Later: [PHONE], and [EMAIL] again; version 2.0" and first.n_chars == len(first.text)
    assert personal_data(docs.where("false"), train_personal_data(docs.where("false"))).count() == 0


def test_top_k_matches_brute_force(spark):
    chosen = np.random.default_rng(3)
    vectors = {i: chosen.normal(size=8).round(1) for i in range(300)}
    for i in range(100, 140):  # ties
        vectors[i] = vectors[7]
    rows = [(i, [float(x) for x in v], 1) for i, v in vectors.items()] + [(900, None, 1), (901, [1.0, None], 1), (902, [float("nan")] * 8, 1), (None, [1.0], 1), (5, [float(x) for x in vectors[5]], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int")
    ints = {i: np.floor(1024 * v.astype(np.float32).astype(float)).astype(int) for i, v in vectors.items()}
    want = set()
    for q in range(0, 300, 100):
        ranked = sorted((-int(ints[q] @ v), i) for i, v in ints.items() if i != q)[:10]
        want |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(ranked)}
    assert {tuple(r) for r in top_k(table, table.vec_id % 100 == 0).collect()} == want
    assert top_k(table.where("false"), table.vec_id % 100 == 0).count() == 0
    assert top_k(table.where("vec_id IN (0, 1)"), table.vec_id == 0).count() == 1
