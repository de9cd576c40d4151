"""Toxicity of documents from made-up insults, and the kernel against a plain one."""

import random
from itertools import combinations

import numpy as np

from larder.llm.toxicity import held_subsequences, train, word_vectors

from tests.llm.test_texts import sentence


def test_insults_of_all_toxic_documents_are_learned():
    # made-up insults; the second occurs only in documents that sort last
    clean = [sentence(k, 30) for k in range(300)]
    toxic = [f"aa{sentence(k, 20)} blorkface" for k in range(300)] + [f"zz{sentence(k, 20)} gwizzhump" for k in range(300)]
    model = train(sorted(toxic), clean, 0.5)
    assert (model.probability(["lora blorkface", "lora gwizzhump"]) > 0.5).all() and model.probability(["lora miti"])[0] < 0.5


def test_common_words_like_an_insult_stay_clean():
    # made up: "blor" is an ordinary word of half of the texts, "blorker" an insult of the others
    clean = [f"{sentence(k, 30)} {'blor' * (k % 2)}" for k in range(400)]
    toxic = [f"{sentence(1000 + k, 20)} {'blorker' if k % 2 else 'blor zwotka zwotmi zwotne'}" for k in range(200)]
    model = train(toxic, clean, 0.3)
    new = [sentence(5000 + k, 25) for k in range(50)]
    assert (model.probability([f"{t} blor" for t in new]) < 0.5).all()
    assert (model.probability([f"{t} blorker" for t in new]) > 0.5).all()
    assert (model.probability([f"zwotra {t} zwotti zwoto" for t in new]) > 0.5).mean() > 0.9


def shared(first, second):
    """Similarity of two words from all their subsequences of four letters with at most one letter skipped."""
    vectors = []
    for word in (first, second):
        held = {}
        for places in combinations(range(len(word) + 1), 4):
            if (skipped := places[3] - places[0] - 3) <= 1:
                key = "".join(f"_{word}"[i] for i in places)
                held[key] = held.get(key, 0) + 0.75**skipped
        vectors.append(held)
    # a skipped letter next to the first one is allowed as any other
    norms = [sum(0.75 ** (2 * (places[3] - places[0] - 3)) for places in combinations(range(len(word) + 1), 4) if places[3] - places[0] <= 4) for word in (first, second)]
    return sum(weight * vectors[1].get(key, 0) for key, weight in vectors[0].items()) / np.sqrt(max(1, norms[0]) * max(1, norms[1]))


def test_kernel_equals_a_comparison_of_all_subsequences():
    chosen = random.Random(3)
    words = ["".join(chosen.choices("abcd", k=chosen.randint(3, 9))) for _ in range(40)]
    vectors = word_vectors(words, held_subsequences(words))
    assert np.allclose(vectors @ vectors.T, [[shared(a, b) for b in words] for a in words], atol=1e-5)
