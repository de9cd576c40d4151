import random

from larder.llm.decontamination import Benchmark
from larder.llm.words import hash_words


def test_items_with_one_word_changed_are_found():
    chosen = random.Random(6)
    items = [[f"w{chosen.randrange(10**6)}" for _ in range(50)] for _ in range(600)]
    benchmark = Benchmark([(i, " ".join(item)) for i, item in enumerate(items)], 5, 0.8)
    for i, item in enumerate(items):  # 41 of 51 runs of five words are shared
        edited = [*item[:20], "other", *item[21:]]
        found = benchmark.matches(hash_words([" ".join(["before", *edited, "after"])])[0])
        assert set(found) == {i} and abs(found[i][0] - 41 / 51) < 1e-9
