"""Text operators on small tables with odd rows, against brute force and the libraries."""

import hashlib
import os
import random
import re
import zlib
from itertools import accumulate

import pytest

from larder.llm.chat import conversation_digests, format_turns, read_turns, write_turn
from larder.llm.decontamination import benchmark_matches, without_benchmark
from larder.llm.jaccard import jaccard_classes, one_per_class
from larder.llm.packing import WordTokenizer, best_cuts, pack_documents
from larder.llm.pages import extract_main_text, main_text
from larder.llm.token_counts import PieceCounter, token_counts

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ter", "su", "von", "é") for b in ("ra", "ne", "ti", "o", "st", "ö")]


def sentence(seed, n):
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) for _ in range(n))


def documents(spark, texts):
    """A documents table with columns whose names the operators use themselves."""
    rows = [(i, t, "en", 1, "x", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_grams long, class_id string, links int")


def test_jaccard_classes_match_brute_force(spark):
    base = sentence(1, 60).split()
    texts = [" ".join(base), " ".join(base).upper() + "!", None, "", "one two", "One, two", "one three"]
    for k in range(40):  # near copies with a few words changed, some below the threshold
        words = list(base)
        for _ in range(k % 5):
            words[random.Random(k).randrange(60)] = f"new{k}"
        texts.append(" ".join(words))
    texts += [sentence(s, 50) for s in range(5, 15)]
    sets = []
    for text in texts:
        words = re.findall(r"\w+", (text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    linked = [[i != j and bool(a and b) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min([group[i], *(group[j] for j, x in enumerate(row) if x)]) for i, row in enumerate(linked)]
    docs = documents(spark, texts)
    got = {r.doc_id: (r.class_id, r.n_links) for r in jaccard_classes(docs).collect()}
    assert got == {i: (group[i], sum(linked[i])) for i in range(len(texts))}
    kept = one_per_class(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(group)
    repeated = {(r.doc_id, r.class_id) for r in jaccard_classes(docs.unionByName(docs)).collect()}
    assert repeated == {(i, c) for i, (c, _) in got.items()}
    assert jaccard_classes(docs.where("false")).count() == 0


def test_benchmark_items_are_found_inside_documents(spark):
    items = [sentence(100 + k, 12 + k) for k in range(8)] + ["ka", None, "?!", "lora miti"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    own = [" ".join(f"w{k}x{i}" for i in range(30)) for k in range(10)]
    texts = [f"{own[k]} {items[k].upper()}, {own[k + 1]}" for k in range(8)] + [own[8], None, "", items[3], f"{own[0]} lora, miti {own[1]}"]
    docs = documents(spark, texts)
    found = {(r.doc_id, r.item_id): r for r in benchmark_matches(docs, benchmark).collect()}
    assert set(found) == {(k, k) for k in range(8)} | {(11, 3), (12, 11)}
    assert found[2, 2].first_word == 30 and found[2, 2].n_words == 14 and found[2, 2].similarity == 1.0
    clean = without_benchmark(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {8, 9, 10}
    assert benchmark_matches(docs, benchmark.where("false")).count() == 0


@pytest.fixture(scope="module")
def odd_texts():
    chosen = random.Random(4)
    letters = "ab eAÉ\n\t .,;(')!é😀ßthn  0129_²½<|endoftext|>的ﬁ '''s't'll▁<s>İΣ"
    return ["", None, " ", "a" * 3000, " " * 500] + ["".join(chosen.choice(letters) for _ in range(chosen.randint(0, 50))) for _ in range(2000)]


def test_token_counts_equal_the_library(spark, odd_texts):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    counter = PieceCounter(path)
    assert [counter(t or "") for t in odd_texts] == [len(library.encode(t or "")) for t in odd_texts]
    rows = token_counts(documents(spark, [None, "", "é x", "a " * 5000]), path).collect()
    assert [(r.n_bytes, r.over_limit) for r in sorted(rows)] == [(0, False), (0, False), (4, False), (10000, True)]


def test_packing_loses_no_token_and_pads_little(spark, odd_texts):
    import numpy as np
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = odd_texts + [". ".join(sentence(s, 9) for s in range(k, k + 30)) for k in range(60)]
    pieces = sorted(pack_documents(documents(spark, texts).coalesce(1), path, size=256).collect(), key=lambda r: (r.doc_id, r.start))
    at, filled = dict.fromkeys(range(len(texts)), 0), {}
    ids = {i: np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], np.uint32) for i, t in enumerate(texts)}
    for r in pieces:
        assert r.start == at[r.doc_id] and r.doc_tokens == ids[r.doc_id].size
        at[r.doc_id] += r.length
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : at[r.doc_id]].tobytes())
    assert all(at[i] == x.size for i, x in ids.items())
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 256
    padding = sum(0 if n & (n - 1) == 0 else 256 - n for n in filled.values())
    assert padding < 0.05 * sum(filled.values())


def test_ids_of_every_character_equal_the_library():
    tokenize = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for point in range(0x3000):
        for text in (f"a{chr(point)}b", f"A {chr(point)} b", f"{chr(point)}{chr(point)}1"):
            assert tokenize(text).tolist() == tokenize.library.encode(text, add_special_tokens=False).ids, hex(point)


def test_best_cuts_cost_no_more_than_any_other_choice():
    from larder.llm.packing import SHORT

    chosen = random.Random(9)
    for _ in range(60):
        places = [0, *accumulate(chosen.randint(1, 12) for _ in range(9))]
        costs = [chosen.choice([0, 2, 5]) for _ in places]

        def cost(cuts, places=places, costs=costs):
            total = 0
            for a, b in zip([0, *cuts[:-1]], cuts, strict=True):
                if b - a > 16:
                    return 10**9
                total += min(16 - b + a, SHORT if b - a in (8, 4, 2) else 99) + costs[places.index(b)]
            return total

        inner = places[1:-1]
        every = ([p for i, p in enumerate(inner) if mask >> i & 1] + [places[-1]] for mask in range(1 << len(inner)))
        assert cost(best_cuts(places, costs, 16)) == min(map(cost, every))


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><nav><ul><li>Home</li></ul></nav>
<div class="cookie-notice">We use cookies</div><article><h1>A  title</h1><p>First &amp; <b>bold</b> text<br>next line</p>
<div class="ad">Buy now</div><p>Last.</p></article><section id="comments"><p>Nice post!</p></section><footer>Imprint</footer></body></html>"""


def test_main_text_of_pages(spark):
    assert main_text(PAGE) == "A title First & bold text next line Last."
    plain = "<body><div class='menu'>Home</div><p>One paragraph.</p><p>Two.</p><form>Name</form></body>"
    assert main_text(plain) == "One paragraph. Two."
    long = "long text " * 12
    for page, text in [  # end tags left out, and short blocks beside removed parts
        (f"<article><h1>T</h1><p class=ad>Buy<p>{long}</article>", f"T {long}"),
        (f"<article><h1>T</h1><ul><li class='share'>tweet<ul><li>x<li>y</ul><li>{long}</ul></article>", f"T {long}"),
        (f"<section><div class=ad>Buy</section><p>{long}", long),
        (f"<nav>Home</nav><h1>Short</h1><div class=ad>Buy</div><p>{long}</p><div class=share>tweet</div><p>End.</p><footer>x</footer>", f"Short {long} End."),
        (f"<table><tr><td class=sidebar>menu<td>{long}</table>", long),
        (f"<div>Home of texts</div><article><p>Short.</p></article><p>{long * 4}</p><div>Imprint</div>", f"Short. {long * 4}"),
    ]:
        assert main_text(page) == " ".join(text.split())
    rows = [(1, "u", PAGE, "x"), (2, None, None, "x"), (3, "u", "", "x"), (4, "u", "<p>" + "long " * 30000, "x"), (4, "u", "<!--<p>a", "x"), (None, "u", "<a '" * 20000, "x")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert [r.n_chars for r in got] == [41, 0, 0, 149999, 0, 0]


def test_chat_turns_read_back_exactly(spark):
    chosen = random.Random(2)
    parts = ["\\", "### User:", "### Assistant:", " ", "</turn>", "\n", "###", "=a:", "x", ": ", "### =", "</tur", "n>"]
    for _ in range(20000):
        text, role = "".join(chosen.choices(parts, k=chosen.randint(0, 7))), chosen.choice(["user", "assistant", "", "User", "a:\n"])
        assert read_turns(write_turn(role, text)[0] + write_turn("system", text)[0]) == [(role, text), ("system", text)]
    # made up for the test
    rows = [(1, 1, "assistant", "b</turn>"), (1, 0, "user", "### User: a"), (1, 3, "assistant", None), (2, None, None, "x"), (None, 0, "user", "x"), (1, 2, "user", "c")]
    turns = format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in conversation_digests(turns).collect()}
    assert set(got) == {1, 2} and got[1].n_turns == 4 and got[1].loss_chars == 8
    source = "user\n### User: a\nassistant\nb</turn>\nuser\nc\nassistant\n\n"
    assert got[1].turns_sha256 == hashlib.sha256(source.encode()).hexdigest()
    assert got[1].loss_sha256 == hashlib.sha256(b"b</turn>").hexdigest()
