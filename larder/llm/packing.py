"""Order-preserving packing of documents into fixed-length token sequences."""

from __future__ import annotations

import re
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from larder.llm.batches import Remembered, text_slices, texts_of

BLOCK_TOKENS = 1 << 18
#: costs in padding tokens: a cut at the end of a sentence, a cut elsewhere (there are some only
#: where no sentence ends for long), and a sequence that is shorter without needing padding
SENTENCE_CUT, LOOSE_CUT, SHORT = 2, 64, 8
LONG_SENTENCE, LOOSE_STEP = 512, 128


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: itself where printable."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordTokenizer:
    """Token ids of a word-level BPE tokenizer that lower-cases and drops white space.

    Texts are split at white space and then as the tokenizer's own pattern does; the ids of
    each part are remembered, so the library sees a word once. Texts with anything this
    can't reproduce go through the library whole.
    """

    WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+")
    #: special tokens, letters that lower-case by context, combining marks, numbers that are not
    #: digits, control characters, and all scripts but Latin, Greek, Cyrillic and common punctuation
    UNUSUAL = re.compile(r"<\||[\x00-\x08\x0e-\x1f\x7f\x85\xaa\xb2\xb3\xb9\xba\xbc-\xbeİΣ\u0374\u037e\u0387\u01c4-\u01cc\u0250-\u036f\u0483-\u0489\u0530-\u200f\u2028-\u202f\u2060-\u20cf\u2100-\U0010ffff]")
    LETTERS = _byte_letters()

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        vocabulary = self.library.get_vocab()
        self.ends_sentence = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_sentence[[i for token, i in vocabulary.items() if re.search(r"[.!?][\"')\]]*</w>$", token)]] = True
        self.known = Remembered(self._ids)

    def _ids(self, part: str) -> bytes:
        words = self.WORD.findall(part.lower())
        if words != [part]:
            return b"".join([self.known[word] for word in words])
        letters = part if part.isascii() else part.encode().decode("latin-1").translate(self.LETTERS)
        return np.array([token.id for token in self.library.model.tokenize(letters)], np.uint32).tobytes()

    def __call__(self, text: str) -> np.ndarray:
        if self.UNUSUAL.search(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.frombuffer(b"".join(map(self.known.__getitem__, text.split())), np.uint32)


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer, with what it remembers, per Python worker."""
    return WordTokenizer(path)


def best_cuts(places: list[int], costs: list[int], size: int) -> list[int]:
    """The cuts that minimise padding plus cut costs; `places` ascend from 0 and the last is the end.

    Each sequence lies between two chosen places at most `size` apart and is padded to
    `size`, unless its length is a power of two. The cheapest way to end at a place comes
    from the least value of (cost so far + place) among the places in reach, which a
    monotone queue keeps at its head.
    """
    powers = [p for p in (size >> 1, size >> 2, size >> 3) if p and not p & (p - 1)]
    best, came = [0] * len(places), [0] * len(places)
    at = {0: 0}
    queue = deque([(0, 0, 0)])  # (cost so far + place, place, index)
    for j in range(1, len(places)):
        here = places[j]
        while queue[0][1] < here - size:
            queue.popleft()
        value, _, source = queue[0]
        least = value + size - here
        for power in powers:
            i = at.get(here - power)
            if i is not None and best[i] + SHORT < least:
                least, source = best[i] + SHORT, i
        best[j], came[j], at[here] = least + costs[j], source, j
        value = best[j] + here
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, here, j))
    cuts, j = [], len(places) - 1
    while j:
        cuts.append(places[j])
        j = came[j]
    return cuts[::-1]


class _Packer:
    """Packs a stream of documents; holds about one block of tokens."""

    def __init__(self, size: int, ends_sentence: np.ndarray, first_id: int):
        self.size, self.ends_sentence, self.next_id = size, ends_sentence, first_id
        self.documents: list[tuple[int | None, int, np.ndarray, int]] = []  # id, tokens already packed, the rest, all tokens
        self.held = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.documents.append((doc_id, 0, ids, ids.size))
        self.held += ids.size

    def _places(self, ids: np.ndarray) -> tuple[list[int], list[int]]:
        ends = np.cumsum([d[2].size for d in self.documents])
        cost = np.full(ids.size + 1, -1, np.int64)
        cost[np.flatnonzero(self.ends_sentence[ids]) + 1] = SENTENCE_CUT
        cost[0] = 0
        cost[ends] = 0
        places = np.flatnonzero(cost >= 0)
        for i in np.flatnonzero(np.diff(places) > min(LONG_SENTENCE, self.size)):
            cost[places[i] + 1 : places[i + 1]][min(LOOSE_STEP, self.size) - 1 :: min(LOOSE_STEP, self.size)] = LOOSE_CUT
        places = np.flatnonzero(cost >= 0)
        return places.tolist(), cost[places].tolist()

    def pack(self, last: bool) -> list[tuple]:
        """Pieces of all sequences that are settled: all of them, or all but the one still open."""
        if not self.held:
            return []
        ids = np.concatenate([d[2] for d in self.documents])
        cuts = best_cuts(*self._places(ids), self.size)
        if not last:
            cuts.pop()
        pieces, waiting, begin = [], iter(self.documents), 0
        doc_id, packed, rest, total = next(waiting)
        for cut in cuts:
            offset = 0
            while begin < cut:
                if not rest.size:
                    doc_id, packed, rest, total = next(waiting)
                part = rest[: cut - begin]
                pieces.append((doc_id, packed, part.size, zlib.crc32(part.tobytes()), total, self.next_id, offset))
                packed, rest, offset, begin = packed + part.size, rest[part.size :], offset + part.size, begin + part.size
            self.next_id += 1
        self.documents = [(doc_id, packed, rest, total)] * bool(rest.size) + list(waiting)
        self.held -= begin
        return pieces


PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def _pack(batches: Iterable[pa.RecordBatch], path: str, size: int, end_id: int) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in PIECES.split(", ")]
    tokenize = word_tokenizer(path)
    packer = _Packer(size, tokenize.ends_sentence, TaskContext.get().partitionId() << 36)
    end = np.array([end_id], np.uint32)

    def packed(last: bool) -> Iterator[pa.RecordBatch]:
        if pieces := packer.pack(last):
            yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*pieces, strict=True)], names=names)

    for batch in text_slices(batches):
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch), strict=True):
            packer.add(doc_id, np.concatenate([tokenize(text), end]))
            if packer.held >= BLOCK_TOKENS:
                yield from packed(last=False)
    yield from packed(last=True)


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """The pieces of all documents in sequences of at most `size` tokens, one row per piece.

    A document is its token ids followed by `end_id`. doc_id, start (tokens of the document
    before the piece), length, ids_crc32 (of the ids as little-endian unsigned 32-bit
    numbers), doc_tokens (all of the document's), sequence_id and offset in the sequence.
    Documents keep the order in which they are read. Each task packs its own part of the
    table as a stream, without a shuffle, and sequences never cross tasks, so a lost task is
    repeated alone. `tokenizer` is a file that every executor can open.

    A null text counts as empty and gives one `end_id`; null ids stay null; repeated rows
    are packed each; an empty table gives no rows; other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(lambda b: _pack(b, tokenizer, size, end_id), PIECES)
