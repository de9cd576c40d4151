"""Token counts of a byte-pair vocabulary, without producing the tokens.

Every text is cut where no piece of the vocabulary can span two characters. Within a cut
part the adjacent pair of the best rank is merged again and again; the count is the number
of initial symbols minus the number of merges.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from larder.llm.batches import Remembered, text_slices, texts_of

SPACE = "▁"
PART = re.compile(rf"{SPACE}*[^\w{SPACE}]*\w*")
WORD = re.compile(rf"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
SPACES = (" ", SPACE)


class PieceCounter:
    """Counts the tokens that a sentencepiece BPE model gives a text."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        # of equal scores the leftmost pair merges first, so ranks are scores in reverse
        self.rank = {model.id_to_piece(i): -model.get_score(i) for i in pieces}
        self.has_bytes = any(model.is_byte(i) for i in range(model.get_piece_size()))
        if any(re.search(rf"[^{SPACE}]{SPACE}", piece) for piece in self.rank):
            raise ValueError(f"{model_file} has pieces that span words")
        # hardly any piece goes on from a letter to another kind of character, so texts are
        # cut there too, except those that hold one of the letters that such a piece has
        glue = {m[0][0] for piece in self.rank for m in re.finditer(rf"\w(?=[^\w{SPACE}])", piece)}
        self.glue = re.compile(f"[{re.escape(''.join(sorted(glue)))}]" if glue else "(?!)")
        self.parts = Remembered(self.count_part)
        self.words = Remembered(self._count_word)

    def _count_word(self, word: str) -> int:
        """Tokens of a word with the space before it."""
        first, *rest = self._cut(SPACE + word)
        own = self.words[first[1:]] if rest else self.count_part(first)
        return own + sum(map(self.parts.__getitem__, rest))

    def _cut(self, text: str) -> list[str]:
        parts = (WORD if self.glue.search(text) else PART).findall(text)
        return [part for part in parts if part]

    def count_part(self, part: str) -> int:
        """Initial symbols minus merges; symbols outside the vocabulary count by their bytes."""
        rank, size = self.rank, len(part)
        if size == 1 or part in rank and size == 2:
            return 1 if part in rank else self._unknown(part)
        ends = list(range(1, size + 1))  # the symbol that starts at i ends at ends[i]; 0 once merged away
        before = list(range(-1, size - 1))
        heap = [(rank[pair], i, i + 2) for i in range(size - 1) if (pair := part[i : i + 2]) in rank]
        heapq.heapify(heap)
        merges = 0
        while heap:
            _, left, end = heapq.heappop(heap)
            middle = ends[left]
            if not middle or middle >= end or ends[middle] != end:
                continue  # one of the two symbols has changed since
            ends[left], ends[middle] = end, 0
            merges += 1
            if end < size:
                before[end] = left
                if (pair := part[left : ends[end]]) in rank:
                    heapq.heappush(heap, (rank[pair], left, ends[end]))
            if (earlier := before[left]) >= 0 and (pair := part[earlier:end]) in rank:
                heapq.heappush(heap, (rank[pair], earlier, end))
        unknown = sum(self._unknown(part[i]) - 1 for i in range(size) if ends[i] == i + 1 and part[i] not in rank)
        return size - merges + unknown

    def _unknown(self, symbol: str) -> int:
        return len(symbol.encode()) if self.has_bytes else 1

    def __call__(self, text: str) -> int:
        if not text:
            return 0
        if text[0] in SPACES or "  " in text or SPACE in text:  # runs of spaces can merge with each other
            return sum(map(self.parts.__getitem__, self._cut(SPACE + text.replace(" ", SPACE))))
        return sum(map(self.words.__getitem__, text.split(" ")))


@lru_cache(maxsize=2)
def piece_counter(model_file: str) -> PieceCounter:
    """One counter, with its cache, per Python worker."""
    return PieceCounter(model_file)


def _count(batches: Iterable[pa.RecordBatch], model_file: str, limit: int) -> Iterator[pa.RecordBatch]:
    counter = piece_counter(model_file)
    for batch in text_slices(batches):
        tokens = pa.array([counter(t) for t in texts_of(batch)], pa.int64())
        size = pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64())
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_bytes": size, "n_tokens": tokens, "over_limit": pc.greater(tokens, limit)})


def token_counts(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than `limit` tokens) for every row.

    `model_file` is a sentencepiece BPE model that every executor can open. Counts equal
    those of the library without begin and end tokens. A null text counts as empty (no
    bytes, no tokens); repeated rows are counted each, a null doc_id stays null, and other
    columns are ignored. Texts of any length are counted whole: a merge costs the logarithm
    of its part's length.
    """
    return docs.select("doc_id", "text").mapInArrow(lambda b: _count(b, model_file, limit), "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
