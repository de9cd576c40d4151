"""Personal data in documents: patterns, and a skip-chain conditional random field.

E-mail and IP addresses, card and phone numbers are first found by pattern. A conditional
random field then labels the other tokens that hold a digit or an at sign. Besides the chain
of neighbouring tokens it has skip edges between distant tokens that repeat each other, such
as a number without its country code or the name part of an address. Loopy belief
propagation spreads the labels over a document, so one entity gets one label everywhere.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.batches import text_slices, texts_of
from larder.llm.samples import bounded_sample

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, end (exclusive), index of the kind

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOCAL_LETTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each address from its at sign outwards, which takes linear time on any text."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_LETTERS:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", domain.end() if domain else at + 1)


def find_by_pattern(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each kind, in order of start and kind."""
    found = [(a, b, 0) for a, b in _emails(text)] if "@" in text else []
    if not re.search("[0-9]", text):
        return found
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in m[0].split(".")):
            found.append((m.start(), m.end(), 1))
    for m in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), m.end(), 2))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append((m.start(), m.end(), 3))
    return sorted(found, key=lambda s: (s[0], s[2]))


TOKEN = re.compile(r"[^\s0-9@]*+[0-9@]\S*")
EDGES = " \t\n.,;:!?\"'()[]{}<>"
LABELS = len(KINDS) + 1  # the last one: no personal data
NONE = len(KINDS)
AGREEMENT = 6.0


@dataclass
class Graph:
    """Tokens of many documents with the edges between them."""

    features: np.ndarray
    known: np.ndarray  # the label that a pattern gives, or NONE
    edges: np.ndarray  # token, later token, 0 for neighbours and 1 for repeats
    places: list[tuple[int, int, int]]  # document, start, end


def _shape(token: str) -> list[float]:
    digits = sum(map(str.isdigit, token))
    letters = sum(map(str.isalpha, token))
    return [
        1.0, "@" in token, "." in token, token.count(".") == 3 and not letters, "-" in token, token[:1] == "+", "(" in token,
        digits > 0 and not letters, letters > 0, digits < 4, 4 <= digits < 10, 10 <= digits < 14, digits >= 20,
        14 <= digits < 20 and _luhn(re.sub("[^0-9]", "", token)), 14 <= digits < 20 and not _luhn(re.sub("[^0-9]", "", token)),
    ]


def _same_entity(token: str) -> str:
    """Equal for tokens that repeat each other: letters and digits, of an address the name part.

    Of a number as long as a phone number the last seven digits, with or without its codes.
    """
    key = re.sub(r"[\W_]", "", token.split("@")[0].lower())
    return key[-7:] if key.isdigit() and len(key) <= 15 else key


def build_graph(texts: list[str], spans: list[list[Span]]) -> Graph:
    features, known, edges, places = [], [], [], []
    for document, (text, found) in enumerate(zip(texts, spans, strict=True)):
        seen: dict[str, int] = {}
        last_end, at = -2, 0
        for m in TOKEN.finditer(text):
            node, start, end = len(places), m.start(), m.end()
            while at < len(found) and found[at][1] <= start:
                at += 1
            label = next((kind for a, b, kind in found[at : at + 4] if a < end and b > start), NONE)
            features.append(_shape(m[0].strip(".,;:!?\"'")))
            known.append(label)
            places.append((document, start, end))
            if start - last_end == 1:
                edges.append((node - 1, node, 0))
            key = _same_entity(m[0])
            if len(key) >= 5:
                if key in seen:
                    edges.append((seen[key], node, 1))
                seen[key] = node
            last_end = end
    return Graph(np.array(features, float).reshape(len(places), len(_shape(""))), np.array(known, int), np.array(edges, int).reshape(-1, 3), places)


@dataclass
class SkipChainModel:
    """Weights of token shapes, of neighbouring labels and of labels of repeated tokens."""

    shapes: np.ndarray
    pairs: np.ndarray  # (2, LABELS, LABELS)

    def beliefs(self, graph: Graph, rounds: int = 12) -> np.ndarray:
        """Marginal label probabilities by loopy belief propagation; labels by pattern are fixed."""
        node = graph.features @ self.shapes
        fixed = graph.known != NONE
        node[fixed] = -50.0
        node[fixed, graph.known[fixed]] = 0.0
        a, b, kind = graph.edges.T
        source, target = np.concatenate([a, b]), np.concatenate([b, a])
        tables = np.concatenate([self.pairs[kind], self.pairs[kind].transpose(0, 2, 1)])
        messages = np.zeros((source.size, LABELS))
        back = np.roll(np.arange(source.size), a.size)
        for _ in range(rounds if source.size else 0):
            belief = node.copy()
            np.add.at(belief, target, messages)
            sent = (belief[source] - messages[back])[:, :, None] + tables
            top = sent.max(axis=1)
            new = top + np.log(np.exp(sent - top[:, None, :]).sum(axis=1))
            messages = 0.5 * messages + 0.5 * (new - new.max(axis=1, keepdims=True))
        np.add.at(node, target, messages)
        node = np.exp(node - node.max(axis=1, keepdims=True))
        return node / node.sum(axis=1, keepdims=True)


def fit(texts: list[str], steps: int = 300, ridge: float = 0.5) -> SkipChainModel:
    """Fit by pseudo-likelihood: each token's label given its shape and the labels around it.

    Weights are drawn to zero, except that repeated tokens are expected to share a label.
    """
    graph = build_graph(texts, [find_by_pattern(t) for t in texts])
    size = graph.features.shape[1]
    around = np.zeros((len(graph.places), 4 * LABELS))
    for a, b, kind in graph.edges:
        around[b, 2 * kind * LABELS + graph.known[a]] += 1
        around[a, (2 * kind + 1) * LABELS + graph.known[b]] += 1
    x, y = np.concatenate([graph.features.reshape(-1, size), around], axis=1), np.eye(LABELS)[graph.known]
    expected = np.zeros((x.shape[1], LABELS))
    expected[size + 2 * LABELS :] = np.tile(AGREEMENT * np.diag([1.0] * NONE + [0.0]), (2, 1))
    beta, speed = expected.copy(), np.zeros_like(expected)
    rate = 1.0 / (0.25 * (np.square(x).sum(axis=1).max(initial=1.0)) + ridge / max(1, len(x)))
    for _ in range(steps if len(x) else 0):
        scores = x @ (beta + 0.9 * speed)
        p = np.exp(scores - scores.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        speed = 0.9 * speed + rate * (x.T @ (y - p) - ridge * (beta - expected)) / len(x)
        beta += speed
    before, after, repeat_before, repeat_after = beta[size:].reshape(4, LABELS, LABELS)
    repeats = (repeat_before + repeat_after.T) / 2
    return SkipChainModel(beta[:size], np.stack([(before + after.T) / 2, (repeats + repeats.T) / 2]))


def find_spans(texts: list[str], model: SkipChainModel) -> list[list[tuple[int, int, int, bool]]]:
    """Per text (start, end, kind, by pattern), in order of start and kind."""
    by_pattern = [find_by_pattern(t) for t in texts]
    out = [[(*span, True) for span in spans] for spans in by_pattern]
    graph = build_graph(texts, by_pattern)
    if not graph.places:
        return out
    labels = model.beliefs(graph).argmax(axis=1)
    for node in np.flatnonzero((labels != NONE) & (graph.known == NONE)):
        document, start, end = graph.places[node]
        token = texts[document][start:end]
        start, end = start + len(token) - len(token.lstrip(EDGES)), end - len(token) + len(token.rstrip(EDGES))
        if start < end:
            out[document].append((start, end, int(labels[node]), False))
    return [sorted(spans, key=lambda s: (s[0], s[2])) for spans in out]


def train_personal_data(docs: DataFrame, most: int = 2000) -> SkipChainModel:
    """Fit on at most `most` documents that hold digits or at signs, chosen by a hash of their id."""
    holding = docs.select("doc_id", "text").where(F.col("text").rlike("[0-9@]"))
    some = bounded_sample(holding, most, docs.count() // 5)  # about a fifth of documents hold any
    return fit(sorted(row.text for row in some.select("text").toLocalIterator()))


SPANS = "array<struct<start: long, end: long, kind: string, by_pattern: boolean>>"
SPAN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("by_pattern", pa.bool_())]))


def _find(batches: Iterable[pa.RecordBatch], model: SkipChainModel) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        rows = [[{"start": a, "end": b, "kind": KINDS[k], "by_pattern": p} for a, b, k, p in spans] for spans in find_spans(texts_of(batch), model)]
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "spans": pa.array(rows, SPAN_TYPE)})


def personal_data(docs: DataFrame, model: SkipChainModel) -> DataFrame:
    """doc_id and spans (start, end, kind, by_pattern) for every row.

    Positions are code points, the end exclusive. A null text has no spans; repeated rows
    and null ids are kept; other columns are ignored. Texts are searched whole in time
    proportional to their length.
    """
    return docs.select("doc_id", "text").mapInArrow(lambda b: _find(b, model), f"doc_id long, spans {SPANS}")


def mask(text: str, spans: list[tuple[int, int, int, bool]]) -> str:
    """The text with each span, or run of overlapping spans, replaced by the name of its kind."""
    parts, done = [], 0
    for start, end, kind, _ in spans:
        if start >= done:
            parts += [text[done:start], f"[{KINDS[kind].upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def _mask(batches: Iterable[pa.RecordBatch], model: SkipChainModel) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        texts = texts_of(batch)
        masked = pa.array([mask(t, s) for t, s in zip(texts, find_spans(texts, model), strict=True)], pa.string())
        new = {"text": masked, "n_chars": pa.array([len(t) for t in masked.to_pylist()], pa.int64())}
        yield pa.record_batch({name: new.get(name, batch.column(name)) for name in batch.schema.names})


def mask_personal_data(docs: DataFrame, model: SkipChainModel) -> DataFrame:
    """The same rows and columns with personal data masked in `text`, and `n_chars` to match.

    A null text becomes empty.
    """
    return docs.mapInArrow(lambda b: _mask(b, model), docs.schema)
