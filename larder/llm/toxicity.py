"""Toxicity scores from a support vector machine with a subsequence string kernel.

Two words are similar as far as they share subsequences of four letters; a letter
skipped inside a subsequence makes it count less, and the start of a word counts as a letter. Insults with gaps or inserted characters
thus stay close to their plain form. The machine works on similarities to a few landmark
words (Nyström), which keeps training small, and its decision function folds into one weight
per subsequence, which scores all words of a batch by table lookups.

A sentence or document is judged by its worst words, since some insults are plain and others
only show when several come together. Labels cover whole documents, so training alternates
between picking the worst words of each toxic document and fitting the machine to tell these
words from those of clean documents.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.batches import text_slices, texts_of
from larder.llm.samples import bounded_sample

DECAY = 0.75
#: distances from the first letter of a subsequence to the others, with at most one letter skipped
SHAPES = ((1, 2, 3), (1, 2, 4), (1, 3, 4), (2, 3, 4))
CODES = 1 << 20  # four letters of five bits
OTHER, DROPPED = 31, 255
WORST = 5  # different words of a text that decide on it
CLEAN = -1.0  # the value that the machine learns to give clean words
TELLING = 4  # toxic documents hold a telling word this many times as often as clean ones
#: letters with accents that share a code
ACCENTED = {"e": 28, "a": 29, "o": 29, "u": 30, "i": 30}


def _letter_codes() -> np.ndarray:
    """1 to 26 for plain Latin letters of either case, more for others, 0 for white space; the rest is dropped."""
    codes = np.full(0x250, DROPPED, np.uint8)
    for c in range(0x250):
        low = chr(c).lower()[0]
        if low.isspace():
            codes[c] = 0
        elif "a" <= low <= "z":
            codes[c] = ord(low) - 96
        elif low.isalpha():
            codes[c] = 27 if low == "é" else ACCENTED.get(unicodedata.normalize("NFD", low)[0], OTHER)
    return codes


LETTER_CODES = _letter_codes()


def letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes of all texts, each after a white space, and the bounds of each text."""
    joined = " ".join(["", *texts, ""])
    points = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(points < 0x250, LETTER_CODES[np.minimum(points, 0x24F)], np.where((points >= 0x2000) & (points < 0x3040), 0, OTHER)).astype(np.uint8)
    kept = codes != DROPPED
    before = np.concatenate([[0], np.cumsum(kept)])
    return codes[kept].astype(np.int32), before[np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])]


def subsequences(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each shape: the subsequence at every place, whether one word holds it, its weight."""
    held, inside = codes != 0, [None, codes[1:] != 0]  # the first may be the white space before a word
    for k in range(2, 5):
        inside.append(inside[-1][:-1] & held[k:])
    for shape in SHAPES:
        n = max(0, codes.size - shape[-1])
        grams = codes[:n]
        for k in shape:
            grams = (grams << 5) | codes[k : k + n]
        yield grams, inside[shape[-1]][:n], DECAY ** (shape[-1] - 3)


def word_norms(lengths: np.ndarray) -> np.ndarray:
    """Length of the subsequence vector of a word without repeated subsequences."""
    squares = sum(np.maximum(lengths + 1 - shape[-1], 0) * DECAY ** (2 * shape[-1] - 6) for shape in SHAPES)
    return np.sqrt(np.maximum(squares, 1.0))


def word_spans(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff((codes != 0).view(np.int8), prepend=np.int8(0), append=np.int8(0)))
    return edges[::2], edges[1::2]


def word_vectors(words: list[str], columns: np.ndarray) -> np.ndarray:
    """Normalised subsequence vectors, one row per word, of the subsequences in `columns` (sorted)."""
    out = np.zeros((len(words), columns.size), np.float32)
    codes, bounds = letters(words)
    rows = np.repeat(np.arange(len(words)), np.diff(bounds))
    for grams, valid, weight in subsequences(codes):
        grams, own = grams[valid], rows[: grams.size][valid]
        at = np.minimum(np.searchsorted(columns, grams), columns.size - 1)
        known = columns[at] == grams
        np.add.at(out, (own[known], at[known]), weight)
    return out / word_norms(np.diff(bounds) - 1)[:, None].astype(np.float32)


def held_subsequences(words: list[str]) -> np.ndarray:
    """All subsequences of some words, sorted."""
    codes, _ = letters(words)
    return np.unique(np.concatenate([grams[valid] for grams, valid, _ in subsequences(codes)]))


@dataclass
class ToxicityModel:
    """One weight per subsequence, and a logistic curve for the worst word, for the second worst, and so on.

    A text is toxic if any of the curves says so: one plain insult is enough, and so are
    several words that would not be enough alone.
    """

    weights: np.ndarray
    bias: float
    curves: np.ndarray  # slope and offset for each of the worst words

    def word_scores(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        places = np.zeros(codes.size, np.float32)
        for grams, valid, weight in subsequences(codes):
            places[: grams.size] += self.weights[grams] * (valid * np.float32(weight))
        return np.add.reduceat(places, starts - 1) / word_norms(ends - starts) + self.bias if starts.size else np.zeros(0)

    def worst(self, texts: list[str], most: int = 1) -> np.ndarray:
        """The decision values of each text's worst different words, one column each; CLEAN where it has no more."""
        codes, bounds = letters(texts)
        starts, ends = word_spans(codes)
        out = np.full((len(texts), most), CLEAN)
        first = np.searchsorted(starts, bounds)
        full = first[1:] > first[:-1]
        if not full.any():
            return out
        scores, words = self.word_scores(codes, starts, ends), np.diff(first)[full]
        for k in range(most):
            worst = np.maximum.reduceat(scores, first[:-1][full])
            out[full, k] = np.where(np.isfinite(worst), worst, CLEAN)
            scores = np.where(scores >= np.repeat(worst, words), -np.inf, scores)  # copies of a word have the same value
        return out

    def probability(self, texts: list[str]) -> np.ndarray:
        slopes, offsets = self.curves.T
        return 1 / (1 + np.exp(-np.clip((self.worst(texts, len(slopes)) * slopes + offsets).max(axis=1), -30, 30)))


def _plain(word: str) -> str:
    return "".join(filter(str.isalpha, word))


def _fit_machine(words: list[str], signs: np.ndarray, times: np.ndarray, landmarks: list[str], ridge: float = 1.0) -> tuple[np.ndarray, float]:
    """Squared-hinge SVM on Nyström features, folded to (subsequence weights, bias); a word counts as often as `times` says."""
    columns = held_subsequences(landmarks)
    marks = word_vectors(landmarks, columns)
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    kept = values > 1e-4 * values[-1]
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    features = np.concatenate([word_vectors(words[i : i + 512], columns) @ marks.T for i in range(0, len(words), 512)]) @ whiten
    features = np.concatenate([features, np.ones((len(words), 1))], axis=1)
    cost = np.where(signs > 0, max(1.0, (signs < 0).sum() / max(1, (signs > 0).sum()) / 4), 1.0) * np.sqrt(times)
    penalty = ridge * np.eye(features.shape[1])
    penalty[-1, -1] = 1e-6
    beta, active = np.zeros(features.shape[1]), np.ones(len(words), bool)
    for _ in range(50):  # Newton steps; exact once the set of margin violations stays the same
        x, c = features[active], cost[active]
        beta = np.linalg.solve(penalty + (x * c[:, None]).T @ x, (x * c[:, None]).T @ signs[active])
        violating = signs * (features @ beta) < 1
        if (violating == active).all():
            break
        active = violating
    weights = np.zeros(CODES, np.float32)
    weights[columns] = marks.T @ (whiten @ beta[:-1])
    return weights, float(beta[-1])


def _first_guess(toxic: list[str], clean: list[str]) -> ToxicityModel:
    """Weights by how much more often toxic than clean documents hold a subsequence."""
    share = []
    for side in (toxic, clean):
        count = np.zeros(CODES)
        for text in side:
            count[held_subsequences([text])] += 1
        share.append(count / max(1, len(side)))
    both = (share[0] * len(toxic) + share[1] * len(clean) + 1) / (len(toxic) + len(clean) + 2)
    return ToxicityModel(((share[0] - share[1]) / np.sqrt(both * (1 - np.minimum(both, 0.999)))).astype(np.float32), 0.0, np.zeros((1, 2)))


def train(toxic: list[str], clean: list[str], toxic_share: float, landmarks: int = 300, rounds: int = 4) -> ToxicityModel:
    """Fit on the distinct words of toxic and clean documents, each a text of its words."""
    if not toxic or not clean:  # nothing to learn from: everything gets the share of toxic labels
        share = min(max(toxic_share, 1e-3), 1 - 1e-3)
        return ToxicityModel(np.zeros(CODES, np.float32), 0.0, np.array([[0.0, np.log(share / (1 - share))]]))
    random = np.random.default_rng(5)
    model = _first_guess(toxic, clean)
    held = [Counter(plain for text in side for plain in {_plain(w) for w in text.split()}) for side in (toxic, clean)]
    # words that clean documents hold too witness nothing, however much they look like an insult
    tells = lambda w: held[0][_plain(w)] * len(clean) > TELLING * held[1][_plain(w)] * len(toxic)
    bags = [[w for w in text.split() if tells(w)] for text in toxic]
    known = sorted({word for text in clean for word in text.split()})
    some = [known[i] for i in random.permutation(len(known))[:3000]]
    for _ in range(rounds):
        scores = model.worst(known)[:, 0]
        hard = [known[i] for i in np.argsort(-scores, kind="stable")[:3000]]
        usual = np.quantile(scores, 0.9995) if known else 0.0
        witnesses = []
        for bag in filter(None, bags):
            own = model.worst(bag)[:, 0]
            witnesses += [bag[i] for i in np.flatnonzero((own > usual) | (own == own.max()))]
        # the same words with a letter put in somewhere, as writers do to get past filters
        places = [int(random.integers(1, len(w))) if len(w) > 1 else 1 for w in witnesses]
        witnesses += [w[:at] + chr(97 + int(random.integers(26))) + w[at:] for w, at in zip(witnesses, places, strict=True)]
        negatives = hard + some
        distinct = sorted(set(witnesses))
        marks = [distinct[i] for i in random.permutation(len(distinct))[: landmarks // 2]] + hard[: landmarks // 4] + some[: landmarks // 4]
        signs = np.concatenate([np.ones(len(witnesses)), -np.ones(len(negatives))])
        times = np.array([1] * len(witnesses) + [max(1, held[1][_plain(w)]) for w in negatives])
        model = ToxicityModel(*_fit_machine(witnesses + negatives, signs, times, marks), np.zeros((1, 2)))
    values = np.concatenate([model.worst(toxic, WORST), model.worst(clean, WORST)])
    is_toxic = np.concatenate([np.ones(len(toxic)), np.zeros(len(clean))])
    weight = np.where(is_toxic == 1, toxic_share / len(toxic), (1 - toxic_share) / len(clean)) * len(values)
    model.curves = np.array([_curve(values[:, k], is_toxic, weight) for k in range(WORST)])
    return model


def _curve(values: np.ndarray, is_toxic: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Slope and offset of the logistic curve from values to the probability of toxic."""
    x, beta, penalty = np.column_stack([values, np.ones_like(values)]), np.zeros(2), np.array([0.05, 1e-3])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        beta += np.linalg.solve(hessian, x.T @ (weight * (is_toxic - p)) - penalty * beta)
    return beta


def _distinct_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        words = [" ".join(sorted({w.lower() for w in t.split()})) for t in texts_of(batch)]
        yield pa.record_batch({"toxic": batch.column("toxic").cast(pa.int32()), "words": pa.array(words, pa.string())})


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def train_toxicity(docs: DataFrame, labels: DataFrame, most: int = 2000) -> ToxicityModel:
    """Fit on at most `most` labelled documents of either kind, chosen by a hash of their id."""
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    n, share = known.agg(F.count("*"), F.avg("toxic")).first()
    pick = lambda value: bounded_sample(known.where(F.col("toxic") == value), most, round(n * abs(1 - value - (share or 0))))
    chosen = F.broadcast(pick(0).unionByName(pick(1)).dropDuplicates(["doc_id"]))  # 2 * most rows at most
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("toxic", "text").mapInArrow(_distinct_words, "toxic int, words string").collect()
    by_kind = [sorted(r.words for r in rows if r.toxic == value) for value in (1, 0)]
    return train(*by_kind, toxic_share=0.1 if share is None else share)


def _score(batches: Iterable[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, limit=1 << 19):
        score = model.probability(texts_of(batch))
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(score, pa.float64())})


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from a score of 0.5) for every row.

    Whole texts are scored, and nothing but the text. Null texts, empty ones and those
    without words of three letters get the score of a text without toxic words. Repeated
    rows are scored each; a null doc_id is kept and counts as not held out; other columns
    are ignored.
    """
    scored = docs.select("doc_id", "text").mapInArrow(lambda b: _score(b, model), "doc_id long, score double")
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _mild(batches: Iterable[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, limit=1 << 19):
        yield batch.filter(pa.array(model.probability(texts_of(batch)) < 0.5))


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows whose score is below 0.5, with all their columns."""
    return docs.mapInArrow(lambda b: _mild(b, model), docs.schema)
