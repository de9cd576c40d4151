"""Near-duplicate documents by an n-gram Jaccard join.

Texts are sets of word n-grams. MinHash signatures are cut into bands; texts that agree on
a whole band meet in a shuffle on the band's hash, and every pair of texts that can meet is
then compared on the full n-gram sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.batches import sorted_groups, text_slices, texts_of
from larder.llm.graph import components
from larder.llm.words import STEPS, hash_words, mix, shingles

BLOCK_TEXTS = 768
BLOCK_SHINGLES = 1_500_000


def choose_bands(threshold: float, recall: float = 0.995, most_hashes: int = 400) -> tuple[int, int]:
    """The most selective (bands, rows) whose recall at the threshold is at least `recall`."""
    best = (most_hashes, 1)
    for rows in range(1, most_hashes + 1):
        bands = int(np.ceil(np.log(1 - recall) / np.log1p(-(threshold**rows))))
        if bands * rows <= most_hashes:
            best = (bands, rows)
    return best


def copy_key(words: np.ndarray) -> bytes:
    """The same for texts of the same words in the same order."""
    return hashlib.blake2b(words.tobytes(), digest_size=16).digest()


def _signatures(batches: Iterable[pa.RecordBatch], size: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    random = np.random.default_rng(3)
    factors = random.integers(0, 1 << 32, bands * rows, dtype=np.uint32) | np.uint32(1)
    offsets = random.integers(0, 1 << 32, bands * rows, dtype=np.uint32)
    for batch in text_slices(batches, limit=1 << 20):
        words, word_bounds = hash_words(texts_of(batch))
        grams, bounds = shingles(words, word_bounds, size)
        full = np.diff(bounds) > 0
        batch = batch.filter(pa.array(full))
        if not batch.num_rows:
            continue
        starts = bounds[:-1][full]
        low = (grams >> np.uint64(32)).astype(np.uint32)
        banded = np.zeros((batch.num_rows, bands), np.uint64)
        for k in range(bands * rows):
            least = np.minimum.reduceat(low * factors[k] + offsets[k], starts)
            banded[:, k // rows] += least * STEPS[k % rows]
        banded = mix(banded + np.arange(bands, dtype=np.uint64) * STEPS[-1])
        copies = [copy_key(words[a:b]) for a, b in zip(word_bounds[:-1][full], word_bounds[1:][full], strict=True)]
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"),
            "copy_key": pa.array(copies, pa.binary()),
            "n_grams": pa.array(np.diff(bounds)[full], pa.int64()),
            "bands": pa.ListArray.from_arrays(pa.array(np.arange(0, banded.size + 1, bands), pa.int32()), pa.array(banded.view(np.int64).ravel())),
        })


def _gram_sets(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The n-gram set of each text, for rows whose text is the one that `copy_key` names."""
    for batch in text_slices(batches):
        words, word_bounds = hash_words(texts_of(batch))
        meant = [copy_key(words[a:b]) == key for a, b, key in zip(word_bounds[:-1], word_bounds[1:], batch.column("copy_key").to_pylist(), strict=True)]
        grams, bounds = shingles(words, word_bounds, size)
        sets = [np.unique(grams[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        rest = {name: batch.column(name) for name in batch.schema.names if name not in ("text", "copy_key")}
        yield pa.record_batch(rest | {"grams": pa.array(sets, pa.binary())}).filter(pa.array(meant))


def _shared(grams: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many n-grams each left text shares with each right text."""
    rows = np.repeat(np.arange(len(grams)), [g.size for g in grams])
    _, columns, times = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    kept = times[columns] > 1
    rows, columns = rows[kept], (np.cumsum(times > 1) - 1)[columns[kept]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    out = np.zeros((left.size, right.size), np.float32)
    for start in range(0, int(columns[-1]) + 1 if columns.size else 0, 2048):
        a, b = np.searchsorted(columns, [start, start + 2048])
        held = np.zeros((len(grams), 2048), np.float32)
        held[rows[a:b], columns[a:b] - start] = 1
        out += held[left] @ held[right].T
    return out


def _links(batches: Iterable[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Compare the texts of each pair of blocks; per text its links and a text it is joined to."""
    for group in sorted_groups(batches, ["cluster", "block_a", "block_b"]):
        group = group.take(np.unique(group.column("doc_id").to_numpy(), return_index=True)[1])  # a repeated row counts once
        ids, copies, block = (group.column(c).to_numpy() for c in ("doc_id", "copies", "block"))
        a, b = group.column("block_a")[0].as_py(), group.column("block_b")[0].as_py()
        left, right = np.flatnonzero(block == a), np.flatnonzero(block == b)
        if not left.size or not right.size:
            continue
        grams = [np.frombuffer(g, np.uint64) for g in group.column("grams").to_pylist()]
        sizes = np.array([g.size for g in grams], np.float64)
        needed = threshold / (1 + threshold) * (sizes[left][:, None] + sizes[right][None, :])
        linked = _shared(grams, left, right) >= needed - 1e-6
        if a == b:
            np.fill_diagonal(linked, False)
        root = ids.copy()
        while True:
            before = root.copy()
            none = np.iinfo(np.int64).max
            root[left] = np.minimum(root[left], np.where(linked, root[right][None, :], none).min(axis=1))
            root[right] = np.minimum(root[right], np.where(linked, root[left][:, None], none).min(axis=0))
            if (root == before).all():
                break
        links = np.zeros(ids.size, np.int64)
        links[left] = linked @ copies[right]
        if a != b:
            links[right] = copies[left] @ linked
        found = links > 0
        yield pa.record_batch({"doc_id": pa.array(ids[found]), "links": pa.array(links[found]), "root": pa.array(root[found])})


def jaccard_classes(docs: DataFrame, threshold: float = 0.8, size: int = 5, recall: float = 0.995) -> DataFrame:
    """One row per document: doc_id, class_id and n_links.

    `n_links` counts the other documents whose set of `size`-word n-grams has a Jaccard
    similarity of at least `threshold` with this one's, exact copies included. `class_id`
    is the smallest doc_id that can be reached over such links. A text of fewer than `size`
    words counts as one n-gram. Null texts and texts without words have no links; rows
    without a doc_id are left out; a repeated doc_id counts once, with one of its texts.
    An empty table gives an empty result. Other columns of `docs` are ignored.

    Copies of the same words collapse to one text before anything is compared. Large
    clusters are compared in pairs of blocks that spread over tasks, and a block emits one
    row per text, not per pair.
    """
    bands, rows = choose_bands(threshold, recall)
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    signed = docs.mapInArrow(lambda b: _signatures(b, size, bands, rows), "doc_id long, copy_key binary, n_grams long, bands array<long>").dropDuplicates(["doc_id"]).checkpoint()

    texts = signed.groupBy("copy_key").agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies"), F.first("n_grams").alias("n_grams"), F.first("bands").alias("bands")).checkpoint()
    banded = texts.select("rep", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("rep").alias("least"), F.max("rep").alias("most")).where("least < most")
    met = banded.join(shared, "band").where("rep > least").select(F.col("rep").alias("u"), F.col("least").alias("v"))
    clusters = components(met)

    member = texts.join(clusters, F.col("rep") == F.col("node")).select("rep", "copy_key", "copies", "n_grams", F.col("component").alias("cluster"))
    sized = member.groupBy("cluster").agg(F.ceil(F.greatest(F.count("*") / F.lit(BLOCK_TEXTS), F.sum("n_grams") / F.lit(BLOCK_SHINGLES))).cast("int").alias("blocks"))
    member = member.join(sized, "cluster").withColumn("block", F.pmod(F.xxhash64("rep"), "blocks").cast("int"))

    sets = member.join(docs, F.col("rep") == F.col("doc_id")).select("doc_id", "copy_key", "copies", "cluster", "block", "blocks", "text")
    sets = sets.mapInArrow(lambda b: _gram_sets(b, size), "doc_id long, copies long, cluster long, block int, blocks int, grams binary")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = sets.withColumn("other", other).select("doc_id", "copies", "cluster", "block", F.least("block", "other").alias("block_a"), F.greatest("block", "other").alias("block_b"), "grams")
    keys = ["cluster", "block_a", "block_b"]
    found = pairs.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(lambda b: _links(b, threshold), "doc_id long, links long, root long").checkpoint()

    classes = components(found.select(F.col("doc_id").alias("u"), F.col("root").alias("v")))
    linked = found.groupBy(F.col("doc_id").alias("rep")).agg(F.sum("links").alias("links"))
    per_text = texts.select("copy_key", "rep", "copies").join(linked, "rep", "left").join(classes, F.col("rep") == F.col("node"), "left").select("copy_key", F.coalesce("component", "rep").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    known = signed.select("doc_id", "copy_key").join(per_text, "copy_key").drop("copy_key")
    return docs.select("doc_id").distinct().join(known, "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def one_per_class(docs: DataFrame, threshold: float = 0.8, size: int = 5) -> DataFrame:
    """The rows of one document of each near-duplicate class, with all their columns.

    The document with the smallest doc_id stays. Rows without a doc_id all stay.
    """
    classes = jaccard_classes(docs, threshold, size)
    return docs.join(classes.where("class_id < doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
