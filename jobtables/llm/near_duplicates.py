"""Near-duplicate documents by weighted MinHash with darts.

Classic MinHash hashes every shingle once per signature coordinate.  Here every
shingle throws few darts: a Poisson process over its weight and a rank axis
places them, by hashes that depend on the shingle alone.  A document takes the
darts that fall inside its shingles' weights, in order of rank, until every
coordinate has one, and keeps the earliest dart per coordinate.  Two documents
agree in a coordinate with the probability of their weighted Jaccard similarity.
Every different shingle of a document has the same weight, however often it
occurs, so this is the similarity of the shingle sets by which links are defined.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtables.llm.linking import linked_groups
from jobtables.llm.tables import key_filter, may_hold, shared_value, stored, text_key
from jobtables.llm.words import PLAIN, Words, mix, salted, shingles, signed, text_blocks, words_of
from jobtables.session import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 20
ROWS = 6
#: Width of the first rank interval; each later one doubles the ranks covered.
FIRST_RANK = 1 / 64

#: 64-bit columns that tell unlike sets apart without their shingles.
PARITIES = [f"parity_{i}" for i in range(8)]
#: Condition that all similar sets meet: sizes are near, and few shingles are in one set only.  Every
#: such shingle flips one bit, so no more bits than that can differ.
ALIKE = (
    f"least(a.length, b.length) >= {SIMILARITY} * greatest(a.length, b.length)"
    f" and {' + '.join(f'bit_count(a.{c} ^ b.{c})' for c in PARITIES)}"
    f" <= {(1 - SIMILARITY) / (1 + SIMILARITY)} * (a.length + b.length) + 0.001"
)

_U = np.uint64


def _poisson_steps(mean: float) -> np.ndarray:
    """Cumulative probabilities of a Poisson distribution, up to the last that matters."""
    if mean > 500:
        raise ValueError("a rank interval holds too many darts to draw them at once")
    p = total = exp(-mean)
    steps, k = [total], 0
    while total < 1 - 1e-15 and k < 2000:
        k += 1
        p *= mean / k
        total += p
        steps.append(total)
    return np.array(steps)


def _elements(text: np.ndarray, shingle: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut each shingle's weight into unit pieces: the n-th occurrence is a piece of its own."""
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])
    at = np.arange(len(text))
    occurrence = at - np.maximum.accumulate(np.where(new, at, 0))
    return text, mix(shingle + occurrence.astype(_U) * _U(0xD6E8FEB86659FD93))


def signatures(text: np.ndarray, shingle: np.ndarray, n_texts: int, size: int) -> np.ndarray:
    """The earliest dart of every coordinate, one row per text; all zero for a text without shingles."""
    text, element = _elements(text, shingle)
    found = np.zeros((n_texts, size), _U)
    interval, width = 0, FIRST_RANK
    while len(text):
        pieces = max(1, int(np.ceil(width / 256)))
        cell_text, cell = text, salted(element, interval)
        if pieces > 1:
            cell_text = np.repeat(text, pieces)
            cell = mix(np.repeat(cell, pieces) + np.tile(np.arange(pieces, dtype=_U), len(text)))
        uniform = (cell >> _U(11)).astype(np.float64) / float(1 << 53)
        darts = np.searchsorted(_poisson_steps(width / pieces), uniform, side="right")
        hit = np.flatnonzero(darts)
        times = darts[hit]
        number = np.arange(int(times.sum())) - np.repeat(np.cumsum(times) - times, times)
        dart = salted(np.repeat(cell[hit], times) + number.astype(_U) * _U(0xA0761D6478BD642F), 7)
        dart |= _U(1)  # zero marks an empty coordinate
        place = np.repeat(cell_text[hit], times) * size + (mix(dart) % _U(size)).astype(np.int64)
        latest_first = np.argsort(dart)[::-1]
        if pieces > 1:  # the pieces lie one behind the other on the rank axis
            piece = np.repeat(hit % pieces, times)
            latest_first = np.lexsort((dart, piece))[::-1]
        earliest = np.zeros(n_texts * size, _U)
        earliest[place[latest_first]] = dart[latest_first]
        flat = found.reshape(-1)
        np.copyto(flat, earliest, where=flat == 0)
        missing = (found == 0).any(axis=1)
        keep = missing[text]
        text, element = text[keep], element[keep]
        width = FIRST_RANK if interval == 0 else width * 2
        interval += 1
    return found


def band_keys(found: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One key per band of every signature; equal keys mean that all rows of the band agree."""
    keys = np.zeros((len(found), bands), _U)
    for row in range(rows):
        keys = salted(keys, row) ^ found[:, row::rows]
    return mix(keys + np.arange(bands, dtype=_U))


def _different(text: np.ndarray, shingle: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shingles sorted by text and hash, each once per text."""
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])
    return text[new], shingle[new]


def parities(text: np.ndarray, shingle: np.ndarray, n_texts: int) -> np.ndarray:
    """``PARITIES`` of each text: whether the number of its shingles that fall on a bit is odd."""
    bits = 64 * len(PARITIES)
    place = text * bits + (salted(shingle, 11) % _U(bits)).astype(np.int64)
    odd = (np.bincount(place, minlength=n_texts * bits) & 1).astype(np.uint8)
    return np.packbits(odd.reshape(n_texts, bits), axis=1).view(np.int64)


def _band_table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        node, ids = batch.column("node"), batch.column("doc_id")
        for row, end, data, offsets in text_blocks(batch.column("text")):
            words = words_of(data, offsets, PLAIN)
            text, shingle = _different(*shingles(words, SHINGLE_WORDS))
            n = end - row
            keys = band_keys(signatures(text, shingle, n, BANDS * ROWS), BANDS, ROWS)
            has_words = np.diff(words.first) > 0
            length = pa.array(np.bincount(text, minlength=n).astype(np.int32))
            first = np.concatenate([[0], np.cumsum(np.where(has_words, BANDS, 0))]).astype(np.int32)
            values = pa.array(signed(keys[has_words].reshape(-1)))
            odd = [pa.array(np.ascontiguousarray(c)) for c in parities(text, shingle, n).T]
            found = [node.slice(row, n), ids.slice(row, n), length, *odd, pa.ListArray.from_arrays(pa.array(first), values)]
            yield pa.RecordBatch.from_arrays(found, ["node", "doc_id", "length", *PARITIES, "bands"])


def distinct_shingles(words: Words) -> list[bytes]:
    """Sorted distinct shingle hashes of every text, as bytes."""
    text, shingle = _different(*shingles(words, SHINGLE_WORDS))
    cuts = np.searchsorted(text, np.arange(len(words.first)))
    return [shingle[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def jaccard(a: bytes, b: bytes) -> float:
    """Jaccard similarity of two sorted sets of hashes."""
    x, y = np.frombuffer(a, _U), np.frombuffer(b, _U)
    if not len(x) or not len(y):
        return 0.0
    if min(len(x), len(y)) < SIMILARITY * max(len(x), len(y)):
        return min(len(x), len(y)) / max(len(x), len(y))
    at = np.minimum(np.searchsorted(x, y), len(x) - 1)
    common = int((x[at] == y).sum())
    return common / (len(x) + len(y) - common)


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch.column("set_a"), batch.column("set_b"), strict=True)
        values = [jaccard(a.as_py(), b.as_py()) for a, b in pairs]
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(values, pa.float64())], ["a", "b", "similarity"])


def similar_texts(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) of texts whose shingle sets reach ``SIMILARITY``, with their ``similarity``."""
    spark = docs.sparkSession
    pairs = stored(pairs, "near-pairs")
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select(F.col("b").alias("node"))).distinct()
    wanted = shared_value(spark, key_filter(nodes, "node"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node = batch.column("node").to_numpy()
            batch = batch.filter(pa.array(may_hold(wanted.value, node)))
            for row, end, data, offsets in text_blocks(batch.column("text")):
                found = distinct_shingles(words_of(data, offsets, PLAIN))
                yield pa.RecordBatch.from_arrays([batch.column("node").slice(row, end - row), pa.array(found, pa.binary())], ["node", "shingles"])

    texts = docs.select(text_key().alias("node"), "text").mapInArrow(sets, "node long, shingles binary")
    texts = stored(texts.join(nodes, "node", "left_semi").groupBy("node").agg(F.max("shingles").alias("shingles")), "shingle-sets")
    both = pairs.join(texts.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a").join(
        texts.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b"
    )
    return both.select("a", "b", "set_a", "set_b").mapInArrow(_similar, "a long, b long, similarity double").where(F.col("similarity") >= SIMILARITY)


def _class_members(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``node`` (its text's key) and ``component``, which all members of a class share."""
    schema = f"node long, doc_id long, length int, {', '.join(f'{c} long' for c in PARITIES)}, bands array<long>"
    bands = stored(docs.select(text_key().alias("node"), "doc_id", "text").mapInArrow(_band_table, schema), "signatures")
    texts = stored(bands.drop("doc_id").dropDuplicates(["node"]), "text-signatures")
    keys = texts.select("node", "length", *PARITIES, F.explode("bands").alias("key"))
    groups = linked_groups(keys, lambda pairs: similar_texts(docs, pairs), ALIKE)
    grouped = bands.select("node", "doc_id").join(groups, "node", "left")
    return stored(grouped.select("doc_id", "node", F.coalesce("component", "node").alias("component")), "class-members")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` and ``class_size``.

    Documents with the same text share a class, and so do documents joined by a
    chain of links, where a link is a Jaccard similarity of ``SIMILARITY`` or more
    between the sets of five-word shingles (words as written, split at white
    space).  ``class_id`` is the smallest ``doc_id`` of the class.  A text of one
    to four words is one shingle; texts without words, and null texts, count as
    the same empty text.  Repeated rows stay repeated.  Null ids are kept, and a
    class of null ids only has a null ``class_id``.  Other columns are ignored.

    Links are searched through ``BANDS`` keys of ``ROWS`` signature coordinates:
    a pair at 0.8 shares a key with a probability of 99.7 %, one at 0.9 nearly always.
    """
    members = _class_members(docs)
    classes = members.groupBy("component").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return members.join(classes, "component").select("doc_id", "class_id", "class_size")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def keep_one_per_class(docs: DataFrame) -> DataFrame:
    """The documents without near-duplicates: the one with the smallest ``doc_id`` of each class stays.

    All columns are kept.  A document is told by its id and text together, so ids may be
    missing or repeated: one without an id stays unless another one is in its class.
    Of rows that repeat both id and text one stays.
    """
    members = _class_members(docs)
    place = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "node")
    kept = members.groupBy("component").agg(F.min(place).alias("kept"), F.count("*").alias("n")).where("n > 1")
    lost = members.join(kept, "component").where(~(F.col("doc_id").eqNullSafe(F.col("kept.doc_id")) & (F.col("node") == F.col("kept.node"))))
    lost = stored(lost.select("doc_id", "node").distinct(), "near-duplicates").alias("lost")
    all_docs = docs.alias("docs")
    same = F.col("docs.doc_id").eqNullSafe(F.col("lost.doc_id")) & (F.xxhash64(F.coalesce(F.col("docs.text"), F.lit(""))) == F.col("lost.node"))
    return all_docs.join(lost, same, "left_anti").dropDuplicates(["doc_id", "text"])
