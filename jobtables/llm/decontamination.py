"""Benchmark passages in training documents, found by spaced seeds.

A seed is a short window of words of which a fixed mask ignores some.  A changed
word under an ignored position leaves the seed as it is, so a passage with
substituted words still shares seeds with the benchmark item.  Each shared seed
gives an alignment of item and document; the words around it decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtables.llm.tables import key_filter, may_hold, shared_value, stored
from jobtables.llm.words import NORMAL, Words, salted, signed, text_blocks, window_starts, words_of
from jobtables.session import read_table

#: 1 marks a word that counts; all masks have the same length.
MASKS = ("1101100111", "1011011011", "1110010111")
#: An alignment counts if so many words in a row (or the whole shorter item) ...
SPAN = 20
#: ... agree in at least this share of their positions.
AGREEMENT = 0.8


def seeds(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word number and seed hash, for every mask and every place where it fits."""
    at = window_starts(words.first, len(MASKS[0]))
    places, found = [], []
    for number, mask in enumerate(MASKS):
        seed = np.full(len(at), number + 1, np.uint64)
        for i, bit in enumerate(mask):
            if bit == "1":
                seed = salted(seed ^ words.hashes[at + i], i)
        places.append(at)
        found.append(seed)
    return np.concatenate(places), np.concatenate(found)


def _check(seed: np.ndarray) -> np.ndarray:
    """A second hash of a seed; both must pass the filter."""
    return salted(seed, 99)


def _lower(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(texts)


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_blocks(_lower(batch.column("text"))):
            words = words_of(data, offsets, NORMAL)
            at, seed = seeds(words)
            item = np.searchsorted(words.first, at, side="right") - 1
            keys = batch.column("item").to_numpy()[row:end]
            columns = [signed(seed), signed(_check(seed)), keys[item], (at - words.first[item]).astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["seed", "check", "item", "item_at"])


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_blocks(_lower(batch.column("text"))):
            words = words_of(data, offsets, NORMAL)
            values = [words.hashes[a:b].tobytes() for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("item").slice(row, end - row), pa.array(values, pa.binary())], ["item", "item_words"])


def best_overlap(item: np.ndarray, document: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Of the alignment item[i] = document[i + shift]: best window's start in the document, length and agreeing words."""
    low, high = max(0, -shift), min(len(item), len(document) - shift)
    size = min(SPAN, len(item))
    if high - low < size:
        return 0, size, 0
    same = np.concatenate([[0], np.cumsum(item[low:high] == document[low + shift : high + shift])])
    window = same[size:] - same[:-size]
    best = int(window.argmax())
    return low + shift + best, size, int(window[best])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(batch.column("item_words"), batch.column("words"), batch.column("shift").to_numpy(), strict=True)
        found = [best_overlap(np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64), int(s)) for a, b, s in rows]
        values = np.array(found, np.int64).reshape(-1, 3)
        arrays = [batch.column("row_key"), batch.column("item"), *(pa.array(np.ascontiguousarray(values[:, i])) for i in range(3))]
        yield pa.RecordBatch.from_arrays(arrays, ["row_key", "item", "start_word", "compared", "agreeing"])


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item of which it holds a passage.

    Returns ``doc_id``, ``item_id``, ``start_word`` (where the best matching window
    starts, in words of the document), ``compared`` (its words) and ``agreeing``.
    A passage is an aligned run of ``SPAN`` words, or a whole shorter item, that
    agrees in ``AGREEMENT`` of its positions; words are runs of letters and digits
    in lower case.  Items shorter than a mask are too short to tell and never
    match.  Null texts are empty; null ids are kept; rows that repeat id and text
    give one row.  Other columns are ignored.
    """
    spark = docs.sparkSession
    items = stored(benchmark.select(F.xxhash64("item_id", "text").alias("item"), "item_id", "text").distinct(), "benchmark-items")
    item_seeds = stored(items.select("item", "text").mapInArrow(_item_seeds, "seed long, check long, item long, item_at int"), "benchmark-seeds")
    bits = shared_value(spark, key_filter(item_seeds.select(F.explode(F.array("seed", "check")).alias("seed")), "seed"))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = batch.column("doc_id"), batch.column("row_key")
            for row, end, data, offsets in text_blocks(_lower(batch.column("text"))):
                words = words_of(data, offsets, NORMAL)
                at, seed = seeds(words)
                hit = may_hold(bits.value, seed)
                at, seed = at[hit], seed[hit]
                hit = may_hold(bits.value, _check(seed))
                at, seed = at[hit], seed[hit]
                text = np.searchsorted(words.first, at, side="right") - 1
                order = np.argsort(text, kind="stable")
                text, seed, place = text[order], seed[order], (at - words.first[text])[order]
                with_hits = np.unique(text)
                cuts = np.append(np.searchsorted(text, with_hits), len(text)).astype(np.int32)
                hits = pa.StructArray.from_arrays([pa.array(signed(seed)), pa.array(place.astype(np.int32))], ["seed", "at"])
                rows = pa.array(with_hits + row)
                own = [words.hashes[words.first[i] : words.first[i + 1]].tobytes() for i in with_hits]
                arrays = [ids.take(rows), keys.take(rows), pa.array(own, pa.binary()), pa.ListArray.from_arrays(pa.array(cuts), hits)]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "row_key", "words", "hits"])

    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text")
    found = stored(
        keyed.mapInArrow(suspects, "doc_id long, row_key long, words binary, hits array<struct<seed:long,at:int>>").dropDuplicates(["row_key"]),
        "suspects",
    )
    hits = found.select("row_key", F.inline("hits"))
    shifts = hits.join(item_seeds, "seed").select("row_key", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    item_words = items.select("item", "text").mapInArrow(_hashes, "item long, item_words binary")
    aligned = shifts.join(item_words, "item").join(found.select("row_key", "words"), "row_key")
    schema = "row_key long, item long, start_word long, compared long, agreeing long"
    checked = aligned.select("row_key", "item", "shift", "item_words", "words").mapInArrow(_verify, schema)
    best = (
        checked.where(F.col("agreeing") >= F.col("compared") * AGREEMENT)
        .groupBy("row_key", "item")
        .agg(F.max(F.struct("agreeing", (-F.col("start_word")).alias("before"), "compared")).alias("best"))
    )
    return (
        best.join(found.select("row_key", "doc_id"), "row_key")
        .join(items.select("item", "item_id"), "item")
        .select("doc_id", "item_id", (-F.col("best.before")).alias("start_word"), "best.compared", "best.agreeing")
    )


def document_benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in the stored documents."""
    return benchmark_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns.

    Documents without an id are compared like all others; if one of them holds a
    passage, all documents without an id go, as nothing tells them apart.
    """
    leaks = stored(benchmark_overlaps(docs, benchmark).select("doc_id").distinct(), "leaked-documents")
    return docs.alias("docs").join(leaks.alias("leaks"), F.col("docs.doc_id").eqNullSafe(F.col("leaks.doc_id")), "left_anti")
