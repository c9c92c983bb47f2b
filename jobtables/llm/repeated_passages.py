"""Removal of long passages that occur more than once in a corpus.

A window is ``WINDOW`` consecutive words.  In the graph whose edges are the
windows of all texts, successive windows that share their anchor (the
``ANCHOR_WORDS``-gram with the smallest hash inside the window) form a path, and
equal windows always have equal anchors.  So the corpus shrinks to about one row
per dozen words:

* an anchor that occurs once settles its whole path: nothing repeats;
* an anchor whose occurrences all lie in one and the same path does not branch:
  every window of it repeats, without looking at one;
* only at branching anchors are single windows compared, and there each
  different path is read once, at the source coordinates of one occurrence.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtables.llm.tables import key_filter, may_hold, shared_value, stored, text_key
from jobtables.llm.words import PLAIN, mix, salted, signed, span_hashes, text_blocks, window_starts, words_of
from jobtables.session import read_table

WINDOW = 35
ANCHOR_WORDS = 8

_U = np.uint64


def _paths(data: np.ndarray, offsets: np.ndarray, text_keys: np.ndarray) -> dict[str, np.ndarray]:
    """The runs of successive windows with one anchor, for a block of texts.

    ``start`` is the run's first window as a word number inside its text,
    ``windows`` their count, ``site`` a hash of the path, its text and its place.
    """
    words = words_of(data, offsets, PLAIN)
    at = window_starts(words.first, WINDOW)
    if not len(at):
        none = np.zeros(0, np.int64)
        return {"text": none, "start": none, "windows": none, "anchor": none.view(_U), "path": none.view(_U), "site": none.view(_U), "at": none, "hashes": words.hashes}
    n = len(words.hashes)
    grams = np.arange(n - ANCHOR_WORDS + 1)
    grams = span_hashes(words.hashes, grams, grams + ANCHOR_WORDS)
    smallest = np.lib.stride_tricks.sliding_window_view(grams, WINDOW - ANCHOR_WORDS + 1).argmin(axis=1)
    anchor_at = at + smallest[at]
    new = np.ones(len(at), bool)
    new[1:] = (anchor_at[1:] != anchor_at[:-1]) | (at[1:] != at[:-1] + 1)
    begin = np.flatnonzero(new)
    count = np.diff(np.append(begin, len(at)))
    first = at[begin]
    text = np.searchsorted(words.first, first, side="right") - 1
    path = span_hashes(words.hashes, first, first + count + WINDOW - 1)
    start = first - words.first[text]
    site = mix(path ^ salted(text_keys.view(_U)[text] + start.astype(_U), 3))
    return {"text": text, "start": start, "windows": count, "anchor": grams[anchor_at[begin]], "path": path, "site": site, "at": first, "hashes": words.hashes}


def _path_table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column("key").to_numpy()
        for row, end, data, offsets in text_blocks(batch.column("text")):
            own = keys[row:end]
            p = _paths(data, offsets, own)
            columns = [signed(p["anchor"]), signed(p["path"]), signed(p["site"]), own[p["text"]], p["start"].astype(np.int32), p["windows"].astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "path", "site", "key", "start", "windows"])


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the listed windows out of every text."""
    for batch in batches:
        out: dict[str, list] = {"n_words": [], "n_removed": [], "kept_text": [], "kept_sha256": []}
        for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
            raw = text.as_buffer()
            words = raw.to_pybytes().split() if raw is not None else []
            total = len(words)
            if spans.is_valid and len(spans):
                depth = np.zeros(total + 1, np.int64)
                runs = spans.values
                starts = runs.field("start").to_numpy()
                np.add.at(depth, starts, 1)
                np.add.at(depth, starts + runs.field("windows").to_numpy() + WINDOW - 1, -1)
                covered = np.cumsum(depth[:-1]) > 0
                words = [words[i] for i in np.flatnonzero(~covered)]
            kept = b" ".join(words)
            out["n_words"].append(total)
            out["n_removed"].append(total - len(words))
            out["kept_text"].append(kept.decode("utf-8", "replace"))
            out["kept_sha256"].append(hashlib.sha256(kept).hexdigest())
        arrays = [batch.column("doc_id"), *(pa.array(out[c], pa.int64()) for c in ("n_words", "n_removed")), *(pa.array(out[c], pa.string()) for c in ("kept_text", "kept_sha256"))]
        yield pa.RecordBatch.from_arrays(arrays, ["doc_id", *out])


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(key, start, windows): runs of windows of each text that also start elsewhere.

    ``key`` is the hash of the text (``tables.text_key``), ``start`` a word number.
    """
    spark = docs.sparkSession
    keyed = docs.select(text_key().alias("key"), "text")
    schema = "anchor long, path long, site long, key long, start int, windows int"
    paths = stored(keyed.mapInArrow(_path_table, schema), "paths")
    counts = paths.groupBy("anchor").agg(F.count("*").alias("n"), F.min("path").alias("low"), F.max("path").alias("high"))
    # written first, so that the join can split the rows of a very frequent anchor
    anchors = stored(counts.where("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("branches")), "anchors")
    repeated = stored(paths.join(anchors, "anchor"), "repeated-anchors")
    straight = repeated.where("not branches").select("key", "start", "windows")

    branching = repeated.where("branches")
    different = stored(branching.groupBy("anchor", "path").agg(F.count("*").alias("n"), F.min("site").alias("site")), "branching-paths")
    copied = branching.join(different.where("n > 1").select("anchor", "path"), ["anchor", "path"], "left_semi")
    sites = shared_value(spark, key_filter(different, "site"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            for row, end, data, offsets in text_blocks(batch.column("text")):
                p = _paths(data, offsets, keys[row:end])
                wanted = np.flatnonzero(may_hold(sites.value, p["site"]))
                count = p["windows"][wanted]
                step = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
                at = np.repeat(p["at"][wanted], count) + step
                found = [signed(span_hashes(p["hashes"], at, at + WINDOW)), np.repeat(signed(p["path"][wanted]), count), step.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["window", "path", "step"])

    compared = stored(keyed.mapInArrow(windows, "window long, path long, step int"), "windows")
    shared = compared.groupBy("window").agg(F.min("path").alias("low"), F.max("path").alias("high")).where("low != high").select("window")
    single = branching.join(different.where("n = 1").select("anchor", "path"), ["anchor", "path"], "left_semi")
    steps = compared.join(shared, "window", "left_semi").select("path", "step").distinct()
    crossing = single.join(steps, "path").select("key", (F.col("start") + F.col("step")).alias("start"), F.lit(1).alias("windows"))
    return straight.union(copied.select("key", "start", "windows")).union(crossing)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Every document without the words of windows that also start elsewhere.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (the kept words
    joined by one space) and ``kept_sha256`` (of that text in UTF-8), one row per
    input row.  A word is a run of characters other than ASCII white space, taken
    as written.  Windows are judged on the input; overlapping ones are removed
    together.  All occurrences go, the first one too, also inside one document.
    A repeated row repeats its windows, so its passages go.  Null and empty texts
    have no words, and texts shorter than a window are kept whole.  Other columns
    are ignored.
    """
    found = stored(repeated_windows(docs), "repeated-windows")
    spans = found.distinct().groupBy("key").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    keyed = docs.select("doc_id", "text", text_key().alias("key"))
    schema = "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string"
    return keyed.join(spans, "key", "left").select("doc_id", "text", "spans").mapInArrow(_kept, schema)


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document, and a digest of what is left."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).drop("kept_text")
