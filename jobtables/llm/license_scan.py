"""Licence statements in documents, by the Dice coefficient over word bigrams.

The passages of a document are its lines, its paragraphs (lines up to the next one
without words) and, for statements inside longer text, windows of each template's
size that begin with one of its bigrams.  With ``a`` and ``b`` bigrams, the
coefficient is at most ``2 * min(a, b) / (a + b)``, so a passage is compared only
with templates of similar size, and only if enough of its bigrams occur in them.
"""

from __future__ import annotations

from bisect import bisect
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from jobtables.llm.license_templates import LICENSE_TEMPLATES
from jobtables.llm.words import LINES, NORMAL, Words, runs, span_hashes, text_blocks, words_of
from jobtables.session import read_table

SIMILARITY = 0.8


def _bigrams(hashes: np.ndarray) -> np.ndarray:
    at = np.arange(max(len(hashes) - 1, 0))
    return span_hashes(hashes, at, at + 2)


class Template(NamedTuple):
    """A licence and the bigrams of one of its wordings."""

    name: str
    grams: Counter
    known: np.ndarray
    size: int


class Found(NamedTuple):
    """A statement: bigrams in common, similarity, first and end word, and the licence."""

    common: int
    score: float
    start: int
    end: int
    name: str


def _templates(licenses: Mapping[str, str | Sequence[str]]) -> list[Template]:
    wordings = [(name, text.lower()) for name, texts in sorted(licenses.items()) for text in ([texts] if isinstance(texts, str) else texts)]
    out = []
    for row, _, data, offsets in text_blocks(pa.array([text for _, text in wordings])):
        words = words_of(data, offsets, NORMAL)
        for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
            grams = Counter(_bigrams(words.hashes[a:b]).tolist())
            if grams:
                out.append(Template(wordings[row + i][0], grams, np.array(sorted(grams), np.uint64), grams.total()))
    return out


def dice(a: Counter, b: Counter) -> float:
    """Dice coefficient of two multisets."""
    return 2 * (a & b).total() / (a.total() + b.total())


def _passages(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end word of every line and paragraph; ``starts`` are the words' bytes."""
    begin, end = runs(data, offsets, LINES)
    first, last = np.searchsorted(starts, begin), np.searchsorted(starts, end)
    # a paragraph ends at an empty line (a gap between runs), a line without words or a text's end
    gap = np.ones(len(begin) + 1, bool)
    gap[1:-1] = (begin[1:] > end[:-1] + 1) | np.isin(begin[1:], offsets)
    blank = first == last
    gap[:-1] |= blank
    gap[1:] |= blank
    cuts = np.flatnonzero(gap)
    paragraphs = np.stack([first[cuts[:-1]], last[cuts[1:] - 1]])
    both = np.unique(np.concatenate([np.stack([first, last]), paragraphs], axis=1), axis=1)
    return both[0], both[1]


def _windows(template: Template, pairs: np.ndarray, places: np.ndarray, text_end: np.ndarray, similarity: float) -> np.ndarray:
    """Starts of the windows of a template's size in which enough of its bigrams occur.

    ``places`` are the bigrams of the block that any template has, ``text_end`` the end of each one's text.
    """
    mine = np.isin(pairs[places], template.known)
    places, text_end = places[mine], text_end[mine]
    inside = np.searchsorted(places, places + template.size) - np.arange(len(places))
    return places[(inside >= similarity * template.size - 1e-9) & (places + template.size < text_end)]


def _best_apart(found: list[Found]) -> list[Found]:
    """Of statements that overlap, the one with most bigrams in common, then the most similar, first and by name."""
    kept: list[Found] = []
    for one in sorted(found, key=lambda f: (-f.common, -f.score, f.start, f.name)):
        at = bisect(kept, one.start, key=lambda f: f.start)
        if (at == 0 or kept[at - 1].end <= one.start) and (at == len(kept) or one.end <= kept[at].start):
            kept.insert(at, one)
    return kept


def license_statements(
    docs: DataFrame, licenses: Mapping[str, str | Sequence[str]] = LICENSE_TEMPLATES, similarity: float = SIMILARITY
) -> DataFrame:
    """One row per passage that states a licence.

    Returns ``doc_id``, ``license`` (the name of the template), ``dice``, ``start_word``
    and ``n_words`` of the passage, where words are runs of letters and digits in
    lower case.  Of passages that overlap, the one with most bigrams in common with
    a template is reported; ties go to the more similar one, then to the first.
    Null and empty texts have no passages; null ids are kept; repeated rows repeat
    their results; other columns are ignored.
    """
    templates = _templates(licenses)
    known = np.unique(np.concatenate([t.known for t in templates]))
    smallest, largest = min(t.size for t in templates), max(t.size for t in templates)
    bound = similarity / (2 - similarity)  # the smaller size is at least this share of the larger one

    def compare(pairs: np.ndarray, a: int, b: int, choice: Sequence[Template]) -> Iterator[Found]:
        own = Counter(pairs[a : b - 1].tolist())
        n = b - a - 1
        for template in choice:
            if bound * max(n, template.size) <= min(n, template.size):
                score = dice(own, template.grams)
                if score >= similarity:
                    yield Found((own & template.grams).total(), score, a, b, template.name)

    def statements(words: Words) -> list[Found]:
        pairs = _bigrams(words.hashes)
        near = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
        places = np.flatnonzero(known[near] == pairs)
        if not len(places):
            return []
        first, last = _passages(words.data, words.offsets, words.starts)
        size = last - first - 1
        fits = (size >= max(1, smallest * bound)) & (size * bound <= largest)
        first, last, size = first[fits], last[fits], size[fits]
        hits = np.searchsorted(places, last - 1) - np.searchsorted(places, first)
        enough = 2 * hits >= similarity * (size + smallest)
        found = [f for a, b in zip(first[enough].tolist(), last[enough].tolist(), strict=True) for f in compare(pairs, a, b, templates)]
        text_end = words.first[np.searchsorted(words.first, places, side="right")]
        for template in templates:
            for a in _windows(template, pairs, places, text_end, similarity).tolist():
                found += compare(pairs, a, a + template.size + 1, [template])
        return _best_apart(found)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for row, _, data, offsets in text_blocks(pc.utf8_lower(batch.column("text"))):
                words = words_of(data, offsets, NORMAL)
                found = statements(words)
                if found:
                    starts = np.array([f.start for f in found])
                    text = np.searchsorted(words.first, starts, side="right") - 1
                    arrays = [
                        ids.take(pa.array(row + text)), pa.array([f.name for f in found]), pa.array([f.score for f in found]),
                        pa.array(starts - words.first[text]), pa.array([f.end - f.start for f in found]),
                    ]
                    yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "license", "dice", "start_word", "n_words"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, license string, dice double, start_word long, n_words long")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements in the stored documents."""
    return license_statements(read_table(spark, data_dir, "documents"))
