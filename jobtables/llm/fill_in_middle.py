"""Fill-in-the-middle examples: documents cut into prefix, middle and suffix, and put in a new order.

A model trained on ``<P>prefix<S>suffix<M>middle`` learns to fill a gap from both
sides.  Cuts fall between units, which are runs of ASCII letters or single other
characters, so no word is cut.  Where to cut, and which order a document gets,
follows from a hash of its id: a rerun gives the same examples on any cluster.

Each Arrow batch is handled column by column: the texts become lists of units,
the lists are flattened beside the number of their text, every unit gets its
ordinal and so its role, and the units of one role are put back into lists and
joined into one piece per text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtables.llm.words import text_blocks
from jobtables.session import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
SEED = 1

#: A run of letters, another ASCII character, or the bytes of one longer character.
_UNIT = rb"[A-Za-z]+|[\x00-\x7f]|[\xc2-\xf4][\x80-\xbf]+"
#: A byte that UTF-8 text never holds.
_CUT = b"\xff"


def _units(texts: pa.Array) -> pa.ListArray:
    """The units of every text."""
    marked = pc.replace_substring_regex(texts.cast(pa.binary()), pattern=_UNIT, replacement=rb"\0" + _CUT)
    return pc.split_pattern(marked, pattern=_CUT)  # the last item of each list is what follows the last unit: nothing


def _joined(units: pa.Array, parents: np.ndarray, chosen: np.ndarray, n: int) -> pa.Array:
    """The chosen units of each of ``n`` texts, joined into one string per text."""
    counts = np.bincount(parents[chosen], minlength=n)
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(offsets), units.filter(pa.array(chosen)))
    return pc.binary_join(lists, b"").cast(pa.string())


def _assemble(texts: pa.Array, draws: list[np.ndarray], plain: pa.Array, suffix_first: pa.Array) -> list[pa.Array]:
    """Number of units, form, prefix and middle length, and output of every text."""
    lists = _units(texts)
    n = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64) - 1
    units, parents = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    ordinals = np.arange(len(parents)) - np.concatenate([[0], np.cumsum(n + 1)])[parents]
    cuts = np.sort(np.stack([draw % (n + 1) for draw in draws]), axis=0)
    before, inside = ordinals < cuts[0][parents], ordinals < cuts[1][parents]
    prefix, middle, suffix = (_joined(units, parents, role, len(texts)) for role in (before, inside & ~before, ~inside))
    marked = pc.match_substring_regex(texts, "|".join((PREFIX, SUFFIX, MIDDLE)))
    plain = pc.or_(pc.or_(plain, marked), pc.equal(pc.binary_length(texts), 0))
    form = pc.if_else(plain, "plain", pc.if_else(suffix_first, "spm", "psm"))
    psm = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")
    spm = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, "")
    lengths = [pc.if_else(plain, pa.scalar(None, pa.int64()), pc.utf8_length(piece).cast(pa.int64())) for piece in (prefix, middle)]
    return [pa.array(n), form, *lengths, pc.if_else(plain, texts, pc.if_else(suffix_first, spm, psm))]


def fill_in_middle(
    docs: DataFrame, seed: int = SEED, plain_percent: int = PLAIN_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT
) -> DataFrame:
    """Turn every document into a training example with a gap to fill.

    Returns ``doc_id``, ``n`` (units of the text), ``form``, ``prefix_chars``, ``middle_chars``
    and ``output``.  The forms are ``psm`` (prefix, suffix, middle), ``spm`` (suffix first, for
    ``suffix_first_percent`` of the cut texts) and ``plain``: the text as it is, for
    ``plain_percent`` of all texts, for empty ones, and for texts that hold one of the
    marks, which could not be read back.  The two lengths are null for plain texts.

    Null texts count as empty, and all rows without an id draw the same numbers.
    Repeated rows give repeated examples; other columns are ignored.  A task holds
    the units of about a megabyte of text at a time, or of one longer text.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), digest.alias("digest"))
    number = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    rows = drawn.select(
        "doc_id", "text", number[0].alias("h1"), number[1].alias("h2"),
        (number[2] % 100 >= 100 - plain_percent).alias("plain"),
        (number[3] % 100 < suffix_first_percent).alias("suffix_first"),
    )

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
        for batch in batches:
            for start, end, _, _ in text_blocks(batch.column("text")):
                part = batch.slice(start, end - start)
                draws = [part.column(h).to_numpy() for h in ("h1", "h2")]
                made = _assemble(part.column("text"), draws, part.column("plain"), part.column("suffix_first"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *made], names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(build, f"doc_id {id_type}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored_text(output: Column, form: Column) -> Column:
    """The exact text behind an example."""
    def between(start: str, end: str) -> Column:
        low = F.locate(start, output) + len(start)
        return F.substring(output, low, F.locate(end, output) - low)

    middle = F.substring(output, F.locate(MIDDLE, output) + len(MIDDLE), F.length(output))
    return (
        F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
        .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
        .otherwise(output)
    )


def document_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Examples of the stored documents as digests, with the digest of the text that each gives back."""
    made = fill_in_middle(read_table(spark, data_dir, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
