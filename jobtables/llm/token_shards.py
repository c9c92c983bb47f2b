"""Document lengths from flat token files that have no index.

A file is a plain run of 16-bit token ids, little-endian, in which a separator id
ends every document.  Files are cut into blocks; a task reads the byte range of
one block at a time from the shared storage and searches it on its own.
A document that runs over a block's end is put together afterwards: a running
maximum over the blocks' last separators tells where it began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtables.llm.tables import stored
from jobtables.llm.words import list_array

BLOCK_TOKENS = 1 << 20
#: Blocks that a task searches, on average.
TASK_BLOCKS = 64


def _storage(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """File system and plain path of a file that Spark lists."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(path)


def file_blocks(spark: SparkSession, folder: str, size: int) -> DataFrame:
    """One row per ``size`` bytes of every file in ``folder``: ``path`` and ``block``, spread over the tasks."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "[!._]*").load(folder).select("path", "length")
    last = F.floor((F.greatest("length", F.lit(1)) - 1) / size)
    total = files.agg(F.sum(last + 1)).first()[0] or 0
    blocks = files.select("path", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"))
    return blocks.repartition(int(total) // TASK_BLOCKS + 1, "path", "block")


def document_lengths(spark: SparkSession, folder: str, separator: int, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document of the token files in ``folder``.

    Returns ``file`` (its name), ``document`` (number in the file, from 0), ``first_token``
    (its place in the file) and ``n_tokens``, without the separator.  Two separators
    in a row enclose an empty document.  Tokens after the last separator are a
    document too.  Empty files have none; an odd last byte is no token.  A task holds
    one block at a time, so files may be of any length.  Executors reach the folder by
    a shared path or by a scheme that pyarrow opens (``hdfs``, ``s3``, ``gs``).
    """
    size = 2 * block_tokens

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, block in zip(batch.column("path").to_pylist(), batch.column("block").to_pylist(), strict=True):
                storage, name = _storage(path)
                with storage.open_input_file(name) as file:
                    raw = file.read_at(size, block * size)
                tokens = np.frombuffer(raw, "<u2", len(raw) // 2)
                found = np.flatnonzero(tokens == separator)
                arrays = [[name.rsplit("/", 1)[-1]], [block], [len(tokens)], list_array(found, np.array([0, len(found)]))]
                yield pa.RecordBatch.from_arrays([pa.array(a) if isinstance(a, list) else a for a in arrays], ["file", "block", "n", "ends"])

    searched = stored(file_blocks(spark, folder, size).mapInArrow(search, "file string, block long, n long, ends array<long>"), "separators")
    start = F.col("block") * block_tokens
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    summary = searched.select("file", "block", "n", F.size("ends").alias("count"), (start + F.try_element_at("ends", F.lit(-1))).alias("last"))
    whole = Window.partitionBy("file")
    stitched = summary.select(
        "file", "block",
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("documents"),
        F.coalesce(F.max("last").over(before), F.lit(-1)).alias("previous"),
        (F.sum("n").over(whole)).alias("tokens"), (F.max("block").over(whole) == F.col("block")).alias("final"),
    )
    joined = searched.join(stitched, ["file", "block"])
    own_ends = F.transform("ends", lambda e: e + start)
    closing = F.when(F.col("final") & (F.coalesce(F.try_element_at(own_ends, F.lit(-1)), F.col("previous")) + 1 < F.col("tokens")), F.array("tokens")).otherwise(F.array().cast("array<bigint>"))
    rows = joined.select("file", "documents", "previous", F.concat(own_ends, closing).alias("ends"))
    places = rows.select("file", "documents", F.concat(F.array("previous"), "ends").alias("starts"), F.posexplode("ends").alias("i", "end"))
    first = F.get("starts", F.col("i")) + 1
    return places.select("file", (F.col("documents") + F.col("i")).cast("long").alias("document"), first.alias("first_token"), (F.col("end") - first).alias("n_tokens"))
