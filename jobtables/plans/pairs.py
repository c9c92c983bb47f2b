"""Integer pair files: append to a table folder, read back, sum through a script."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtables.operators.transform import SUM_PAIR_COMMAND, script_transform
from jobtables.session import fresh_dir, read_table
from jobtables.sources.delimited import read_pair_folder


def append_lines(lines: DataFrame, folder: str) -> None:
    """Append text lines, in file and line order, as new files of a table folder.

    Existing files stay; the next scan of the folder sees old and new lines.
    Range partitioning on file and line keeps the order across the written
    files and spreads one large input file over several tasks.
    """
    (
        lines.repartitionByRange("file_name", "line_no")
        .sortWithinPartitions("file_name", "line_no")
        .select("line")
        .write.mode("append")
        .text(folder)
    )


def pair_sums(pairs: DataFrame) -> DataFrame:
    """``my_sum``: the script's decimal sum of ``col_1`` and ``col_2`` per row."""
    return script_transform(pairs, ["col_1", "col_2"], SUM_PAIR_COMMAND, "my_sum string")


def pair_file_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the stored pair lines to a fresh table folder, read it, and sum each row."""
    folder = fresh_dir(spark, "pairs")
    append_lines(read_table(spark, data_dir, "pair_lines"), folder)
    return pair_sums(read_pair_folder(spark, folder))
