"""Storage formats: one table written and read back as text, SequenceFile, Parquet, ORC or Avro.

Text is comma-separated with a header; times use an explicit format on both
sides so no precision is lost.  SequenceFile has no DataFrame source, so rows
are encoded as CSV text values and go through the RDD API.  Avro is addressed by its data source class name.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtables.operators.snapshots import record, recorded

FORMATS = ["text", "sequencefile", "parquet", "orc", "avro"]
AVRO_SOURCE = "org.apache.spark.sql.avro.AvroFileFormat"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_TEXT_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "timestampNTZFormat": TIME_FORMAT,
    "timestampFormat": TIME_FORMAT,
}


def ddl(schema: T.StructType) -> str:
    """Column list of a schema as SQL DDL."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def text_options() -> dict[str, str]:
    """Reader and writer options of the delimited text format."""
    return dict(_TEXT_OPTIONS)


def write_format(df: DataFrame, fmt: str, path: str, mode: str = "overwrite", compression: str | None = None) -> None:
    """Write ``df`` to ``path`` in one of :data:`FORMATS`."""
    if fmt == "text":
        df.write.mode(mode).options(**_TEXT_OPTIONS).csv(path)
    elif fmt == "sequencefile":
        _write_sequencefile(df, path, mode)
    elif fmt in ("parquet", "orc"):
        w = df.write.mode(mode)
        if compression:
            w = w.option("compression", compression)
        w.format(fmt).save(path)
    elif fmt == "avro":
        df.write.mode(mode).format(AVRO_SOURCE).save(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")


def read_format(spark: SparkSession, fmt: str, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`write_format` with the given schema."""
    if fmt == "text":
        return spark.read.schema(schema).options(**_TEXT_OPTIONS).csv(path)
    if fmt == "sequencefile":
        return _read_sequencefile(spark, path, schema)
    if fmt in ("parquet", "orc"):
        return spark.read.schema(schema).format(fmt).load(path)
    if fmt == "avro":
        return spark.read.schema(schema).format(AVRO_SOURCE).load(path)
    raise ValueError(f"unknown format {fmt!r}")


def _csv_value(df: DataFrame) -> DataFrame:
    opts = {"nullValue": "\\N", "timestampNTZFormat": TIME_FORMAT, "quote": '"', "escape": '"'}
    return df.select(F.to_csv(F.struct(*[F.col(c) for c in df.columns]), opts).alias("value"))


def _write_sequencefile(df: DataFrame, path: str, mode: str) -> None:
    """Write a new folder below ``path`` and note it once it is complete.

    This format never writes into a folder that exists, so an overwrite adds one,
    and a failed write leaves the earlier copy readable.
    """
    spark = df.sparkSession
    if mode == "error" and recorded(spark, path):
        raise FileExistsError(path)
    number = time.time_ns()
    _csv_value(df).rdd.map(lambda r: (None, r[0])).saveAsSequenceFile(f"{path}/copy-{number}")
    record(spark, path, number, f"copy-{number}")


def _read_sequencefile(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    copies = recorded(spark, path)
    if not copies:
        raise FileNotFoundError(path)
    rdd = spark.sparkContext.sequenceFile(f"{path}/{copies[-1].name}").map(lambda kv: (kv[1],))
    text = spark.createDataFrame(rdd, "value string")
    opts = {"nullValue": "\\N", "timestampNTZFormat": TIME_FORMAT, "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
    return text.select(F.from_csv("value", ddl(schema), opts).alias("r")).select("r.*")


def same_multiset(a: DataFrame, b: DataFrame) -> bool:
    """True when two DataFrames hold the same rows with the same repeats (NULLs equal).

    One aggregation over both sides: rows of ``a`` count +1 and rows of ``b``
    count -1 per distinct row, combined map-side before the shuffle; the two
    agree when no row is left with a non-zero balance.
    """
    cols = a.columns
    tagged = a.select(*cols, F.lit(1).alias("__side")).unionByName(b.select(*cols, F.lit(-1).alias("__side")))
    balance = tagged.groupBy(*cols).agg(F.sum("__side").alias("__balance"))
    return balance.where(F.col("__balance") != 0).isEmpty()


def folder_bytes(spark: SparkSession, path: str) -> DataFrame:
    """Total size in bytes of the data files under ``path``, from file metadata."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "part-*")
        .option("recursiveFileLookup", "true")
        .load(path)
        .agg(F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bytes"))
    )
