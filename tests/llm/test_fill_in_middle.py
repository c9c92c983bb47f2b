"""Fill-in-the-middle examples against a plain-Python version, on made-up texts."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

from pyspark.sql import functions as F

from jobtables.llm import fill_in_middle as fim

SCHEMA = "doc_id long, text string, form string, digest string, h1 string"


def example(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, plain, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    if not text or re.search("<[PSM]>", text) or plain % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if order % 100 < 20:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_plain_python_and_give_the_text_back(spark):
    texts = ["Hello, wörld 42!", "", None, "one", "日本語 text\n\n\twith\x00 signs 🙂", "a <M> b", "a < P> <", " ", "word " * 60_000]
    rows = [(i, t) for i, t in enumerate(texts * 12)] + [(None, "no id"), (None, None), (3, "one"), (3, "one")]
    docs = spark.createDataFrame([(*r, "f", "d", "h") for r in rows], SCHEMA)
    made = fim.fill_in_middle(docs)
    found = made.withColumn("restored", fim.restored_text(F.col("output"), F.col("form"))).collect()
    assert Counter(tuple(r)[:-1] for r in found) == Counter(example(*r) for r in rows)
    assert Counter((r.doc_id, r.restored) for r in found) == Counter((i, t or "") for i, t in rows)
    assert {"psm", "spm", "plain"} == {r.form for r in found}


def test_no_documents(spark):
    assert fim.fill_in_middle(spark.createDataFrame([], SCHEMA)).count() == 0


def test_stored_documents(spark, odd_dir):
    found = fim.document_examples(spark, odd_dir).collect()
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    assert Counter((r.doc_id, r.restored_sha256) for r in found) == Counter(
        (r.doc_id, hashlib.sha256((r.text or "").encode()).hexdigest()) for r in docs
    )
