"""Secrets in documents, told apart by how widely their values are shared.

Candidates come from patterns.  The hash of each value is counted over distinct
repositories and owners of the whole corpus: a value that many owners hold is a
copied example, one that stays with few owners looks live.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtables.functions.once import with_column_once
from jobtables.llm.quality_rules import let
from jobtables.llm.tables import stored
from jobtables.session import read_table

#: A value held by more owners than this is a widely copied example.
MOST_OWNERS = 2


class Kind(NamedTuple):
    """A pattern, the least length of what counts, and the group that holds the value."""

    name: str
    pattern: str
    group: int
    length: int
    base: bool = True


SPANS = "array<struct<start:int,kind:int,end:int,value:bigint>>"

#: Listed order breaks ties between spans with one start.
KINDS = (
    Kind("assign", "((?i:password|passwd|secret|token|api_?key))[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
    Kind("access", "AKIA[A-Z0-9]+", 0, 16),
    Kind("hex", "[0-9a-f]{32,}", 0, 32),
    Kind("vendor", "(?:gh[pousr]_|github_pat_|xox[abprs]-|sk-|sk_live_|glpat-|AIza)[A-Za-z0-9_-]+", 0, 20, base=False),
    Kind("jwt", "eyJ[A-Za-z0-9_-]+\\.eyJ[A-Za-z0-9_-]+\\.[A-Za-z0-9_-]+", 0, 40, base=False),
    Kind("private", "-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\\s]+", 0, 64, base=False),
)


def _spans(text: Column, kind: Kind, order: int) -> Column:
    """The matches of one kind: start, order of the kind, end and value hash.

    The pieces between the matches and the matches themselves alternate, so their
    lengths give the positions, in code points.
    """
    values = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group))
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)) if kind.group else values
    parts = F.arrays_zip(F.split(text, kind.pattern).alias("gap"), matches.alias("match"), values.alias("value"))
    none = F.array().cast(SPANS)

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("kind"), end.alias("end"), F.xxhash64(part["value"]).alias("value"))
        found = F.when(F.length(part["value"]) >= kind.length, F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), found.alias("spans"))

    def join(state: Column, piece: Column) -> Column:
        moved = F.transform(piece["spans"], lambda s: s.withField("start", s["start"] + state["at"]).withField("end", s["end"] + state["at"]))
        return F.struct((state["at"] + piece["at"]).alias("at"), F.array_append(state["spans"], moved).alias("spans"))

    def pieces(all_parts: Column) -> Column:
        """Appending copies a list, so spans are gathered in pieces of about the square root of their number."""
        size = F.ceil(F.sqrt(F.size(all_parts))).cast("int")
        firsts = F.sequence(F.lit(1), F.size(all_parts), size)
        return F.transform(firsts, lambda i: F.aggregate(F.slice(all_parts, i, size), F.struct(F.lit(0).alias("at"), none.alias("spans")), step))

    groups = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("spans"))
    all_spans = F.aggregate(let(parts, pieces), groups, join, lambda s: F.flatten(s["spans"]))
    return F.when(text.rlike(kind.pattern), all_spans).otherwise(none)


def candidate_spans(text: Column) -> Column:
    """All candidate spans of a text, by start and then by kind."""
    found = [_spans(text, kind, order) for order, kind in enumerate(KINDS)]
    return F.sort_array(F.concat(*found))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    names = F.array(*(F.lit(kind.name) for kind in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, repository: Column, owner: Column, most_owners: int = MOST_OWNERS) -> DataFrame:
    """One row per document with its candidate spans and how widely their values are shared.

    Returns ``doc_id`` and ``spans``: an array of structs with ``start``, ``kind``
    (place in ``KINDS``), ``end``, ``value`` (a hash, never the secret itself),
    ``repositories``, ``owners`` (distinct ones that hold the value) and ``live``
    (true up to ``most_owners``).  Positions count code points; ends are exclusive.
    Matches of one kind do not overlap.  Null texts are empty; a null repository or
    owner counts as one of its own; null ids and repeated rows are kept.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", repository.alias("repository"), owner.alias("owner"), text.alias("text"))
    found = with_column_once(rows, "spans", candidate_spans(F.col("text"))).drop("text")
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "secret-candidates")
    each = found.select("row", "repository", "owner", F.inline("spans"))
    missing = F.lit("\0none")
    holders = each.select("value", F.coalesce("repository", missing).alias("repository"), F.coalesce("owner", missing).alias("owner")).distinct()
    shared = holders.groupBy("value").agg(F.count_distinct("repository").alias("repositories"), F.count_distinct("owner").alias("owners"))
    span = F.struct("start", "kind", "end", "value", "repositories", "owners", (F.col("owners") <= most_owners).alias("live"))
    spans = each.join(shared, "value").groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    none = F.array().cast(spans.schema["spans"].dataType)
    return found.select("row", "doc_id").join(spans, "row", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every stored document.

    A document's source is its owner, and the source's part in one language its
    repository.  Spans of the kinds beyond the base ones are listed if they look live.
    """
    docs = read_table(spark, data_dir, "documents")
    found = find_secrets(docs, repository=F.concat_ws("/", "source", "lang"), owner=F.col("source"))
    n_base = sum(kind.base for kind in KINDS)
    base = F.filter("spans", lambda s: s["kind"] < n_base)
    listed = F.filter("spans", lambda s: (s["kind"] < n_base) | s["live"])

    def count(order: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == order)).cast("long")

    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(span_list(base), 256).alias("base_sha256"), span_list(listed).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
        F.size(F.filter("spans", lambda s: ~s["live"])).cast("long").alias("n_shared"),
    )
