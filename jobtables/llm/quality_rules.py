"""Quality rules as a short-circuit cascade, ordered by rejection per cost.

Every rule is a condition on a document.  On a sample each rule is timed alone,
with the measures that it takes, and its rejections are counted; the rules then
run in the order of rejections per second, and a document that fails one skips
the others and their measures.  Which documents stay does not depend on the
order, only the time does.

Toxic texts are told by word stems, learned from labelled documents.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtables.functions.once import with_column_once
from jobtables.llm.tables import stored, unused_name
from jobtables.session import read_table

#: Documents that the rules are timed on.
SAMPLE_ROWS = 2000
WINDOW = 5
FEWEST_WORDS = 10
#: Labelled documents that toxic stems are learned from, at most; ids are drawn by hash.
LABELLED_ROWS = 50_000
#: Letters of a stem; a shorter word is its own stem.
STEM = 5
#: A stem marks toxic texts if it is in this many and this part of them, so that no group of copies makes a rule,
#: and if they are this share of all texts that hold it.
FEWEST_TOXIC = 5
TOXIC_PART = 0.02
TOXIC_SHARE = 0.8
#: Stems that the model keeps, the most frequent ones first.
MOST_STEMS = 1000
#: Insults that need no labels; two different ones reject a text.
BLOCKED_WORDS = (
    "idiot", "idiots", "moron", "morons", "stupid", "dumb", "imbecile", "scum", "loser", "losers", "pathetic", "worthless",
    "disgusting", "trash", "clown", "bastard", "asshole", "bitch", "retard", "retarded", "slut", "whore",
)


class Rule(NamedTuple):
    """A name and the condition under which a document is rejected."""

    name: str
    rejects: Column


class ToxicStems(NamedTuple):
    """Stems that mark a text as toxic by one word, and those that take two different words."""

    one: list[str]
    two: list[str]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), "[ \\t-\\r]+"), "")


def repeated_word_count(all_words: Column, size: int = WINDOW) -> Column:
    """Words that lie in a window of ``size`` words which the text holds twice or more."""

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        again = let(
            placed,
            lambda p: F.sort_array(
                F.transform(
                    F.filter(p, lambda x, j: (F.get(p, j - 1)["w"] == x["w"]) | (F.get(p, j + 1)["w"] == x["w"])),
                    lambda x: x["i"],
                )
            ),
        )
        return let(
            again,
            lambda a: F.aggregate(
                F.transform(a, lambda i, j: F.least(F.lit(size), F.coalesce(F.get(a, j + 1) - i, F.lit(size)))),
                F.lit(0),
                lambda total, n: total + n,
            ),
        )

    def count(w: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(1), F.size(w) - (size - 1)), lambda i: F.xxhash64(F.slice(w, i, size)))
        return F.when(F.size(w) < size, 0).otherwise(
            let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
        )

    return let(all_words, count)


def text_measures(text: Column, all_words: Column) -> dict[str, Column]:
    """Counts of words, characters, symbols, lines and repeats of a text and its words, each computed on its own."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    return {
        "n_words": F.size(all_words).cast("long"),
        "word_chars": F.length(F.array_join(all_words, "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
        "lines": let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup"))),
        "n_repeat_words": repeated_word_count(all_words).cast("long"),
    }


def with_measures(docs: DataFrame) -> DataFrame:
    """Add the struct ``measures`` with all of ``text_measures``."""
    text = F.col("text")
    return with_column_once(docs, "measures", let(words(text), lambda w: F.struct(*(m.alias(name) for name, m in text_measures(text, w).items()))))


def _stem(word: Column) -> Column:
    return F.substring(word, 1, STEM)


def _letter_words(text: Column) -> Column:
    """The runs of letters, in lower case."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}]+")


def learn_toxic_stems(docs: DataFrame, labels: DataFrame) -> ToxicStems:
    """Stems that are found almost only in documents labelled as toxic.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1).  Rows without either are
    left out; of several labels of one document the highest counts.
    """
    marked = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS)
    fewest = max(FEWEST_TOXIC, TOXIC_PART * (sample.agg(F.sum("toxic")).first()[0] or 0))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def numbered(stems: Column, n: int) -> Column:
        return F.transform(F.array_distinct(stems), lambda s: F.struct(s.alias("stem"), F.lit(n).alias("words")))

    def found(stems: Column) -> Column:
        again = F.filter(stems, lambda s, i: s == F.get(stems, i - 1))
        return F.concat(numbered(stems, 1), numbered(again, 2))

    stems = F.sort_array(F.transform(F.array_distinct(F.array_remove(_letter_words(F.col("text")), "")), _stem))
    counts = texts.select("toxic", F.inline(let(stems, found))).groupBy("stem", "words").agg(F.count("*").alias("n"), F.sum("toxic").alias("n_toxic"))
    sure = counts.where((F.col("n_toxic") >= fewest) & (F.col("n_toxic") >= TOXIC_SHARE * (F.col("n") + 1)))
    rows = sure.orderBy(F.desc("n_toxic"), "stem", "words").limit(MOST_STEMS).collect()
    return ToxicStems([r.stem for r in rows if r.words == 1], [r.stem for r in rows if r.words == 2])


def is_toxic(text: Column, stems: ToxicStems | None = None) -> Column:
    """Whether a text holds two different listed insults, or words with the learned stems."""
    one, two = stems or ToxicStems([], [])

    def marked(w: Column) -> Column:
        hits = F.array_distinct(F.filter(w, lambda x: _stem(x).isin([*one, *two]) | x.isin(list(BLOCKED_WORDS))))
        return let(hits, judged)

    def judged(hits: Column) -> Column:
        pairs = F.filter(F.transform(hits, _stem), lambda s: s.isin(two))
        return (
            F.exists(hits, lambda x: _stem(x).isin(one))
            | (F.size(pairs) > F.size(F.array_distinct(pairs)))
            | (F.size(F.filter(hits, lambda x: x.isin(list(BLOCKED_WORDS)))) >= 2)
        )

    return let(_letter_words(text), marked)


def base_rules(m: Mapping[str, Column] | Column) -> list[Rule]:
    """Too few words, or over a fifth of them in repeated windows."""
    return [Rule("few words", m["n_words"] < FEWEST_WORDS), Rule("repeated words", 100 * m["n_repeat_words"] > 20 * m["n_words"])]


def standard_rules(m: Mapping[str, Column] | Column | None = None, stems: ToxicStems | None = None) -> list[Rule]:
    """Rules on ``text`` and its measures; ordinary prose in any of the corpus languages passes them all."""
    m, text = F.col("measures") if m is None else m, F.col("text")
    return [
        Rule("symbols", m["n_symbols"] > 0.1 * m["n_words"]),
        Rule("repeated lines", m["lines"]["dup"] > 0.3 * m["lines"]["n"]),
        Rule("word length", (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 15 * m["n_words"])),
        Rule("toxic words", is_toxic(text, stems)),
        Rule("capitals", F.regexp_count(text, F.lit("[A-Z]")) > 0.5 * m["word_chars"]),
        Rule("few letters", F.length(F.regexp_replace(text, "[^\\p{L}]+", "")) < 0.5 * m["word_chars"]),
    ]


def order_rules(docs: DataFrame, rules: Sequence[Rule]) -> list[Rule]:
    """The rules by rejections per second, measured one by one on up to ``SAMPLE_ROWS`` rows.

    A rule's second run counts, less the time of a run without a rule, so neither
    compiling nor starting a job is taken for its cost.
    """
    sample = stored(docs.limit(SAMPLE_ROWS), "rule-sample")

    def timed(condition: Column) -> tuple[int, float]:
        counted = sample.agg(F.count_if(condition), F.max(F.length("text")))
        counted.collect()
        begin = time.perf_counter()
        return counted.first()[0], time.perf_counter() - begin

    _, idle = timed(F.col("text").isNull())
    rated = []
    for rule in rules:
        rejected, seconds = timed(rule.rejects)
        cost = max(seconds - idle, 0.001)
        rated.append((-rejected / cost, cost, rule))
    return [rule for _, _, rule in sorted(rated, key=lambda x: x[:2])]


def cascade(rules: Sequence[Rule]) -> Column:
    """Name of the first rule that rejects the row, or null; later rules are not evaluated."""
    first = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        first = first.when(rule.rejects, F.lit(rule.name))
    return first


def judge_documents(docs: DataFrame, rules: Sequence[Rule] | None = None, labels: DataFrame | None = None) -> DataFrame:
    """Add ``measures``, ``base_failed`` and ``kept`` to every document.

    ``kept`` is true if neither the base condition nor any rule rejects the
    document.  A null text counts as empty and is rejected for its few words.
    Rows are judged one by one, so repeated rows and null ids are no special case.
    Existing columns of these three names are replaced.  With ``labels``, toxic
    stems are learned from them first.
    """
    if rules is None:
        rules = standard_rules(stems=None if labels is None else learn_toxic_stems(docs, labels))
    measured = with_measures(docs.drop("measures", "base_failed", "kept"))
    small = with_measures(docs.select("text").where("text is not null").limit(SAMPLE_ROWS))
    few, repeated = (rule.rejects for rule in base_rules(F.col("measures")))
    return measured.withColumn("base_failed", few | repeated).withColumn(
        "kept", F.when(F.col("base_failed"), False).otherwise(cascade(order_rules(small, rules)).isNull())
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every stored document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    judged = judge_documents(docs, labels=read_table(spark, data_dir, "labels"))
    m = F.col("measures")
    return judged.select(
        "doc_id", m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"), m["n_symbols"].alias("n_symbols"),
        m["lines"]["dup"].alias("n_dup_lines"), m["n_repeat_words"].alias("n_repeat_words"), "base_failed", "kept",
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """The documents that ``judge_documents`` keeps, with their columns.

    The base condition takes its place among the rules, and each measure is taken
    only for documents that reach its rule.
    """
    name = unused_name(docs, "words")
    split = with_column_once(docs, name, words(F.col("text")))
    measures = text_measures(F.col("text"), F.col(name))
    rules = [*base_rules(measures), *standard_rules(measures, None if labels is None else learn_toxic_stems(docs, labels))]
    ordered = order_rules(split.select("text", name).where("text is not null"), rules)
    return split.where(cascade(ordered).isNull()).select(*docs.columns)
