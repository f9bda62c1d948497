r"""Secrets in documents, found through an inverted index of trigrams.

The words that a match cannot do without are derived from each rule's pattern. They make a
Boolean trigram query: each word asks for all of its trigrams, one word of every clause is
enough, and all clauses count. The index holds a posting (trigram, row) for every trigram
that some query asks for. Per row the postings are intersected, and only texts that satisfy
a rule's query are searched with its pattern. Rules whose clauses all have a word of less
than three letters have no mandatory trigram and scan every text.

Everything is DataFrame expressions. Rows are identified by a hash of all their columns, so
copies of a text spread over the tasks. Rows that share a hash share their postings, which
can only add candidates. Postings are pre-aggregated per row before the shuffle.

Defined results: a null or empty text has no secrets; positions count code points
from 0, the end exclusive; repeated rows each get a result; columns named like a
result are replaced.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strideflow.llm.frames import read_table, without
from strideflow.llm.mandatory_words import mandatory_words


class Rule(NamedTuple):
    """A kind of secret: its pattern and which matches count: the group that has to be long
    enough, and its least length."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: Patterns are searched left to right without overlap; matches that are too short are dropped.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]+", least=24),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)


def trigrams(word: str) -> list[str]:
    """The trigrams of a word; none if it is shorter."""
    return [word[i:i + 3] for i in range(len(word) - 2)]


def trigram_query(rule: Rule) -> list[list[set[str]]]:
    """Clauses of trigram sets, one set per word. A text that lacks a trigram of every set of
    some clause cannot match."""
    clauses = [[set(trigrams(word)) for word in sorted(words)] for words in mandatory_words(rule.pattern)]
    return [sets for sets in clauses if all(sets)]


def row_key(docs: DataFrame) -> Column:
    """A hash of the row; maps and variants, which have none, are left out."""
    return F.xxhash64(*[F.col(f"`{c.name}`") for c in docs.schema
                        if not {"map", "variant"} & set(re.findall(r"\w+", c.dataType.simpleString()))])


def postings(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The inverted index: a row (trigram, key) for each asked-for trigram of each row's text."""
    asked = sorted({t for rule in rules for sets in trigram_query(rule) for words in sets for t in words})
    lower = docs.select(row_key(docs).alias("key"), F.lower("text").alias("lower"))
    present = F.array(*[F.when(F.contains("lower", F.lit(t)), F.lit(t)) for t in asked]).cast("array<string>")
    return lower.select("key", F.explode(F.array_compact(present)).alias("trigram"))


def candidates(index: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Intersect the postings: the kinds of secrets that each row's text may hold."""
    def holds(words: set[str]) -> Column:
        return F.size(F.array_intersect("trigrams", F.array(*map(F.lit, sorted(words))))) == len(words)

    kinds = [F.when(reduce(and_, [reduce(or_, map(holds, sets)) for sets in query]), F.lit(rule.kind))
             for rule in rules if (query := trigram_query(rule))]
    return index.groupBy("key").agg(F.collect_set("trigram").alias("trigrams")) \
        .select("key", F.array_compact(F.array(*kinds).cast("array<string>")).alias("kinds")).where(F.size("kinds") > 0)


def matches(rule: Rule, text: str = "text") -> Column:
    """Array of (start, end) of the rule's matches that are long enough.

    The text between matches and the matches themselves alternate, so the running sum of
    their lengths gives the positions."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    sizes = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length) if rule.group \
        else F.transform(found, F.length)
    parts = F.arrays_zip(F.transform(F.split(text, rule.pattern), F.length).alias("gap"),
                         F.transform(found, F.length).alias("length"), sizes.alias("size"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(state: Column, part: Column) -> Column:
        low = state["at"] + part["gap"]
        high = low + F.coalesce(part["length"], F.lit(0))
        span = F.array(F.struct(low.alias("start"), high.alias("end")))
        return F.struct(high.alias("at"), F.when(part["size"] >= rule.least, F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    return F.aggregate(parts, start, step, lambda state: state["spans"])


def _named(spans: Column, rank: int, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end")))


def of_kinds(secrets: Column, *kinds: str) -> Column:
    """The spans of these kinds."""
    return F.filter(secrets, lambda s: s["kind"].isin(*kinds))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add secrets, an array of (start, rank, kind, end) in order, to a table with a text
    column. rank is the rule's place in the list, which orders spans with the same start."""
    docs = without(docs, "secrets", "kinds", "key")
    possible = candidates(postings(docs, rules), rules)
    keyed = docs.withColumn("key", row_key(docs)).join(possible, "key", "left").drop("key")
    none = F.array().cast("array<struct<start:int,end:int>>")
    spans = []
    for rank, rule in enumerate(rules):
        # A cheap test for one match of sufficient length spares most texts the positions.
        wanted = F.array_contains(F.coalesce("kinds", F.array().cast("array<string>")), rule.kind) \
            if trigram_query(rule) else F.col("text").rlike(f"{rule.pattern[:-1]}{{{rule.least},}}") \
            if rule.pattern.endswith("]+") and not rule.group else F.col("text").rlike(rule.pattern)
        found = F.when(wanted, matches(rule)).otherwise(none)
        spans.append(_named(found, rank, rule.kind))
    return keyed.withColumn("secrets", F.array_sort(F.concat(*spans))).drop("kinds")


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Replace every secret in the text by its kind in brackets; spans that overlap go as one."""
    def step(state: Column, span: Column) -> Column:
        between = F.when(span["start"] >= state["at"], F.concat(
            F.substring("text", state["at"] + 1, span["start"] - state["at"]), F.lit("["), span["kind"], F.lit("]"))) \
            .otherwise(F.lit(""))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["text"], between).alias("text"))

    clean = F.aggregate("secrets", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step,
                        lambda state: F.concat(state["text"], F.substring("text", state["at"] + 1, F.length("text"))))
    return find_secrets(docs, rules).withColumn("text", F.when(F.size("secrets") > 0, clean).otherwise(F.col("text"))) \
        .drop("secrets")


def digest(secrets: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: counts and places of the secrets in its text."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = ("assign", "access", "hex")
    return found.select(
        "doc_id", *[F.size(of_kinds(F.col("secrets"), kind)).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(digest(of_kinds(F.col("secrets"), *base)), 256).alias("base_sha256"),
        digest(F.col("secrets")).alias("spans"))
