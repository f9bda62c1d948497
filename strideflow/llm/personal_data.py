"""Personal data in documents: known forms by pattern, further identifiers by their context.

Four kinds have a recognisable form: e-mail addresses, IP addresses, card numbers and phone
numbers. The ones found are seeds. The one to three words in front of a seed make lexical
patterns, such as "call me at". The same patterns also stand in front of strings that look
like identifiers but have no known form, such as a phone number without its country code.

Spark builds the graph of patterns and distinct values and scores it in rounds. A pattern's
score for a kind is the share of that kind among its values, lowered when there are few of
them; values of unknown kind count half against it, and less the surer they are. A pattern
with a high score and enough values is trusted, and a value is as sure as the trusted patterns
in front of it make it. Values that end up sure enough are reported wherever they occur.
Copies of a document add nothing to a score, since values count once per pattern.

Texts are read once; what is stored and shuffled are only the identifiers and their contexts.

Defined results: a null or empty text has no personal data; positions count code points from
0, the end exclusive; repeated rows each get their spans; a table without seeds teaches no
pattern; other columns are not returned.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strideflow.llm.frames import add_columns, join_few, read_table
from strideflow.workspace import new_run_dir

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# Starting only where a run of digits starts finds the same matches without rereading long runs.
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT_OR_AT = re.compile(r"[0-9@]")
#: Strings that may be identifiers: neighbouring words that each hold a digit, or a word with an @.
_LOOKALIKE = re.compile(r"(?<!\S)\S*?[0-9@]\S*(?:\x20\S*?[0-9]\S*)*")
_EDGES = "\"'`.,;:!?()[]{}<>|*#$%&="

#: Words in front of an identifier that make patterns, and how far back they are looked for.
CONTEXT_WORDS, CONTEXT_CHARS = 3, 80
#: An unknown identifier has this many digits (or an @) at least and characters at most.
LOOKALIKE_DIGITS, LOOKALIKE_CHARS = 4, 40

ROUNDS = 3
#: A pattern is trusted from this score on, if so many (weighted) values of the kind support it.
MIN_SCORE, MIN_SUPPORT = 0.75, 5.0
#: Added to the number of a pattern's values, so that few values do not make a high score.
PRIOR = 2.0


class Span(NamedTuple):
    kind: int
    start: int
    end: int


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(_LOCAL))
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield Span(0, start, domain.end())
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", done)


def known_forms(text: str) -> list[Span]:
    """Spans with a known form, by kind and then by place."""
    if not _DIGIT_OR_AT.search(text):
        return []
    spans = list(_emails(text))
    spans += [Span(1, *m.span()) for m in _IP.finditer(text)
              if all(len(part := g.lstrip("0")) <= 3 and int(part or 0) <= 255 for g in m.groups())]
    for m in _CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans.append(Span(2, *m.span()))
    spans += [Span(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m.group())) <= 15]
    return spans


def lookalikes(text: str, known: list[Span]) -> Iterator[tuple[int, int]]:
    """Spans that may be identifiers and do not touch a known one."""
    taken = sorted((s.start, s.end) for s in known)
    place = 0
    for m in _LOOKALIKE.finditer(text):
        word = m.group()
        start = m.start() + len(word) - len(word.lstrip(_EDGES))
        end = m.start() + len(word.rstrip(_EDGES))
        while place < len(taken) and taken[place][1] <= start:
            place += 1
        if end - start > LOOKALIKE_CHARS or (place < len(taken) and taken[place][0] < end):
            continue
        word = text[start:end]
        if "@" in word or sum("0" <= c <= "9" for c in word) >= LOOKALIKE_DIGITS:
            yield start, end


def contexts(text: str, start: int) -> list[str]:
    """The last word, the last two and the last three words before a place, in lower case."""
    low = max(0, start - CONTEXT_CHARS)
    words = text[low:start].lower().split()
    if low:
        words = words[1:]  # it may have lost its beginning
    return [" ".join(words[-n:]) for n in range(1, min(len(words), CONTEXT_WORDS) + 1)]


_FOUND = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()),
                             ("value", pa.string()), ("patterns", pa.list_(pa.string()))]))


def _identifiers(text: str | None) -> list[tuple]:
    """Every known (kind 0 to 3) and possible (kind -1) identifier with its value and contexts."""
    if not text:
        return []
    known = known_forms(text)
    if not known and not _DIGIT_OR_AT.search(text):
        return []
    spans = known + [Span(-1, *s) for s in lookalikes(text, known)]
    return [(*s, text[s.start:s.end], contexts(text, s.start)) for s in spans]


def identifiers(docs: DataFrame, key: str, text: str, path: str) -> DataFrame:
    """Write per row its key, a hash of its text and its identifiers with their contexts."""
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([_identifiers(t.as_py()) for t in batch.column(text)], _FOUND)]

    rows = docs.select(F.col(key), F.xxhash64(text).alias("text_hash"), F.col(text))
    fields = "found array<struct<kind:int,start:int,end:int,value:string,patterns:array<string>>>"
    add_columns(rows, fields, compute, drop=(text,)).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def pattern_graph(found: DataFrame, path: str) -> DataFrame:
    """Write one row per pattern and distinct value: (pattern, value, seed), seed being the
    value's kind if it has a known form, else -1."""
    each = found.select(F.explode("found").alias("f")).select("f.kind", "f.value", F.explode("f.patterns").alias("pattern"))
    each.groupBy("pattern", "value").agg(F.max("kind").alias("seed")).write.parquet(path)
    return found.sparkSession.read.parquet(path)


def _by_kind(value) -> list[Column]:
    return [value(k).alias(f"s{k}") for k in range(len(KINDS))]


def trusted_patterns(graph: DataFrame, sure: DataFrame | None) -> DataFrame:
    """(pattern, s0..s3): the score of each trusted pattern for its kind, 0 for the others.

    sure holds how certain the values of unknown kind are so far: (value, s0..s3).
    """
    if sure is None:
        scored = graph.select("pattern", "seed", *_by_kind(lambda k: (F.col("seed") == k).cast("double")))
    else:
        joined = join_few(graph, sure, "value", "left")
        scored = joined.select("pattern", "seed", *_by_kind(lambda k: F.when(
            F.col("seed") < 0, F.coalesce(F.col(f"s{k}"), F.lit(0.0))).otherwise((F.col("seed") == k).cast("double"))))
    best = F.greatest(*[F.col(f"s{k}") for k in range(len(KINDS))])
    weight = F.when(F.col("seed") >= 0, 1.0).otherwise(0.5 + best / 2)
    sums = scored.groupBy("pattern").agg(F.sum(weight).alias("values"), *_by_kind(lambda k: F.sum(f"s{k}")))
    score = [F.col(f"s{k}") / (F.col("values") + PRIOR) for k in range(len(KINDS))]
    trusted = [(F.col(f"s{k}") >= MIN_SUPPORT) & (score[k] >= MIN_SCORE) for k in range(len(KINDS))]
    return sums.select("pattern", *_by_kind(lambda k: F.when(trusted[k], score[k]).otherwise(0.0))) \
        .where(F.greatest(*[F.col(f"s{k}") for k in range(len(KINDS))]) > 0)


def unseen_values(graph: DataFrame, patterns: DataFrame) -> DataFrame:
    """(value, s0..s3): how sure the trusted patterns make each value of unknown kind."""
    return join_few(graph.where("seed < 0").select("pattern", "value"), patterns, "pattern", "inner") \
        .groupBy("value").agg(*_by_kind(lambda k: 1 - F.exp(F.sum(F.log1p(-F.col(f"s{k}"))))))


def learn_values(graph: DataFrame, path: str, rounds: int = ROUNDS) -> DataFrame:
    """Score patterns and values in turns; return the values found: (value, kind).

    Each round's patterns and values are written below path.
    """
    spark, sure = graph.sparkSession, None
    for i in range(rounds):
        trusted_patterns(graph, sure).write.parquet(f"{path}/patterns-{i}")
        unseen_values(graph, spark.read.parquet(f"{path}/patterns-{i}")).write.parquet(f"{path}/values-{i}")
        sure = spark.read.parquet(f"{path}/values-{i}")
    best = F.greatest(*[F.struct(F.col(f"s{k}").alias("score"), F.lit(-k).alias("order")) for k in range(len(KINDS))])
    return sure.select("value", best.alias("best")).where(F.col("best.score") >= MIN_SCORE) \
        .select("value", (-F.col("best.order")).alias("kind"))


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, known, learned) per row of docs: arrays of (kind, start, end), sorted; kind is a
    place in KINDS. known have a known form, learned were found by their context."""
    path = new_run_dir(docs.sparkSession, "personal-data")
    rows = identifiers(docs, key, text, f"{path}/identifiers")
    learned = learn_values(pattern_graph(rows, f"{path}/graph"), path)
    possible = rows.select(key, "text_hash", F.explode("found").alias("f")).where("f.kind < 0") \
        .select(key, "text_hash", "f.start", "f.end", "f.value")
    spans = join_few(possible, learned, "value", "inner").groupBy(F.col(key).alias("_key"), F.col("text_hash").alias("_hash")) \
        .agg(F.array_sort(F.collect_set(F.struct("kind", "start", "end"))).alias("learned"))
    known = F.transform(F.filter("found", lambda f: f["kind"] >= 0), lambda f: F.struct(f["kind"], f["start"], f["end"]))
    return rows.select(key, "text_hash", known.alias("known")) \
        .join(spans, F.col(key).eqNullSafe(F.col("_key")) & (F.col("text_hash") == F.col("_hash")), "left") \
        .select(key, "known", F.coalesce("learned", F.array().cast("array<struct<kind:int,start:int,end:int>>")).alias("learned"))


def _listed(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _count(spans: str, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: counts and places of the personal data in its text."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        *[_count("known", k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)],
        F.sha2(_listed(F.col("known")), 256).alias("base_sha256"),
        _listed(F.array_sort(F.concat("known", "learned"))).alias("spans"))
