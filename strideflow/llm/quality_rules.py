"""Quality rules for documents, as plain DataFrame expressions.

A document is kept if it passes a few fixed rules (enough words, little repetition)
and reads more like trusted text than like the corpus as a whole: its words and word
pairs are hashed into BUCKETS places; two multinomials over these places, one of the
trusted texts and one of all texts, give every word and pair a log-likelihood ratio;
their mean over the document is its score, and a fixed threshold decides.

Copies and near copies of a text count once in both, so being copied often makes no
text look untypical of trusted ones. They are found by keys of small samples of their
word runs: a document counts if it is the first one of every key it has. Every document
gets a score, counted or not.

All counts come from aggregations with partial sums, so a source or text that holds much
of the corpus is no hot key. Only the table of BUCKETS weights goes through the driver.
Trusted texts are a documented sample of labelled rows.

Defined results: a null or empty text has no words, fails the rules and is not kept;
columns named like a result are replaced; repeated rows each get a result. Rows are
numbered where they are read, so fit the weights on a stored table.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strideflow.llm.frames import read_table, without

BUCKETS = 10_000
#: Least mean log-likelihood ratio (nats per word or pair) of a document that is kept.
MIN_SCORE = -0.08
#: Largest number of labelled good documents that stand for trusted text.
TRUSTED_ROWS = 5000
#: Keys of a document. Texts that share 80% of their 5-word runs differ in all with probability 0.003.
COPY_KEYS = 8

_WORD_HASHES = r"transform(array_remove(split(coalesce(text, ''), '[\\x20\\x09-\\x0D]+'), ''), w -> xxhash64(w))"
_PLACES = f"""concat(transform(hashes, h -> cast(pmod(h, {BUCKETS}) as int)),
    transform(hashes, (h, i) -> cast(pmod(xxhash64(h, get(hashes, i + 1)), {BUCKETS}) as int)))"""
#: The 32 smallest hashes of a text's 5-word runs are a sample that near copies largely share.
#: Each key is made of the first three of the sample in an order of its own.
_COPY_KEYS = f"""flatten(transform(array(slice(sort_array(array_distinct(slice(transform(hashes, (h, i) ->
        xxhash64(h, get(hashes, i + 1), get(hashes, i + 2), get(hashes, i + 3), get(hashes, i + 4))),
        1, greatest(size(hashes) - 4, 1)))), 1, 32)), sample ->
    transform(sequence(1, {COPY_KEYS}), k ->
        xxhash64(k, slice(sort_array(transform(sample, h -> xxhash64(h, k))), 1, 3)))))"""
#: Words that stand in a 3-word window found twice or more. Windows are sorted by hash with
#: their place in the low bits, so equal ones are neighbours; each repeated window then adds
#: the words that the one before it doesn't cover. Most texts have none and skip the sort.
_REPEATED = """
CASE WHEN size(windows) = size(array_distinct(windows)) THEN 0L ELSE
  element_at(transform(array(length(bin(size(windows)))), bits ->
    element_at(transform(array(sort_array(transform(windows, (h, i) ->
        (shiftleft(shiftright(h, bits), bits) | cast(i as bigint))))), sorted ->
      element_at(transform(array(sort_array(filter(transform(sorted, (x, i) ->
          CASE WHEN get(windows, cast(x & (shiftleft(1L, bits) - 1) as int))
                  IN (get(windows, cast(get(sorted, i - 1) & (shiftleft(1L, bits) - 1) as int)),
                      get(windows, cast(get(sorted, i + 1) & (shiftleft(1L, bits) - 1) as int)))
               THEN x & (shiftleft(1L, bits) - 1) END), x -> x IS NOT NULL))), places ->
        aggregate(transform(places, (p, i) -> least(3L, coalesce(p - get(places, i - 1), 3L))), 0L, (a, b) -> a + b)
      ), 1)), 1)), 1) END"""


def with_word_hashes(docs: DataFrame) -> DataFrame:
    """Add hashes, one per word of the whole text."""
    return without(docs, "hashes").withColumn("hashes", F.expr(_WORD_HASHES))


def add_text_counts(docs: DataFrame) -> DataFrame:
    """Add the counts that the fixed rules use: n_words, word_chars (characters in words),
    n_symbols, n_dup_lines (lines equal to an earlier one) and n_repeat_words."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return without(docs, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "windows") \
        .withColumn("lines", lines) \
        .withColumn("windows", F.expr("""slice(transform(hashes, (h, i) ->
            xxhash64(h, get(hashes, i + 1), get(hashes, i + 2))), 1, greatest(size(hashes) - 2, 0))""")) \
        .withColumns({
            "n_words": F.size("hashes").cast("long"),
            "word_chars": F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
            "n_repeat_words": F.expr(_REPEATED),
        }).drop("lines", "windows")


def fails_rules() -> Column:
    """Too short, or more than half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def without_copies(docs: DataFrame) -> DataFrame:
    """One document (text, is_trusted) of those that are copies or near copies of each other,
    a trusted one if there is any."""
    numbered = docs.withColumn("row", F.monotonically_increasing_id()) \
        .withColumn("row", F.when(F.col("is_trusted") == 1, -1 - F.col("row")).otherwise(F.col("row")))
    first = with_word_hashes(numbered).select("row", F.explode_outer(F.expr(_COPY_KEYS)).alias("copy_key")) \
        .groupBy("copy_key").agg(F.min("row").alias("row")) \
        .groupBy("row").agg(F.count("*").alias("n")).where(F.col("n") == COPY_KEYS).select("row")
    return numbered.join(first, "row", "left_semi").drop("row")


def likelihood_weights(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Log-likelihood ratio of each place between the trusted documents and all documents,
    copies counted once.

    trusted has the doc_id of at most TRUSTED_ROWS documents."""
    flagged = docs.select("doc_id", "text") \
        .join(F.broadcast(trusted.select("doc_id").distinct().withColumn("is_trusted", F.lit(1))), "doc_id", "left")
    counts = with_word_hashes(without_copies(flagged.select("text", "is_trusted"))).select("is_trusted", F.explode(F.expr(_PLACES)).alias("place")) \
        .groupBy("place").agg(F.count("*").alias("everywhere"), F.count("is_trusted").alias("in_trusted"))
    rows = {r["place"]: r for r in counts.collect()}  # BUCKETS rows at most
    everywhere = sum(r["everywhere"] for r in rows.values()) + BUCKETS
    in_trusted = sum(r["in_trusted"] for r in rows.values()) + BUCKETS
    none = {"everywhere": 0, "in_trusted": 0}
    return [log((rows.get(i, none)["in_trusted"] + 1) / in_trusted) - log((rows.get(i, none)["everywhere"] + 1) / everywhere)
            for i in range(BUCKETS)]


def add_verdict(docs: DataFrame, weights: list[float], min_score: float = MIN_SCORE) -> DataFrame:
    """Add the counts, base_failed (by the fixed rules), quality_score and kept."""
    table = F.split(F.lit(",".join(f"{w:.5f}" for w in weights)), ",").cast("array<double>")
    scored = without(docs, "base_failed", "quality_score", "kept")
    scored = add_text_counts(with_word_hashes(scored)).withColumn("places", F.expr(_PLACES)).drop("hashes")
    total = F.aggregate("places", F.lit(0.0), lambda sum_, place: sum_ + F.get(table, place))
    return scored.withColumn("quality_score", total / F.greatest(F.size("places"), F.lit(1))).drop("places") \
        .withColumn("base_failed", fails_rules()) \
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality_score") >= min_score))


def keep_good(docs: DataFrame, weights: list[float]) -> DataFrame:
    """The documents that are kept, without the added columns."""
    # The row number is no function of the columns, so Spark doesn't move the filter below
    # the projections, where it would compute every count again for each word.
    return add_verdict(docs, weights).withColumn("row_number", F.monotonically_increasing_id()) \
        .where("kept AND row_number >= 0").select(docs.columns)


def trusted_documents(labels: DataFrame, rows: int = TRUSTED_ROWS) -> DataFrame:
    """Ids of at most so many documents labelled good, chosen by a hash of the id."""
    return labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id") \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the counts behind the quality rules and whether it is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    weights = likelihood_weights(docs, trusted_documents(read_table(spark, data_dir, "labels")))
    return add_verdict(docs, weights).drop("text")
