"""License notices in documents, found by votes on diagonals.

Every run of K consecutive words of every text becomes a hash, and a join finds the
places of known notices with the same hash. A match at word p of the text and word q
of the notice votes for the diagonal p - q; a notice that stands in the text puts all
its votes on one diagonal. Votes are counted per diagonal, diagonals at most SHIFT
apart are merged (a word was added or left out), and a merged span counts if enough
of the notice's words are covered and the span is not much longer than the notice.
Licenses of one family differ in a word or two, so the parts of a notice that tell them
apart stand in brackets and have to occur word for word.

The notices are a short fixed list, so their table is broadcast. The texts' hashes
are joined where the texts are read; only matches are shuffled.

Defined results: a null or empty text has no words and no labels; repeated rows each
get a result. Rows are numbered where they are read, so pass a stored table.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strideflow.llm.frames import add_columns, read_table
from strideflow.llm.words import ALPHANUMERIC, hashed_words, ngrams

K = 3
#: Diagonals up to so many words apart belong to the same span.
SHIFT = 2
#: Share of a notice's words that a span has to cover, and its greatest length in notices.
MIN_COVERED = 0.9
MAX_STRETCH = 1.3

#: Phrases that name a license outright: they count wherever their words are consecutive.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
_GNU_HEADER = ("it under the terms of the [{name}] as published by the free software foundation [either version {version}] of the "
               "license or at your option any later version")
_GNU_ONLY = "it under the terms of the [{name}] as published by the free software foundation [version {version} of the license]"
_AS_IS = ("in no event shall the authors or copyright holders be liable for any claim damages or other liability whether in an action "
          "of contract tort or otherwise arising from out of or in connection with the software or the use or other dealings in the software")
_BSD_DISCLAIMER = (
    "this software is provided by the copyright holders and contributors as is and any express or implied warranties including but "
    "not limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall "
    "the copyright holder or contributors be liable for any direct indirect incidental special exemplary or consequential damages")
#: Naming lines, standard headers and texts of well-known licenses, as words in lower case. A
#: long license text is known by its opening.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files "
    "the software to deal in the software without restriction including without limitation the rights to use copy modify merge "
    "publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do "
    "so subject to the following conditions": "mit",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software "
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of "
    "merchantability fitness for a particular purpose and noninfringement " + _AS_IS: "mit",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided "
    "that the above copyright notice and this permission notice appear in all copies": "isc",
    "this is free and unencumbered software released into the public domain anyone is free to copy modify publish use compile sell "
    "or distribute this software either in source code form or as a compiled binary for any purpose commercial or non commercial and "
    "by any means": "unlicense",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org "
    "[licenses license 2 0] unless required by applicable law or agreed to in writing software distributed under the license is "
    "distributed on an as is basis without warranties or conditions of any kind either express or implied": "apache-2",
    "[apache license version 2 0] january 2004 http www apache org licenses terms and conditions for use reproduction and "
    "distribution 1 definitions license shall mean the terms and conditions for use reproduction and distribution as defined by "
    "sections 1 through 9 of this document": "apache-2",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer "
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer "
    "in the documentation and or other materials provided with the distribution": "bsd",
    _BSD_DISCLAIMER: "bsd",
    "this source code form is subject to the terms of the [mozilla public license] v 2 0 if a copy of the mpl was not distributed "
    "with this file you can obtain one at": "mpl",
    **{header.format(name=f"gnu {kind}general public license", version=version): label
       for kind, version, label in (("", "2", "gpl-2"), ("", "3", "gpl-3"), ("lesser ", "2 1", "lgpl"), ("lesser ", "3", "lgpl"),
                                    ("affero ", "3", "agpl"))
       for header in (_GNU_HEADER, _GNU_ONLY)},
    "the licenses for most software are designed to take away your freedom to share and change it by contrast the [gnu general public "
    "license is intended] to guarantee your freedom to share and change free software": "gpl-2",
    "the [gnu general public license is a free] copyleft license for software and other kinds of works": "gpl-3",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "licensed under the gnu general public license version 3": "gpl-3",
    "licensed under the gnu general public license version 2": "gpl-2",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "all rights reserved": "all-rights-reserved",
}


def notice_table(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per run of K words of each notice: its hash, its place, and the places (fixed)
    of all runs that lie in brackets."""
    rows = []
    for i, (text, label) in enumerate([*phrases.items(), *notices.items()]):
        fixed, at = [], 0
        for part, piece in enumerate(re.split(r"[\[\]]", text)):
            n = len(piece.split())
            if part % 2 and n < K:
                raise ValueError(f"a part in brackets needs {K} words at least: {piece!r}")
            fixed += range(at, at + n - K + 1) if part % 2 else []
            at += n
        (found,) = hashed_words(pa.array([text]), ALPHANUMERIC)
        if len(found.words) < K:
            raise ValueError(f"a notice needs {K} words at least: {text!r}")
        rows += [(i, label, i < len(phrases), len(found.words), fixed, at, h)
                 for at, h in enumerate(ngrams(found.words, K).view(np.int64).tolist())]
    return spark.createDataFrame(
        rows, "notice int, label string, is_phrase boolean, notice_words int, fixed array<int>, at int, run long")


def word_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words and runs, the hash of the K words from each position."""
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        counts, lengths, runs = [], [], []
        for found in hashed_words(batch.column(text), ALPHANUMERIC):
            own = np.diff(found.bounds)
            counts.append(own)
            lengths.append(np.maximum(own - K + 1, 0))
            runs += [ngrams(found.words[a:b], K) for a, b in zip(found.bounds[:-1], found.bounds[1:]) if b - a >= K]
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(lengths))]).astype(np.int32)
        values = np.concatenate(runs) if runs else np.zeros(0, np.uint64)
        return [pa.array(np.concatenate(counts)), pa.ListArray.from_arrays(offsets, values.view(np.int64))]

    return add_columns(docs, "n_words long, runs array<long>", compute, drop=(text,))


def license_spans(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """One row per document (doc_id, text) and span of a license notice, and one with a
    null label for a document's start: row, doc_id, n_words, label, is_phrase,
    first_word, last_word (of the span, from 0) and covered (share of the notice's words)."""
    known = F.broadcast(notice_table(docs.sparkSession, phrases, notices))
    runs = word_runs(docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id()))
    votes = runs.select("row", "doc_id", "n_words", F.posexplode_outer("runs").alias("place", "run")) \
        .join(known, "run", "left").where("notice IS NOT NULL OR coalesce(place, 0) = 0") \
        .select("row", "doc_id", "n_words", "notice", "label", "is_phrase", "notice_words", "fixed", "at", "place",
                (F.col("place") - F.col("at")).alias("diagonal")).repartition("row")
    start = votes.where("coalesce(place, 0) = 0").select(
        "row", "doc_id", "n_words", F.lit(None).cast("string").alias("label"), F.lit(None).cast("boolean").alias("is_phrase"),
        *[F.lit(None).cast(kind).alias(c) for c, kind in (("first_word", "long"), ("last_word", "long"), ("covered", "double"))])
    by_diagonal = Window.partitionBy("row", "notice").orderBy("diagonal")
    # A phrase has to stand word for word, so its diagonals are never merged.
    apart = F.col("is_phrase") | (F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > SHIFT)
    covered = F.size(F.array_distinct(F.flatten(F.collect_set(F.sequence("at", F.col("at") + K - 1))))) / F.col("notice_words")
    spans = votes.where("notice IS NOT NULL") \
        .withColumn("new", F.when(F.col("diagonal") == F.lag("diagonal").over(by_diagonal), 0)
                    .otherwise(F.coalesce(apart, F.lit(True)).cast("int"))) \
        .withColumn("span", F.sum("new").over(by_diagonal.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy("row", "doc_id", "n_words", "notice", "label", "is_phrase", "notice_words", "fixed", "span") \
        .agg(F.min("place").cast("long").alias("first_word"), (F.max("place") + K - 1).cast("long").alias("last_word"),
             covered.alias("covered"), F.collect_set("at").alias("found")) \
        .where(F.size(F.array_except("fixed", "found")) == 0) \
        .where(F.when(F.col("is_phrase"), F.col("covered") == 1).otherwise(
            (F.col("covered") >= MIN_COVERED)
            & (F.col("last_word") - F.col("first_word") + 1 <= MAX_STRETCH * F.col("notice_words"))))
    return start.unionByName(spans.select(start.columns))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, places of license phrases, and the licenses it names."""
    def labels(of):
        return F.array_join(F.array_sort(F.collect_set(F.when(of, F.col("label")))), ",")

    phrase = F.coalesce("is_phrase", F.lit(False))
    return license_spans(read_table(spark, data_dir, "documents")).groupBy("row", "doc_id").agg(
        F.max("n_words").alias("n_words"), F.count_if(phrase).alias("n_base"),
        F.min(F.when(phrase, F.col("first_word"))).alias("first_word"),
        F.max(F.when(phrase, F.col("first_word"))).alias("last_word"),
        labels(phrase).alias("base_labels"), labels(F.col("label").isNotNull()).alias("labels"),
        F.coalesce(F.max("covered"), F.lit(0.0)).alias("score")).drop("row")
