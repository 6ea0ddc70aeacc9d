"""License notices inside documents, found by MinHash bands over overlapping text windows.

For each notice, windows of its own length step through every text by half
that length. A window whose minimum under one of the hash functions equals
the notice's minimum under it retrieves the notice, and the share of the
notice's five-word shingles found there then decides. Of different notices
that match in one place, the one with the most matching and fewest missing
words is returned.
Everything runs in Spark's own expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm import tables
from tripscope.llm.license_wordings import short_names, wordings

SHINGLE = 5
MIN_CONTAINMENT = 0.75
#: A notice of fewer shingles must be there word for word: one other word at its end, such as a version, makes it another licence.
SHORT = 4 * SHINGLE
#: A notice that is three quarters there, in a window that misses a quarter of it, still has Jaccard similarity 1/3.
WORST_SIMILARITY = 1 / 3
RETRIEVAL_PROBABILITY = 0.998

#: Lines that state a licence: a tag or field with its name or an expression of names, and a heading that is a name.
STATED = r"(?im)^[^\w\r\n]*(?:SPDX-License-Identifier|licen[cs]e)[\"' \t]*[:=][^\r\n]*"
HEADING = r"(?im)^[^\w\r\n]*\w[\w .,/-]{0,60} licen[cs]e[^\w\r\n]*$"  # no name is longer

#: Headers and grants that are looked for besides the names, GNU headers and full texts of ``license_wordings``.
NOTICES = {
    "Apache-2.0 header": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        "\"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."
    ),
    "MIT grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction"
    ),
}


def bands_needed(similarity: float = WORST_SIMILARITY, probability: float = RETRIEVAL_PROBABILITY) -> int:
    """Bands of one minimum each, so that a window this similar shares one with at least this probability."""
    return math.ceil(math.log(1 - probability) / math.log(1 - similarity))


def _shingles(df: DataFrame, text: str) -> DataFrame:
    """``df`` with ``shingles`` for its text: hashes of each five consecutive words, in lower case without punctuation.

    The generated column ``row`` also keeps Spark from moving later filters
    below this step, where they would split the text anew for every shingle.
    """
    words = F.split(F.trim(F.regexp_replace(F.lower(text), "[^a-z0-9]+", " ")), " ")
    last = F.greatest(F.size("_words") - (SHINGLE - 1), F.lit(0))
    shingles = F.transform(F.slice("_words", F.lit(1), last), lambda _, i: F.xxhash64(F.slice("_words", i + 1, SHINGLE)))
    others = [c for c in df.columns if c != text]
    return df.withColumn("_words", words).select(*others, F.monotonically_increasing_id().alias("row"), shingles.alias("shingles"))


def _least(shingles: Column, band: Column) -> Column:
    """The smallest (hash, shingle) under the hash function of a band."""
    return F.array_min(F.transform(shingles, lambda s: F.struct(F.xxhash64(s, band).alias("hash"), s.alias("shingle"))))


def notice_bands(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """A row for each wording of a notice and band: its shingles, and its minimum. It is as small as the list of wordings.

    Windows of up to three shingles begin at every word, so that one equals the wording and a single band finds it.
    """
    texts = spark.createDataFrame(notices, "notice string, body string")
    last = F.when(F.size("shingles") <= 3, F.lit(0)).otherwise(F.lit(bands_needed() - 1))
    return (
        _shingles(texts, "body")
        .where(F.size("shingles") > 0)
        .withColumn("shingles", F.array_distinct("shingles"))
        .withColumn("band", F.explode(F.sequence(F.lit(0), last)))
        .withColumn("least", _least(F.col("shingles"), F.col("band")))
        .select("notice", F.col("shingles").alias("wanted"), "band", "least.hash", F.col("least.shingle").alias("anchor"))
    )


def _best_in_place(matches: Column) -> Column:
    """The matches that no better match of another notice overlaps; better is more matching shingles, less two for each missing one."""

    def beaten(m: Column) -> Column:
        def beats(o: Column) -> Column:
            better = F.struct(o["score"], o["notice"]) > F.struct(m["score"], m["notice"])
            return (o["notice"] != m["notice"]) & (o["first"] <= m["last"]) & (m["first"] <= o["last"]) & better

        return F.exists(matches, beats)

    return F.filter(matches, lambda m: ~beaten(m))


def stated_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Licences named on a line of their own, such as ``SPDX-License-Identifier: MIT``; rows as :func:`license_notices` has them.

    These names are too short for shingles, so the whole line has to say
    nothing else. ``n_windows`` counts the different lines that name the licence.
    """
    names = F.broadcast(docs.sparkSession.createDataFrame(short_names(), "notice string, name string"))
    body = F.col("_text")
    lines = F.array_distinct(F.concat(F.regexp_extract_all(body, F.lit(STATED), F.lit(0)), F.regexp_extract_all(body, F.lit(HEADING), F.lit(0))))

    def plain(value: Column) -> Column:
        return F.trim(F.regexp_replace(F.lower(value), "[^a-z0-9]+", " "))

    def words_before(line: Column) -> Column:
        before = plain(F.substring(body, F.lit(1), F.position(line, body) - 1))
        return F.when(before == "", 0).otherwise(F.size(F.split(before, " ")))

    stated = F.regexp_replace("line", r"(?i)^[^\w]*(?:SPDX-License-Identifier|licen[cs]e)[\"' \t]*[:=]", "")
    return (
        docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("_text"))
        .where(body.rlike("(?i)licen[cs]e"))
        .select(F.monotonically_increasing_id().alias("row"), "doc_id", F.inline(F.transform(lines, lambda x: F.struct(x.alias("line"), words_before(x).alias("at")))))
        .select("row", "doc_id", "line", "at", F.explode(F.split(stated, r"[()]|\b(?:OR|AND|WITH)\b")).alias("name"))
        .withColumn("name", plain(F.col("name")))
        .join(names, "name")
        .groupBy("row", "doc_id", "notice")
        .agg(F.lit(1.0).alias("containment"), F.min("at").alias("first_word"), F.count_distinct("line").alias("n_windows"))
        .drop("row")
    )


def license_notices(
    docs: DataFrame, notices: dict[str, str] | None = None, doc_id: str = "doc_id", text: str = "text", containment: float = MIN_CONTAINMENT
) -> DataFrame:
    """One row for each document and notice found in it: doc_id, notice, containment, first_word, n_windows.

    ``containment`` is the best share of the notice's shingles in one window,
    ``first_word`` where the first such window begins, counted from 0 (an
    earlier word when the window reaches over the start of the notice).
    Documents without a notice, and null, empty or very short texts, have no
    row. Repeated rows of ``docs`` each get their own. ``notices`` replaces
    the wordings that are looked for, and the :func:`stated_licenses`, which
    are otherwise returned too.
    """
    spark = docs.sparkSession
    bands = notice_bands(spark, list((notices or NOTICES).items()) + ([] if notices else wordings())).collect()  # wordings times bands
    if not bands:
        return spark.createDataFrame([], "doc_id long, notice string, containment double, first_word int, n_windows long")
    templates = spark.createDataFrame(bands, "notice string, wanted array<long>, band int, hash long, anchor long")
    reach = 2 * max(len(b.wanted) for b in bands)
    # A window can only share a minimum with a notice if it holds the shingle that gives it,
    # so only the windows around these shingles need their minima.
    anchors = sorted({b.anchor for b in bands})
    found = _shingles(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("_text")), "_text")
    at = F.filter(F.transform("shingles", lambda s, i: F.when(s.isin(anchors), i)), lambda i: i.isNotNull())
    hits = (
        found.withColumn("at", at)
        .where(F.size("at") > 0)
        .withColumn("hit", F.explode(F.transform("at", lambda i: F.struct(
            i.alias("at"),
            F.element_at("shingles", i + 1).alias("anchor"),
            F.greatest(i - reach, F.lit(0)).alias("from"),
            F.slice("shingles", F.greatest(i - reach, F.lit(0)) + 1, 2 * reach + 1).alias("near"),
        ))))
        .select("row", "doc_id", "hit.*")
    )
    size = F.size("wanted")
    step = F.greatest(F.floor(size / 2), F.lit(1)).cast("int")
    last = F.floor(F.col("at") / step).cast("int")  # the last window that holds the anchor
    first = F.greatest(F.floor((F.col("at") - size) / step).cast("int") + 1, F.lit(0))
    windows = (
        hits.join(F.broadcast(templates), "anchor")
        .withColumn("start", F.explode(F.transform(F.sequence(first, last), lambda w: w * step)))
        .withColumn("window", F.slice("near", F.greatest(F.col("start") - F.col("from"), F.lit(0)) + 1, size))
        .where(_least(F.col("window"), F.col("band"))["hash"] == F.col("hash"))
    )
    begin = F.greatest(F.col("start") - step, F.lit(0))
    wider = F.slice("near", F.greatest(begin - F.col("from"), F.lit(0)) + 1, size + 2 * step)
    n = F.size(F.array_intersect("wanted", wider))
    needed = F.when(size < SHORT, F.lit(1.0)).otherwise(F.lit(containment))
    places = F.filter(F.transform(F.col("wider"), lambda s, i: F.when(F.array_contains("wanted", s), i)), lambda i: i.isNotNull())
    matches = (
        windows.select("row", "doc_id", "notice", "wanted", begin.alias("begin"), wider.alias("wider"), n.alias("n"), (n / size).alias("share"))
        .where(F.col("share") >= needed)
        .withColumn("places", places)
        .select("row", "doc_id", F.struct(
            "notice", "begin", "share",
            (3 * F.col("n") - 2 * F.size("wanted")).alias("score"),
            (F.col("begin") + F.element_at("places", 1)).alias("first"),
            (F.col("begin") + F.element_at("places", -1) + (SHINGLE - 1)).alias("last"),
        ).alias("match"))
    )
    found = (
        matches.groupBy("row", "doc_id")
        .agg(F.collect_set("match").alias("matches"))
        .select("row", "doc_id", F.explode(_best_in_place(F.col("matches"))).alias("match"))
        .select("row", "doc_id", "match.*")
        .groupBy("row", "doc_id", "notice")
        .agg(F.max("share").alias("containment"), F.min("begin").alias("first_word"), F.count_distinct("begin").alias("n_windows"))
        .drop("row")
    )
    return found if notices else found.unionByName(stated_licenses(docs, doc_id, text))


def documents_license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in the documents of a data folder."""
    return license_notices(tables.read(spark, folder, "documents"))
