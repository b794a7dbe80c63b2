"""License notices in texts, found by votes for the diagonals on which they lie.

All pairs of consecutive words of the texts are joined by hash to the pairs of known licenses. A match votes for the offset
between its place in the text and its place in the license. Votes are counted by text, license and offset, and neighbouring
offsets are merged, as words added or left out shift the rest of a copy. Only merged spans with enough votes are
verified: their pairs must follow the order of the license. Where several licenses fit the same words, the one that
explains most of them counts, so that licenses with similar texts are told apart.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapline.llm.license_texts import TEXTS
from tapline.llm.quality_rules import _bound
from tapline.llm.storage import stored

# Short names of licenses as texts mention them; each place with exactly these words counts.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Openings of notices, which may stand alone, and short names. Short ones must be complete.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
    " documentation files the software to deal in the software without restriction": "mit",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general": "gpl",
    "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser": "lgpl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu affero": "agpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the"
    " following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "mozilla public license": "mpl",
    "cc by 4 0": "cc-by",
    "cc by sa 4 0": "cc-by-sa",
    "cc by nc 4 0": "cc-by-nc",
    "cc by nd 4 0": "cc-by-nd",
    "all rights reserved": "proprietary",
}
FUZZY_WORDS = 12  # notices of at least so many words may be incomplete
LEAST_SHARE = 0.7
SPANS = "array<struct<start: int, stop: int, size: int>>"


def license_words(text: Column) -> Column:
    """Lower-case words of letters, digits and characters beyond ASCII; a null text has none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _pairs(words: Column) -> Column:
    """Place, words and hash of every pair of consecutive words."""
    return _bound(words, lambda words: F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
        lambda word, at: F.struct(
            at.alias("at"), word.alias("word"), F.get(words, at + 1).alias("next"), F.xxhash64(word, F.get(words, at + 1)).alias("pair")),
    ))


def _templates(spark: SparkSession) -> DataFrame:
    """The word pairs of all names, notices and license texts: a few thousand rows."""
    texts = [*(PHRASES | NOTICES).items(), *((text, label) for label, text in TEXTS.items())]
    known = [(n, text, label, text in PHRASES) for n, (text, label) in enumerate(texts)]
    return (
        spark.createDataFrame(known, "template int, text string, label string, phrase boolean")
        .withColumn("words", license_words(F.col("text"))).withColumn("pairs", _pairs(F.col("words")))
        .select(F.struct("template", "label", "phrase", F.size("words").alias("words"), F.size("pairs").alias("pairs")).alias("license"),
                F.explode("pairs").alias("t"))
    )


def _copies_among(votes: list[tuple[int, int]], words: int, pairs: int) -> list[tuple[int, int, int]]:
    """First word, end and number of pairs of each copy of a license of so many words and pairs.

    votes are (place in text, place in license), in order of the text, and of falling places in the license where one pair of
    words stands for several.
    """

    def copy_from(first: int) -> tuple[int, int]:
        """Most pairs in order that a copy beginning with this vote has, and where it ends."""
        at, place = votes[first]
        rising, end = [place], at
        for i in range(first + 1, len(votes)):
            later, other = votes[i]
            if later - at > 2 * words:
                break
            if other > place and abs(later - other - at + place) <= words:
                rank = bisect_left(rising, other)
                if rank == len(rising):
                    end = later
                rising[rank:rank + 1] = [other]
        return len(rising), end

    found, first = [], 0
    while first < len(votes):
        size, end = copy_from(first)
        if size / pairs < LEAST_SHARE:
            first += 1
            continue
        # A stray pair may stand before the copy, so the last of the best beginnings counts.
        size, best = max((copy_from(i)[0], i) for i in range(first, bisect_right(votes, end, key=itemgetter(0))))
        end = copy_from(best)[1]
        if best > first:
            found += _copies_among(votes[first:best], words, pairs)
        found.append((max(votes[best][0] - votes[best][1], 0), end + 2, size))
        first = bisect_right(votes, end, key=itemgetter(0))
    return found


def _verify(offsets: list, words: int, pairs: int) -> list[tuple[int, int, int]]:
    """The copies of a license on neighbouring offsets, each with the places in the license that voted for it."""
    votes = [(row.offset + place, place) for row in offsets for place in row.places]
    return _copies_among(sorted(votes, key=lambda vote: (vote[0], -vote[1])), words, pairs)


def _best_of_overlapping(spans: DataFrame) -> DataFrame:
    """Of spans that share words, directly or through others, the one that explains most pairs."""
    along = Window.partitionBy("doc_id").orderBy("start", "stop", "license")
    reach = F.max("stop").over(along.rowsBetween(Window.unboundedPreceding, -1))
    apart = spans.withColumn("apart", F.when(F.col("start") < reach, 0).otherwise(1)).withColumn("place", F.sum("apart").over(along))
    fit = F.struct("size", F.col("size") / F.col("license.pairs"))
    return apart.withColumn("best", F.max(fit).over(Window.partitionBy("doc_id", "place"))).where(fit == F.col("best")).select(spans.columns)


def license_spans(docs: DataFrame) -> DataFrame:
    """Find licenses in docs (doc_id, text): doc_id, label, phrase, start and share.

    phrase tells short names, which always count, from notices and whole texts; start is the span's first word, counted
    from 0, and share the part of the license's word pairs that was found. Documents are told apart by doc_id: repeated
    rows count once and those without doc_id are left out. A null text has no words. Other columns are ignored.
    """
    found = docs.where("doc_id IS NOT NULL").select(
        "doc_id", F.explode(_pairs(license_words(F.col("text")))).alias("w")
    ).select("doc_id", "w.at", "w.word", "w.pair")
    templates = _templates(docs.sparkSession)
    diagonals = stored(
        found.join(F.broadcast(templates), (found.pair == templates.t.pair) & (found.word == templates.t.word))
        .groupBy("doc_id", "license", (F.col("at") - F.col("t.at")).alias("offset"))
        .agg(F.collect_set("t.at").alias("places")), "license-votes",
    )
    pairs, words, votes = F.col("license.pairs"), F.col("license.words"), F.size("places")
    fuzzy = words >= FUZZY_WORDS
    complete = diagonals.where(~fuzzy & (votes == pairs)).select(
        "doc_id", "license", F.col("offset").alias("start"), (F.col("offset") + words).alias("stop"), votes.alias("size"))
    along = Window.partitionBy("doc_id", "license").orderBy("offset")
    gap = F.col("offset") - F.lag("offset").over(along)
    merged = (
        diagonals.where(fuzzy).withColumn("gap", gap).withColumn("group", F.count_if(F.col("gap") >= words).over(along))
        .groupBy("doc_id", "license", "group").agg(F.collect_list(F.struct("offset", "places")).alias("offsets"))
        .where(F.size(F.array_distinct(F.flatten("offsets.places"))) >= LEAST_SHARE * pairs)
    )
    verify = F.udf(lambda offsets, words, pairs: _verify(offsets, words, pairs), SPANS)
    partial = merged.select("doc_id", "license", F.inline(verify("offsets", words, pairs)))
    spans = complete.union(partial)
    named = F.col("license.phrase")
    return spans.where(named).union(_best_of_overlapping(spans.where(~named))).select(
        "doc_id", "license.label", "license.phrase", "start", (F.col("size") / F.col("license.pairs")).alias("share"))
