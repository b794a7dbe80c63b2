"""Quality rules judged by document and by host.

Each document is measured against a few rules. Their failures are added up by host, and a host's
failure rate is shrunk towards that of all hosts with a beta prior fitted to them, so that a few bad
documents don't condemn a small host. Documents of a host that fails are rejected with it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.llm.storage import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
REPEAT_WINDOW = 3

# Failures of a single document, by rule, over the measures of measure_text.
RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
}
BASE_RULES = ("too_short", "repetitive")


def _bound(value: Column, body) -> Column:
    """body(value) with value computed once, however often body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_window_words(words: Column, width: int = REPEAT_WINDOW) -> Column:
    """Number of words that lie in a window of width words found at least twice in the array.

    Windows are sorted by hash, so equal ones are neighbours; their words are compared to be sure.
    """

    def count(words: Column) -> Column:
        windows = F.transform(
            F.slice(words, 1, F.size(words) - (width - 1)),
            lambda word, at: F.struct(F.xxhash64(word, *(F.get(words, at + i) for i in range(1, width))).alias("hash"), at.alias("at")),
        )
        return _bound(F.sort_array(windows), lambda found: covered(words, found))

    def covered(words: Column, windows: Column) -> Column:
        def same(window: Column, other: Column) -> Column:
            equal = F.slice(words, window["at"] + 1, width) == F.slice(words, other["at"] + 1, width)
            return F.when(window["hash"] == other["hash"], equal).otherwise(False)

        repeated = F.filter(
            windows, lambda w, at: same(w, F.get(windows, at + 1)) | same(w, F.get(windows, at - 1))
        )
        places = F.sort_array(F.transform(repeated, lambda w: w["at"]))
        return _bound(places, lambda places: F.aggregate(
            F.transform(places, lambda p, at: F.least(F.lit(width), F.coalesce(F.get(places, at + 1) - p, F.lit(width)))),
            F.lit(0).cast("long"), lambda total, step: total + step,
        ))

    return F.when(F.size(words) > width, _bound(words, count)).otherwise(F.lit(0).cast("long"))


def measure_text(text: Column) -> Column:
    """A struct of the measures that the rules use, over the whole text; a null text has no words.

    Words are runs without ASCII white space. n_dup_lines counts lines with a word that equal an
    earlier line, n_repeat_words the words in three-word windows found twice or more.
    """

    def measures(text: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        return _bound(
            F.struct(F.array_remove(F.split(text, WHITE_SPACE), "").alias("words"), lines.alias("lines")),
            lambda cut: F.struct(
                F.size(cut.words).cast("long").alias("n_words"),
                F.length(F.array_join(cut.words, "")).cast("long").alias("word_chars"),
                F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
                F.size(cut.lines).cast("long").alias("n_lines"),
                (F.size(cut.lines) - F.size(F.array_distinct(cut.lines))).cast("long").alias("n_dup_lines"),
                repeated_window_words(cut.words).alias("n_repeat_words"),
            ),
        )

    return _bound(F.coalesce(text, F.lit("")), measures)


def _host_failures(measured: DataFrame, max_host_rate: float) -> DataFrame:
    """Hosts whose shrunk failure rate exceeds max_host_rate for some rule."""
    hosts = stored(
        measured.where("host IS NOT NULL").groupBy("host").agg(
            F.count("*").alias("documents"), *(F.sum(F.expr(f"int({rule})")).alias(name) for name, rule in RULES.items())
        ), "hosts",
    )
    spread = hosts.agg(*(
        F.struct(F.avg(F.col(name) / F.col("documents")).alias("mean"),
                 F.var_pop(F.col(name) / F.col("documents")).alias("variance")).alias(name) for name in RULES
    )).first()

    def shrunk(name: str) -> Column:
        mean, variance = spread[name].mean or 0.0, spread[name].variance or 0.0
        # A beta distribution with this mean and variance; at least as strong as two documents.
        strength = min(max(mean * (1 - mean) / variance - 1, 2.0), 1e6) if variance else 1e6
        return (F.col(name) + mean * strength) / (F.col("documents") + strength)

    return hosts.where(reduce(Column.__or__, (shrunk(name) > max_host_rate for name in RULES))).select(
        "host", F.lit(True).alias("host_failed")
    )


def judge_documents(docs: DataFrame, host: str = "source", carry: tuple[str, ...] = ("doc_id",),
                    max_host_rate: float = 0.5) -> DataFrame:
    """Return row (a struct of the carried columns), the measures, base_failed, host_failed and kept.

    docs needs text and the host column. A document is kept unless it fails a base rule itself (too
    short, repetitive) or its host fails: the host's rate of failing some rule, shrunk by the prior, is
    over max_host_rate. Documents with a null host are judged alone. There is a row for each of docs,
    repeated ones included. The documents are measured once and stored; a join by host adds the verdicts.
    """
    measured = stored(
        docs.select(F.struct(*carry).alias("row"), F.col(host).alias("host"), measure_text(F.col("text")).alias("m"))
        .select("row", "host", "m.*"), "measured",
    )
    failed = stored(_host_failures(measured, max_host_rate), "failed-hosts")
    base = reduce(Column.__or__, (F.expr(RULES[name]) for name in BASE_RULES))
    return (
        measured.join(failed, "host", "left")
        .withColumn("base_failed", base)
        .withColumn("host_failed", F.coalesce("host_failed", F.lit(False)))
        .withColumn("kept", ~(F.col("base_failed") | F.col("host_failed")))
    )
