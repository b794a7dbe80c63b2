"""Sampling rates that give a corpus the wanted mix of domains.

A classifier learned from a table of labelled documents gives every document a probability for each domain,
so a document can count partly for several. Rates, the expected number of copies of each document, start at one
and are fitted by projected gradient descent, so that the expected tokens of each domain match their targets. A
round only needs the sum over all documents of their tokens by domain. The rates follow from the rounds' few numbers; they
are stored now and then, so that a round doesn't repeat all earlier ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.llm.storage import stored

FEATURES = 1 << 15
STEPS_AT_ONCE = 10  # rounds after which the rates are stored
LEAST_PROGRESS = 0.01  # the fit ends when a round lowers the squared misses by less than this part
LENGTHS = (1, 4, 16, 64)  # of a gradient step; each round tries all and takes the best


@dataclass(frozen=True)
class DomainModel:
    """A classifier over the domains that had labelled documents, and the names of all domains."""

    domains: list[str]
    present: list[int]
    classifier: LogisticRegressionModel | None


def _with_words(docs: DataFrame) -> DataFrame:
    """Add _words, the distinct lower-case words of text."""
    words = F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+")
    return docs.withColumn("_words", F.array_distinct(F.array_remove(words, "")))


def _vectors(docs: DataFrame) -> DataFrame:
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="_words", outputCol="_features").transform(docs)


def fit_domains(docs: DataFrame, labels: DataFrame, domains: list[str], sample_rows: int = 10_000, seed: int = 3) -> DomainModel:
    """Learn to tell domains apart from docs (doc_id, text) and labels (doc_id, domain).

    The classifier sees a random sample of about sample_rows labelled documents. Labels that aren't
    among domains or are null are ignored. With fewer than two domains labelled there is nothing to learn, and
    every document belongs to the labelled domain, or equally to all.
    """
    labels = labels.where(F.col("domain").isin(domains) & F.col("doc_id").isNotNull()).select("doc_id", "domain")
    rate = sample_rows / max(1, labels.count())
    known = docs.select("doc_id").distinct()
    sample = stored(labels.where(F.rand(seed) < rate).dropDuplicates(["doc_id"]).join(known, "doc_id", "left_semi"), "labelled")
    present = sorted(domains.index(r.domain) for r in sample.select("domain").distinct().collect())
    if len(present) < 2:
        return DomainModel(domains, present or list(range(len(domains))), None)
    number = F.array_position(F.lit([domains[i] for i in present]), F.col("domain")) - 1
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # about sample_rows rows
    # Stored, so that the learner's many rounds run over the sample's few partitions, not over those of all documents.
    training = stored(_vectors(_with_words(rows)).select("_features", number.cast("double").alias("label")), "training")
    learner = LogisticRegression(featuresCol="_features", family="multinomial", maxIter=30, regParam=0.02)
    return DomainModel(domains, present, learner.fit(training))


def domain_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Add _posterior, an array with the probability of each domain, to docs (text, ...)."""
    if model.classifier is None:
        share = [1 / len(model.present) if i in model.present else 0.0 for i in range(len(model.domains))]
        return docs.withColumn("_posterior", F.lit(share))
    model.classifier.setFeaturesCol("_features").setPredictionCol("").setRawPredictionCol("").setProbabilityCol("_probability")
    found = vector_to_array("_probability")
    spread = [found[model.present.index(i)] if i in model.present else F.lit(0.0) for i in range(len(model.domains))]
    return model.classifier.transform(_vectors(_with_words(docs))).withColumn("_posterior", F.array(*spread)).drop(
        "_words", "_features", "_probability")


def _rates(posteriors: np.ndarray, rates: np.ndarray, steps: list[np.ndarray], whole: int | None) -> np.ndarray:
    """Rates after some more gradient steps, each projected back to what is allowed.

    That is at least 0, and at least 1 for documents most likely of the domain whole.
    """
    least = np.zeros(len(rates)) if whole is None else (posteriors.argmax(axis=1) == whole).astype(float)
    for step in steps:
        rates = np.maximum(rates - posteriors @ step, least)
    return rates


def rate_of(posterior: Column, rate: Column, steps: list[np.ndarray], whole: int | None) -> Column:
    """The rate of a document with the given domain probabilities after some more gradient steps."""
    return F.pandas_udf(
        lambda p, r: pd.Series(_rates(np.stack(p), r.to_numpy(), steps, whole) if len(p) else np.zeros(0)), "double")(posterior, rate)


def fit_rates(scored: DataFrame, shares: dict[str, float], domains: list[str], whole: int | None = None,
              tolerance: float = 1e-3) -> tuple[list[np.ndarray], list[float]]:
    """Gradient steps that bring the tokens of each domain to its share of all tokens, and what each still misses.

    scored has _tokens and _posterior. Misses are measured relative to a domain's tokens, which bounds
    the curvature by one, so a step of one never overshoots; each round also tries longer ones. The fit ends when no domain misses its target by more
    than tolerance of all tokens, or when rounds bring no more progress because targets are out of reach, for instance of
    a domain without documents. Misses are parts of all tokens, above 0 for too many. Domains without a share have no
    target: what documents of the others hold of them doesn't count.
    """
    wanted = np.array([shares[d] > 0 for d in domains])
    rates = scored.select("_tokens", "_posterior", F.lit(1.0).alias("_rate"))

    def totals(steps: list[np.ndarray], last: list[np.ndarray]) -> np.ndarray:
        """Tokens by domain after the steps and each of the last ones."""
        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums = np.zeros((len(last), len(domains)))
            for batch in batches:
                if len(batch):
                    posteriors, tokens = np.stack(batch["_posterior"]), batch["_tokens"].to_numpy()
                    now = _rates(posteriors, batch["_rate"].to_numpy(), steps, whole)
                    sums += [(tokens * _rates(posteriors, now, [step], whole)) @ posteriors for step in last]
            yield pd.DataFrame({"cell": range(sums.size), "tokens": sums.ravel()})

        found = rates.mapInPandas(add, "cell int, tokens double").groupBy("cell").agg(F.sum("tokens").alias("tokens")).collect()
        tokens = {r.cell: r.tokens for r in found}
        return np.array([tokens.get(i, 0.0) for i in range(len(last) * len(domains))]).reshape(len(last), -1) * wanted

    now = totals([], [np.zeros(len(domains))])[0]
    everything = now.sum()
    if not everything:
        return [], [0.0] * len(domains)
    target = np.array([shares[d] for d in domains]) / sum(shares.values()) * everything
    scale = np.maximum(now, 1e-6 * everything)
    steps: list[np.ndarray] = []
    stored_steps, left = 0, ((now - target) ** 2 / scale).sum()
    while np.abs(now - target).max() > tolerance * everything:
        tries = [(now - target) / scale * length for length in LENGTHS]
        found = totals(steps[stored_steps:], tries)
        misses = ((found - target) ** 2 / scale).sum(axis=1)
        best = misses.argmin()
        if misses[best] > left * (1 - LEAST_PROGRESS):
            break
        steps.append(tries[best])
        now, left = found[best], misses[best]
        if len(steps) - stored_steps == STEPS_AT_ONCE:
            rates = stored(rates.withColumn("_rate", rate_of(F.col("_posterior"), F.col("_rate"), steps[stored_steps:], whole)), "rates")
            stored_steps = len(steps)
    return steps, ((now - target) / everything).tolist()


def _unwanted(posterior: Column, shares: dict[str, float], domains: list[str]) -> Column:
    """Whether a document most likely belongs to a domain without a share."""

    def most(wanted: bool) -> Column:
        return F.greatest(F.lit(0.0), F.lit(0.0), *(posterior[i] for i, d in enumerate(domains) if (shares[d] > 0) == wanted))

    return most(False) > most(True)


def mix_to_targets(
    docs: DataFrame, labels: DataFrame, shares: dict[str, float], keep: list[str] | None = None, whole: str | None = None,
    tokens: Column | None = None,
) -> DataFrame:
    """Return row (a struct of the columns of docs in keep, or of all), tokens, posterior (by domain), rate, copies and missed.

    docs needs doc_id and text. shares gives each domain's part of all tokens; tokens is the number of tokens of a
    document, its length in characters if left out. Documents most likely of a domain with a share of 0 get rate 0,
    unless the labels name one domain only. Those most likely of the domain whole get a rate of at least 1, even if that
    domain then exceeds its share. missed, the same in all rows, tells by which part of all tokens each domain misses
    its target. copies is the rate rounded up or down at random by a hash of the document, so that its expected value is
    the rate. A null text has no tokens; it and ones without known words get a rate like any other. Repeated rows
    get equal rates.
    """
    domains = sorted(shares)
    least = domains.index(whole) if whole else None
    model = fit_domains(docs, labels, domains)
    counted = docs.select(
        F.struct(*(keep or docs.columns)).alias("row"), "doc_id", "text",
        F.coalesce(tokens if tokens is not None else F.length("text"), F.lit(0)).cast("long").alias("_tokens"))
    scored = stored(domain_posteriors(counted, model).select("row", "doc_id", "_tokens", "_posterior"), "domains")
    unwanted = _unwanted(F.col("_posterior"), shares, domains) if model.classifier else F.lit(False)
    steps, missed = fit_rates(scored.where(~unwanted), shares, domains, least)
    rate = rate_of(F.col("_posterior"), F.lit(1.0), steps, least)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << 20)) / float(1 << 20)
    return (
        scored.withColumn("rate", F.when(unwanted, 0.0).otherwise(rate))
        .withColumn("copies", (F.floor("rate") + F.when(draw < F.col("rate") - F.floor("rate"), 1).otherwise(0)).cast("int"))
        .select("row", F.col("_tokens").alias("tokens"), F.col("_posterior").alias("posterior"), "rate", "copies", F.lit(missed).alias("missed"))
    )
