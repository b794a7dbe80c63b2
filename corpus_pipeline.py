"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and works on all that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm import packing, pii, quality_rules, queries, simhash
from tapline.llm.storage import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or come from a failing source.

    A null text is too short. Repeated rows are judged alike and stay or go together.
    """
    judged = quality_rules.judge_documents(docs, carry=tuple(docs.columns))
    return judged.where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies, once if its row is repeated.

    Rows without doc_id stay. If different texts share a doc_id, they stay as long as one of them is first of its group.
    """
    groups = simhash.near_duplicate_groups(docs, shingle_words=3, max_distance=2)
    ids = groups.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.col("doc_id") == F.col("component_id")).alias("first"), F.count("*").alias("rows"))
    special = stored(ids.where("NOT first OR rows > 1"), "near-duplicates")
    once = docs.join(special, "doc_id", "left_anti").select(docs.columns)
    repeated = special.where("first").select("doc_id")
    if repeated.isEmpty():
        return once
    return once.union(docs.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"]))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind; n_chars, if there is such a column, follows the text. Null texts stay null."""
    redacted = docs.withColumn("text", F.explode(F.array(pii.redact(F.col("text")))))
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return redacted.select(docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out toxic documents; repeat or leave out others so that the domains have their wanted part of all tokens."""
    mixed = queries.mix_documents(spark, docs, data_dir)
    return mixed.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, each piece with its place in a training sequence.

    A null text is an empty document, which is its end token alone. Repeated documents are packed each.
    """
    pieces = packing.token_pieces(docs, queries.default_vocabulary(), queries.SEQUENCE_TOKENS, queries.END_OF_DOCUMENT)
    # Groups hold the token ids here, so they are smaller than for lengths alone.
    return packing.pack_pieces(pieces, queries.SEQUENCE_TOKENS, packing.corpus_size(docs), group_size=16_000_000)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("domain_mix", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of data_dir; each stage's result is a stored table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
