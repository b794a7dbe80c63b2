"""Jobs over the landed corpus tables: each takes (spark, data_dir) and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm import decontamination, language_id, licenses, mixing, neighbours, packing, pii, quality_rules, simhash, warc

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
# Wanted part of all tokens, by what the labels say of a document. No good document is left out for the others.
DOMAIN_SHARES = {"good": 0.9, "poor": 0.1, "toxic": 0.0}
WHOLE_DOMAIN = "good"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model learned from two thirds of the labelled ones.

    held_out marks the documents whose label the model never saw. A text with letters always gets the nearest
    language; rejected tells that it is far from all of that language's learned texts.
    """
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language_id.fit_languages(docs.where(~held_out).select("text", "lang"))
    return docs.select(
        "doc_id", held_out.alias("held_out"), language_id.language_of(F.col("text"), model).alias("found")
    ).select("doc_id", "held_out", F.col("found.nearest").alias("lang_pred"), "found.score", "found.rejected")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near copies that each document belongs to, and its SimHash in hexadecimal."""
    groups = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept, given its own text and its source."""
    return quality_rules.judge_documents(_table(spark, data_dir, "documents")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_failed"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences, with a checksum of its token ids."""
    docs = _table(spark, data_dir, "documents")
    pieces = packing.token_pieces(docs, default_vocabulary(), SEQUENCE_TOKENS, END_OF_DOCUMENT)
    narrow = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids").withColumn("length", F.col("length").cast("long"))
    return packing.pack_pieces(narrow, SEQUENCE_TOKENS, packing.corpus_size(docs))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda span: span.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda span: span.kind.isin(*pii.BASE_KINDS))
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", F.explode(F.array(pii.personal_data(F.col("text")))).alias("found"))  # found once for each document
    return docs.select(
        "doc_id", *(count(kind) for kind in pii.BASE_KINDS),
        F.sha2(pii.describe_spans(base).cast("binary"), 256).alias("base_sha256"),
        pii.describe_spans(F.col("found")).alias("spans"),
        F.coalesce(F.array_max(F.transform("found", lambda span: span.score)), F.lit(0.0)).alias("top_score"),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every vector whose id is divisible by 100."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as compressed WARC files and list the records read back from them."""
    files = warc.write_archives(_table(spark, data_dir, "pages"))
    return warc.read_archives(files).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License names and notices in every document: how many names, where, and the labels of all."""
    docs = _table(spark, data_dir, "documents")

    def labels(of: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(of)), ",")

    named = F.when(F.col("phrase"), F.col("start"))
    found = licenses.license_spans(docs).groupBy("doc_id").agg(
        F.count(named).alias("n_base"), F.min(named).cast("long").alias("first_word"),
        F.max(named).cast("long").alias("last_word"), labels(F.when(F.col("phrase"), F.col("label"))).alias("base_labels"),
        labels(F.col("label")).alias("labels"), F.max("share").alias("score"),
    )
    sized = docs.select("doc_id", F.size(licenses.license_words(F.col("text"))).cast("long").alias("n_words"))
    return sized.join(found, "doc_id", "left").fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def labelled_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id and domain (good, poor or toxic) of the labelled documents."""
    return _table(spark, data_dir, "labels").select(
        "doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
        .alias("domain"))


def mix_documents(spark: SparkSession, docs: DataFrame, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    """docs with the rates of the wanted mix, in tokens of the default vocabulary."""
    return mixing.mix_to_targets(
        docs, labelled_domains(spark, data_dir), DOMAIN_SHARES, keep, WHOLE_DOMAIN, packing.token_count(F.col("text"), default_vocabulary()))


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domain probabilities of every document and the rate at which to sample it for the wanted mix."""
    return mix_documents(spark, _table(spark, data_dir, "documents"), data_dir, keep=["doc_id"]).select(
        "row.doc_id", "tokens", "posterior", "rate", "copies", "missed")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in passages of the benchmark, and of which items."""
    found = decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans")
