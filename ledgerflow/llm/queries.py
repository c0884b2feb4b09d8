"""The corpus operators applied to a folder of tables, one function of (session, folder) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (
    centroids,
    decontaminate,
    importance,
    language,
    packing,
    passages,
    personal_data,
    quality_model,
    quality_rules,
    secrets,
    simhash,
    token_counts,
    toxicity,
)
from ledgerflow.llm.columns import read_documents
from ledgerflow.sources.tables import read_table, run_folder, table_path


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document and whether the base limits and the learned rules keep it."""
    judged = quality_rules.judge(read_documents(spark, folder), read_table(spark, table_path(folder, "labels")))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *[F.col("counts")[c].alias(c) for c in counts], "base_failed", "kept")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest id among its near-duplicates."""
    return simhash.near_duplicates(read_documents(spark, folder))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat a benchmark item, with the item, the place and the similarity."""
    return decontaminate.find_leaks(read_documents(spark, folder), read_table(spark, table_path(folder, "benchmark")))


def spans_digest(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """From (doc_id, spans): counts of the base kinds, a digest of their spans, and all spans as text."""

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*wanted):
        return F.filter("spans", lambda s: s["kind"].isin(*wanted))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(joined(of(*kinds)), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, found with a new ledger."""
    found = secrets.scan(read_documents(spark, folder), run_folder(spark, "secret-ledger"))
    return spans_digest(found, secrets.BASE_KINDS)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token sequences of at most 2,048 tokens."""
    return packing.pack(read_documents(spark, folder), packing.default_tokenizer())


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document start earlier in the corpus, and a digest of what is left."""
    kept = passages.remove_repeats(read_documents(spark, folder))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail addresses, network addresses, cards, phones and accounts in every document."""
    return spans_digest(personal_data.scan(read_documents(spark, folder)), personal_data.BASE_KINDS)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic."""
    scored = toxicity.score(read_documents(spark, folder), read_table(spark, table_path(folder, "labels")))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document and how sure that is."""
    return language.identify(read_documents(spark, folder))


def document_quality_score(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality; a lenient cut, since a lost document can't be had back."""
    scored = quality_model.score(read_documents(spark, folder), read_table(spark, table_path(folder, "labels")))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, with its squared distance, the inertia and a digest of the centroid."""
    members, centres = centroids.cluster(read_table(spark, table_path(folder, "embeddings")))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    centres = centres.select("cluster", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
    return members.join(centres, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn in favour of those whose words are common in the benchmark."""
    drawn = importance.resample(read_documents(spark, folder), read_table(spark, table_path(folder, "benchmark")))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of 512 tokens."""
    counts = token_counts.count_tokens(read_documents(spark, folder), token_counts.default_tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)
