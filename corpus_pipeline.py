"""The corpus pipeline: from raw documents to packed token sequences.

Each stage takes (session, documents, folder of tables) and returns a DataFrame.
`run` writes every stage's result and reads it back, so each starts from files. What
a stage wrote for itself is deleted once its result is there.

The secret scan keeps its ledger in the folder that the Spark setting LEDGER_SETTING names,
so that later runs scan only new texts. Without it, every run starts a new ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import decontaminate, packing, quality_rules, secrets, simhash
from ledgerflow.llm.columns import read_documents, remove_tables, staged, written_tables
from ledgerflow.sources.tables import read_table, run_folder, table_path

LEDGER_SETTING = "spark.ledgerflow.secret.ledger"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the base limits or the rules learned from `labels` reject.

    Null and empty texts go. Repeated rows stay or go together.
    """
    return quality_rules.keep_good(docs, read_table(spark, table_path(sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates.

    Of repeated rows one stays. Null and empty texts are a group of their own.
    """
    return simhash.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat an item of `benchmark`. Null and empty texts stay."""
    return decontaminate.drop_leaks(docs, read_table(spark, table_path(sf_dir, "benchmark")))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mark, and bring the stored text length up to date. All rows stay."""
    clean = secrets.redact(docs, spark.conf.get(LEDGER_SETTING, None) or run_folder(spark, "secret-ledger"))
    return clean.withColumn("n_chars", F.coalesce(F.length("text").cast(clean.schema["n_chars"].dataType), "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and place them in sequences of at most 2,048 tokens. Null and empty texts are one token."""
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("quality rules", keep_good_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs, earlier = read_documents(spark, sf_dir), []
    for name, stage in STAGES[:-1]:
        with written_tables() as paths:
            docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        remove_tables(spark, earlier + paths[:-1])
        earlier = paths[-1:]
    return STAGES[-1][1](spark, docs, sf_dir)
