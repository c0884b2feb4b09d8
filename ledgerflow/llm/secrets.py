"""Secret scanning over document versions with a ledger of what has been scanned.

Texts are addressed by their SHA-256. The ledger holds the findings of every
pair of text and rule version ever scanned, so a run reads only texts that
are new to it, each once however many documents hold it, and then joins the
findings back to all of them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.columns import blocks, id_and_text, staged, strings
from ledgerflow.sources.tables import read_table

#: Kind, pattern, group whose length counts, least length. The first three kinds are the base rules.
RULES = (
    (
        "assign",
        r"""((?ai:password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
    ("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?", 0, 1),
    ("web_token", r"eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+", 0, 1),
)
_TOKEN_BEGIN = re.compile(r"\beyJ")
_TOKEN_PART = re.compile(r"[A-Za-z0-9_-]+")
BASE_KINDS = ("assign", "access", "hex")
#: Changes with the rules, so a changed rule scans everything again.
RULE_VERSION = hashlib.sha256(repr(RULES).encode()).hexdigest()[:16]

LEDGER = "content string, rule_version string, spans array<struct<kind: string, start: long, end: long>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _found(kind: str, pattern: str, text: str) -> Iterator[re.Match]:
    """Matches of a rule, each character read a bounded number of times."""
    if kind != "web_token":
        yield from re.finditer(pattern, text)
        return
    # A part that begins a token in several places either is the first of one from the
    # first such place on, or of none, so the others in it are never tried.
    at = 0
    while begin := _TOKEN_BEGIN.search(text, at):
        match = re.compile(pattern).match(text, begin.start())
        if match:
            yield match
        at = (match or _TOKEN_PART.match(text, begin.start())).end()


def find_secrets(text: str, rules: tuple = RULES) -> list[dict]:
    """Spans (kind, start, end) in code points, by start and then in the order of the rules."""
    found = []
    for order, (kind, pattern, group, least) in enumerate(rules):
        for m in _found(kind, pattern, text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), order, kind, m.end()))
    return [{"kind": kind, "start": start, "end": end} for start, _, kind, end in sorted(found)]


def _scan(texts: DataFrame) -> DataFrame:
    """Ledger rows of (content, text)."""

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            spans = pa.array([find_secrets(t) for t in strings(batch["text"])], _SPANS)
            version = pa.array([RULE_VERSION] * batch.num_rows)
            yield pa.record_batch([batch["content"], version, spans], ["content", "rule_version", "spans"])

    return texts.mapInArrow(scanned, LEDGER)


def _address(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def scan_new(docs: DataFrame, ledger: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scan what the ledger lacks, add it there, and return (doc_id, content) of every document.

    `ledger` is a folder; it may not exist yet. Of each unseen text, the
    smallest id is the copy that gets scanned; rows that repeat that id and text are scanned with it. If a run stops half-way
    nothing is added and the next one scans the same texts again.
    """
    spark, source = docs.sparkSession, id_and_text(docs, id_col, text_col)
    versions = staged(source.select("doc_id", _address(F.col("text")).alias("content")), "versions")
    seen = read_ledger(docs, ledger).select("content")
    # Grouped before the join, so that copies are folded before they move.
    unseen = versions.groupBy("content").agg(F.min("doc_id").alias("copy")).join(seen, "content", "left_anti")
    picked = source.join(unseen, F.col("doc_id").eqNullSafe(F.col("copy")))
    # An id on several rows brings other texts along; only the addressed one is scanned.
    picked = picked.where(_address(F.col("text")) == F.col("content")).select("content", "text")
    _scan(picked).write.mode("append").parquet(ledger)
    spark.catalog.refreshByPath(ledger)
    return versions


def read_ledger(docs: DataFrame, ledger: str) -> DataFrame:
    """Findings of the present rules: one row (content, spans) per scanned text."""
    rows = read_table(docs.sparkSession, ledger, LEDGER, missing_ok=True)
    return rows.where(F.col("rule_version") == RULE_VERSION).select("content", "spans")


def _findings(docs: DataFrame, ledger: str) -> DataFrame:
    """One row (content, spans) for each text that holds a secret, ready to be joined to all its copies.

    Grouping removes what two runs at once may have added twice. The result is
    written, since Spark splits the copies of one text over several tasks only
    if the other side of the join isn't grouped in the same stage.
    """
    found = read_ledger(docs, ledger).where(F.size("spans") > 0)
    return staged(found.groupBy("content").agg(F.max("spans").alias("spans")), "findings")


def scan(docs: DataFrame, ledger: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its findings: rows (doc_id, content, spans).

    Null and empty texts have no spans. Rows with equal ids or texts each come back.
    """
    versions = scan_new(docs, ledger, id_col, text_col)
    return versions.join(_findings(docs, ledger), "content", "left").select(
        "doc_id", "content", F.coalesce("spans", F.array().cast("array<struct<kind:string,start:long,end:long>>")).alias("spans")
    )


def cut_out(text: str, spans: list[dict], mark: str) -> str:
    """The text with every span replaced by `mark`. Spans come by start; overlapping ones get one mark."""
    pieces, at = [], 0
    for span in spans:
        if span["end"] > at:
            if span["start"] >= at:
                pieces += [text[at : span["start"]], mark]
            at = span["end"]
    return "".join([*pieces, text[at:]])


def redact(docs: DataFrame, ledger: str, id_col: str = "doc_id", text_col: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """The documents with every secret replaced by `mark`; all rows and all other columns stay as they are.

    Only texts that hold a secret are sent to Python workers.
    """
    scan_new(docs, ledger, id_col, text_col)
    row = docs.select(F.struct("*").alias("row"), _address(F.col(text_col)).alias("content"))
    joined = row.join(_findings(docs, ledger), "content", "left")

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else cut_out(t, s, mark) for t, s in zip(texts, spans, strict=True)], dtype=object)

    text, found = F.col("row")[text_col], F.col("spans").isNotNull()
    clean = F.when(found, cleaned(F.when(found, text), F.col("spans"))).otherwise(text)
    columns = [clean.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns]
    return joined.select(*columns)
