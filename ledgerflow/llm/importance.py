"""Draw documents that resemble a target collection, by the words or word sequences they hold.

Every run of words is hashed into one of a fixed number of buckets. Buckets that are more
frequent in the target than in the documents raise a document's weight. Documents are drawn
without replacement, the likelier the higher the weight: a fixed random number per document is added to
its weight, and the highest sums win.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.columns import blocks, id_and_text, staged, utf8

#: Bytes of UTF-8 that belong to words: ASCII letters and digits, and all of every non-ASCII character.
_IN_WORD = {*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)}
#: Lower-cases A to Z and turns every byte between words into a space.
_FOLD = bytes(b if b in _IN_WORD else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))
#: Rows within a task, as `monotonically_increasing_id` counts them, take this many bits.
_ROW_BITS = 33


def ngram_buckets(text: bytes, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words of a UTF-8 text, and the buckets of all its runs of 1 to `longest` words."""
    folded = b" ".join(text.translate(_FOLD).split())
    found = []
    for n in range(1, longest + 1):
        # Matches may overlap, but start and end only where words do.
        run = regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])" % (n - 1))
        found.append(np.fromiter((crc32(m[0]) for m in run.finditer(folded, overlapped=True)), np.int64))
    return len(found[0]), np.concatenate(found) % buckets


def hashed(docs: DataFrame, longest: int, buckets: int) -> DataFrame:
    """Rows (doc_id, n_words, features) of (doc_id, text); the features are buckets in little-endian 32-bit numbers."""

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            n_words, features = zip(*(ngram_buckets(t, longest, buckets) for t in utf8(batch["text"])), strict=True)
            columns = [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array([f.astype("<u4").tobytes() for f in features])]
            yield pa.record_batch(columns, ["doc_id", "n_words", "features"])

    return docs.mapInArrow(scanned, "doc_id long, n_words long, features binary")


def _bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs. Tasks count their own rows, and the driver gets one number per bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for row in batch["features"]:
                total += np.bincount(np.frombuffer(row.as_buffer(), "<u4"), minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    partial = features.select("features").mapInArrow(counted, "bucket long, n long")
    for bucket, n in partial.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to its share in the source, floored.

    One is added to every count, so that no share is zero.
    """
    all_source, all_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    ratios = ((target + 1.0) * all_source) / ((source + 1.0) * all_target)
    return np.array([math.floor(1000 * math.log(r)) for r in ratios.tolist()], np.int64)


def luck(doc_id: int | None, seed: int) -> int:
    """A document's fixed Gumbel-distributed random number, in thousandths."""
    digits = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8]
    return math.floor(-1000 * math.log(-math.log((int(digits, 16) + 0.5) / 2**32)))


def _scored(features: DataFrame, gains: np.ndarray, seed: int) -> DataFrame:
    """Rows (doc_id, n_words, n_features, weight, score)."""
    names = ["doc_id", "n_words", "n_features", "weight", "score"]

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, weights = [], []
            for row in batch["features"]:
                held = np.frombuffer(row.as_buffer(), "<u4")
                sizes.append(len(held))
                weights.append(int(gains[held].sum()) // len(held) if len(held) else 0)
            scores = [w + luck(i, seed) for w, i in zip(weights, batch["doc_id"].to_pylist(), strict=True)]
            columns = [batch["doc_id"], batch["n_words"], *(pa.array(c, pa.int64()) for c in (sizes, weights, scores))]
            yield pa.record_batch(columns, names)

    return features.mapInArrow(weighed, ", ".join(f"{n} long" for n in names))


def with_places(rows: DataFrame, order: list) -> DataFrame:
    """Add `place`: 1, 2, 3... in the given order over the whole table.

    Rows are dealt into ranges and sorted there. A row's place is its number in its range
    plus the sizes of the ranges before it, so no task sees more than one range.
    """
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = staged(ordered.withColumn("number", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("number", _ROW_BITS)
    sizes = numbered.groupBy(part.alias("part")).agg(F.count("*").alias("size"))
    # One row for each range, so this window is small however large the table is.
    earlier = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    before = sizes.select("part", F.coalesce(earlier, F.lit(0)).alias("before"))
    place = F.col("before") + F.col("number").bitwiseAND((1 << _ROW_BITS) - 1) + 1
    return numbered.withColumn("part", part).join(before, "part").select(*rows.columns, place.alias("place"))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    longest: int = 1,
    buckets: int = 10_000,
    min_words: int = 20,
    seed: int = 2024,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_col: str = "text",
) -> DataFrame:
    """Draw `percent` of the documents with at least `min_words` words, favouring those like `target`.

    Returns one row (doc_id, n_words, n_features, weight, score, rank) per document; `rank`
    counts the drawn ones from 1 by falling score and is null for the others. Equal scores are
    ranked by id, those without an id first, and repeated rows in any order; each
    row may be drawn. A null or empty text has no words, weighs 0 and is never drawn. With an
    empty `target` all buckets count as equally frequent there. An empty table gives no rows.
    """
    features = staged(hashed(id_and_text(docs, id_col, text_col), longest, buckets), "ngram-buckets")
    wanted = hashed(target.select(F.lit(0).cast("long").alias("doc_id"), F.col(target_col).alias("text")), longest, buckets)
    gains = bucket_gains(_bucket_counts(features, buckets), _bucket_counts(wanted, buckets))
    able = F.col("n_words") >= min_words
    scored = _scored(features, gains, seed).withColumn("row", F.monotonically_increasing_id())
    scored = staged(scored, "scored")
    drawn = percent * scored.where(able).count() // 100
    placed = with_places(scored, [able.desc(), F.desc("score"), F.asc("doc_id"), F.asc("row")])
    return placed.drop("row").withColumn("rank", F.when(F.col("place") <= drawn, F.col("place"))).drop("place")
