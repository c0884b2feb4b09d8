"""Remove passages that occur earlier in the corpus, found by rolling hashes of every word window.

Every window of 20 words gets a Rabin-Karp hash. The smallest hash of the eight-word
sequences in a window is its anchor; equal windows have the same one. Anchors are
counted over the whole corpus first, about one for every seven words. Only windows
whose anchor occurs in several places can be repeated, so only those are sent on.
Neighbours travel together under their anchor, so that equal windows meet in one task.
Windows repeated within a task's block are settled there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.columns import blocks, id_and_text, utf8
from ledgerflow.llm.simhash import _whole_groups

WINDOW = 20
ANCHOR = 8
#: Documents looked at to find anchors so common that their windows are dealt out one by one.
SKEW_SAMPLE = 20_000
COMMON_SHARE = 0.002
#: Windows of an anchor found in more places than this are dealt out one by one, so no task grows with the corpus.
GATHERED_PLACES = 5_000
REMEMBERED_WORDS = 200_000

_BASE = 0x9E3779B97F4A7C15
_NO_ID = -(2**63)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit hashes over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Words(dict):
    """64-bit hash of each word, remembered."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def _rolling(words: np.ndarray, lengths: tuple[int, ...]) -> list[np.ndarray]:
    """Rabin-Karp hashes of all windows of each length, by differences of one running sum."""
    n = len(words)
    powers, inverse, sums = np.ones(n + 1, np.uint64), np.ones(n + 1, np.uint64), np.zeros(n + 1, np.uint64)
    powers[1:] = np.cumprod(np.full(n, _BASE, np.uint64))
    inverse[1:] = np.cumprod(np.full(n, pow(_BASE, -1, 2**64), np.uint64))
    sums[1:] = np.cumsum(words * powers[:n])
    return [_mixed((sums[k:] - sums[:-k]) * inverse[: n + 1 - k]) if n >= k else words[:0] for k in lengths]


def _smallest_in(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` neighbours."""
    reach = 1
    while 2 * reach <= width:
        x = np.minimum(x[:-reach], x[reach:])
        reach *= 2
    return np.minimum(x[: len(x) - (width - reach)], x[width - reach :])


def _hashed(ids: np.ndarray, texts: list[bytes], known: _Words) -> tuple[np.ndarray, ...]:
    """Texts laid end to end by id: where each window starts, its document, place in it, hash and anchor; all part hashes."""
    if len(known) > REMEMBERED_WORDS:
        known.clear()
    order = np.argsort(ids, kind="stable")
    split = [texts[i].split() for i in order]
    sizes = np.array([len(s) for s in split], np.int64)
    words = np.fromiter((known[w] for s in split for w in s), np.uint64, int(sizes.sum()))
    if len(words) < WINDOW:
        none, no_hash = np.empty(0, np.int64), np.empty(0, np.uint64)
        return none, none, none, no_hash, no_hash, no_hash
    whole, parts = _rolling(words, (WINDOW, ANCHOR))
    anchors = _smallest_in(parts, WINDOW - ANCHOR + 1)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    inside = np.flatnonzero(doc[: len(whole)] == doc[WINDOW - 1 :])
    doc = doc[inside]
    begins = np.cumsum(sizes) - sizes
    return inside, ids[order][doc], inside - begins[doc], whole[inside], anchors[inside], parts


def _windows(ids: np.ndarray, texts: list[bytes], known: _Words) -> tuple[np.ndarray, ...]:
    """Document, start, hash and anchor of every window, by document id and start."""
    return _hashed(ids, texts, known)[1:5]


def _anchor_places(ids: np.ndarray, texts: list[bytes], known: _Words) -> tuple[np.ndarray, ...]:
    """Each document's anchors, and in how many places of it each one stands."""
    at, doc, _, _, anchor, parts = _hashed(ids, texts, known)
    owner, stands = np.zeros(len(parts), np.int64), np.zeros(len(parts), bool)
    for shift in range(WINDOW - ANCHOR + 1):
        smallest = parts[at + shift] == anchor
        stands[at[smallest] + shift] = True
        owner[at[smallest] + shift] = doc[smallest]
    doc, anchor = owner[stands], parts[stands]
    order = np.lexsort([anchor, doc])
    doc, anchor = doc[order], anchor[order]
    first = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (anchor[1:] != anchor[:-1]))[: len(doc)])
    return doc[first], anchor[first], np.diff(np.append(first, len(doc)))


def _ids(batch: pa.RecordBatch) -> np.ndarray:
    return np.asarray(batch["document"]).astype(np.int64)


def _hashes_in(lists: pa.ListArray) -> np.ndarray:
    """All hashes in a column of lists."""
    return np.asarray(lists.flatten()).astype(np.int64).view(np.uint64)


def _common_anchors(source: DataFrame) -> np.ndarray:
    """Anchors in a large share of the documents. Only where windows go depends on them, never what is found."""
    total = source.count()
    sample = source.where(F.pmod(F.xxhash64("document", F.lit(7)), F.lit(max(1, total // SKEW_SAMPLE))) == 0)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Words()
        for batch in blocks(batches, "text"):
            doc, _, _, anchor = _windows(_ids(batch), utf8(batch["text"]), known)
            _, once = np.unique(_mixed(doc.astype(np.uint64)) ^ anchor, return_index=True)  # per document
            values, counts = np.unique(anchor[once], return_counts=True)
            yield pa.record_batch([pa.array(values.view(np.int64)), pa.array(counts)], ["anchor", "n"])

    least = max(20, COMMON_SHARE * min(total, SKEW_SAMPLE))
    counted = sample.mapInArrow(anchors, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    rows = counted.where(F.col("n") >= least).select("anchor").collect()
    return np.array(sorted(r["anchor"] for r in rows), np.int64).view(np.uint64)


def _repeated_anchors(source: DataFrame, common: Broadcast) -> DataFrame:
    """Per document id, its anchors that stand in several places of the corpus, and which of them stand in very many.

    Common anchors are left out: they are known to be repeated.
    """

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Words()
        for batch in blocks(batches, "text"):
            doc, anchor, places = _anchor_places(_ids(batch), utf8(batch["text"]), known)
            rare = ~np.isin(anchor, common.value)
            columns = doc[rare], anchor[rare].view(np.int64), places[rare].astype(np.int64)
            yield pa.record_batch([*map(pa.array, columns)], ["document", "anchor", "places"])

    places = F.sum("places").over(Window.partitionBy("anchor"))
    found = source.mapInArrow(placed, "document long, anchor long, places long").withColumn("places", places)
    crowded = F.when(F.col("places") > GATHERED_PLACES, F.col("anchor"))
    return (
        found.where("places > 1")
        .groupBy("document")
        .agg(F.collect_list("anchor").alias("anchors"), F.collect_list(crowded).alias("crowded"))
    )


def repeated_ranges(source: DataFrame) -> DataFrame:
    """Ranges of words (document, first, until) covered by windows that start earlier elsewhere.

    Takes a column `text`, and a column `document` with the numbers that order documents and tell them apart.
    """
    common = source.sparkSession.sparkContext.broadcast(_common_anchors(source))
    schema = "key long, document long, start int, n int, hashes binary"

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Words()
        for batch in blocks(batches, "text", 12 << 20):
            doc, start, whole, anchor = _windows(_ids(batch), utf8(batch["text"]), known)
            crowded = np.append(common.value, _hashes_in(batch["crowded"]))
            wanted = np.isin(anchor, np.append(common.value, _hashes_in(batch["anchors"])))
            doc, start, whole, anchor = doc[wanted], start[wanted], whole[wanted], anchor[wanted]
            if not len(doc):
                continue
            repeated = _later(whole, doc, start)
            spread = np.isin(anchor, crowded)
            key = np.where(spread, _mixed(anchor ^ whole), anchor)
            # Settled windows go along as bare ranges, under a key of their document.
            key = np.where(repeated, _mixed(doc.astype(np.uint64)), key)
            new = np.ones(len(doc), bool)
            new[1:] = (key[1:] != key[:-1]) | (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)
            new[1:] |= repeated[1:] != repeated[:-1]
            begins = np.flatnonzero(new)
            sizes = np.diff(np.append(begins, len(doc)))
            # The whole hash is sent: a part of it would take different windows for equal in a large corpus.
            sent_hashes = whole[~repeated]
            held = np.where(repeated[begins], 0, sizes)
            offsets = np.concatenate([[0], np.cumsum(held) * 8]).astype(np.int32)
            hashes = pa.Array.from_buffers(
                pa.binary(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(sent_hashes)]
            )
            numbers = (key[begins].view(np.int64), doc[begins], start[begins].astype(np.int32), sizes.astype(np.int32))
            rows = pa.record_batch([*map(pa.array, numbers), hashes], ["key", "document", "start", "n", "hashes"])
            for k in range(0, rows.num_rows, 50_000):
                yield rows.slice(k, 50_000)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, ["key"]):
            table = table.combine_chunks()
            doc, start, n = (np.asarray(table[c]) for c in ("document", "start", "n"))
            held = np.frombuffer(b"".join(table["hashes"].to_pylist()), np.uint64)
            open_rows = np.flatnonzero(np.asarray(pc.binary_length(table["hashes"])) > 0)
            sizes = n[open_rows]
            row = np.repeat(open_rows, sizes)
            at = start[row] + np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            later = np.flatnonzero(_later(held, doc[row], at))
            docs, starts = doc[row[later]], at[later]
            order = np.lexsort([starts, docs])
            docs, starts = docs[order], starts[order]
            new = np.ones(len(docs), bool)
            new[1:] = (docs[1:] != docs[:-1]) | (starts[1:] > starts[:-1] + WINDOW)
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(docs))[: len(first)] - 1
            settled = np.setdiff1d(np.arange(len(n)), open_rows, assume_unique=True)
            yield pa.record_batch(
                [
                    pa.array(np.concatenate([docs[first], doc[settled]])),
                    pa.array(np.concatenate([starts[first], start[settled]]).astype(np.int64)),
                    pa.array(np.concatenate([starts[last] + WINDOW, start[settled] + n[settled] - 1 + WINDOW]).astype(np.int64)),
                ],
                ["document", "first", "until"],
            )

    # A left join: documents may hold common anchors only. It shares its shuffle of the texts with the removal.
    marked = source.join(_repeated_anchors(source, common), "document", "left")
    dealt = marked.mapInArrow(sent, schema).repartition("key").sortWithinPartitions("key", "document", "start")
    return dealt.mapInArrow(judged, "document long, first long, until long")


def _later(value: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which rows equal an earlier one in value. Rows come by document and start; the same place twice is no repeat."""
    order = np.argsort(value, kind="stable")
    new = np.append(True, value[order][1:] != value[order][:-1])[: len(order)]
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    later = np.zeros(len(value), bool)
    later[order] = (doc[order] != doc[first]) | (start[order] != start[first])
    return later


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (doc_id, n_words, n_removed, kept_text) per document, without the passages that start earlier.

    A word goes if some window of 20 words around it also starts earlier: in a
    document with a smaller id, or earlier in the same one. All windows are judged on
    the texts as given. Texts under 20 words, empty and null ones lose
    nothing. Rows that share an id count as copies of one document. Rows without an id come before all others, and
    count as copies of one document only where their texts are equal.
    """
    # Texts without an id are told apart by their hash, in a range of numbers far below any id.
    nameless = F.lit(_NO_ID) + F.xxhash64("text").bitwiseAND((1 << 62) - 1)
    source = id_and_text(docs, id_col, text_col).withColumn("document", F.coalesce("doc_id", nameless))
    ranges = repeated_ranges(source).groupBy("document").agg(F.collect_list(F.struct("first", "until")).alias("ranges"))
    joined = source.join(ranges, "document", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            counts, removed, kept = [], [], []
            for text, found in zip(utf8(batch["text"]), batch["ranges"].to_pylist(), strict=True):
                words, at, left = text.split(), 0, []
                for first, until in sorted((r["first"], r["until"]) for r in found or ()):
                    left += words[at:first]
                    at = max(at, until)
                left += words[at:]
                counts.append(len(words))
                removed.append(len(words) - len(left))
                kept.append(b" ".join(left))
            texts = pa.array(kept, pa.binary()).cast(pa.string())
            yield pa.record_batch(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), texts],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )

    return joined.select("doc_id", "text", "ranges").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept_text string"
    )
