"""Find passages of a benchmark in documents: SimHash windows, a Hamming index, then exact similarity.

A window as long as a benchmark item is fingerprinted wherever a document shares
a five-word shingle with an item, since without one the similarity is zero.
An index over the bytes of the items' fingerprints gives every item within the
radius, and the weighted overlap of the shingles themselves decides. A document
shorter than an item is one window, compared with every such item that it shares a shingle with.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.columns import blocks, id_and_text, strings

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: Shingle similarity 0.8 puts two 64-bit fingerprints 10 bits apart on average, with a deviation of 3.
MAX_BITS = 23
#: Bytes of benchmark text that are indexed and sent to executors at a time; a larger benchmark takes several passes.
PASS_BYTES = 8 << 20

_BYTE_DISTANCE = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)[None, :])


def _shingles(words: list[str], size: int = SHINGLE_WORDS) -> list[str]:
    return [" ".join(words[i : i + size]) for i in range(len(words) - size + 1)]


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit numbers over all their bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every `size` neighbouring words, from the hashes of the words."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = _mixed(total + words[k : k + n])
    return total


def _bits(hashes: np.ndarray) -> np.ndarray:
    """+1 or -1 for each of the 64 bits of each hash."""
    return np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1


def fingerprints(shingles: np.ndarray, width: int) -> np.ndarray:
    """SimHash of every `width` neighbouring shingles, as rows of eight bytes.

    The second of two equal shingles in a window counts as a shingle of its own, and so on. That is what weighted
    similarity compares, and it keeps texts that repeat themselves as near to each other as texts that don't.
    """
    n = len(shingles)
    _, kind = np.unique(shingles, return_inverse=True)
    place, span = np.arange(n), n + width
    ordered = np.sort(kind * span + place)
    own = np.searchsorted(ordered, kind * span + place)
    # How many equal ones a window holds up to the shingle that enters it, and from the one that leaves it.
    entering = own - np.searchsorted(ordered, kind * span + np.maximum(place - width + 1, 0)) + 1
    leaving = np.searchsorted(ordered, kind * span + place + width) - own
    sums = []
    for number in (entering, leaving):
        counted = _bits(_mixed(shingles + number.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
        sums.append(np.cumsum(np.vstack([np.zeros((1, 64), np.int32), counted]), axis=0))
    return np.packbits(sums[0][width:] - sums[1][: n + 1 - width] > 0, axis=1)


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity of two multisets of shingles."""
    either = sum((a | b).values())
    return sum((a & b).values()) / either if either else 0.0


class BenchmarkIndex:
    """Benchmark items by the hashes of their shingles and, for each length, by the bytes of their fingerprints.

    Apart from the texts it holds a few numbers for each word, since every worker has one.
    """

    def __init__(self, items: list[tuple[int, str]]):
        self.words: dict[str, int] = {}  # hash of every word that occurs
        self.items = [(item, text) for item, text in items if text and text.split()]
        self.by_length: dict[int, tuple[np.ndarray, np.ndarray]] = {}  # numbers and fingerprints of the items
        self.lengths = np.zeros(len(self.items), np.int64)
        own = defaultdict(list)
        hashes, holders = [np.empty(0, np.uint64)], [np.empty(0, np.int32)]
        for number, (_, text) in enumerate(self.items):
            words = text.lower().split()
            for word in words:
                if word not in self.words:
                    self.words[word] = xxhash.xxh64_intdigest(word)
            length = self.lengths[number] = len(words)
            size = min(SHINGLE_WORDS, length)
            shingles = _shingle_hashes(self.word_hashes(words), size)
            own[int(length)].append((number, fingerprints(shingles, len(shingles))))
            hashes.append(np.unique(shingles))
            holders.append(np.full(len(hashes[-1]), number, np.int32))
        for length, prints in own.items():
            self.by_length[length] = np.array([n for n, _ in prints]), np.concatenate([p for _, p in prints])
        order = np.argsort(np.concatenate(hashes), kind="stable")
        self.hashes, self.holders = np.concatenate(hashes)[order], np.concatenate(holders)[order]
        self.sizes = sorted({min(SHINGLE_WORDS, length) for length in own})

    def word_hashes(self, words: list[str]) -> np.ndarray:
        known = self.words
        return np.fromiter((known[w] if w in known else xxhash.xxh64_intdigest(w) for w in words), np.uint64, len(words))

    def shared(self, words: list[str]) -> Iterator[tuple[int, int, np.ndarray]]:
        """Every place where a text has a shingle of some items: (first word, words of the shingle, item numbers)."""
        hashes = np.fromiter(map(self.words.get, words, repeat(0)), np.uint64, len(words))
        for size in self.sizes:
            if len(words) < size:
                return
            # Only where all words of the shingle occur in the benchmark.
            at = np.flatnonzero(np.convolve(hashes != 0, np.ones(size, np.int64), "valid") == size)
            found = _shingle_hashes(hashes, size)[at]
            first, last = np.searchsorted(self.hashes, found, "left"), np.searchsorted(self.hashes, found, "right")
            for k in np.flatnonzero(first < last).tolist():
                yield int(at[k]), size, self.holders[first[k] : last[k]]

    def near(self, length: int, prints: np.ndarray) -> Iterator[tuple[int, int]]:
        """Every (window, item) whose fingerprints differ in at most MAX_BITS bits.

        Of eight bytes, one at least differs in no more than an eighth of
        the bits, so only items that are this near in some byte are compared in full.
        """
        numbers, items = self.by_length[length]
        candidate = np.zeros((len(prints), len(items)), bool)
        for k in range(8):
            near_byte = _BYTE_DISTANCE[:, items[:, k]] <= MAX_BITS // 8
            candidate |= near_byte[prints[:, k]]
        window, item = np.nonzero(candidate)
        distance = np.bitwise_count(prints[window] ^ items[item]).sum(axis=1)
        within = distance <= MAX_BITS
        return zip(window[within].tolist(), numbers[item[within]].tolist(), strict=True)

    def matches(self, text: str) -> list[tuple[int, float, int, int]]:
        """Best match (item id, similarity, first word, words) of every item that the text repeats."""
        words = text.lower().split()
        starts: dict[int, set[int]] = defaultdict(set)
        longer: set[int] = set()
        for at, size, holders in self.shared(words):
            lengths = self.lengths[holders]
            for length in set(lengths.tolist()):
                if min(SHINGLE_WORDS, length) != size:
                    continue
                if length > len(words):
                    # With all its shingles in the item, the text is as similar as their numbers allow.
                    if (len(words) - size + 1) / (length - size + 1) >= MIN_SIMILARITY:
                        longer.update(holders[lengths == length].tolist())
                    continue
                # All windows of that length which hold this shingle.
                starts[length].update(range(max(0, at - length + size), min(at, len(words) - length) + 1))

        weights: dict[int, Counter] = {}
        best: dict[int, tuple[float, int, int]] = {}

        def compare(shingles: list[str], number: int, start: int, length: int) -> None:
            item, item_text = self.items[number]
            if number not in weights:
                item_words = item_text.lower().split()
                weights[number] = Counter(_shingles(item_words, min(SHINGLE_WORDS, len(item_words))))
            found = (similarity(Counter(shingles), weights[number]), -start, length)
            if found[0] >= MIN_SIMILARITY and found > best.get(item, (0.0, 0, 0)):
                best[item] = found

        for number in sorted(longer):
            compare(_shingles(words), number, 0, len(words))
        for length, at in starts.items():
            size = min(SHINGLE_WORDS, length)
            width = length - size + 1
            for begin, end in _ranges(sorted(at)):
                part = words[begin : end + length]
                prints = fingerprints(_shingle_hashes(self.word_hashes(part), size), width)
                for window, number in self.near(length, prints):
                    compare(_shingles(part[window : window + length], size), number, begin + window, length)
        return [(item, score, -start, length) for item, (score, start, length) in sorted(best.items())]


def _ranges(starts: list[int], most: int = 10_000) -> Iterator[tuple[int, int]]:
    """Runs of consecutive numbers as (first, last), none longer than `most`."""
    first = last = None
    for x in starts:
        if last is not None and x == last + 1 and x - first < most:
            last = x
            continue
        if last is not None:
            yield first, last
        first = last = x
    if last is not None:
        yield first, last


def _passes(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[int, str]]]:
    """The benchmark in parts of about PASS_BYTES, one at a time."""
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(text_col).alias("text"))
    items = items.where("item is not null and text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // PASS_BYTES)
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        yield [(r["item"], r["text"]) for r in rows]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row (doc_id, item_id, similarity, start_word, n_words) per document and benchmark item that it repeats.

    The row names the most similar window, the first of equal ones. A window is as
    long as the item, or the whole document if that is shorter. Case and white space don't count. Null and empty texts hold nothing.
    An item under five words is one shingle, found only where all its words stand in a row. A
    repeated document row gives repeated results; no items give no rows.
    """
    source, spark = id_and_text(docs, id_col, text_col), docs.sparkSession
    schema = "doc_id long, item_id long, similarity double, start_word long, n_words long"
    result = spark.createDataFrame([], schema)
    for items in _passes(benchmark, item_col, item_text_col):
        index = spark.sparkContext.broadcast(BenchmarkIndex(items))

        def found(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            known = index.value
            names = ["doc_id", "item_id", "similarity", "start_word", "n_words"]
            types = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
            for batch in blocks(batches, "text"):
                rows = [
                    (doc, *match)
                    for doc, text in zip(batch["doc_id"].to_pylist(), strings(batch["text"]), strict=True)
                    for match in known.matches(text)
                ]
                columns = zip(*rows, strict=True) if rows else [[]] * 5
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        result = result.unionByName(source.mapInArrow(found, schema))
    return result


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """The documents that repeat no benchmark item, with all columns unchanged. No shuffle: each row is judged alone."""
    spark, kept = docs.sparkSession, docs
    for items in _passes(benchmark, item_col, item_text_col):
        index = spark.sparkContext.broadcast(BenchmarkIndex(items))

        def clean(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            known = index.value
            for batch in blocks(batches, text_col):
                yield batch.filter(pa.array([not known.matches(t) for t in strings(batch[text_col])], pa.bool_()))

        kept = kept.mapInArrow(clean, kept.schema)
    return kept
