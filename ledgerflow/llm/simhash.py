"""Near-duplicate documents by SimHash fingerprints, compared in bit-sliced blocks.

Fingerprints that differ in at most three bits agree in at least two of five
bit ranges, so only fingerprints that share two ranges are compared. Within
such a group they are stored as bit planes: one 64-bit number holds the same
bit of 64 fingerprints, and a few bitwise operations update 64 distances.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from ledgerflow.llm.columns import blocks, id_and_text, staged, utf8
from ledgerflow.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Fingerprints compared with each other by one task; larger groups are dealt out in pairs of parts.
PART = 8192

_ALL = np.uint64(2**64 - 1)
_BIT_COUNTS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles: a bit is set if over half of the shingle hashes set it."""
    words = text.lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*[words[i:] for i in range(n)], strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    columns = hashes.astype(">u8").view(np.uint8).reshape(-1, 8)
    # How often each byte value occurs gives the counts of its eight bits.
    ones = np.concatenate([np.bincount(columns[:, k], minlength=256) @ _BIT_COUNTS for k in range(8)])
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Rows (doc_id, fingerprint) with the fingerprint as a signed long. Takes rows of (doc_id, text)."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            values = np.array([fingerprint(t, shingle_words) for t in utf8(batch["text"])], np.uint64)
            yield pa.record_batch([batch["doc_id"], pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.mapInArrow(hashed, "doc_id long, fingerprint long")


def near(words: np.ndarray, planes: np.ndarray, queries: np.ndarray, max_bits: int) -> np.ndarray:
    """Which of the 64 fingerprints in each stored word differ from its query in at most `max_bits` (0-3) bits.

    `planes[b, words]` holds bit b of 64 fingerprints. The distances are kept
    as two bit planes, low and high, and `over` marks those beyond three. All are
    given up together once every one of them is beyond the limit.
    """
    low = np.zeros(len(words), np.uint64)
    high, over = low.copy(), low.copy()
    for b in range(64):
        differs = planes[b, words] ^ (np.uint64(0) - ((queries >> np.uint64(b)) & np.uint64(1)))
        carry = low & differs
        low ^= differs
        over |= high & carry
        high ^= carry
        if b % 8 == 7 and (over == _ALL).all():
            break
    beyond = {0: low | high, 1: high, 2: high & low, 3: np.uint64(0)}[max_bits]
    return ~(over | beyond)


def link_groups(prints: np.ndarray, starts: np.ndarray, max_bits: int, chunk: int = 1 << 13) -> np.ndarray:
    """For each fingerprint, the index of one that it is linked to, by itself or through others of its group.

    Groups are the runs of `prints` that begin at `starts`. In every group at
    once, a search starts at one fingerprint, compares it with those not yet
    reached, then goes on from those just found. Each fingerprint is a query once.
    """
    n = len(prints)
    sizes = np.diff(np.append(starts, n))
    n_words = -(-sizes // 64)
    first_word = np.cumsum(n_words) - n_words
    group = np.repeat(np.arange(len(starts)), sizes)
    inside = np.arange(n) - starts[group]
    word, lane = first_word[group] + inside // 64, (inside % 64).astype(np.uint64)
    begins = np.flatnonzero(lane == 0)
    planes = np.stack(
        [np.bitwise_or.reduceat(((prints >> np.uint64(b)) & np.uint64(1)) << lane, begins) for b in range(64)]
    )
    unseen = np.bitwise_or.reduceat(np.uint64(1) << lane, begins)
    word_begin = begins

    root = np.arange(n)
    seeds = starts.copy()  # where each group's next search may start
    current = np.empty(0, np.int64)
    active = np.arange(len(starts))
    while len(active):
        # Groups without anything to go on from start a new search at their next unseen member.
        busy = np.zeros(len(starts), bool)
        busy[group[current]] = True
        idle = active[~busy[active]]
        ends = starts[idle] + sizes[idle]
        at = seeds[idle]
        while True:
            seen = at < ends
            seen[seen] = (unseen[word[at[seen]]] >> lane[at[seen]]) & np.uint64(1) == 0
            if not seen.any():
                break
            at[seen] += 1
        seeds[idle] = at
        fresh = at[at < ends]
        unseen_off(unseen, word[fresh], lane[fresh])
        active = np.union1d(active[busy[active]], group[fresh])
        current = np.concatenate([current, fresh])
        found = []
        # One task for each pair of a query and a stored word of its group.
        repeats = n_words[group[current]]
        ends_at = np.cumsum(repeats)
        for begin in range(0, int(ends_at[-1]) if len(ends_at) else 0, chunk):
            task = np.arange(begin, min(begin + chunk, int(ends_at[-1])))
            owner = np.searchsorted(ends_at, task, side="right")
            query = current[owner]
            words = first_word[group[query]] + task - (ends_at[owner] - repeats[owner])
            hit = np.flatnonzero(unseen[words])
            query, words = query[hit], words[hit]
            matches = near(words, planes, prints[query], max_bits) & unseen[words]
            hit = np.flatnonzero(matches)
            bits = np.unpackbits(matches[hit].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            row, bit = np.nonzero(bits)
            member, first = np.unique(word_begin[words[hit]][row] + bit, return_index=True)
            root[member] = root[query[hit][row[first]]]
            unseen_off(unseen, word[member], lane[member])
            found.append(member)
        current = np.concatenate(found) if found else np.empty(0, np.int64)
    return root


def unseen_off(unseen: np.ndarray, words: np.ndarray, lanes: np.ndarray) -> None:
    """Clear the given lanes."""
    np.bitwise_and.at(unseen, words, ~(np.uint64(1) << lanes))


def links(prints: DataFrame, max_bits: int = MAX_BITS, part: int = PART) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column `fingerprint`) within `max_bits` of each other.

    Not every pair is listed: what is listed joins the same fingerprints
    directly or through others.
    """
    ranges = max_bits + 2
    edges = [64 * k // ranges for k in range(ranges + 1)]
    masks = []
    for chosen in combinations(range(ranges), 2):
        mask = sum((1 << edges[k + 1]) - (1 << edges[k]) for k in chosen)
        masks.append(mask - (1 << 64) if mask >= 1 << 63 else mask)
    keys = F.array(
        *[F.struct(F.lit(t).alias("t"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("k")) for t, m in enumerate(masks)]
    )
    entries = prints.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.t", "key.k")
    shared = entries.groupBy("t", "k").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / part).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), parts - 1), lambda x: F.struct(F.least(x, own).alias("i"), F.greatest(x, own).alias("j")))
    dealt = entries.join(shared, ["t", "k"]).select("t", "k", F.explode(pairs).alias("p"), "fingerprint")
    dealt = dealt.select("t", "k", "p.i", "p.j", "fingerprint").repartition("t", "k", "i", "j")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, ["t", "k", "i", "j"]):
            key = np.stack([np.asarray(table[c]).astype(np.int64) for c in ("t", "k", "i", "j")])
            starts = np.flatnonzero(np.append(True, (key[:, 1:] != key[:, :-1]).any(axis=0)))
            values = np.asarray(table["fingerprint"])
            root = link_groups(values.view(np.uint64), starts, max_bits)
            linked = np.flatnonzero(root != np.arange(len(root)))
            yield pa.record_batch([pa.array(values[linked]), pa.array(values[root[linked]])], ["a", "b"])

    return dealt.sortWithinPartitions("t", "k", "i", "j").mapInArrow(compared, "a long, b long")


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int = 100_000) -> Iterator[pa.Table]:
    """Join sorted batches into tables of about `rows` rows that never end inside a group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        if sum(b.num_rows for b in held) >= rows:
            last = held[-1].slice(held[-1].num_rows - 1).select(keys).to_pylist()[0]
            same = np.ones(batch.num_rows, bool)
            for k in keys:
                same &= np.asarray(batch[k]) == last[k]
            until = batch.num_rows if same.all() else int(np.argmin(same))
            held.append(batch.slice(0, until))
            if until < batch.num_rows:
                yield pa.Table.from_batches(held)
                held = [batch.slice(until)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row (doc_id, fingerprint, component_id) per document.

    component_id is the smallest doc_id that can be reached over links of at
    most `max_bits` (0 to 3) differing bits. Null and empty texts have
    fingerprint zero and link like any other; repeated rows each come back.
    Fingerprints are reduced to distinct ones before anything is compared, so
    copies cost nothing, whatever share of the rows they are.
    """
    printed = staged(fingerprints(id_and_text(docs, id_col, text_col), shingle_words), "fingerprints")
    classes = _classes(printed, max_bits).drop("root")
    return printed.join(classes, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def _classes(printed: DataFrame, max_bits: int) -> DataFrame:
    """Rows (fingerprint, root, component_id) of distinct fingerprints; root names the class, also where ids don't."""
    distinct = staged(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected_components(links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return rooted.join(smallest, "root").select("fingerprint", "root", "component_id")


def keep_one_of_each(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """The documents without near-duplicates: of each class the one with the smallest id stays, all columns unchanged.

    Of several rows of a class with that id, one stays. A class whose ids are all null keeps one row.
    """
    printed = staged(fingerprints(id_and_text(docs, id_col, text_col), shingle_words), "fingerprints")
    smallest = printed.join(_classes(printed, max_bits), "fingerprint").where("doc_id <=> component_id")
    keep = smallest.groupBy(F.col("doc_id").alias("keep"), "root").agg(F.min("fingerprint").alias("print"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text_col):
            values = np.array([fingerprint(t, shingle_words) for t in utf8(batch[text_col])], np.uint64)
            yield pa.record_batch([batch.to_struct_array(), pa.array(values.view(np.int64))], ["row", "fingerprint"])

    # An id may be missing or stand on different texts, so only with its fingerprint does it tell a row's class.
    rows = docs.mapInArrow(hashed, StructType().add("row", docs.schema).add("fingerprint", LongType()))
    rows = rows.withColumn("id", F.col("row").getField(id_col).cast("long"))
    same = F.col("id").eqNullSafe(F.col("keep")) & (F.col("fingerprint") == F.col("print"))
    first = rows.join(keep, same, "left_semi")
    numbered = first.selectExpr("row", "row_number() over (partition by id, fingerprint order by id) as nth")
    return numbered.where("nth = 1").select("row.*")
