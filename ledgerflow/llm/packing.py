"""Pack tokenised documents into fixed-length sequences with a bounded number of open ones.

Every task streams its documents once. A piece goes into the open sequence
that it fills best; if it fits none, the fullest is closed. What is open at
the end of the tasks is packed again, by ever fewer tasks, until one is left.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.columns import blocks, id_and_text, staged, utf8

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 64
END_TOKEN = 1
#: Tasks whose leftovers one task of the next pass takes.
MERGED_TASKS = 32
#: Words whose token ids a task remembers.
REMEMBERED_WORDS = 300_000
#: Marks that often follow a word and never belong to a token with letters.
MARKS = b".,;:!?|*&%$#"

PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
PLACED = f"{PIECE}, sequence_id long, offset long, open boolean"
_NAMES = [c.split()[0] for c in PLACED.split(", ")]


class WordTokenizer:
    """Token ids of texts as little-endian 32-bit numbers, looked up word by word.

    For tokenizers that split texts at white space and between letters and
    marks: the ids of a text are then those of its parts, common words are
    tokenised once, and new ones many at a time.
    """

    def __init__(self, path: str):
        self.model = tokenizers.Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        self.codes = [i.to_bytes(4, "little") for i in range(self.model.get_vocab_size())]
        self.ignores_case = self._ids("Az") == self._ids("az") == [t.id for t in self.model.model.tokenize("az")]

    def _ids(self, text: str) -> list[int]:
        return self.model.encode(text, add_special_tokens=False).ids

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        split = [t.lower().split() for t in texts] if self.ignores_case else [t.split() for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        letters, others, joined = set(), set(), []
        for word in set().union(*split).difference(self.known):
            core = word.rstrip(MARKS)
            if core.isalpha() or core.decode().lower().isalpha():  # for bytes, isalpha means A to Z
                letters.add(core)
                if len(core) < len(word):
                    others.add(word[len(core) :])
                    joined.append((word, core))
            else:
                others.add(word)
        self._learn(list(others.difference(self.known)))
        new = letters.difference(self.known)
        if self.ignores_case:  # such letters reach the vocabulary unchanged
            tokenize, code = self.model.model.tokenize, self.codes
            for word in [w for w in new if w.isalpha()]:
                self.known[word] = b"".join([code[t.id] for t in tokenize(word.decode())])
                new.remove(word)
        new = list(new)
        for begin in range(0, len(new), 1000):
            self._learn_letters(new[begin : begin + 1000])
        for word, core in joined:
            self.known[word] = self.known[core] + self.known[word[len(core) :]]
        get = self.known.__getitem__
        return (b"".join(map(get, words)) for words in split)

    def _learn(self, words: list[bytes]) -> None:
        codes = self.model.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        for word, code in zip(words, codes, strict=True):
            self.known[word] = np.array(code.ids, "<u4").tobytes()

    def _learn_letters(self, words: list[bytes]) -> None:
        """Tokenise words of letters only as one text, and tell them apart by the word each token belongs to."""
        code = self.model.encode(b" ".join(words).decode(), add_special_tokens=False)
        owner = np.array(code.word_ids, np.int64)
        begins = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) * 4
        if len(begins) != len(words):  # some letter falls apart when normalised
            self._learn(words)
            return
        ids = np.array(code.ids, "<u4").tobytes()
        for word, begin, end in zip(words, begins.tolist(), [*begins[1:].tolist(), len(ids)], strict=True):
            self.known[word] = ids[begin:end]


class OpenSequences:
    """A fixed number of sequences that are being filled; `place` returns those that it closes."""

    def __init__(self, first_id: int, capacity: int = SEQUENCE_TOKENS, most: int = OPEN_SEQUENCES):
        self.next_id, self.capacity, self.most = first_id, capacity, most
        self.open: list[tuple[int, list[tuple]]] = []  # tokens used, pieces

    def _close(self, pieces: list[tuple], still_open: bool = False) -> list[tuple]:
        rows, offset = [], 0
        for piece in pieces:
            rows.append((*piece, self.next_id, offset, still_open))
            offset += piece[2]
        self.next_id += 1
        return rows

    def place(self, pieces: list[tuple]) -> list[tuple]:
        """Put pieces that belong together, at most a sequence long, where they leave the least room."""
        size = sum(p[2] for p in pieces)
        if size == self.capacity:
            return self._close(pieces)
        fits = [k for k, (used, _) in enumerate(self.open) if used + size <= self.capacity]
        if fits:
            k = max(fits, key=lambda k: self.open[k][0])
            used, held = self.open[k]
            if used + size == self.capacity:
                del self.open[k]
                return self._close(held + pieces)
            self.open[k] = (used + size, held + pieces)
            return []
        closed = []
        if len(self.open) == self.most:
            fullest = max(range(self.most), key=lambda k: self.open[k][0])
            closed = self._close(self.open.pop(fullest)[1])
        self.open.append((size, pieces))
        return closed

    def finish(self, still_open: bool) -> list[tuple]:
        """Close all that is left, marked as open if another pass may fill it up."""
        return [row for _, pieces in self.open for row in self._close(pieces, still_open)]


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64()] * 7 + [pa.bool_()]
    columns = zip(*rows, strict=True) if rows else [[]] * 8
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], _NAMES)


def cut(doc_id: int, ids: bytes, capacity: int = SEQUENCE_TOKENS) -> Iterator[tuple]:
    """Pieces (doc_id, start, length, crc32 of the ids, tokens of the document), all full but the last."""
    for begin in range(0, len(ids), 4 * capacity):
        part = ids[begin : begin + 4 * capacity]
        yield doc_id, begin // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4


def pack(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """One row per piece of a document with the sequence and offset it lies at.

    `tokenizer` is the path of a tokenizer file on every machine. A document is its token
    ids and an end token, so null and empty texts are one token long; longer
    documents than a sequence are cut. Sequence ids are unique but not gapless.
    Repeated rows are packed each on their own.
    """
    end = END_TOKEN.to_bytes(4, "little")

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordTokenizer(tokenizer)
        filled = OpenSequences(TaskContext.get().partitionId() << 32, capacity)
        for batch in blocks(batches, "text"):
            rows = []
            for doc, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(utf8(batch["text"])), strict=True):
                for piece in cut(doc, ids + end, capacity):
                    rows += filled.place([piece])
            yield _record_batch(rows)
        yield _record_batch(filled.finish(True))

    source = id_and_text(docs, id_col, text_col)
    placed = staged(source.mapInArrow(first, PLACED), "packed")
    done = placed.where("not open")
    tasks, level = max(1, source.rdd.getNumPartitions()), 0
    while True:
        tasks, level = -(-tasks // MERGED_TASKS), level + 1
        last = tasks == 1

        def merged(batches: Iterator[pa.RecordBatch], level=level, last=last) -> Iterator[pa.RecordBatch]:
            filled = OpenSequences(level << 56 | TaskContext.get().partitionId() << 32, capacity)
            for batch in batches:
                rows = []
                for pieces in batch["pieces"].to_pylist():
                    rows += filled.place([tuple(p[n] for n in _NAMES[:5]) for p in pieces])
                yield _record_batch(rows)
            yield _record_batch(filled.finish(not last))

        # Large leftovers first, each kept together: at most a sequence's tokens a row.
        rest = placed.where("open").groupBy("sequence_id").agg(
            F.sum("length").alias("size"), F.array_sort(F.collect_list(F.struct("offset", *_NAMES[:5]))).alias("pieces")
        )
        rest = rest.repartition(tasks, "sequence_id").sortWithinPartitions(F.desc("size"), "sequence_id")
        placed = staged(rest.select("pieces").mapInArrow(merged, PLACED), "packed")
        done = done.unionByName(placed.where("not open"))
        if last:
            return done.drop("open")


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
