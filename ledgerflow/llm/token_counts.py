"""Count the tokens of documents without tokenising common words again.

Byte-level vocabularies never join tokens across the start of a white-space separated word,
so a text has as many tokens as its words have, each taken with the space before it. The
lengths of frequent words are sent to every task once. Those of other words are kept
by each worker when it first meets them, so no words are ever shuffled.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.columns import blocks, id_and_text, strings

#: Characters with Unicode's White_Space property.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: A word with one space before it, or white space up to where such a word begins.
WORD = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")

#: Frequent words are looked for in this many documents of at most so many characters. That only
#: sets which lengths are sent ahead, never a result.
SAMPLE_DOCUMENTS = 1000
SAMPLE_CHARACTERS = 20_000
FREQUENT_WORDS = 1 << 15
#: Lengths that a worker keeps beside the frequent ones before it starts afresh, and the longest word it keeps.
KEPT_WORDS = 400_000
KEPT_CHARACTERS = 100


class TokenLengths(dict):
    """Number of tokens of each word: the frequent ones from the start, others as they are asked for."""

    def __init__(self, path: str, frequent: dict[str, int]):
        super().__init__(frequent)
        self.frequent = frequent
        self.model = tokenizers.Tokenizer.from_file(path)
        if not isinstance(self.model.pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel):
            raise ValueError(f"{path} does not split texts before white space")
        special = [t.content for t in self.model.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")

    def __missing__(self, word: str) -> int:
        length = len(self.model.encode(word, add_special_tokens=False))
        if len(word) <= KEPT_CHARACTERS:
            self[word] = length
        return length

    def of_text(self, text: str) -> int:
        """Number of tokens of a text, in which the name of a special token is that token."""
        if len(self) > KEPT_WORDS + len(self.frequent):
            self.clear()
            self.update(self.frequent)
        parts = self.special.split(text)
        return len(parts) - 1 + sum(sum(map(self.__getitem__, WORD.findall(part))) for part in parts)


def frequent_lengths(docs: DataFrame, tokenizer: str) -> dict[str, int]:
    """Token lengths of the words that occur most often in a bounded number of documents."""
    size = F.length("text")
    sample = docs.where((size > 0) & (size <= SAMPLE_CHARACTERS)).select("text").limit(SAMPLE_DOCUMENTS).collect()
    words = Counter(word for row in sample for word in WORD.findall(row["text"]))
    lengths = TokenLengths(tokenizer, {})
    return {word: lengths[word] for word, n in words.most_common(FREQUENT_WORDS) if n > 1}


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (doc_id, n_bytes, n_tokens) per document: its UTF-8 size and its number of tokens.

    `tokenizer` is the path, on every machine, of a tokenizer file with a byte-level vocabulary.
    Nothing is added, cut or padded. Null and empty texts have no bytes and no tokens. Repeated
    rows are each counted, and missing ids stay missing. Memory doesn't depend on a text's number of different words.
    """
    source = id_and_text(docs, id_col, text_col)
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_lengths(source, tokenizer))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = TokenLengths(tokenizer, frequent.value)
        for batch in blocks(batches, "text"):
            texts = strings(batch["text"])
            n_bytes = pa.array([len(t.encode()) for t in texts], pa.int64())
            n_tokens = pa.array([lengths.of_text(t) for t in texts], pa.int64())
            yield pa.record_batch([batch["doc_id"], n_bytes, n_tokens], ["doc_id", "n_bytes", "n_tokens"])

    return source.mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long")


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
