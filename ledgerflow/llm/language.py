"""Language identification with error-correcting output codes.

Each language has a codeword. One linear classifier per bit looks at the letter
sequences of a text; the language whose codeword costs the least, given how
sure each classifier is, wins. A few wrong bits don't change it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.columns import blocks, id_and_text, staged, utf8
from ledgerflow.llm.learning import remainder, training_sample

UNKNOWN = "und"
#: Labelled documents of each language that the classifiers are fitted on, and of all languages together.
SAMPLE_PER_LANGUAGE = 1500
SAMPLE_TOTAL = 12_000
BUCKETS = 1024
#: Below this lead over the second-best codeword a text counts as ambiguous.
AMBIGUOUS = 0.1

#: Letters in lower case; every other ASCII character is a gap. Bytes beyond ASCII stay.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def letter_shares(text: bytes) -> np.ndarray:
    """Root shares of hashed sequences of two and three bytes."""
    letters = np.frombuffer(b" " + b" ".join(text.translate(_LETTERS).split()) + b" ", np.uint8).astype(np.uint32)
    counts = np.zeros(BUCKETS)
    if len(letters) > 3:
        pairs = letters[:-1] * np.uint32(0x9E3779B1) + letters[1:] * np.uint32(0x85EBCA6B)
        triples = pairs[:-1] + letters[2:] * np.uint32(0xC2B2AE35)
        for hashes in (pairs, triples ^ (triples >> np.uint32(15))):
            counts += np.bincount(hashes * np.uint32(0x27D4EB2F) >> np.uint32(22), minlength=BUCKETS)
        counts /= counts.sum()
    return np.sqrt(counts).astype(np.float32)


def codewords(n: int) -> np.ndarray:
    """`n` rows of +1 and -1, every two of them different in half of the bits (rows of a Hadamard matrix)."""
    rows = np.ones((1, 1))
    while len(rows) < max(n, 16):
        rows = np.block([[rows, rows], [rows, -rows]])
    chosen = rows[:n]
    return chosen[:, (chosen != chosen[0]).any(axis=0)]  # a bit that all share tells nothing


class LanguageModel:
    """Bit classifiers and codewords of the learned languages."""

    def __init__(self, languages: list[str], shares: np.ndarray, labels: np.ndarray, penalty: float = 0.01):
        self.languages, self.codes = languages, codewords(len(languages))
        x = np.column_stack([shares, np.ones(len(shares), np.float32)]).astype(np.float64)
        # Each language weighs the same, however many documents it has.
        weight = 1 / np.bincount(labels, minlength=len(languages))[labels]
        gram = (x * weight[:, None]).T @ x + penalty * np.eye(x.shape[1]) / BUCKETS
        self.weights = np.linalg.solve(gram, (x * weight[:, None]).T @ self.codes[labels])

    def decide(self, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text: number of the best language, its share of the evidence, its lead over the next."""
        if len(self.languages) == 1:
            return np.zeros(len(shares), int), np.ones(len(shares)), np.ones(len(shares))
        bits = shares @ self.weights[:-1] + self.weights[-1]
        # Squared hinge loss of each bit against each codeword: sure bits weigh more than doubtful ones.
        losses = (np.maximum(0, 1 - bits[:, None, :] * self.codes[None, :, :]) ** 2).mean(axis=2)
        evidence = np.exp(-4 * (losses - losses.min(axis=1, keepdims=True)))
        evidence /= evidence.sum(axis=1, keepdims=True)
        top = np.sort(evidence, axis=1)
        return losses.argmin(axis=1), top[:, -1], top[:, -1] - top[:, -2]


def has_letter(text: bytes) -> bool:
    """Whether the text has a letter of any script."""
    if text.translate(_LETTERS).isspace() or not text:
        return False
    return text.upper() != text.lower() or any(map(str.isalpha, text.decode()))


def fit(source: DataFrame, languages: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Fit on a bounded sample of texts, given (doc_id, text) and (doc_id, lang)."""
    known = languages.select("lang").distinct().count()
    if not known:
        return None
    sample = training_sample(languages, "lang", min(per_language, max(20, SAMPLE_TOTAL // known)))
    # Written first, the few chosen ids have a known size, so Spark needn't shuffle all texts to find theirs.
    chosen = staged(sample, "sample-ids")

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            rows = [letter_shares(t).astype(np.float16).tobytes() for t in utf8(batch["text"])]
            yield pa.record_batch([batch["lang"], pa.array(rows, pa.binary())], ["lang", "shares"])

    rows = source.join(chosen, "doc_id").select("lang", "text").mapInArrow(shares, "lang string, shares binary").collect()
    if not rows:
        return None
    names = sorted({r["lang"] for r in rows})
    x = np.stack([np.frombuffer(r["shares"], np.float16) for r in rows]).astype(np.float32)
    return LanguageModel(names, x, np.array([names.index(r["lang"]) for r in rows]))


def identify(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    per_language: int = SAMPLE_PER_LANGUAGE,
) -> DataFrame:
    """One row (doc_id, held_out, lang_pred, score, ambiguous) per document.

    Learns from the known languages of `docs` outside the third that is held out: from at most about
    `per_language` documents of each language, and from SAMPLE_TOTAL of all together, or 20 of each if those are more. Null
    texts and texts without a letter are ``und`` with score 0, as is
    everything if no language is known. Repeated rows get the same answer.
    """
    source = id_and_text(docs, id_col, text_col)
    known = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(lang_col).alias("lang"))
    known = known.where(F.col("lang").isNotNull() & (remainder("doc_id", 3) != 1)).groupBy("doc_id").agg(F.min("lang").alias("lang"))
    model = fit(source, known, per_language)
    schema = "doc_id long, lang_pred string, score double, ambiguous boolean"

    def decided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            texts = utf8(batch["text"])
            told = np.array([model is not None and has_letter(t) for t in texts], bool)
            names, scores, ambiguous = [UNKNOWN] * len(texts), np.zeros(len(texts)), ~told
            if told.any():
                best, share, lead = model.decide(np.stack([letter_shares(t) for t, ok in zip(texts, told, strict=True) if ok]))
                for at, language in zip(np.flatnonzero(told), best, strict=True):
                    names[at] = model.languages[language]
                scores[told], ambiguous[told] = share, lead < AMBIGUOUS
            yield pa.record_batch(
                [batch["doc_id"], pa.array(names), pa.array(scores), pa.array(ambiguous)],
                ["doc_id", "lang_pred", "score", "ambiguous"],
            )

    result = source.mapInArrow(decided, schema)
    return result.select("doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score", "ambiguous")
